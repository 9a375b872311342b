"""Convert source workbooks, or rows already extracted from them, into pooled readings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from wardpulse.operators.pooling import parse_rate_cells, pool_readings
from wardpulse.operators.profiles import format_profile, build_profile_aggregates
from wardpulse.settings import POOL_SIZE, require
from wardpulse.sinks.csv_files import write_readings_csv
from wardpulse.sources.workbooks import (
    ACCEPTED,
    extract_cells,
    read_workbooks,
    validate_workbooks,
)
from wardpulse.storage.outputs import resolve_latest_version, replace_output
from wardpulse.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)

READINGS_DIR = "readings"
REJECTED_DIR = "rejected"


@dataclass(frozen=True)
class PreparationResult:
    """The path and data profile of the readings CSV, and the rejected workbooks."""

    readings_path: str
    profile: Row
    rejected: DataFrame


def prepare_readings(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output_dir: str,
    pool_size: int = POOL_SIZE,
    strict: bool = False,
) -> PreparationResult:
    """Validate workbooks, assign their heart rates round-robin to a pool of patients, and write the readings CSV.

    The CSV is written to ``output_dir/readings``, and the rejected workbooks with their rejection reasons to
    ``output_dir/rejected``. Both replace the output of any previous run.

    Args:
        spark: The Spark session.
        workbooks: A path to XLSX files, or a DataFrame with ``workbook_id``, ``file_name`` and ``xlsx_bytes``.
        output_dir: The output directory.
        pool_size: The number of patients.
        strict: Fail if any workbook is rejected, before the readings are replaced.

    Raises:
        FileNotFoundError: If there is no workbook at the path.
    """
    with materialized(
        extract_cells(read_workbooks(spark, workbooks)).drop("patient_text"), "cells"
    ) as cells:
        rejected = _report_rejected_workbooks(
            cells, f"{output_dir}/{REJECTED_DIR}", strict
        )
        accepted = cells.join(rejected, "workbook_id", "left_anti")
        pooled = pool_readings(accepted, ["workbook_id", "source_row"], pool_size)
        observation = Observation()
        # Patient IDs are contiguous from 1, so the maximum ID is the patient count and can be observed during the write.
        metrics = build_profile_aggregates(
            n_patients=F.coalesce(F.max("patient_id"), F.lit(0))
        )
        with replace_output(spark, f"{output_dir}/{READINGS_DIR}") as staging_dir:
            write_readings_csv(pooled.observe(observation, *metrics), staging_dir)
    readings_path = resolve_latest_version(spark, f"{output_dir}/{READINGS_DIR}")
    profile = Row(**observation.get)
    log.info("Wrote %s: %s", readings_path, format_profile(profile))
    return PreparationResult(readings_path, profile, rejected)


def pool_sheet_rows(
    sheet_rows: DataFrame, quarantine_dir: str, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Pool extracted rows in ``row_id`` order. Non-numeric heart rates are quarantined; missing ones are not."""
    bad_record = F.when(
        F.col("is_bad"), F.struct("source_file", "source_row", "heart_rate_text")
    ).alias("fault")
    parsed = materialize(
        parse_rate_cells(sheet_rows).select("row_id", "heart_rate", bad_record), "rates"
    )
    with replace_output(sheet_rows.sparkSession, quarantine_dir) as staging_dir:
        parsed.filter("fault IS NOT NULL").select("row_id", "fault.*").write.parquet(
            staging_dir
        )
    return pool_readings(parsed, ["row_id"], pool_size)


def _report_rejected_workbooks(
    cells: DataFrame, folder: str, strict: bool
) -> DataFrame:
    spark = cells.sparkSession
    validation_results = validate_workbooks(cells)
    with replace_output(spark, folder) as staging_dir:
        validation_results.filter(F.col("status") != ACCEPTED).write.json(staging_dir)
    rejected = spark.read.json(
        resolve_latest_version(spark, folder), validation_results.schema
    )
    if n_rejected := rejected.count():
        message = f"{n_rejected} workbook(s) rejected; see {folder}"
        require(not strict, message)
        log.warning(message)
    return rejected
