"""Publish readings as JSON Lines files (slices) for the monitor's file source."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.numbers import finite_or_null
from wardpulse.functions.times import iso_text, add_seconds, time_to_tick
from wardpulse.settings import STANDARD_GRID, TickGrid
from wardpulse.sources.ticks import WIRE_SCHEMA
from wardpulse.storage import files
from wardpulse.storage.outputs import publishing

log = logging.getLogger(__name__)

TICKS_DIR = "ticks"
FLUSH_DIR = "flush"


def publish_slices(
    readings: DataFrame,
    flush_rows: DataFrame,
    folder: str,
    tie_breakers: Sequence[str] = (),
    slice_rows: int | None = None,
) -> None:
    """Write ``readings``, sorted by tick and patient, to ``folder/ticks``, then ``flush_rows`` to ``folder/flush``.

    Rows are range-partitioned into files of roughly equal size, capped at ``slice_rows`` rows if set. Small ticks
    share a file and a large tick spans several. The files in each folder are published atomically, so a running
    monitor never sees a partially written file or sees a file before the ones that precede it.

    Raises:
        FileExistsError: If ``folder`` already contains an export, since a monitor would mix the two.
    """
    if files.exists(readings.sparkSession, f"{folder}/{TICKS_DIR}"):
        raise FileExistsError(
            f"{folder} already holds tick files; export to a new folder"
        )
    _publish(
        readings.orderBy("tick", "patient_id", *tie_breakers),
        f"{folder}/{TICKS_DIR}",
        slice_rows,
    )
    _publish(flush_rows.orderBy("patient_id"), f"{folder}/{FLUSH_DIR}", slice_rows)


def read_slices(
    spark: SparkSession, folder: str, grid: TickGrid = STANDARD_GRID
) -> DataFrame:
    """Read an export, returning the reading columns plus ``event_time_text``, ``is_flush`` and ``tick``.

    Flush rows are assigned the tick after the last reading.
    """

    def read_subfolder(subfolder: str) -> DataFrame:
        return spark.read.json(
            f"{folder}/{subfolder}", WIRE_SCHEMA, mode="FAILFAST"
        ).select(
            "patient_id",
            "heart_rate",
            F.col("event_time").cast("timestamp").alias("event_time"),
            F.col("event_time").alias("event_time_text"),
            F.lit(subfolder == FLUSH_DIR).alias("is_flush"),
        )

    event_time = F.col("event_time")
    flush_rows = read_subfolder(FLUSH_DIR).withColumn(
        "tick", time_to_tick(add_seconds(event_time, -grid.flush_gap_seconds), grid) + 1
    )
    return (
        read_subfolder(TICKS_DIR)
        .withColumn("tick", time_to_tick(event_time, grid))
        .unionByName(flush_rows)
    )


def _publish(readings: DataFrame, target_path: str, slice_rows: int | None) -> None:
    spark = readings.sparkSession
    records = readings.select(
        "patient_id",
        finite_or_null(F.col("heart_rate")).alias("heart_rate"),
        iso_text(F.col("event_time")).alias("event_time"),
    )
    with publishing(spark, target_path) as staging_path:
        records.write.option("maxRecordsPerFile", slice_rows or 0).json(
            staging_path, ignoreNullFields=False
        )
        file_names = sorted(
            files.list_names(spark, staging_path),
            key=lambda name: list(map(int, re.findall(r"\d+", name))),
        )
        if not files.stamp_in_order(
            spark, [f"{staging_path}/{name}" for name in file_names]
        ):
            log.warning(
                "The files in %s cannot be dated in order; do not limit a monitor's files per batch",
                target_path,
            )
