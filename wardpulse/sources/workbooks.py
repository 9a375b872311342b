"""Scan and validate XLSX workbooks in parallel."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardpulse.functions.numbers import is_missing, parse_decimal, parse_whole_number
from wardpulse.schemas import PATIENT_HEADER, RATE_HEADER
from wardpulse.sources import xlsx
from wardpulse.sources.tables import spread
from wardpulse.storage import files
from wardpulse.storage.outputs import resolve_latest_version, replace_output

log = logging.getLogger(__name__)

ACCEPTED = xlsx.READABLE
BAD_RATE = "bad_rate"

_FILE_FIELDS = "file_name string, status string, missing_headers string"
_CELL_FIELDS = "source_row long, patient_text string, heart_rate_text string"
_ROWS_PER_ARROW_BATCH = 50_000

cloudpickle.register_pickle_by_value(xlsx)


def read_workbooks(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return ``workbook_id``, ``file_name`` and ``xlsx_bytes`` for the non-empty ``.xlsx`` files under a path.

    The file path is used as ``workbook_id``, so workbooks sort in path order. A DataFrame ``source`` is assumed
    to contain these columns and is returned unchanged.

    Raises:
        FileNotFoundError: If there is no workbook at the path.
    """
    if isinstance(source, DataFrame):
        return source
    files.require_input(spark, source, "workbook")
    binary_files = spark.read.load(
        source, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{xlsx,XLSX}"
    )
    if binary_files.isEmpty():
        raise FileNotFoundError(f"No workbook at {source}")
    return binary_files.selectExpr(
        "path AS workbook_id", "path AS file_name", "content AS xlsx_bytes"
    )


def extract_cells(
    workbooks: DataFrame,
    patient_header: str = PATIENT_HEADER,
    rate_header: str = RATE_HEADER,
) -> DataFrame:
    """Return the data rows of each workbook's first sheet, with both cells as text and a parsed ``heart_rate``.

    Each workbook also produces one metadata row with a null ``source_row``. It contains ``file_name``, ``status``
    and any ``missing_headers``, so unreadable and empty workbooks still appear in the output.
    """
    id_type = workbooks.schema["workbook_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"workbook_id {id_type}, {_FILE_FIELDS}, {_CELL_FIELDS}"
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_buffer = []
        for batch in batches:
            for workbook_id, file_name, content in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                status, missing_headers, rows = xlsx.read_columns(
                    content, (patient_header, rate_header)
                )
                row_buffer.append(
                    (
                        workbook_id,
                        file_name,
                        status,
                        ", ".join(missing_headers) or None,
                        None,
                        None,
                        None,
                    )
                )
                row_buffer.extend((workbook_id, None, None, None, *row) for row in rows)
                if len(row_buffer) >= _ROWS_PER_ARROW_BATCH:
                    yield pa.record_batch(list(zip(*row_buffer)), schema=arrow_schema)
                    row_buffer = []
        if row_buffer:
            yield pa.record_batch(list(zip(*row_buffer)), schema=arrow_schema)

    partitioned_workbooks = spread(
        workbooks.select("workbook_id", "file_name", "xlsx_bytes"), "workbook_id"
    )
    return partitioned_workbooks.mapInArrow(extract_partition, schema).withColumn(
        "heart_rate", parse_decimal(F.col("heart_rate_text"))
    )


def report_unreadable_workbooks(cells: DataFrame, folder: str) -> None:
    """Write a JSON Lines report of workbooks that are unreadable or missing a header, and log counts by status."""
    spark = cells.sparkSession
    unreadable = cells.where(F.col("status") != xlsx.READABLE)
    with replace_output(spark, folder) as staging_path:
        unreadable.select(
            "workbook_id", "file_name", "status", "missing_headers"
        ).write.json(staging_path)
    for status, n_workbooks in unreadable.groupBy("status").count().collect():
        log.warning(
            "%d workbook(s) skipped as %s; see %s",
            n_workbooks,
            status,
            resolve_latest_version(spark, folder),
        )


def filter_numeric_rows(cells: DataFrame) -> DataFrame:
    """Return the sheet rows where either cell is numeric, with parsed ``patient_number`` and ``heart_rate``."""
    patient_text = F.col("patient_text")
    return cells.where(
        F.col("heart_rate").isNotNull() | parse_decimal(patient_text).isNotNull()
    ).select(
        "workbook_id",
        "source_row",
        parse_whole_number(patient_text).alias("patient_number"),
        "heart_rate",
    )


def validate_workbooks(cells: DataFrame) -> DataFrame:
    """Return each workbook's ``file_name``, ``status``, ``missing_headers`` and valid and invalid rate counts."""
    is_invalid_rate = F.col("heart_rate").isNull() & ~is_missing(
        F.col("heart_rate_text")
    )
    is_readable = F.col("status") == xlsx.READABLE
    return (
        cells.groupBy("workbook_id")
        .agg(
            F.max("file_name").alias("file_name"),
            F.max("status").alias("status"),
            F.max("missing_headers").alias("missing_headers"),
            F.count("heart_rate").alias("n_readings"),
            F.count_if(is_invalid_rate).alias("n_bad"),
            F.min(F.when(is_invalid_rate, F.col("source_row"))).alias("first_bad_row"),
        )
        .withColumns(
            {
                "status": F.when(F.col("n_bad") > 0, BAD_RATE).otherwise(
                    F.col("status")
                ),
                "n_readings": F.when(is_readable, F.col("n_readings")),
                "n_bad": F.when(is_readable, F.col("n_bad")),
            }
        )
    )
