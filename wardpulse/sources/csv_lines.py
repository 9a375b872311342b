"""Strict CSV parsing for readings and alert logs.

Spark's CSV reader accepts ``NaN`` as a heart rate and parses a truncated timestamp as a date. Here the entire
line must match the declared schema before any field is cast.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampType

from wardpulse import schemas
from wardpulse.functions.arrays import evaluate_once
from wardpulse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, finite_or_null
from wardpulse.functions.times import LOG_TIME_PATTERN, parse_utc_time
from wardpulse.settings import require
from wardpulse.sources.lines import read_lines
from wardpulse.storage import files
from wardpulse.storage.outputs import empty_dataframe

# Validation regex and cast function for each data type.
_TYPE_PARSERS = {
    LongType(): (INTEGER_PATTERN, lambda text: text.try_cast("long")),
    DoubleType(): (
        DECIMAL_PATTERN,
        lambda text: finite_or_null(text.try_cast("double")),
    ),
    TimestampType(): (LOG_TIME_PATTERN, parse_utc_time),
}
_UNBOUNDED_DOUBLE_PARSER = (
    f"(?:{DECIMAL_PATTERN}|-?Infinity)",
    lambda text: text.try_cast("double"),
)


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    *,
    padded: bool = False,
    infinite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse raw lines, adding the ``schema`` fields and ``is_valid``. Headers and blank lines are dropped.

    All fields of an invalid line are null. A trailing carriage return is ignored.

    Args:
        lines: DataFrame with a ``line_text`` column.
        schema: Expected schema. Supports 64-bit integers, finite doubles and UTC timestamps without an offset.
        padded: Whether a field may be quoted or surrounded by spaces.
        infinite: Whether a double may also be ``Infinity``.
        strict: Whether an invalid line fails the query instead of being flagged.
    """
    line = F.col("line_text")
    field_names = schema.fieldNames()
    parsers = (
        _TYPE_PARSERS | {DoubleType(): _UNBOUNDED_DOUBLE_PARSER}
        if infinite
        else _TYPE_PARSERS
    )
    patterns, casts = zip(*(parsers[field.dataType] for field in schema))
    if padded:
        patterns = [f' *(?:{pattern}|" *{pattern} *") *' for pattern in patterns]
    cells = F.when(line.rlike(rf"\A{','.join(patterns)}\r?\z"), F.split(line, ","))
    typed_columns = [
        cast(F.btrim(F.col("cells")[position], F.lit('" \r'))).alias(name)
        for position, (name, cast) in enumerate(zip(field_names, casts))
    ]
    is_valid = reduce(
        operator.and_, (F.col("record")[name].isNotNull() for name in field_names)
    )
    parsed = (
        lines.filter(~line.rlike(rf"\A(?: *|{','.join(field_names)})\r?\z"))
        .withColumn("cells", evaluate_once(cells))
        .withColumn("record", evaluate_once(F.struct(*typed_columns)))
    )
    if strict:
        error_message = F.concat(F.lit("Invalid CSV line: "), line)
        parsed = parsed.filter(
            F.when(is_valid, True).otherwise(F.raise_error(error_message))
        )
    return parsed.select(
        *lines.columns,
        *(F.when(is_valid, F.col("record")[name]).alias(name) for name in field_names),
        is_valid.alias("is_valid"),
    )


def parse_readings_csv(
    lines: DataFrame, schema: StructType = schemas.READINGS_CSV, *, strict: bool = False
) -> DataFrame:
    """Parse readings CSV lines, adding ``patient_id``, ``heart_rate`` and ``is_valid``.

    The preparation job may round an extremely large rate to infinity, so its indexed output schema allows infinity.
    """
    return parse_csv_lines(
        lines,
        schema,
        padded=True,
        infinite=schema == schemas.INDEXED_READINGS_CSV,
        strict=strict,
    )


def has_row_index(lines: DataFrame) -> bool:
    """Return whether the readings CSV files have a ``row_idx`` column, based on each non-blank file's header.

    Raises:
        ValueError: If only some files have it, since rows cannot be ordered across the two schemas.
    """
    line = F.col("line_text")
    index_flags = (
        lines.filter(~line.rlike(r"\A *\r?\z"))
        .groupBy("file_name")
        .agg(F.bool_or(line.startswith("row_idx,")))
    )
    example_files = dict(
        index_flags.toDF("file_name", "is_indexed")
        .groupBy("is_indexed")
        .agg(F.min("file_name"))
        .collect()
    )
    require(
        len(example_files) < 2,
        f"{example_files.get(True)} has row_idx but {example_files.get(False)} has not; export them apart",
    )
    return True in example_files


def parse_alert_log(lines: DataFrame) -> DataFrame:
    """Parse alert log lines, adding the four alert fields and ``is_valid`` (false for truncated or malformed lines)."""
    return parse_csv_lines(lines, schemas.ALERT)


def read_pooled_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_idx``, ``patient_id`` and ``heart_rate`` from the preparation output, failing on any invalid line."""
    schema = schemas.INDEXED_READINGS_CSV
    return parse_readings_csv(
        read_lines(spark, path, "readings CSV"), schema, strict=True
    ).select(*schema.names)


def read_alert_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the alert log at ``path``, skipping malformed lines. Return an empty DataFrame if it does not exist.

    Infinite averages are accepted, since a single infinite reading makes an alert's average infinite.
    """
    if not files.path_exists(spark, path):
        return empty_dataframe(spark, schemas.ALERT)
    parsed = parse_csv_lines(read_lines(spark, path), schemas.ALERT, infinite=True)
    return parsed.filter("is_valid").select(*schemas.ALERT.names)
