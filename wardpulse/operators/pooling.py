"""Convert one-off measurements into series by assigning them round-robin to a pool of patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.arrays import evaluate_once
from wardpulse.functions.numbers import is_missing, parse_decimal, round_scaled
from wardpulse.operators.ordering import with_row_index
from wardpulse.settings import POOL_SIZE, require


def parse_rate_cells(sheet_rows: DataFrame) -> DataFrame:
    """Parse ``heart_rate_text`` into ``heart_rate``, setting ``is_bad`` if the text is neither numeric nor missing."""
    text = F.col("heart_rate_text")
    parsed = sheet_rows.withColumn("heart_rate", evaluate_once(parse_decimal(text)))
    return parsed.withColumn("is_bad", F.col("heart_rate").isNull() & ~is_missing(text))


def count_rate_cells(sheet_rows: DataFrame) -> DataFrame:
    """Count the numeric, missing and invalid rate cells per ``source_file``, and report the first invalid cell."""
    first_invalid = F.min(
        F.when(F.col("is_bad"), F.struct("row_id", "source_row", "heart_rate_text"))
    )
    return (
        parse_rate_cells(sheet_rows)
        .groupBy("source_file")
        .agg(
            F.count("heart_rate").alias("n_numeric"),
            F.count_if(F.col("heart_rate").isNull() & ~F.col("is_bad")).alias(
                "n_missing"
            ),
            F.count_if("is_bad").alias("n_bad"),
            first_invalid["source_row"].alias("first_bad_row"),
            first_invalid["heart_rate_text"].alias("first_bad_text"),
        )
    )


def pool_readings(
    df: DataFrame, order: Sequence[str], pool_size: int = POOL_SIZE
) -> DataFrame:
    """Round the rates, index them by ``order`` as ``row_idx``, and assign patients 1 to ``pool_size`` round-robin.

    Rows without a ``heart_rate`` are dropped first, so they do not affect the assignment.
    """
    require(pool_size > 0, "pool_size must be positive")
    non_null_df = df.select(*order, "heart_rate").dropna(subset=["heart_rate"])
    return with_row_index(non_null_df, "row_idx", order).select(
        *order,
        "row_idx",
        (F.col("row_idx") % pool_size + 1).alias("patient_id"),
        round_scaled(F.col("heart_rate")).alias("heart_rate"),
    )
