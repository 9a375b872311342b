"""Readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.settings import AlertRule
from wardpulse.storage import files


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``data_dir``."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed readings as they were received."""
    return load_table(spark, data_dir, "hr_readings")


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text lines, repartitioning it if needed for parallel parsing."""
    return spread(load_table(spark, data_dir, name), "line_id")


def with_origin(df: DataFrame) -> DataFrame:
    """Add ``origin``, the row index within each file, to a Parquet scan so that exact duplicates can be separated."""
    return df.withColumn("origin", F.col("_metadata.row_index"))


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by ``unique_key`` if ``df`` would leave at least half the cores idle; otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_rules(rule_table: DataFrame) -> dict[int, AlertRule]:
    """Collect the valid rules, keyed by ``rule_id``, for building the monitor's streaming queries."""
    return {
        row.rule_id: AlertRule(
            row.window_seconds, row.watermark_seconds, row.threshold, row.consecutive
        )
        for row in rule_table.filter(
            "window_seconds > 0 AND consecutive > 0 AND watermark_seconds >= 0"
        ).collect()
    }
