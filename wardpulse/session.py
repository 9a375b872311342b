"""Spark session setup."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Target rows per task for aggregations and sorts that set their own shuffle partition count.
TASK_ROWS = 500_000


def build_session(app_name: str = "wardpulse") -> SparkSession:
    """Return the active session, or create one for the CLI. Master and resources are left to ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that uses all cores and bounds the rows per task.

    Repartition to this count *before* grouping by a nearly unique key. Otherwise each scan task loads its entire
    split (millions of readings) into a hash table for a partial aggregation that barely reduces the data.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
