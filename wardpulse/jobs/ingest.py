"""Incrementally ingest landed tick files into a readings table, deduplicating by file name.

A *landing* is a file name together with its arrival time. Each run publishes its readings and its manifest
of landings as a single directory, so the table and its ingestion history always stay consistent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.operators.skew import join_lookup_table
from wardpulse.operators.windows import filter_with_key_and_time
from wardpulse.sources.lines import list_landed_files, read_lines
from wardpulse.sources.ticks import is_hidden, parse_tick_lines
from wardpulse.storage.outputs import (
    get_latest_number,
    numbered_path,
    publishing,
    read_published,
)
from wardpulse.storage.scratch import materialized

log = logging.getLogger(__name__)

# A larger backlog of new files is split across multiple runs.
FILES_PER_RUN = 100_000

_RUN_PREFIX = "run"
_LANDING_KEY = ["file_name", "landed_at"]
_LANDINGS_SCHEMA = "file_name string, landed_at timestamp, status string, n_lines long, n_readings long"
_READINGS_SCHEMA = "file_name string, landed_at timestamp, patient_id long, heart_rate double, event_time timestamp"


def ingest_tick_files(
    spark: SparkSession, source: str | DataFrame, table_dir: str
) -> int:
    """Append readings from new files to the table in ``table_dir``, skipping previously ingested files.

    Args:
        spark: The Spark session.
        source: A path to JSON Lines files, or a DataFrame of their lines. It may overlap with earlier runs.
        table_dir: The table directory.

    Returns:
        The number of new landings.
    """
    batches = (
        _read_new_files(spark, source, table_dir)
        if isinstance(source, str)
        else [source]
    )
    n_new = sum(
        _ingest_lines(lines.select(*_LANDING_KEY, "line_text"), table_dir)
        for lines in batches
    )
    log.info("%d new landing(s) in %s", n_new, table_dir)
    return n_new


def read_landings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return every recorded landing, with its counts and a ``status`` of ``read``, ``reused`` or ``hidden``."""
    return read_published(
        spark, f"{table_dir}/{_RUN_PREFIX}-*/landings", _LANDINGS_SCHEMA
    )


def read_ingested_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the ingested readings, each with the name and arrival time of its source file."""
    return read_published(
        spark, f"{table_dir}/{_RUN_PREFIX}-*/readings", _READINGS_SCHEMA
    )


def _read_new_files(
    spark: SparkSession, path: str, table_dir: str
) -> Iterator[DataFrame]:
    """Yield batches of lines from files whose landing is not yet recorded. No other files are opened."""
    new_files = list_landed_files(spark, path, "tick files").join(
        read_landings(spark, table_dir), _LANDING_KEY, "left_anti"
    )
    for path_hashes in batched(
        new_files.select(F.xxhash64("file_name")).toLocalIterator(), FILES_PER_RUN
    ):
        hash_literals = ", ".join(f"{path_hash}L" for (path_hash,) in path_hashes)
        yield read_lines(
            spark,
            path,
            only_files=F.expr(f"xxhash64(_metadata.file_path) IN ({hash_literals})"),
        )


def _ingest_lines(lines: DataFrame, table_dir: str) -> int:
    with materialized(
        _classify_landings(lines, read_landings(lines.sparkSession, table_dir)),
        "landings",
    ) as landings:
        new_landings = landings.filter("status != 'known'")
        if n_new := new_landings.count():
            new_lines = join_lookup_table(
                lines,
                landings.filter("status != 'read'"),
                _LANDING_KEY,
                F.col("line_text"),
                "left_anti",
            )
            _publish_run(
                filter_with_key_and_time(parse_tick_lines(new_lines)),
                new_landings,
                table_dir,
            )
    return n_new


def _publish_run(readings: DataFrame, landings: DataFrame, table_dir: str) -> None:
    spark = readings.sparkSession
    with publishing(
        spark,
        numbered_path(
            table_dir, _RUN_PREFIX, get_latest_number(spark, table_dir, _RUN_PREFIX) + 1
        ),
    ) as staging_dir:
        readings.write.parquet(f"{staging_dir}/readings")
        staged_readings = spark.read.schema(_READINGS_SCHEMA).parquet(
            f"{staging_dir}/readings"
        )
        counts = staged_readings.groupBy(*_LANDING_KEY).agg(
            F.count("*").alias("n_readings")
        )
        landings.join(counts, _LANDING_KEY, "left").fillna(
            {"n_readings": 0}
        ).write.parquet(f"{staging_dir}/landings")


def _classify_landings(lines: DataFrame, known_landings: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and ``status`` for each landing in ``lines``. Previously recorded landings are ``known``."""
    is_known = F.col("status").isNotNull()
    landings = (
        lines.select(*_LANDING_KEY)
        .unionByName(
            known_landings.select(*_LANDING_KEY, "status"), allowMissingColumns=True
        )
        .groupBy(*_LANDING_KEY)
        .agg(
            F.count_if(~is_known).alias("n_lines"),
            F.bool_or(is_known).alias("is_known"),
        )
    )
    first_arrivals = landings.groupBy("file_name").agg(
        F.when(~F.bool_or("is_known"), F.min("landed_at")).alias("first")
    )
    status = (
        F.when(F.col("is_known"), "known")
        .when(is_hidden(F.col("file_name")), "hidden")
        .when(F.col("landed_at") == F.col("first"), "read")
        .otherwise("reused")
    )
    incoming_landings = landings.filter("n_lines > 0")
    return incoming_landings.join(first_arrivals, "file_name").select(
        *_LANDING_KEY, status.alias("status"), "n_lines"
    )
