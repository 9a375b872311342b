"""Scratch space in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardpulse.session import default_settings, is_local
from wardpulse.storage import files

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20

# Limit the Parquet row group size so that even a small file can be split across tasks.
SPLITTABLE = {"parquet.block.row.count.limit": "131072"}

# Upstream shuffle files are no longer needed once a table is written.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A task keeps one writer open per partition value, and only falls back to sorting once it reaches this limit.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_space(spark: SparkSession, label: str) -> files.ManagedFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is removed when the application ends, if not before."""
    folder = files.ManagedFolder(spark, _shared_root(spark), f"wardpulse-{label}")
    folder.keep_until_exit()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder for the lifetime of the application and return its path."""
    return create_scratch_space(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed once and survives executor loss."""
    return _materialize(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the block exits."""
    folder = create_scratch_space(df.sparkSession, label)
    try:
        yield _materialize(df, folder.path)
    finally:
        folder.remove()


@contextmanager
def scratch_tables(label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose scratch tables are all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df, label))


def write_partitioned(df: DataFrame, partition_col: str, folder: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, without shuffling or buffering its rows.

    The write runs in a separate session because its config would break partitioned writes in other threads.
    As a result, an ``Observation`` on ``df`` receives no metrics from it.
    """
    spark = df.sparkSession
    view_name = f"wardpulse_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for name, value in (_WRITE_UNSORTED | spark.conf.getAll).items():
        if write_session.conf.isModifiable(name):
            write_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.options(**SPLITTABLE).partitionBy(partition_col).parquet(folder)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small. Otherwise a join shuffles it."""
    return F.broadcast(df) if is_small(df) else df


def is_small(df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether its row count and estimated size fit the broadcast limits."""
    column_sizes = (
        (
            F.lit(8)
            if isinstance(field.dataType, NumericType)
            else F.octet_length(df[index].cast("string")) + 8
        )
        for index, field in enumerate(df.schema)
    )
    n_rows, *n_bytes = df.agg(F.count("*"), *map(F.sum, column_sizes)).first()
    return (
        n_rows <= MAX_BROADCAST_ROWS
        and sum(filter(None, n_bytes)) <= MAX_BROADCAST_BYTES
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    with default_settings(df.sparkSession, FREE_SHUFFLE_FILES):
        df.write.options(**SPLITTABLE).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )
    return spark.sparkContext.getCheckpointDir()
