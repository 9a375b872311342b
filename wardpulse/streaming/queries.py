"""Start streaming queries with a checkpoint and a trigger.

Every function that starts a query in this package takes ``trigger_seconds``: a processing-time trigger interval,
or ``DRAIN`` to process all available input and stop. Restarting from the same checkpoint
restores the source offsets, watermark and open windows of the previous run.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardpulse.session import default_settings, is_local
from wardpulse.settings import AlertRule, require
from wardpulse.storage import files
from wardpulse.storage.outputs import record_or_validate_settings
from wardpulse.storage.scratch import cached
from wardpulse.storage.tables import KeyedTable

DRAIN = None

BatchHandler = Callable[[DataFrame, int], None]

# A query copies the session config at startup, so only one may start at a time.
_QUERY_START_LOCK = threading.Lock()

# Keep state off-heap, and merge session windows before the shuffle to handle high-volume patients.
# By default, RocksDB preallocates 4 MB of disk per partition of each stateful operator, regardless of state size.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# For batches that replace nearly all of the state: checkpoint a compacted snapshot instead of a changelog.
BULK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.rocksdb.blockSizeKB": "16",
}

# On a mounted disk, the default checkpoint file manager spawns several processes for each rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class DataOnlyTrigger(int):
    """A ``trigger_seconds`` value that disables no-data micro-batches, so batches run only for new input."""


DATA_ONLY_TRIGGER = DataOnlyTrigger(0)


def append_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger_seconds: int | None,
    file_format: str = "parquet",
    **options,
) -> StreamingQuery:
    """Append each row of ``stream`` to ``path`` exactly once. The sink's metadata log excludes uncommitted files."""
    spark = stream.sparkSession
    require_checkpoint(
        spark, checkpoint, has_output=files.path_exists(spark, f"{path}/*")
    )
    writer = stream.writeStream.format(file_format).options(path=path, **options)
    return _start_query(spark, writer, checkpoint, trigger_seconds)


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_seconds: int | None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for every micro-batch. After a failure, the last batch is replayed.

    ``settings`` provides Spark config defaults for the query. Values set on the session take precedence.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return _start_query(
        stream.sparkSession, writer, checkpoint, trigger_seconds, settings
    )


def skip_empty_batches(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to skip empty batches, caching each batch to avoid recomputation."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return wrapper


def commit_to_table(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_seconds: int | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    output_mode: str = "append",
    keep_batch: bool = False,
) -> StreamingQuery:
    """Idempotently upsert ``transform(batch_df)`` into ``table`` for every micro-batch.

    Set ``keep_batch`` to cache the batch if the stream is stateful and ``transform`` reads it more than once.
    """
    require_checkpoint(stream.sparkSession, checkpoint, has_output=table.has("batch-0"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if table.has(load_id):
            consume_batch(batch_df)
        else:
            with cached(batch_df) if keep_batch else nullcontext():
                table.commit(load_id, transform(batch_df))
            table.free_superseded()

    return for_each_batch(
        stream, upsert_batch, checkpoint, trigger_seconds, output_mode
    )


def consume_batch(batch_df: DataFrame) -> None:
    """Send an already-written batch to the no-op sink. Spark commits a batch's state only if its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


def require_checkpoint(spark: SparkSession, checkpoint: str, has_output: bool) -> None:
    """Fail if output exists without its checkpoint. New batches would restart at ID 0 and be skipped as replays."""
    require(
        not has_output or files.exists(spark, checkpoint),
        f"There is output already, but no {checkpoint}",
    )


def record_or_validate_rule(
    spark: SparkSession, output_dir: str, rule: AlertRule
) -> None:
    """Record the ``rule`` fields that affect query state, or fail if they differ from those of an earlier run."""
    record_or_validate_settings(
        spark,
        output_dir,
        rule.parts("window_seconds", "watermark_seconds", "consecutive", "decimals"),
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_seconds: int | None,
    extra_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_seconds is DRAIN
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    settings = _STATE_STORE_SETTINGS | dict(extra_settings or {})
    if files.is_mounted(spark, checkpoint):
        settings |= _MOUNTED_DISK_SETTINGS
    if isinstance(trigger_seconds, DataOnlyTrigger):
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
