"""Replay stored readings through the streaming jobs, to backtest them or to rebuild their output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import DoubleType, LongType

from wardpulse.functions.arrays import array_literal
from wardpulse.functions.times import add_seconds
from wardpulse.settings import STANDARD_GRID, AlertRule, require
from wardpulse.storage import files
from wardpulse.storage.outputs import empty_dataframe, publishing
from wardpulse.storage.scratch import create_scratch_space, write_partitioned

_BATCH_COLUMN = "replay_batch"
_POLL_SECONDS = 0.02


class Replay:
    """Stage rows in scratch space and feed them to a running query one batch at a time.

    All batches are written in a single pass without a shuffle. Use the replay as a context manager to delete its
    scratch space on exit.

    Args:
        df: The rows to replay.
        batch: An integer expression. Each distinct value forms a batch, replayed in ascending order.
        flush: If set, append a sentinel reading to the last batch to close every real window of this rule. One is
            enough, as the watermark is global across patients. Only its patient, heart rate and event time are set.

    Attributes:
        stream: A streaming DataFrame of the replayed rows.
        n_batches: The number of batches.
    """

    def __init__(
        self, df: DataFrame, batch: Column, flush: AlertRule | None = None
    ) -> None:
        self._spark = spark = df.sparkSession
        self._schema = df.schema
        self._folder = create_scratch_space(spark, "replay")
        self._held, self._released = (
            f"{self._folder.path}/held",
            f"{self._folder.path}/released",
        )
        files.make_folder(spark, self._released)
        self.stream = spark.readStream.schema(df.schema).parquet(
            self._released, recursiveFileLookup=True
        )
        write_partitioned(
            df.withColumn(_BATCH_COLUMN, batch), _BATCH_COLUMN, self._held
        )
        self._waiting = sorted(
            files.list_names(spark, self._held),
            key=lambda name: int(name.partition("=")[2]),
        )
        self.n_batches = len(self._waiting)
        if flush and self._waiting:
            event_micros = F.when(
                F.col("patient_id").isNotNull(), F.unix_micros("event_time")
            )
            flush_args = (
                spark.read.schema(df.schema)
                .parquet(self._held)
                .agg(F.min("patient_id"), F.max(event_micros))
                .first()
            )
            self._flush_row(flush, *flush_args).write.mode("append").parquet(
                f"{self._held}/{self._waiting[-1]}"
            )

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def play(self, *queries: StreamingQuery, n_batches: int | None = None) -> None:
        """Feed the next ``n_batches`` (default: all remaining) to running queries on ``stream``, then stop them.

        The queries must use a ``DataOnlyTrigger``. Each batch is released only after all queries finish the previous
        one. For stateful queries, a final empty batch closes the windows that the watermark has reached.
        """
        is_resumed = len(self._waiting) < self.n_batches
        try:
            for query in queries if is_resumed else ():
                query.processAllAvailable()
            last_progress = [_get_last_batch_progress(query) for query in queries]
            for batch_dir in self._waiting[:n_batches]:
                files.rename(
                    self._spark,
                    f"{self._held}/{batch_dir}",
                    f"{self._released}/{batch_dir}",
                )
                self._waiting.remove(batch_dir)
                last_progress = list(map(_await_batch, queries, last_progress))
            if any(progress and progress.stateOperators for progress in last_progress):
                with publishing(
                    self._spark, f"{self._released}/after-{last_progress[0].batchId}"
                ) as staging_path:
                    empty_dataframe(self._spark, self._schema).write.parquet(
                        staging_path
                    )
                last_progress = list(map(_await_batch, queries, last_progress))
        finally:
            for query in queries:
                query.stop()

    def _flush_row(
        self, rule: AlertRule, patient_id: int | None, max_event_micros: int | None
    ) -> DataFrame:
        gap_seconds = max(
            STANDARD_GRID.flush_gap_seconds,
            rule.watermark_seconds + rule.window_seconds,
        )
        flush_time = add_seconds(
            F.timestamp_micros(F.lit(max_event_micros).cast("long")), gap_seconds
        )
        values = {
            "patient_id": patient_id,
            "heart_rate": STANDARD_GRID.flush_rate,
            "event_time": flush_time,
        }
        fields = (
            F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in self._schema
        )
        return self._spark.range(1, numPartitions=1).select(*fields)


def by_delivery(readings: DataFrame, flush: AlertRule | None = None) -> Replay:
    """Replay readings in arrival order, one batch per ``delivery_no``, including late and out-of-order rows."""
    return Replay(readings, F.col("delivery_no"), flush)


def in_time_order(
    df: DataFrame,
    n_batches: int,
    flush: AlertRule | None = None,
    time: str = "event_time",
) -> Replay:
    """Replay rows in ``n_batches`` batches of similar size, ordered by the ``time`` column.

    Rows in the same second share a batch, so there may be fewer batches. All of a batch's windows stay in state until
    the next batch closes them, so use more batches for a longer history.
    """
    require(n_batches > 0, "n_batches must be positive")
    valid_df = df.filter(F.col(time).isNotNull())
    epoch_seconds = F.unix_seconds(time)
    quantiles = array_literal((i / n_batches for i in range(n_batches)), DoubleType())
    bounds = (
        valid_df.agg(
            F.percentile_approx(epoch_seconds, quantiles, 50 * n_batches)
        ).first()[0]
        or []
    )
    return Replay(
        valid_df,
        F.size(
            F.filter(
                array_literal(bounds[1:], LongType()),
                lambda bound: epoch_seconds > bound,
            )
        ),
        flush,
    )


def _get_last_batch_progress(query: StreamingQuery) -> StreamingQueryProgress | None:
    """Return the progress of the last executed batch, ignoring updates emitted while the query is idle."""
    if (latest := query.lastProgress) is None or "addBatch" in latest.durationMs:
        return latest
    return next(
        (
            progress
            for progress in reversed(query.recentProgress)
            if "addBatch" in progress.durationMs
        ),
        None,
    )


def _await_batch(
    query: StreamingQuery, previous: StreamingQueryProgress | None
) -> StreamingQueryProgress:
    while not query.awaitTermination(_POLL_SECONDS):
        if query.status["message"] == "Processing new data":
            continue
        if (latest := _get_last_batch_progress(query)) and (
            previous is None or latest.batchId > previous.batchId
        ):
            return latest
    raise RuntimeError("The query was stopped before the replay had ended")
