"""Quarantine late readings dropped by the watermark. Spark itself only counts them."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.times import MIN_TIME_SENTINEL, time_to_slot
from wardpulse.operators.windows import filter_with_key_and_time
from wardpulse.settings import STANDARD_RULE, AlertRule
from wardpulse.storage import files
from wardpulse.storage.outputs import BATCH, numbered_path, publishing

log = logging.getLogger(__name__)

_SUMMARY_FILE = "_summary.json"


@dataclass(frozen=True)
class BatchSummary:
    """A batch's dropped reading count, and the maximum event time (epoch seconds) seen before and after it ran."""

    n_dropped: int = 0
    newest_before: int = MIN_TIME_SENTINEL
    newest: int = MIN_TIME_SENTINEL


def quarantine_batch(
    readings: DataFrame, batch_no: int, folder: str, rule: AlertRule = STANDARD_RULE
) -> None:
    """Append a batch's late readings, those whose window closed in an earlier batch, to ``folder``.

    Call this for every batch of a query, including empty ones. A batch's watermark comes from the event times
    seen before it, so lateness depends on those seen before the *previous* batch. Each batch carries this state
    forward in a summary published with its rows. Replaying a batch is a no-op.
    """
    spark = readings.sparkSession
    target = numbered_path(folder, BATCH, batch_no)
    if files.exists(spark, target):
        return
    prev_summary = read_summary(spark, folder, batch_no - 1)
    window_end = (
        time_to_slot(F.col("event_time"), rule.window_seconds) + 1
    ) * rule.window_seconds
    is_late = window_end + rule.watermark_seconds <= prev_summary.newest_before
    observation = Observation()
    observed_df = filter_with_key_and_time(readings).observe(
        observation,
        F.count_if(is_late).alias("n_dropped"),
        F.greatest(
            F.max(F.unix_seconds("event_time")), F.lit(prev_summary.newest)
        ).alias("newest"),
    )
    with publishing(spark, target) as staging_path:
        observed_df.filter(is_late).write.parquet(staging_path)
        summary = BatchSummary(newest_before=prev_summary.newest, **observation.get)
        files.write_text_file(
            spark, f"{staging_path}/{_SUMMARY_FILE}", json.dumps(asdict(summary))
        )
    log.info("Batch %d: %d late reading(s) quarantined", batch_no, summary.n_dropped)


def read_summary(spark: SparkSession, folder: str, batch_no: int) -> BatchSummary:
    """Return a batch's summary, or a default one if that batch has not been processed."""
    path = f"{numbered_path(folder, BATCH, batch_no)}/{_SUMMARY_FILE}"
    return (
        BatchSummary(**json.loads(files.read_text_file(spark, path)))
        if files.exists(spark, path)
        else BatchSummary()
    )
