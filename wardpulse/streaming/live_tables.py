"""Tables that streaming queries update incrementally on each micro-batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.times import add_seconds, time_to_slot
from wardpulse.operators.alerts import round_for_alert_log
from wardpulse.operators.notifications import cooldown_slots, throttle_alerts
from wardpulse.operators.windows import filter_with_key_and_time, window_start
from wardpulse.settings import COOLDOWN_SECONDS, STANDARD_RULE, AlertRule
from wardpulse.storage.tables import KeyedTable
from wardpulse.streaming.queries import commit_to_table
from wardpulse.streaming.windows import sustained_alerts, aggregate_watermarked_windows


def live_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of open and closed windows that ``start_window_upserts`` maintains."""
    schema = "patient_id long, window_start timestamp, avg_hr double, n long, last_delivery int"
    return KeyedTable(
        spark, path, schema, key=["patient_id", "window_start"], time="window_start"
    )


def start_window_upserts(
    readings: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_seconds: int | None,
    rule: AlertRule = STANDARD_RULE,
) -> StreamingQuery:
    """Upsert the windows updated by each batch, so that open windows show a provisional average."""
    windows_df = aggregate_watermarked_windows(
        readings, rule, last_delivery=F.max("delivery_no")
    )
    updates_df = windows_df.withColumn("window_start", window_start(rule))
    return commit_to_table(
        updates_df, table, checkpoint, trigger_seconds, output_mode="update"
    )


def unique_reading_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the insert-only table that ``start_deduplication`` writes to. Read it with ``versions``."""
    schema = (
        "patient_id long, event_time timestamp, heart_rate double, first_delivery int"
    )
    return KeyedTable(
        spark,
        path,
        schema,
        key=["patient_id", "event_time", "heart_rate"],
        time="event_time",
    )


def start_deduplication(
    readings: DataFrame, table: KeyedTable, checkpoint: str, trigger_seconds: int | None
) -> StreamingQuery:
    """Append readings to ``table``, deduplicated by patient, time and heart rate however late a duplicate arrives.

    No watermark could bound that state, so each batch is deduplicated against the table itself, scanning
    only the day partitions that the batch has readings for.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        stored_df = table.versions(table.keys_of(batch_df)).select(*table.key, "commit")
        return (
            batch_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(
                F.min("delivery_no").alias("first_delivery"),
                F.count("commit").alias("n_stored"),
            )
            .filter("n_stored = 0")
        )

    return commit_to_table(
        filter_with_key_and_time(readings),
        table,
        checkpoint,
        trigger_seconds,
        deduplicate_batch,
    )


def notification_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the insert-only table that ``start_notifications`` writes to. Read it with ``versions``."""
    schema = "patient_id long, curr_window_start timestamp, avg_hr double"
    return KeyedTable(
        spark,
        path,
        schema,
        key=["patient_id", "curr_window_start"],
        time="curr_window_start",
    )


def start_notifications(
    readings: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_seconds: int | None,
    rule: AlertRule = STANDARD_RULE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> StreamingQuery:
    """Append to ``table`` each alert that occurs at least ``cooldown_seconds`` after the patient's last notification.

    Each batch's alerts are throttled together with the stored notifications just before them, so an active
    cooldown carries across batches and restarts.
    """
    n_slots = cooldown_slots(rule, cooldown_seconds)
    start = F.col("curr_window_start")
    slot = time_to_slot(start, rule.window_seconds)
    lookback_starts = F.array(
        *(
            add_seconds(start, -offset * rule.window_seconds)
            for offset in range(n_slots)
        )
    )

    def throttle_batch(df: DataFrame) -> DataFrame:
        starts_df = df.groupBy("patient_id").agg(
            F.min(start).alias("curr_window_start")
        )
        recent_df = table.versions(
            table.keys_of(
                starts_df.withColumn("curr_window_start", F.explode(lookback_starts))
            )
        )
        candidates_df = (
            df.select(*table.key)
            .union(recent_df.select(*table.key))
            .withColumn("slot", slot)
        )
        return df.join(
            throttle_alerts(candidates_df, replace(rule, consecutive=1), n_slots),
            table.key,
            "left_semi",
        )

    alert_stream = round_for_alert_log(sustained_alerts(readings, rule))
    return commit_to_table(
        alert_stream,
        table,
        checkpoint,
        trigger_seconds,
        throttle_batch,
        keep_batch=True,
    )
