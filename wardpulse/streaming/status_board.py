"""Maintain a status board of each patient's latest reading, latest breach and current run of consecutive breaches.

The latest reading appears immediately. Like alerts, breaches and runs update only when windows close, so a
bounded stream needs a flush to close its final windows. Flush rows have no ``reading_id`` and are never shown.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.times import seconds_between
from wardpulse.operators.windows import filter_with_key_and_time
from wardpulse.settings import STANDARD_RULE, AlertRule
from wardpulse.storage.tables import KeyedTable
from wardpulse.streaming.queries import commit_to_table
from wardpulse.streaming.windows import evaluate_windows

# Every stored column is monotonically non-decreasing, so a batch is merged by taking the maximum of each.
_MARKER_TYPES = {
    "last_reading": "struct<event_time: timestamp, reading_id: long, heart_rate: double>",
    "last_window_start": "timestamp",
    "last_breach_start": "timestamp",
    "last_run_start": "timestamp",
}


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the status board's backing table. Query it with ``read_board``."""
    schema = ", ".join(
        [
            "patient_id long",
            *(f"{name} {data_type}" for name, data_type in _MARKER_TYPES.items()),
        ]
    )
    return KeyedTable(spark, path, schema, key=["patient_id"])


def start_status_board(
    readings: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_seconds: int | None,
    rule: AlertRule = STANDARD_RULE,
) -> StreamingQuery:
    """Start a query that upserts the status of patients with a new reading or closed window in each batch."""
    window_start = F.col("window_start")
    is_breach = F.col("is_breach")
    follows_breach = F.col("is_alert")
    window_updates = evaluate_windows(readings, replace(rule, consecutive=2)).select(
        "patient_id",
        window_start.alias("last_window_start"),
        F.when(is_breach, window_start).alias("last_breach_start"),
        F.when(is_breach & ~follows_breach, window_start).alias("last_run_start"),
    )
    reading_updates = (
        filter_with_key_and_time(readings)
        .filter(F.col("reading_id").isNotNull())
        .select(
            "patient_id",
            F.struct("event_time", "reading_id", "heart_rate").alias("last_reading"),
        )
    )

    def merge_with_stored(batch_df: DataFrame) -> DataFrame:
        latest_df = batch_df.groupBy("patient_id").agg(
            *(F.max(name).alias(name) for name in _MARKER_TYPES)
        )
        joined_df = table.with_stored(
            latest_df, table.keys_of(latest_df.select("patient_id"))
        )
        return joined_df.withColumns(
            {name: F.greatest(name, f"stored.{name}") for name in _MARKER_TYPES}
        )

    updates = window_updates.unionByName(reading_updates, allowMissingColumns=True)
    return commit_to_table(
        updates, table, checkpoint, trigger_seconds, merge_with_stored, keep_batch=True
    )


def read_board(table: KeyedTable, rule: AlertRule = STANDARD_RULE) -> DataFrame:
    """Return one row per patient. ``current_run`` counts consecutive breaches ending at their last closed window."""
    run_length = (
        seconds_between(F.col("last_run_start"), F.col("last_breach_start"))
        / rule.window_seconds
        + 1
    )
    is_run_active = F.col("last_breach_start") == F.col("last_window_start")
    return table.read().select(
        "patient_id",
        F.col("last_reading.event_time").alias("last_event_time"),
        F.col("last_reading.heart_rate").alias("last_heart_rate"),
        "last_breach_start",
        F.when(is_run_active, run_length)
        .otherwise(0)
        .cast("long")
        .alias("current_run"),
    )
