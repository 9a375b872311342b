"""Queries that replay the recorded readings through one streaming step and return its output.

Replaying by delivery preserves the original late and out-of-order rows. Replaying in event-time order produces none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardpulse import schemas
from wardpulse.settings import STANDARD_RULE
from wardpulse.sources.tables import load_readings, load_table, read_rules
from wardpulse.storage.outputs import append_batch, read_published
from wardpulse.storage.scratch import create_scratch_folder
from wardpulse.streaming import (
    alarms,
    live_tables,
    replay,
    rules,
    status_board,
    windows,
)
from wardpulse.streaming.quarantine import quarantine_batch
from wardpulse.streaming.queries import (
    DATA_ONLY_TRIGGER,
    append_to_files,
    for_each_batch,
    skip_empty_batches,
)

TIME_ORDER_BATCHES = 3


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final average of every window closed by the four-minute watermark."""
    with _replay_by_delivery(spark, data_dir) as feed:
        return _replay_to_table(feed, windows.closed_windows(feed.stream))


def stream_sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for on-time readings after a final flush. Messages are written to the sink but not returned."""
    with replay.by_delivery(
        _load_stream_readings(spark, data_dir, "delivery_no"), flush=STANDARD_RULE
    ) as feed:
        return _replay_to_table(feed, windows.alerts_with_messages(feed.stream)).drop(
            "message"
        )


def stream_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings quarantined for arriving after their window closed."""
    output_path, checkpoint_path = _create_scratch_paths(spark)
    readings = load_readings(spark, data_dir).select(
        "reading_id", *schemas.READING.names, "delivery_no"
    )
    with replay.by_delivery(readings) as feed:
        feed.play(
            for_each_batch(
                feed.stream,
                partial(quarantine_batch, folder=output_path),
                checkpoint_path,
                DATA_ONLY_TRIGGER,
            )
        )
    return read_published(spark, output_path, readings.schema)


def stream_breach_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every closed window above the threshold, as written by a ``foreachBatch`` handler."""
    output_path, checkpoint_path = _create_scratch_paths(spark)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_batch(spark, output_path, batch_no, batch_df.write.parquet)

    with _replay_in_time_order(spark, data_dir) as feed:
        breaches = windows.closed_breaches(feed.stream)
        feed.play(
            for_each_batch(
                breaches,
                skip_empty_batches(write_batch),
                checkpoint_path,
                DATA_ONLY_TRIGGER,
            )
        )
    return read_published(spark, output_path, breaches.schema)


def stream_alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for every rule in the rule table, each evaluated with its own watermark."""
    folder = create_scratch_folder(spark, "rules")
    rules_by_id = read_rules(load_table(spark, data_dir, "monitor_rules"))
    with _replay_in_time_order(spark, data_dir) as feed:
        feed.play(
            *rules.start_rule_monitor(
                feed.stream, rules_by_id, folder, DATA_ONLY_TRIGGER
            )
        )
    return rules.read_rule_alerts(spark, folder)


def stream_alarm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event each time an alarm is raised or cleared. The query restarts once from its checkpoint."""
    with _replay_in_time_order(spark, data_dir) as feed:
        return _replay_to_table(feed, alarms.alarm_changes(feed.stream), stops=[1])


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that page staff, throttled to one per patient every ten minutes across micro-batches."""
    output_path, checkpoint_path = _create_scratch_paths(spark)
    table = live_tables.notification_table(spark, output_path)
    with _replay_in_time_order(spark, data_dir) as feed:
        feed.play(
            live_tables.start_notifications(
                feed.stream, table, checkpoint_path, DATA_ONLY_TRIGGER
            )
        )
    return table.versions().drop("commit")


def stream_silent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session of valid readings that was followed by a gap of more than four minutes."""
    with _replay_in_time_order(spark, data_dir) as feed:
        return _replay_to_table(feed, alarms.silences(feed.stream))


def stream_window_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live window table after the last delivery, including open windows."""
    output_path, checkpoint_path = _create_scratch_paths(spark)
    table = live_tables.live_window_table(spark, output_path)
    with _replay_by_delivery(spark, data_dir) as feed:
        feed.play(
            live_tables.start_window_upserts(
                feed.stream, table, checkpoint_path, DATA_ONLY_TRIGGER
            )
        )
    return table.read()


def stream_unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings. The query restarts from its checkpoint halfway through."""
    output_path, checkpoint_path = _create_scratch_paths(spark)
    table = live_tables.unique_reading_table(spark, output_path)
    with _replay_by_delivery(spark, data_dir) as feed:
        for n_batches in (feed.n_batches // 2, None):
            feed.play(
                live_tables.start_deduplication(
                    feed.stream, table, checkpoint_path, DATA_ONLY_TRIGGER
                ),
                n_batches=n_batches,
            )
    return table.versions().drop("commit")


def stream_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status board after one query restart and a final flush."""
    output_path, checkpoint_path = _create_scratch_paths(spark)
    table = status_board.status_table(spark, output_path)
    readings = _load_stream_readings(spark, data_dir, "reading_id")
    with replay.in_time_order(
        readings, TIME_ORDER_BATCHES, flush=STANDARD_RULE
    ) as feed:
        for n_batches in (1, None):
            feed.play(
                status_board.start_status_board(
                    feed.stream, table, checkpoint_path, DATA_ONLY_TRIGGER
                ),
                n_batches=n_batches,
            )
    return status_board.read_board(table)


def _load_stream_readings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return load_readings(spark, data_dir).select(*schemas.READING.names, *extra_columns)


def _replay_in_time_order(spark: SparkSession, data_dir: str) -> replay.Replay:
    return replay.in_time_order(
        _load_stream_readings(spark, data_dir), TIME_ORDER_BATCHES
    )


def _replay_by_delivery(spark: SparkSession, data_dir: str) -> replay.Replay:
    return replay.by_delivery(_load_stream_readings(spark, data_dir, "delivery_no"))


def _create_scratch_paths(spark: SparkSession) -> tuple[str, str]:
    """Return scratch paths for a query's output and checkpoint."""
    folder = create_scratch_folder(spark, "stream")
    return f"{folder}/rows", f"{folder}/checkpoint"


def _replay_to_table(
    feed: replay.Replay, stream: DataFrame, stops: Sequence[int] = ()
) -> DataFrame:
    """Replay ``feed`` through ``stream`` and return the output, restarting after each batch count in ``stops``."""
    spark = stream.sparkSession
    output_path, checkpoint_path = _create_scratch_paths(spark)
    for n_batches in (*stops, None):
        feed.play(
            append_to_files(stream, output_path, checkpoint_path, DATA_ONLY_TRIGGER),
            n_batches=n_batches,
        )
    return spark.read.schema(stream.schema).parquet(output_path)
