"""Tests for streaming queries under late data, restarts and failures."""

import logging
import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import QueryProgressEvent

from tests.builders import write_tick_file, readings, rows_of, read_text_lines
from tests.cases import EDGE_READINGS
from tests.compare import run_sql
from wardpulse import AlertRule, schemas
from wardpulse.jobs import monitor
from wardpulse.operators import alerts
from wardpulse.plans import monitoring, monitoring_sql
from wardpulse.settings import STANDARD_GRID, STANDARD_RULE
from wardpulse.sinks.reports import show_batch_report
from wardpulse.storage.outputs import resolve_latest_version, read_published
from wardpulse.storage.tables import KeyedTable
from wardpulse.streaming import (
    alarms,
    live_tables,
    replay,
    rules,
    status_board,
    windows,
)
from wardpulse.streaming.progress import ProgressLogger
from wardpulse.streaming.quarantine import read_summary
from wardpulse.streaming.queries import (
    DRAIN,
    DATA_ONLY_TRIGGER,
    append_to_files,
    for_each_batch,
    skip_empty_batches,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def collect_micro_batches(feed, transform, folder, *args):
    """Replay ``feed`` through ``transform(stream, *args)`` and return each non-empty batch's rows, keyed by batch number."""
    rows_by_batch = {}
    handler = skip_empty_batches(
        lambda batch_df, batch_no: rows_by_batch.update({batch_no: rows_of(batch_df)})
    )
    feed.play(
        for_each_batch(
            transform(feed.stream, *args),
            handler,
            f"{folder}/checkpoint",
            DATA_ONLY_TRIGGER,
        )
    )
    return rows_by_batch


def test_replay_preserves_batch_boundaries_regardless_of_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("wardpulse.storage.files.stamp_in_order")
    df = spark.range(0, 40, numPartitions=8)
    feed = replay.Replay(
        df, F.when(F.col("id") % 2 == 0, 10).when(F.col("id") == 7, -1).otherwise(9)
    )
    batch_sizes = {
        batch_no: len(batch)
        for batch_no, batch in collect_micro_batches(
            feed, lambda stream_df: stream_df, tmp_path
        ).items()
    }
    assert batch_sizes == {0: 1, 1: 19, 2: 20}


def test_time_ordered_replay_has_requested_batch_count(spark, tmp_path):
    df = readings(
        spark, [(1, 80, seconds * 7 % 1000) for seconds in range(1000)]
    ).select("event_time")
    batches = collect_micro_batches(
        replay.in_time_order(df, 5), lambda stream_df: stream_df, tmp_path
    )
    assert len(batches) == 5
    assert [seconds for batch in batches.values() for (seconds,) in batch] == list(
        range(1000)
    )
    assert replay.in_time_order(df.coalesce(1), 101).n_batches == 101


def test_late_reading_is_counted_only_while_its_window_is_open(spark, tmp_path):
    late_rows = [(1, 200, 30), (1, 120, 130)]
    readings_df = readings(
        spark, [(1, 110, 0)], [(1, 70, 400)], [(1, 70, 410)], late_rows, [(1, 70, 1010)]
    )
    assert collect_micro_batches(
        replay.by_delivery(readings_df), windows.closed_windows, tmp_path
    ) == {
        2: [(1, 0, 120, 110.0, 1)],
        5: [(1, 120, 240, 120.0, 1), (1, 360, 480, 70.0, 2)],
    }


def test_dropped_readings_are_logged(spark, tmp_path, caplog):
    feed = replay.by_delivery(
        readings(spark, [(1, 70, 400)], [(1, 70, 410)], [(1, 200, 30)])
    )
    query = append_to_files(
        windows.closed_windows(feed.stream),
        f"{tmp_path}/rows",
        f"{tmp_path}/checkpoint",
        DATA_ONLY_TRIGGER,
    )
    feed.play(query)
    for progress in query.recentProgress:
        ProgressLogger().onQueryProgress(QueryProgressEvent(progress))
    assert [line for line in caplog.messages if "late" in line] == [
        "Batch 2 dropped at least 1 late reading(s)"
    ]


def test_closed_windows_are_evicted_from_state_store(spark, tmp_path):
    feed = replay.by_delivery(readings(spark, EDGE_READINGS), flush=STANDARD_RULE)
    stream_df = windows.evaluate_windows(feed.stream)
    feed.play(
        append_to_files(
            stream_df, f"{tmp_path}/rows", f"{tmp_path}/checkpoint", DATA_ONLY_TRIGGER
        )
    )
    state_row_counts = [
        spark.read.load(
            f"{tmp_path}/checkpoint", "statestore", operatorId=operator_id
        ).count()
        for operator_id in (0, 1)
    ]
    assert sorted(state_row_counts) == [0, 1]


@pytest.mark.parametrize(
    "rule",
    [
        AlertRule(consecutive=1),
        AlertRule(60, 0, 100.0, 4),
        AlertRule(420, 900, 104.0, 3),
    ],
)
def test_flushed_stream_matches_batch_result(spark, tmp_path, rule):
    rng = random.Random(0)
    readings_df = readings(
        spark,
        [
            (rng.randrange(4), rng.choice([90, 110, 115]), rng.randrange(6000))
            for _ in range(1000)
        ],
    )
    batches = collect_micro_batches(
        replay.in_time_order(readings_df, 5, flush=rule),
        windows.sustained_alerts,
        tmp_path,
        rule,
    )
    assert len(batches) > 2
    assert sorted(row for batch in batches.values() for row in batch) == rows_of(
        alerts.sustained_alerts(readings_df, rule)
    )


def test_readings_before_unix_epoch_are_counted(spark, tmp_path):
    start = -STANDARD_GRID.base_seconds - 1200
    feed = replay.by_delivery(
        readings(spark, [(1, 110, start), (1, 120, start + 120)]), flush=STANDARD_RULE
    )
    assert collect_micro_batches(feed, windows.sustained_alerts, tmp_path) == {
        1: [(1, start, start + 120, 120.0)]
    }


def test_live_report_logs_all_lines_or_truncation_notice(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "wardpulse.sinks")
    deliveries = (
        [(patient_id, 110, seconds) for patient_id in range(70)] for seconds in (0, 120)
    )
    feed = replay.by_delivery(readings(spark, *deliveries), flush=STANDARD_RULE)
    feed.play(
        monitor.start_monitor(
            spark, feed.stream, str(tmp_path), trigger_seconds=DATA_ONLY_TRIGGER
        )
    )
    log_output = "\n".join(
        record.message
        for record in caplog.records
        if record.name == "wardpulse.sinks.reports"
    )
    assert (
        log_output.splitlines() == read_text_lines(tmp_path / "reports")
        and log_output.count("CLINICAL ALERT") == 70
    )
    show_batch_report(spark, f"{tmp_path}/reports", 2, limit=3)
    assert caplog.messages[-1].startswith(
        f"  ... and 138 more window(s) and 69 alert(s) in {tmp_path}/reports/"
    )


@pytest.mark.parametrize("windows_per_file", [1, 100])
def test_replayed_batch_replaces_report_without_duplicating_alerts(
    spark, tmp_path, monkeypatch, windows_per_file
):
    monkeypatch.setattr(
        "wardpulse.sinks.reports.MAX_WINDOWS_PER_FILE", windows_per_file
    )

    def crash(*_):
        raise RuntimeError("lost after the output was written")

    write_tick_file(
        tmp_path / "feed",
        "0.json",
        [(10, 80, 0), (2, 101, 120), (2, 102.25, 0), (2, 70, 720)],
    )
    monitor_args = (spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    with pytest.raises(StreamingQueryException):
        monitor.start_monitor(
            *monitor_args, trigger_seconds=DRAIN, on_batch=crash
        ).awaitTermination()
    monitor.start_monitor(*monitor_args, trigger_seconds=DRAIN).awaitTermination()

    report_path = resolve_latest_version(spark, f"{tmp_path}/out/reports/batch-000001")
    assert Path(report_path).name == "edition-000002"
    assert read_text_lines(report_path) == [
        "===== batch 1: 3 finalized window(s) =====",
        "  patient  2 | window 00:00:00-00:02:00 | avg HR 102.25 bpm  <-- HIGH",
        "  patient  2 | window 00:02:00-00:04:00 | avg HR 101.00 bpm  <-- HIGH",
        "  *** CLINICAL ALERT *** patient 2: avg HR > 100 bpm in two consecutive windows (00:00-00:02), "
        "latest avg 101.0 bpm",
        "  patient 10 | window 00:00:00-00:02:00 | avg HR  80.00 bpm",
    ]
    assert read_text_lines(tmp_path / "out/alerts") == [
        "patient_id,prev_window_start,curr_window_start,avg_hr",
        "2,2026-06-14T00:00:00,2026-06-14T00:02:00,101.0",
    ]
    assert rows_of(monitor.read_batch_counts(spark, f"{tmp_path}/out")) == [
        (1, 3, 2, 1)
    ]


def test_monitor_restart_rejects_changed_window_or_watermark(spark, tmp_path):
    monitor_args = (spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    for rule in (AlertRule(), AlertRule(threshold=110)):
        monitor.start_monitor(*monitor_args, rule, DRAIN).awaitTermination()
    for rule in (AlertRule(window_seconds=60), AlertRule(watermark_seconds=300)):
        with pytest.raises(ValueError, match="was started with window_seconds=120"):
            monitor.start_monitor(*monitor_args, rule, DRAIN)


def test_every_reading_is_either_counted_or_quarantined(spark, tmp_path):
    window_counts = []

    def ingest_file(file_name, rows):
        write_tick_file(tmp_path / "feed", file_name, rows)
        monitor.start_monitor(
            spark,
            f"{tmp_path}/feed",
            f"{tmp_path}/out",
            trigger_seconds=DRAIN,
            on_batch=lambda closed_windows_df, _: window_counts.extend(
                rows_of(closed_windows_df.select("window_start", "n"))
            ),
            keep_late=True,
        ).awaitTermination()

    ingest_file("0.json", [(1, 110, 0), (1, 70, 400)])
    ingest_file("1.json", [(1, 200, 30), (1, 120, 130), (1, 70, 1010)])
    assert window_counts == [(0, 1), (120, 1), (360, 1)]
    assert rows_of(read_published(spark, f"{tmp_path}/out/late", schemas.READING)) == [
        (1, 200.0, 30)
    ]
    assert [
        read_summary(spark, f"{tmp_path}/out/late", batch_no).n_dropped
        for batch_no in range(4)
    ] == [0, 0, 1, 0]


def test_live_report_alert_count_matches_drained_monitor(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    n_alerts = F.count_if(F.col("report_line").contains("CLINICAL ALERT")).alias(
        "n_alerts"
    )
    counts = (
        monitoring.monitor_live_report(spark, data_dir)
        .groupBy("batch_no")
        .agg(n_alerts)
        .collect()
    )
    assert len(counts) > 1 and not spark.streams.active
    assert (
        sum(row.n_alerts for row in counts)
        == run_sql(monitoring_sql.MONITOR_HEART_RATES, data_dir).num_rows
    )


def test_open_window_upserts_are_idempotent_on_batch_replay(
    spark, tmp_path, monkeypatch
):
    table = live_tables.live_window_table(spark, f"{tmp_path}/table")
    feed = replay.by_delivery(
        readings(spark, [(1, 100, 0)], [(1, 110, 30), (2, 70, 0)])
    )

    def commit_and_crash(load_id, df):
        KeyedTable.commit(table, load_id, df)
        raise RuntimeError("lost after the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "commit", commit_and_crash)
        feed.play(
            live_tables.start_window_upserts(
                feed.stream, table, f"{tmp_path}/checkpoint", DATA_ONLY_TRIGGER
            )
        )
    assert rows_of(table.read()) == [(1, 0, 100.0, 1, 1)]
    feed.play(
        live_tables.start_window_upserts(
            feed.stream, table, f"{tmp_path}/checkpoint", DATA_ONLY_TRIGGER
        )
    )
    assert rows_of(table.read()) == [(1, 0, 105.0, 2, 2), (2, 0, 70.0, 1, 2)]
    assert table.history().count() == 3
    with pytest.raises(ValueError, match="There is output already"):
        live_tables.start_window_upserts(
            feed.stream, table, f"{tmp_path}/another-checkpoint", DRAIN
        )


def test_status_board_updates_readings_immediately_and_breach_runs_on_window_close(
    spark, tmp_path
):
    table = status_board.status_table(spark, f"{tmp_path}/table")
    readings_df = readings(
        spark,
        [(1, 110 + window_no, 120 * window_no) for window_no in range(5)],
        [(1, 120, 600), (2, None, 601)],
    )
    feed = replay.by_delivery(readings_df, flush=STANDARD_RULE)
    feed.play(
        status_board.start_status_board(
            feed.stream, table, f"{tmp_path}/checkpoint", DATA_ONLY_TRIGGER
        ),
        n_batches=1,
    )
    assert rows_of(status_board.read_board(table)) == [(1, 480, 114.0, 120, 2)]
    feed.play(
        status_board.start_status_board(
            feed.stream, table, f"{tmp_path}/checkpoint", DATA_ONLY_TRIGGER
        )
    )
    assert rows_of(status_board.read_board(table)) == [
        (1, 600, 120.0, 600, 6),
        (2, 601, None, None, 0),
    ]


def test_alarm_is_raised_and_cleared_as_soon_as_watermark_allows(spark, tmp_path):
    breach_rows = [(1, 110, 120 * window_no) for window_no in range(4)]
    watermark_deliveries = [
        [(2, 70, seconds)] for seconds in (599.999, 600, 839.999, 840)
    ]
    feed = replay.by_delivery(readings(spark, breach_rows, *watermark_deliveries))
    assert collect_micro_batches(
        feed, alarms.alarm_changes, tmp_path, AlertRule(consecutive=3)
    ) == {
        3: [(1, 360, "raised", 0, 3)],
        5: [(1, 600, "cleared", 0, 4)],
    }


def test_silence_is_reported_without_another_reading_from_the_patient(spark, tmp_path):
    boundary_rows = [(1, 80, 240), (1, None, 300), (2, 80, 240.000001)]
    readings_df = readings(
        spark, [(1, 80, 0), (2, 80, 0)], boundary_rows, [(3, 80, 720)]
    )
    batches = collect_micro_batches(
        replay.by_delivery(readings_df), alarms.silences, tmp_path
    )
    assert batches == {3: [(1, 240, 0, 2), (2, 0, 0, 1)]}


def test_each_rule_keeps_its_own_watermark_across_restarts(spark, tmp_path):
    rules_by_id = {
        1: AlertRule(watermark_seconds=0),
        2: AlertRule(watermark_seconds=600),
    }
    deliveries = (
        [(1, 110, 0)],
        [(1, 110, 120)],
        [(2, 70, 240)],
        [(1, 130, 150)],
        [(2, 70, 840)],
    )
    feed = replay.by_delivery(readings(spark, *deliveries))

    def resume_monitor(n_batches):
        feed.play(
            *rules.start_rule_monitor(
                feed.stream, rules_by_id, str(tmp_path), DATA_ONLY_TRIGGER
            ),
            n_batches=n_batches,
        )
        return rows_of(rules.read_rule_alerts(spark, str(tmp_path)))

    assert resume_monitor(1) == []
    assert resume_monitor(2) == [(1, 1, 0, 120, 110.0)]
    assert resume_monitor(2) == [(1, 1, 0, 120, 110.0), (2, 1, 0, 120, 120.0)]
    rules_by_id[2] = replace(rules_by_id[2], watermark_seconds=300)
    with pytest.raises(ValueError, match="was started with rules="):
        resume_monitor(0)


def test_rule_monitor_checkpoint_state_size_per_window_is_bounded(spark, tmp_path):
    n_windows, row_id = 60_000, F.col("id")
    history_df = spark.range(n_windows).select(
        (row_id % 200).alias("patient_id"),
        F.when(row_id % 200 == 0, 110.0)
        .otherwise(60.0 + F.pmod(F.hash(row_id), 30))
        .alias("heart_rate"),
        F.timestamp_seconds(F.floor(row_id / 200) * 120).alias("event_time"),
    )
    with replay.in_time_order(history_df, 3) as feed:
        feed.play(
            *rules.start_rule_monitor(
                feed.stream, {1: STANDARD_RULE}, str(tmp_path), DATA_ONLY_TRIGGER
            )
        )
    assert rules.read_rule_alerts(spark, str(tmp_path)).count() == 296
    state_bytes = sum(
        path.stat().st_size
        for path in tmp_path.glob("*/checkpoint/state/**/*")
        if path.is_file()
    )
    assert 0 < state_bytes < 12 * n_windows
