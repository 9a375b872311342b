"""Queries that run the monitor end to end and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import schemas
from wardpulse.functions.times import HOUR, time_to_slot
from wardpulse.jobs import chain
from wardpulse.jobs.monitor import (
    ALERTS_DIR,
    REPORTS_DIR,
    read_batch_counts,
    start_alert_log,
    start_monitor,
    summarise_run,
)
from wardpulse.settings import STANDARD_RULE, TRIGGER_SECONDS
from wardpulse.sinks.reports import read_batch_reports, read_transcript
from wardpulse.sources.csv_lines import read_alert_log
from wardpulse.sources.tables import load_lines, load_readings, load_table
from wardpulse.sources.ticks import first_landings, parse_tick_lines
from wardpulse.storage.scratch import create_scratch_folder
from wardpulse.streaming import replay
from wardpulse.streaming.queries import DRAIN, DATA_ONLY_TRIGGER, DataOnlyTrigger


def monitor_heart_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor with all archived tick files already in its input directory and return the alert log."""
    run_dir = create_scratch_folder(spark, "monitor")
    _load_landed_lines(spark, data_dir).select("line_text").write.text(
        f"{run_dir}/feed"
    )
    start_monitor(
        spark, f"{run_dir}/feed", run_dir, trigger_seconds=DRAIN
    ).awaitTermination()
    return read_alert_log(spark, f"{run_dir}/{ALERTS_DIR}")


def monitor_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on a five-second trigger as tick files arrive, then stop it and return the report lines."""
    run_dir = create_scratch_folder(spark, "monitor")
    trigger = DataOnlyTrigger(TRIGGER_SECONDS)
    with replay.in_time_order(
        _load_landed_lines(spark, data_dir), 2, time="landed_at"
    ) as feed:
        feed.play(
            start_monitor(
                spark, parse_tick_lines(feed.stream), run_dir, trigger_seconds=trigger
            )
        )
    return read_batch_reports(spark, f"{run_dir}/{REPORTS_DIR}").drop("line_id")


def monitor_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay tick files in six-hour batches by arrival time, flush the monitor and return its full transcript."""
    run_dir = create_scratch_folder(spark, "monitor")
    readings_df = parse_tick_lines(_load_landed_lines(spark, data_dir), keep_blank=True)
    with replay.Replay(
        readings_df, time_to_slot(F.col("landed_at"), 6 * HOUR), flush=STANDARD_RULE
    ) as feed:
        feed.play(
            start_monitor(
                spark, feed.stream, run_dir, trigger_seconds=DATA_ONLY_TRIGGER
            )
        )
    return read_transcript(spark, f"{run_dir}/{REPORTS_DIR}")


def monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the monitor halfway through the readings, restart and flush it, and return the alert log."""
    run_dir = create_scratch_folder(spark, "monitor")
    readings_df = load_readings(spark, data_dir).select(*schemas.READING.names)
    with replay.in_time_order(readings_df, 2, flush=STANDARD_RULE) as feed:
        for n_batches in (1, None):
            feed.play(
                start_alert_log(
                    feed.stream, run_dir, trigger_seconds=DATA_ONLY_TRIGGER
                ),
                n_batches=n_batches,
            )
    return read_alert_log(spark, f"{run_dir}/{ALERTS_DIR}")


def monitor_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor with one delivery per micro-batch and return each batch's window, breach and alert counts."""
    run_dir = _run_monitor_by_delivery(spark, data_dir)
    summarise_run(spark, run_dir)
    return read_batch_counts(spark, run_dir)


def monitor_closing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run with one delivery per micro-batch: totals, batch headers and the first 15 alert messages."""
    return summarise_run(spark, _run_monitor_by_delivery(spark, data_dir)).lines


def workbooks_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the source workbooks and return the alert log."""
    workbooks_df = load_table(spark, data_dir, "source_workbooks")
    run_dir, _ = chain.run_alert_pipeline(
        spark, workbooks_df, create_scratch_folder(spark, "chain")
    )
    return read_alert_log(spark, f"{run_dir}/{ALERTS_DIR}")


def _load_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_landings(load_lines(spark, data_dir, "tick_lines")).select(
        "landed_at", "line_text"
    )


def _run_monitor_by_delivery(spark: SparkSession, data_dir: str) -> str:
    """Run the monitor with one delivery per micro-batch, flush it and return its output directory."""
    run_dir = create_scratch_folder(spark, "monitor")
    readings_df = load_readings(spark, data_dir).select(
        *schemas.READING.names, "delivery_no"
    )
    with replay.by_delivery(readings_df, flush=STANDARD_RULE) as feed:
        feed.play(
            start_monitor(
                spark, feed.stream, run_dir, trigger_seconds=DATA_ONLY_TRIGGER
            )
        )
    return run_dir
