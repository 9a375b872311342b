"""Run a streaming job on a directory that receives Parquet files of typed readings."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardpulse import schemas
from wardpulse.settings import STANDARD_RULE, TRIGGER_SECONDS, AlertRule, require
from wardpulse.sources.lines import create_stream_reader
from wardpulse.streaming import alarms, live_tables, status_board, windows
from wardpulse.streaming.queries import append_to_files, record_or_validate_rule

# Append-only jobs that write each row once.
_LOG_JOBS = {
    "windows": windows.closed_windows,
    "breaches": windows.closed_breaches,
    "alerts": windows.alerts_with_messages,
    "alarms": alarms.alarm_changes,
    "silences": alarms.silences,
}
# Jobs that maintain a keyed table.
_TABLE_JOBS = {
    "live-windows": (live_tables.live_window_table, live_tables.start_window_upserts),
    "notifications": (live_tables.notification_table, live_tables.start_notifications),
    "board": (status_board.status_table, status_board.start_status_board),
}
STREAM_JOBS = (*_LOG_JOBS, *_TABLE_JOBS, "unique")


def start_stream_job(
    spark: SparkSession,
    job: str,
    readings_dir: str,
    output_dir: str,
    rule: AlertRule = STANDARD_RULE,
    trigger_seconds: int | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start or resume one of ``STREAM_JOBS``, writing to ``output_dir/rows`` and checkpointing to ``output_dir/checkpoint``."""
    require(job in STREAM_JOBS, f"job must be one of {', '.join(STREAM_JOBS)}")
    record_or_validate_rule(spark, output_dir, rule)
    readings = (
        create_stream_reader(spark, readings_dir)
        .schema(schemas.RECORDED_READING)
        .parquet(readings_dir)
    )
    rows_dir = f"{output_dir}/rows"
    checkpoint = f"{output_dir}/checkpoint"
    if job in _LOG_JOBS:
        return append_to_files(
            _LOG_JOBS[job](readings, rule), rows_dir, checkpoint, trigger_seconds
        )
    if job in _TABLE_JOBS:
        open_table, start_query = _TABLE_JOBS[job]
        return start_query(
            readings, open_table(spark, rows_dir), checkpoint, trigger_seconds, rule
        )
    table = live_tables.unique_reading_table(spark, rows_dir)
    return live_tables.start_deduplication(readings, table, checkpoint, trigger_seconds)
