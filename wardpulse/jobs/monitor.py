"""Streaming heart-rate monitor that reports closed windows and logs sustained breaches."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.messages import (
    ALERT_MARKER,
    SUMMARY_ALERTS,
    SUMMARY_HEADERS,
    SUMMARY_TOTALS,
    format_batch_header,
)
from wardpulse.operators.alerts import to_alerts, round_for_alert_log
from wardpulse.operators.ordering import with_row_index
from wardpulse.settings import PREVIEW_ALERTS, STANDARD_RULE, TRIGGER_SECONDS, AlertRule
from wardpulse.sinks.csv_files import select_alert_log_fields, write_alert_log
from wardpulse.sinks.reports import (
    compute_file_count,
    read_batch_reports,
    show_batch_report,
    write_batch_report,
)
from wardpulse.sources.lines import warn_hidden_files
from wardpulse.sources.ticks import watch_tick_files
from wardpulse.storage import files
from wardpulse.storage.outputs import append_batch, empty_dataframe
from wardpulse.storage.scratch import cached
from wardpulse.streaming.quarantine import quarantine_batch
from wardpulse.streaming.queries import (
    BatchHandler,
    append_to_files,
    for_each_batch,
    record_or_validate_rule,
    require_checkpoint,
)
from wardpulse.streaming.windows import evaluate_windows, sustained_alerts

log = logging.getLogger(__name__)

ALERTS_DIR = "alerts"
REPORTS_DIR = "reports"
COUNTS_DIR = "counts"
LATE_DIR = "late"
CHECKPOINT_DIR = "checkpoint"


@dataclass(frozen=True)
class RunSummary:
    """Totals for a monitor run, plus the staff-facing summary as rows of ``line_no`` and ``line_text``."""

    n_batches: int
    n_windows: int
    n_alerts: int
    lines: DataFrame


def start_monitor(
    spark: SparkSession,
    readings: str | DataFrame,
    output_dir: str,
    rule: AlertRule = STANDARD_RULE,
    trigger_seconds: int | None = TRIGGER_SECONDS,
    on_batch: BatchHandler | None = None,
    keep_late: bool = False,
    show_lines: int | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the monitor, or resume it from the checkpoint in ``output_dir``.

    Each micro-batch that closes a window writes a report under ``reports`` and logs it, appends to the CSV log under
    ``alerts``, and writes its totals under ``counts``. A batch that is retried after a failure overwrites its report
    and does not duplicate alerts.

    Args:
        spark: The Spark session.
        readings: A directory to watch for JSON Lines files, or a streaming DataFrame of readings.
        output_dir: The directory for the output and checkpoint. A new directory starts a fresh run.
        rule: The window, watermark, threshold and required number of consecutive breaches.
        trigger_seconds: The trigger interval, or ``DRAIN`` to process all available input and stop.
        on_batch: A callback for each batch that closes a window. It receives the windows, with ``is_breach`` and
            ``is_alert``, and the batch number.
        keep_late: Whether to quarantine readings that arrive too late for their window under ``late``.
        show_lines: The maximum number of lines to log per report, followed by a count of the rest. Defaults to all.
        max_files_per_batch: The maximum number of files to read from the watched directory per micro-batch.
    """
    checkpoint = f"{output_dir}/{CHECKPOINT_DIR}"
    require_checkpoint(
        spark, checkpoint, has_output=files.exists(spark, f"{output_dir}/{ALERTS_DIR}")
    )
    record_or_validate_rule(spark, output_dir, rule)
    is_file_source = isinstance(readings, str)
    hidden_files = set()
    stream = (
        watch_tick_files(spark, readings, max_files_per_batch, hidden_files)
        if is_file_source
        else readings
    )
    output = evaluate_windows(stream, rule)
    if keep_late:
        output = output.unionByName(
            stream.select(F.struct("*").alias("reading")), allowMissingColumns=True
        )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if is_file_source:
            warn_hidden_files(spark, readings, hidden_files)
        with cached(batch) as windows:
            if keep_late:
                quarantine_batch(
                    batch.select("reading.*"),
                    batch_no,
                    f"{output_dir}/{LATE_DIR}",
                    rule,
                )
                windows = batch.filter(F.col("reading").isNull()).drop("reading")
            if _write_batch_outputs(windows, batch_no, output_dir, rule):
                show_batch_report(
                    spark, f"{output_dir}/{REPORTS_DIR}", batch_no, show_lines
                )
                if on_batch:
                    on_batch(windows, batch_no)

    log.info("Monitoring under %s, writing to %s", rule, output_dir)
    return for_each_batch(output, process_batch, checkpoint, trigger_seconds)


def start_alert_log(
    readings: DataFrame,
    output_dir: str,
    rule: AlertRule = STANDARD_RULE,
    trigger_seconds: int | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start or resume a lightweight monitor that only appends to the CSV log under ``output_dir/alerts``."""
    record_or_validate_rule(readings.sparkSession, output_dir, rule)
    alert_rows = select_alert_log_fields(
        round_for_alert_log(sustained_alerts(readings, rule))
    )
    checkpoint = f"{output_dir}/{CHECKPOINT_DIR}"
    return append_to_files(
        alert_rows,
        f"{output_dir}/{ALERTS_DIR}",
        checkpoint,
        trigger_seconds,
        "csv",
        header=True,
    )


def read_batch_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the window, breach and alert counts for each batch that closed a window."""
    counts_dir = f"{output_dir}/{COUNTS_DIR}"
    schema = "batch_no long, n_windows long, n_breaches long, n_alerts long"
    if not files.exists(spark, counts_dir):
        return empty_dataframe(spark, schema)
    return spark.read.json(counts_dir, schema, recursiveFileLookup=True)


def summarise_run(
    spark: SparkSession, output_dir: str, max_alerts: int = PREVIEW_ALERTS
) -> RunSummary:
    """Log and return a run's totals, its batch headers, and its first ``max_alerts`` alert messages as emitted."""
    counts = read_batch_counts(spark, output_dir)
    n_batches, n_windows, n_alerts = (
        counts.agg(F.count("*"), F.sum("n_windows"), F.sum("n_alerts"))
        .fillna(0)
        .first()
    )
    alert_batch_numbers = [
        row.batch_no
        for row in counts.filter("n_alerts > 0").orderBy("batch_no").take(max_alerts)
    ]
    reports = read_batch_reports(
        spark, f"{output_dir}/{REPORTS_DIR}", alert_batch_numbers
    )
    messages = (
        reports.filter(F.col("report_line").startswith(ALERT_MARKER))
        .orderBy("batch_no", "line_id")
        .take(max_alerts)
    )

    def enumerate_lines(start: int, texts: list[str]) -> DataFrame:
        return (
            spark.range(1, numPartitions=1)
            .select(F.posexplode(F.lit(texts)))
            .select(F.col("pos") + start, "col")
        )

    preamble = [
        *(line.format(batches=n_batches, alerts=n_alerts) for line in SUMMARY_TOTALS),
        SUMMARY_HEADERS,
    ]
    headers = with_row_index(counts, "place", ["batch_no"]).select(
        F.col("place") + len(preamble) + 1, format_batch_header()
    )
    alert_lines = [
        SUMMARY_ALERTS.format(count=max_alerts),
        *(row.report_line for row in messages),
    ]
    sections = (
        enumerate_lines(1, preamble)
        .union(headers)
        .union(enumerate_lines(len(preamble) + n_batches + 1, alert_lines))
    )
    lines = sections.toDF("line_no", "line_text")
    if log.isEnabledFor(logging.INFO):
        for line in lines.orderBy("line_no").toLocalIterator():
            log.info("%s", line.line_text)
    return RunSummary(n_batches, n_windows, n_alerts, lines)


def _write_batch_outputs(
    windows: DataFrame, batch_no: int, output_dir: str, rule: AlertRule
) -> bool:
    """Write a batch's alerts, report and counts, and return whether it closed any windows."""
    spark = windows.sparkSession
    n_windows, n_breaches, n_alerts = windows.agg(
        F.count("*"), F.count_if("is_breach"), F.count_if("is_alert")
    ).first()
    if not n_windows:
        return False

    def write_counts(batch_dir: str) -> None:
        counts = {
            "batch_no": batch_no,
            "n_windows": n_windows,
            "n_breaches": n_breaches,
            "n_alerts": n_alerts,
        }
        files.write_text_file(spark, f"{batch_dir}/counts.json", json.dumps(counts))

    alerts = round_for_alert_log(
        to_alerts(windows.filter("is_alert"), rule)
    ).repartition(compute_file_count(spark, n_alerts) or 1)
    append_batch(
        spark, f"{output_dir}/{ALERTS_DIR}", batch_no, partial(write_alert_log, alerts)
    )
    write_batch_report(
        windows, n_windows, f"{output_dir}/{REPORTS_DIR}", batch_no, rule
    )
    append_batch(spark, f"{output_dir}/{COUNTS_DIR}", batch_no, write_counts)
    return True
