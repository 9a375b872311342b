"""Text reports for stored readings and for each monitor micro-batch that closes a window."""

from __future__ import annotations

import logging
import math
import posixpath
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.messages import (
    ALERT_MARKER,
    BATCH_HEADER,
    HEADER_MARKER,
    format_alert_message,
    format_window_line,
)
from wardpulse.operators.ordering import with_row_index
from wardpulse.operators.windows import window_start
from wardpulse.settings import AlertRule
from wardpulse.sources.lines import line_id
from wardpulse.storage import files
from wardpulse.storage.outputs import (
    BATCH,
    VERSION,
    resolve_latest_version,
    empty_dataframe,
    numbered_path,
    replace_output,
)
from wardpulse.storage.scratch import materialize

log = logging.getLogger(__name__)

MIN_WINDOWS_PER_FILE = 30_000
MAX_WINDOWS_PER_FILE = 2_000_000


def write_window_report(report: DataFrame, folder: str) -> None:
    """Write the ``report_line`` column of a sorted report, replacing any previous one. File names preserve the order."""
    with replace_output(report.sparkSession, folder) as staging_path:
        report.select("report_line").write.text(staging_path)


def compute_file_count(spark: SparkSession, n_windows: int) -> int:
    """Return the number of output files, and therefore write tasks, for a batch report with ``n_windows`` windows."""
    parallelism = min(
        math.ceil(n_windows / MIN_WINDOWS_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    return max(parallelism, math.ceil(n_windows / MAX_WINDOWS_PER_FILE))


def write_batch_report(
    windows: DataFrame, n_windows: int, folder: str, batch_no: int, rule: AlertRule
) -> None:
    """Write a batch's report, replacing the output of any earlier attempt at the same batch.

    In file name order, the report contains a header, then the ``n_windows`` windows sorted by patient and time,
    each followed by its alert message if it has one.
    """
    spark = windows.sparkSession
    message = format_alert_message(
        rule, window_start(rule, 1 - rule.consecutive), window_start(rule)
    )
    lines = (
        windows.repartitionByRange(
            compute_file_count(spark, n_windows), "patient_id", "slot"
        )
        .sortWithinPartitions("patient_id", "slot")
        .select(
            F.concat_ws("\n", format_window_line(), F.when(F.col("is_alert"), message))
        )
    )
    with replace_output(spark, numbered_path(folder, BATCH, batch_no)) as staging_path:
        lines.write.text(staging_path)
        files.write_text_file(
            spark,
            f"{staging_path}/header.txt",
            BATCH_HEADER.format(batch=batch_no, windows=n_windows) + "\n",
        )


def show_batch_report(
    spark: SparkSession, folder: str, batch_no: int, limit: int | None = None
) -> None:
    """Log a batch's report in order, reading its files one block at a time.

    If ``limit`` is set, log at most that many lines after the header. Truncated output ends with the number of
    omitted windows and alerts and the path to the full report.
    """
    if not log.isEnabledFor(logging.INFO):
        return
    report_path = resolve_latest_version(spark, numbered_path(folder, BATCH, batch_no))
    omitted_counts = Counter()
    n_remaining = math.inf if limit is None else limit + 1
    for file_name in files.list_names(spark, report_path):
        for lines in files.read_line_blocks(spark, f"{report_path}/{file_name}"):
            if n_shown := min(n_remaining, len(lines)):
                log.info("%s", "\n".join(lines[:n_shown]))
            n_remaining -= n_shown
            omitted_counts.update(
                "alerts" if line.startswith(ALERT_MARKER) else "windows"
                for line in lines[n_shown:]
            )
    if omitted_counts:
        log.info(
            "  ... and %d more window(s) and %d alert(s) in %s",
            omitted_counts["windows"],
            omitted_counts["alerts"],
            report_path,
        )


def read_batch_reports(
    spark: SparkSession, folder: str, batch_numbers: Iterable[int] | None = None
) -> DataFrame:
    """Read ``batch_no``, ``line_id`` and ``report_line`` from the latest report of each given batch (default: all)."""
    if batch_numbers is None:
        version_paths = files.glob(spark, f"{folder}/{BATCH}-*/{VERSION}-*")
        report_paths = list(
            {posixpath.dirname(path): path for path in version_paths}.values()
        )
    else:
        report_paths = [
            resolve_latest_version(spark, numbered_path(folder, BATCH, batch_no))
            for batch_no in batch_numbers
        ]
    if not report_paths:
        return empty_dataframe(spark, "batch_no long, line_id long, report_line string")
    batch_no = F.regexp_extract(
        "_metadata.file_path", rf"/{BATCH}-(\d+)/[^/]+/[^/]+$", 1
    ).cast("long")
    return spark.read.text(report_paths).select(
        batch_no.alias("batch_no"), line_id(), F.col("value").alias("report_line")
    )


def read_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """Return every report line with its ``line_no`` within the batch and its kind: header, window or alert."""
    lines = materialize(read_batch_reports(spark, folder), "transcript")
    line = F.col("report_line")
    line_kind = (
        F.when(line.startswith(HEADER_MARKER), "header")
        .when(line.startswith(ALERT_MARKER), "alert")
        .otherwise("window")
    )
    return with_row_index(lines, "place", ["line_id"], "batch_no").select(
        "batch_no",
        (F.col("place") + 1).alias("line_no"),
        line_kind.alias("line_kind"),
        line.alias("line_text"),
    )
