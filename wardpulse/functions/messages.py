"""Column expressions that format report lines and alert messages for clinical staff."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardpulse.functions.numbers import format_fixed_point
from wardpulse.functions.times import clock_text
from wardpulse.settings import AlertRule

# Templates for the three report line types, and the markers that identify them.
HIGH_MARKER = "  <-- HIGH"
ALERT_MARKER = "  *** CLINICAL ALERT ***"
HEADER_MARKER = "====="
BATCH_HEADER = (
    HEADER_MARKER + " batch {batch}: {windows} finalized window(s) " + HEADER_MARKER
)
WINDOW_LINE = "  patient {patient} | window {start}-{end} | avg HR {average} bpm{mark}"
ALERT_LINE = ALERT_MARKER + (
    " patient {patient}: avg HR > {threshold} bpm in {run} ({first}-{last}), latest avg {average} bpm"
)

# Templates for the end-of-run summary: totals, then the section headings for batch headers and alert messages.
SUMMARY_TOTALS = (
    "micro-batches that finalized windows: {batches}",
    "clinical alerts fired: {alerts}",
)
SUMMARY_HEADERS = "--- batch headers ---"
SUMMARY_ALERTS = "--- clinical alerts (first {count}) ---"

_CONSECUTIVE_WINDOW_LABELS = {
    1: "one window",
    2: "two consecutive windows",
    3: "three consecutive windows",
}


def format_batch_header() -> Column:
    """Format a batch header from the ``batch_no`` and ``n_windows`` columns."""
    return _render_template(
        BATCH_HEADER,
        batch=F.col("batch_no").cast("string"),
        windows=F.col("n_windows").cast("string"),
    )


def format_window_line() -> Column:
    """Format a report line from ``patient_id``, ``window_start``, ``window_end``, ``avg_hr`` and ``is_breach``."""
    return _render_template(
        WINDOW_LINE,
        patient=_right_align(F.col("patient_id").cast("string"), 2),
        start=clock_text(F.col("window_start")),
        end=clock_text(F.col("window_end")),
        average=_right_align(format_fixed_point(F.col("avg_hr"), 2), 6),
        mark=F.when(F.col("is_breach"), HIGH_MARKER).otherwise(""),
    )


def format_alert_message(
    rule: AlertRule, first_window_start: Column, last_window_start: Column
) -> Column:
    """Format an alert message from ``patient_id``, unrounded ``avg_hr`` and the first and last window start times."""
    return _render_template(
        ALERT_LINE,
        patient=F.col("patient_id").cast("string"),
        threshold=F.lit(f"{rule.threshold:g}"),
        run=F.lit(
            _CONSECUTIVE_WINDOW_LABELS.get(
                rule.consecutive, f"{rule.consecutive} consecutive windows"
            )
        ),
        first=clock_text(first_window_start, seconds=False),
        last=clock_text(last_window_start, seconds=False),
        average=format_fixed_point(F.col("avg_hr"), 1),
    )


def _render_template(template: str, **fields: Column) -> Column:
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(fields[name])
    return F.concat(*parts)


def _right_align(text: Column, width: int) -> Column:
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")
