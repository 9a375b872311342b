"""Windowed aggregations and alerts on a stream of readings.

The watermark lags the maximum event time across all patients by ``rule.watermark_seconds``. Late readings
are included as long as their window is open. Once the watermark reaches a window's end, the window is
emitted and its state evicted.

Alerts come from a second aggregation over the closed windows. Earlier breaches are therefore tracked in
checkpointed state that the watermark also evicts, and no Python code runs on the stream.

Spark's watermark starts at the Unix epoch and would drop earlier readings, so event times are shifted forward by
a whole number of windows. The offset is visible in Spark's query progress but not in the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.messages import format_alert_message
from wardpulse.functions.numbers import exceeds
from wardpulse.functions.times import add_seconds, time_to_slot
from wardpulse.operators.alerts import to_alerts, round_for_alert_log
from wardpulse.operators.windows import average, filter_with_key_and_time, window_start
from wardpulse.settings import HEART_RATE, STANDARD_RULE, AlertRule, SeriesColumns

WATERMARK_TIME = "watermark_time"

# Seconds from the minimum timestamp (0001-01-01) to the Unix epoch.
_SECONDS_BEFORE_EPOCH = 62_135_596_800


def get_watermark_slot_offset(rule: AlertRule) -> int:
    """Return the number of windows by which event times are shifted forward for watermarking."""
    return _SECONDS_BEFORE_EPOCH // rule.window_seconds + 1


def with_watermark(
    readings: DataFrame, rule: AlertRule, time_col: str = HEART_RATE.time
) -> DataFrame:
    """Add the shifted event time as ``WATERMARK_TIME`` and apply the rule's watermark to it."""
    shifted_time = add_seconds(
        F.col(time_col), get_watermark_slot_offset(rule) * rule.window_seconds
    )
    return readings.withColumn(WATERMARK_TIME, shifted_time).withWatermark(
        WATERMARK_TIME, f"{rule.watermark_seconds} seconds"
    )


def aggregate_watermarked_windows(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the average, ``n``, ``extra_aggs``, unshifted ``slot`` and ``is_breach`` per key and shifted window."""
    return (
        with_watermark(filter_with_key_and_time(readings, columns), rule, columns.time)
        .groupBy(
            columns.key, F.window(WATERMARK_TIME, f"{rule.window_seconds} seconds")
        )
        .agg(
            average(F.col(columns.value), rule).alias(columns.average),
            F.count("*").alias("n"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .withColumn(
            "slot",
            time_to_slot(F.col("window.start"), rule.window_seconds)
            - get_watermark_slot_offset(rule),
        )
        .withColumn("is_breach", exceeds(F.col(columns.average), rule.threshold))
    )


def closed_windows(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
) -> DataFrame:
    """Emit each window once, when it closes, with its bounds, average and row count ``n``."""
    return aggregate_watermarked_windows(readings, rule, columns).select(
        columns.key,
        window_start(rule).alias("window_start"),
        window_start(rule, 1).alias("window_end"),
        columns.average,
        "n",
    )


def closed_breaches(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
) -> DataFrame:
    """Return the closed windows whose average exceeds the threshold."""
    return closed_windows(readings, rule, columns).filter(
        exceeds(F.col(columns.average), rule.threshold)
    )


def evaluate_windows(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
) -> DataFrame:
    """Return the closed windows with ``slot``, ``is_breach`` and ``is_alert`` columns."""
    return _flag_consecutive_breaches(
        aggregate_watermarked_windows(readings, rule, columns), rule, columns
    )


def sustained_alerts(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
) -> DataFrame:
    """Emit each alert once, when its last window closes, with the same columns as the equivalent batch operator."""
    breaches = aggregate_watermarked_windows(readings, rule, columns).filter(
        "is_breach"
    )
    return to_alerts(
        _flag_consecutive_breaches(breaches, rule, columns).filter("is_alert"),
        rule,
        columns,
    )


def alerts_with_messages(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return heart-rate alerts in the alert log format, with a ``message`` column for staff."""
    message = format_alert_message(
        rule, F.col("prev_window_start"), F.col("curr_window_start")
    )
    return round_for_alert_log(
        sustained_alerts(readings, rule).withColumn("message", message)
    )


def explode_into_spans(
    windows: DataFrame, rule: AlertRule, length: int
) -> tuple[DataFrame, Column]:
    """Assign each closed window to every sliding ``span`` of ``length`` windows containing it, for re-aggregation.

    Returns:
        The exploded DataFrame and an expression for the slot of each span's last window.
    """
    window_seconds = rule.window_seconds
    passthrough_cols = [name for name in windows.columns if name != "window"]
    span = F.window(
        "window_time", f"{length * window_seconds} seconds", f"{window_seconds} seconds"
    )
    timestamped_df = windows.select(
        *passthrough_cols, F.window_time("window").alias("window_time")
    )
    return timestamped_df.select(*passthrough_cols, span.alias("span")), time_to_slot(
        F.col("span.end"), window_seconds
    ) - 1 - get_watermark_slot_offset(rule)


def _flag_consecutive_breaches(
    windows: DataFrame, rule: AlertRule, columns: SeriesColumns
) -> DataFrame:
    """Set ``is_alert`` on each window that ends a span of ``rule.consecutive`` consecutive breaches.

    A span closes together with its last window, so this adds no latency.
    """
    spans, last_slot = explode_into_spans(windows, rule, rule.consecutive)
    is_last_window = F.col("slot") == last_slot
    summary_cols = (columns.average, "n", "is_breach")
    return (
        spans.filter(F.col("is_breach") | is_last_window)
        .groupBy(columns.key, "span")
        .agg(
            *(
                F.max(F.when(is_last_window, F.col(name))).alias(name)
                for name in summary_cols
            ),
            (F.count_if("is_breach") == rule.consecutive).alias("is_alert"),
        )
        .filter(F.col("n").isNotNull())
        .withColumn("slot", last_slot)
        .withColumns(
            {"window_start": window_start(rule), "window_end": window_start(rule, 1)}
        )
        .drop("span")
    )
