"""Reports for ward staff and their managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.messages import format_alert_message, format_window_line
from wardpulse.functions.numbers import finite_or_null
from wardpulse.functions.times import DAY, HOUR, floor_time, utc_date
from wardpulse.operators.alerts import has_consecutive_breaches, flag_alerts
from wardpulse.operators.ordering import with_row_index
from wardpulse.operators.timeline import with_neighbours
from wardpulse.operators.windows import aggregate_by_slot, window_start
from wardpulse.settings import PREVIEW_ALERTS, STANDARD_RULE, AlertRule, require
from wardpulse.storage.scratch import materialize


def build_window_report(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Build one ``report_line`` per window, sorted by patient and time and numbered from 1."""
    windows = materialize(aggregate_by_slot(readings, rule).drop("n"), "windows")
    return (
        with_row_index(windows, "position", ["patient_id", "slot"])
        .withColumns(
            {"window_start": window_start(rule), "window_end": window_start(rule, 1)}
        )
        .withColumns(
            {"line_no": F.col("position") + 1, "report_line": format_window_line()}
        )
        .select("patient_id", "window_start", "line_no", "report_line")
    )


def get_first_alerts(alerts: DataFrame, count: int = PREVIEW_ALERTS) -> DataFrame:
    """Return the earliest ``count`` alerts, ordered by window start and patient."""
    return alerts.orderBy("curr_window_start", "patient_id").limit(count)


def format_first_alert_messages(
    alerts: DataFrame, rule: AlertRule = STANDARD_RULE, count: int = PREVIEW_ALERTS
) -> DataFrame:
    """Format messages for the earliest ``count`` alerts, numbered from 1. Expects unrounded ``alerts``."""
    return get_first_alerts(alerts, count).select(
        F.row_number()
        .over(Window.orderBy("curr_window_start", "patient_id"))
        .alias("alert_no"),
        "patient_id",
        "curr_window_start",
        format_alert_message(
            rule, F.col("prev_window_start"), F.col("curr_window_start")
        ).alias("message"),
    )


def summarize_patient_days(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Summarize finite heart rates and count rows, windows, breaches and alerts per patient and UTC date."""
    require(DAY % rule.window_seconds == 0, "windows must not straddle midnight")
    rate = finite_or_null(F.col("heart_rate"))
    windows = aggregate_by_slot(
        readings,
        rule,
        total=F.sum(rate),
        n_rates=F.count(rate),
        low=F.min(rate),
        high=F.max(rate),
    )
    return (
        flag_alerts(windows, rule)
        .groupBy("patient_id", utc_date(window_start(rule)).alias("reading_date"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.try_divide(F.sum("total"), F.sum("n_rates")).alias("mean_hr"),
            F.min("low").alias("min_hr"),
            F.max("high").alias("max_hr"),
            F.count("*").alias("n_windows"),
            F.count_if("is_breach").alias("n_breaches"),
            F.count_if("is_alert").alias("n_alerts"),
            F.min(F.when(F.col("is_alert"), window_start(rule))).alias(
                "first_alert_start"
            ),
        )
    )


def compute_hourly_alert_load(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Count monitored and alerted patients, total and new alerts, and peak alerts per window for each UTC hour."""
    require(HOUR % rule.window_seconds == 0, "windows must not straddle the hour")
    windows = with_neighbours(
        aggregate_by_slot(readings, rule),
        ["patient_id"],
        lambda window_spec: {
            "is_alert": has_consecutive_breaches(
                F.col("is_breach"), rule.consecutive, window_spec
            ),
            "is_repeat": has_consecutive_breaches(
                F.col("is_breach"), rule.consecutive + 1, window_spec
            ),
        },
        before=rule.consecutive,
    )
    patient_and_slot_counts = (
        windows.withColumn("hour_start", floor_time(window_start(rule), HOUR))
        .groupingSets(
            [["hour_start", "patient_id"], ["hour_start", "slot"]],
            "hour_start",
            "patient_id",
            "slot",
        )
        .agg(
            F.count_if("is_alert").alias("alerts"),
            F.count_if("is_repeat").alias("repeats"),
        )
    )
    is_slot_group = F.col("slot").isNotNull()
    n_alerts = F.col("alerts")
    return patient_and_slot_counts.groupBy("hour_start").agg(
        F.count("patient_id").alias("n_patients"),
        F.count_if(~is_slot_group & (n_alerts > 0)).alias("n_alerted"),
        F.sum(F.when(is_slot_group, n_alerts)).alias("n_alerts"),
        F.sum(F.when(is_slot_group, n_alerts - F.col("repeats"))).alias("n_new"),
        F.max(F.when(is_slot_group, n_alerts)).alias("peak_alerts"),
    )
