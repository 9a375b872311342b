"""Batch queries for window averages, alerts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.functions.times import HOUR
from wardpulse.operators import alerts, notifications, reports, rules, windows
from wardpulse.settings import AlertRule, SeriesColumns
from wardpulse.sinks.reports import write_window_report
from wardpulse.sources.tables import load_readings, load_table
from wardpulse.storage.scratch import cached, materialize, create_scratch_folder

LOW_RATE_RULE = AlertRule(threshold=55.0)

EVENT_COLUMNS = SeriesColumns(
    key="user_id", value="value", time="ts", average="avg_value"
)
# The epsilon prevents floating-point error from pushing an average of exactly 50 over the threshold.
EVENT_RULE = AlertRule(
    window_seconds=6 * HOUR, watermark_seconds=12 * HOUR, threshold=50 + 1e-9
)


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's two-minute averages and flag breaches."""
    return windows.compute_window_averages(load_readings(spark, data_dir))


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert whenever a patient's average heart rate is above 100 in two consecutive windows."""
    return alerts.round_for_alert_log(
        alerts.sustained_alerts(load_readings(spark, data_dir))
    )


def alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for every rule in the rule table. Watermarks do not apply to batch data."""
    rule_table = load_table(spark, data_dir, "monitor_rules")
    return alerts.round_for_alert_log(
        rules.detect_alerts_by_rule(load_readings(spark, data_dir), rule_table)
    )


def low_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert whenever a patient's average heart rate is below 55 in two consecutive windows."""
    return alerts.round_for_alert_log(
        alerts.detect_low_rate_alerts(load_readings(spark, data_dir), LOW_RATE_RULE)
    )


def keyed_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert whenever a user's average event value is above 50 in two consecutive six-hour windows."""
    return alerts.sustained_alerts(
        load_table(spark, data_dir, "events"), EVENT_RULE, EVENT_COLUMNS
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts into episodes so that one long event counts once."""
    return alerts.find_breach_episodes(load_readings(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that page staff, throttled to at most one per patient every ten minutes."""
    return notifications.build_alert_notifications(load_readings(spark, data_dir))


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered report line per window, and write the lines to text files in order."""
    with cached(reports.build_window_report(load_readings(spark, data_dir))) as report:
        write_window_report(report, create_scratch_folder(spark, "report"))
        return materialize(report, "report")


def first_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first 15 alerts as messages for staff."""
    return reports.format_first_alert_messages(
        alerts.sustained_alerts(load_readings(spark, data_dir))
    )


def patient_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings, heart rate range, breaches and alerts per patient and day."""
    return reports.summarize_patient_days(load_readings(spark, data_dir))


def hourly_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly alert load on staff."""
    return reports.compute_hourly_alert_load(load_readings(spark, data_dir))
