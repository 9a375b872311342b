"""Sustained-breach alerts over stored readings.

An alert is a breaching window that ends a run of ``rule.consecutive`` adjacent breaches. A non-breaching
or empty window breaks the run. No cooldown is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds, round_exact
from wardpulse.functions.times import slot_start
from wardpulse.operators.skew import join_lookup_table
from wardpulse.operators.timeline import aggregate_runs, with_neighbours
from wardpulse.operators.windows import aggregate_by_slot, window_start
from wardpulse.settings import HEART_RATE, STANDARD_RULE, AlertRule, SeriesColumns


def has_consecutive_breaches(
    is_breach: Column, length: int, window_spec: WindowSpec
) -> Column:
    """Return whether the current window is the last of ``length`` consecutive breaches."""
    return F.count_if(is_breach).over(window_spec.rangeBetween(1 - length, 0)) == length


def flag_alerts(
    windows: DataFrame, rule: AlertRule = STANDARD_RULE, key: str = "patient_id"
) -> DataFrame:
    """Add ``is_alert`` to windows that have ``slot`` and ``is_breach`` columns."""
    return with_neighbours(
        windows,
        [key],
        lambda window_spec: {
            "is_alert": has_consecutive_breaches(
                F.col("is_breach"), rule.consecutive, window_spec
            )
        },
        before=rule.consecutive - 1,
    )


def filter_alert_windows(
    windows: DataFrame, rule: AlertRule = STANDARD_RULE, key: str = "patient_id"
) -> DataFrame:
    """Return the windows that trigger an alert. Only breaching windows are shuffled."""
    return (
        flag_alerts(windows.filter("is_breach"), rule, key)
        .filter("is_alert")
        .drop("is_alert")
    )


def to_alerts(
    windows: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
    also: Sequence[str] = (),
) -> DataFrame:
    """Select each alert's key, the first and last window start of its run, and the unrounded last average."""
    return windows.select(
        columns.key,
        window_start(rule, 1 - rule.consecutive).alias("prev_window_start"),
        window_start(rule).alias("curr_window_start"),
        columns.average,
        *also,
    )


def sustained_alerts(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
) -> DataFrame:
    """Return one row per alert: key, ``prev_window_start``, ``curr_window_start`` and the unrounded last average."""
    return to_alerts(
        filter_alert_windows(
            aggregate_by_slot(readings, rule, columns), rule, columns.key
        ),
        rule,
        columns,
    )


def round_for_alert_log(alerts: DataFrame) -> DataFrame:
    """Round ``avg_hr`` to two decimal places to match the alert log."""
    return alerts.withColumn("avg_hr", round_exact(F.col("avg_hr")))


def find_breach_episodes(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return one row per maximal run of breaches that is long enough to alert, with its bounds, peak and mean."""
    breaches = (
        aggregate_by_slot(
            readings, rule, total=F.sum("heart_rate"), n_rates=F.count("heart_rate")
        )
        .filter("is_breach")
        .withColumn("peak", F.struct("avg_hr", (-F.col("slot")).alias("earliness")))
    )
    first_slot = F.col("first_slot")
    n_slots = F.col("n_slots")
    return (
        aggregate_runs(
            breaches, ["patient_id"], {"total": F.sum, "n_rates": F.sum, "peak": F.max}
        )
        .filter(n_slots >= rule.consecutive)
        .select(
            "patient_id",
            slot_start(first_slot, rule.window_seconds).alias("episode_start"),
            slot_start(first_slot + n_slots, rule.window_seconds).alias("episode_end"),
            n_slots.alias("n_windows"),
            F.col("peak.avg_hr").alias("peak_avg_hr"),
            slot_start(-F.col("peak.earliness"), rule.window_seconds).alias(
                "peak_window_start"
            ),
            (F.col("total") / F.col("n_rates")).alias("mean_hr"),
        )
    )


def detect_low_rate_alerts(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Return alerts for averages that stay strictly *below* ``rule.threshold``.

    Rates of zero or less are excluded because they indicate a loose sensor lead, not a low heart rate.
    """
    negated = readings.filter(F.col("heart_rate") > 0).withColumn(
        "heart_rate", -F.col("heart_rate")
    )
    return sustained_alerts(
        negated, replace(rule, threshold=-rule.threshold)
    ).withColumn("avg_hr", -F.col("avg_hr"))


def detect_personal_alerts(
    readings: DataFrame, thresholds: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return alerts using each patient's own ``threshold``, falling back to ``rule.threshold``.

    Args:
        readings: Heart-rate readings.
        thresholds: A stored table with at most one row of ``patient_id`` and ``threshold`` per patient.
        rule: The window duration, run length and default threshold.
    """
    threshold = F.coalesce("threshold", F.lit(rule.threshold))
    lookup = thresholds.select("patient_id", "threshold")
    windows = join_lookup_table(
        aggregate_by_slot(readings, rule), lookup, ["patient_id"], F.col("slot"), "left"
    ).withColumns(
        {"threshold": threshold, "is_breach": exceeds(F.col("avg_hr"), threshold)}
    )
    return to_alerts(filter_alert_windows(windows, rule), rule, also=["threshold"])
