"""Measure the data loss and latency a watermark would have caused, based on recorded arrival times.

A window closes at the first ``received_at`` of any patient's reading whose event time is at least the
watermark delay past the window's end. Readings for that window received afterwards are late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds
from wardpulse.functions.times import seconds_between, time_to_slot
from wardpulse.operators.alerts import filter_alert_windows, has_consecutive_breaches
from wardpulse.operators.ordering import with_running_aggregates
from wardpulse.operators.skew import join_lookup_table
from wardpulse.operators.timeline import with_neighbours
from wardpulse.operators.windows import (
    average,
    filter_with_key_and_time,
    aggregate_by_slot,
    window_start,
)
from wardpulse.settings import STANDARD_RULE, AlertRule
from wardpulse.storage.scratch import materialize, materialized

CANDIDATE_DELAYS = (0, 30, 60, 120, 240, 600, 3600)
AVERAGE_TOLERANCE = 1e-6


def count_watermark_losses(
    readings: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """For each candidate delay in seconds, count the late readings and the windows that lose some or all readings."""
    late_counts = {
        f"late_{delay}": F.count_if(_is_late(rule.window_seconds, delay))
        for delay in delays
    }
    windows = aggregate_by_slot(
        _with_event_time_progress(readings, _compute_event_time_progress(readings)),
        rule,
        **late_counts,
    )

    def build_loss_metrics(delay: int) -> Column:
        n_late = F.col(f"late_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"),
            F.coalesce(F.sum(n_late), F.lit(0)).alias("n_late"),
            F.count_if(n_late > 0).alias("n_windows_hit"),
            F.count_if(n_late == F.col("n")).alias("n_windows_lost"),
        )

    return windows.agg(
        F.array(*map(build_loss_metrics, delays)).alias("losses")
    ).select(F.inline("losses"))


def audit_live_alerts(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return alerts that are ``missed``, ``spurious`` or ``changed`` when using on-time rather than all readings."""
    on_time_rate = F.when(
        ~_is_late(rule.window_seconds, rule.watermark_seconds), F.col("heart_rate")
    )
    windows = aggregate_by_slot(
        _with_event_time_progress(readings, _compute_event_time_progress(readings)),
        rule,
        timely_hr=average(on_time_rate, rule),
    )
    is_full_breach = F.col("is_breach")
    is_live_breach = exceeds(F.col("timely_hr"), rule.threshold)

    def build_alert_averages(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "full_avg_hr": F.when(
                has_consecutive_breaches(is_full_breach, rule.consecutive, window_spec),
                F.col("avg_hr"),
            ),
            "live_avg_hr": F.when(
                has_consecutive_breaches(is_live_breach, rule.consecutive, window_spec),
                F.col("timely_hr"),
            ),
        }

    full_avg = F.col("full_avg_hr")
    live_avg = F.col("live_avg_hr")
    finding = (
        F.when(live_avg.isNull(), "missed")
        .when(full_avg.isNull(), "spurious")
        .otherwise("changed")
    )
    breaches = windows.filter(is_full_breach | is_live_breach)
    return (
        with_neighbours(
            breaches, ["patient_id"], build_alert_averages, before=rule.consecutive - 1
        )
        .filter(
            (full_avg.isNull() != live_avg.isNull())
            | exceeds(F.abs(full_avg - live_avg), AVERAGE_TOLERANCE)
        )
        .select(
            "patient_id",
            window_start(rule).alias("curr_window_start"),
            finding.alias("finding"),
            full_avg,
            live_avg,
        )
    )


def compute_alert_latency(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return each live alert's window close time and latency from the window end; null if the window never closed."""
    progress = _compute_event_time_progress(readings)
    on_time = _with_event_time_progress(readings, progress).filter(
        ~_is_late(rule.window_seconds, rule.watermark_seconds)
    )
    alerts = filter_alert_windows(aggregate_by_slot(on_time, rule), rule).select(
        "patient_id", "slot", F.lit(1).alias("is_alert")
    )
    watermark_advances = progress.filter(
        F.col("newest_before").isNull() | (F.col("newest") > F.col("newest_before"))
    ).select(
        F.lit(0).alias("patient_id"),
        (
            F.floor((F.col("newest") - rule.watermark_seconds) / rule.window_seconds)
            - 1
        ).alias("slot"),
        F.lit(0).alias("is_alert"),
        (-F.col("poll")).alias("earliness"),
    )
    # As-of join: in descending slot order, the polls preceding an alert are exactly those that close its window.
    # Take the earliest of them.
    merged = alerts.unionByName(
        watermark_advances, allowMissingColumns=True
    ).withColumn("age", -F.col("slot"))
    matched = with_running_aggregates(
        materialize(merged, "alerts"),
        ["age", "is_alert", "patient_id"],
        maxima={"earliest": F.col("earliness")},
    )
    emitted_at = F.timestamp_micros(-F.col("earliest"))
    return matched.filter("is_alert = 1").select(
        "patient_id",
        window_start(rule).alias("curr_window_start"),
        emitted_at.alias("emitted_at"),
        seconds_between(window_start(rule, 1), emitted_at).alias("latency_seconds"),
    )


def compute_clock_skew_impact(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Find the monitors whose clocks run ahead, and count the late readings that each of them caused.

    The watermark is global, so one future-dated reading closes every patient's windows early. A late reading
    is attributed to the patient who had sent the maximum event time when it arrived (lowest id on ties),
    provided it arrived before its window would have closed by the receiver's clock.
    """
    valid_readings = filter_with_key_and_time(readings)
    event_second = F.unix_seconds("event_time")
    closes_at = _window_close_time(rule.window_seconds, rule.watermark_seconds)
    late_counts = (
        _with_event_time_progress(readings, _compute_event_time_progress(readings))
        .filter(
            (F.unix_seconds("received_at") < closes_at)
            & (closes_at <= F.col("newest_before"))
        )
        .groupBy(F.col("newest_before").alias("second"))
        .agg(F.count("*").alias("n_made_late"))
    )
    future_dated = valid_readings.filter(F.col("event_time") > F.col("received_at"))
    first_senders = future_dated.groupBy(event_second.alias("second")).agg(
        F.min(F.struct("received_at", "patient_id"))["patient_id"].alias("patient_id")
    )
    clock_skews = future_dated.select(
        "patient_id",
        seconds_between(F.col("received_at"), F.col("event_time")).alias("lead"),
    )
    return (
        clock_skews.unionByName(
            late_counts.join(first_senders, "second").drop("second"),
            allowMissingColumns=True,
        )
        .groupBy("patient_id")
        .agg(
            F.count("lead").alias("n_ahead"),
            F.max("lead").alias("max_lead_seconds"),
            F.coalesce(F.sum("n_made_late"), F.lit(0)).alias("n_made_late"),
        )
    )


def _compute_event_time_progress(readings: DataFrame) -> DataFrame:
    """For each ``poll`` (a ``received_at``), return the maximum event second within it and across all earlier polls."""
    polls = (
        filter_with_key_and_time(readings)
        .groupBy(F.unix_micros("received_at").alias("poll"))
        .agg(F.max(F.unix_seconds("event_time")).alias("newest"))
    )
    with materialized(polls, "polls") as stored_polls:
        return materialize(
            with_running_aggregates(
                stored_polls, ["poll"], maxima={"newest_before": F.col("newest")}
            ),
            "frontier",
        )


def _with_event_time_progress(readings: DataFrame, progress: DataFrame) -> DataFrame:
    """Add ``newest_before``. ``progress`` is broadcast if it is small; otherwise skewed poll keys are salted."""
    keyed_readings = filter_with_key_and_time(readings).withColumn(
        "poll", F.unix_micros("received_at")
    )
    return join_lookup_table(
        keyed_readings,
        progress,
        ["poll"],
        F.struct("patient_id", "event_time", "heart_rate"),
    )


def _window_close_time(window_seconds: int, delay_seconds: int) -> Column:
    return (
        time_to_slot(F.col("event_time"), window_seconds) + 1
    ) * window_seconds + delay_seconds


def _is_late(window_seconds: int, delay_seconds: int) -> Column:
    return F.coalesce(
        F.col("newest_before") >= _window_close_time(window_seconds, delay_seconds),
        F.lit(False),
    )
