"""Data quality metrics for the readings feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.numbers import finite_or_null, is_number
from wardpulse.functions.times import HOUR, floor_time, seconds_between
from wardpulse.operators.alerts import has_consecutive_breaches
from wardpulse.operators.ordering import with_running_aggregates
from wardpulse.operators.timeline import with_neighbours
from wardpulse.operators.windows import (
    filter_with_key_and_time,
    aggregate_by_slot,
    window_start,
)
from wardpulse.session import compute_task_count
from wardpulse.settings import STANDARD_RULE, AlertRule, require

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
DELAY_QUANTILE_ACCURACY = 2000


def compute_feed_quality(
    readings: DataFrame, tie_break: str = "reading_id"
) -> DataFrame:
    """Count missing fields, duplicates, future timestamps and out-of-order arrivals per hour of ``received_at``.

    Args:
        readings: The raw readings.
        tie_break: A column that orders rows with the same patient and timestamps, so that large groups of
            ties can be split across partitions.
    """
    hour_start = floor_time(F.col("received_at"), HOUR).alias("hour_start")
    quality_flags = readings.select(
        hour_start,
        "reading_id",
        F.col("patient_id").isNull().alias("no_patient"),
        F.col("event_time").isNull().alias("no_time"),
        finite_or_null(F.col("heart_rate")).isNull().alias("no_rate"),
        (F.col("event_time") > F.col("received_at")).alias("future"),
    ).repartition(
        compute_task_count(readings.sparkSession, readings.count()),
        "hour_start",
        "reading_id",
    )
    hourly_counts = quality_flags.groupBy("hour_start").agg(
        F.count("*").alias("n_rows"),
        F.count_if("no_patient").alias("n_no_patient"),
        F.count_if("no_time").alias("n_no_time"),
        F.count_if("no_rate").alias("n_no_rate"),
        (F.count("*") - F.count_distinct("reading_id")).alias("n_reloaded"),
        F.count_if("future").alias("n_future"),
    )
    # Rows within a poll are sorted by event time, so a greater preceding time must come from an earlier poll.
    arrivals = filter_with_key_and_time(readings).select(
        "patient_id",
        F.unix_micros("received_at").alias("poll"),
        F.unix_micros("event_time").alias("time"),
        tie_break,
    )
    out_of_order_counts = (
        with_running_aggregates(
            arrivals,
            ["poll", "time", tie_break],
            "patient_id",
            maxima={"newest_before": F.col("time")},
        )
        .filter(F.col("newest_before") > F.col("time"))
        .groupBy(floor_time(F.timestamp_micros("poll"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_out_of_order"))
    )
    return hourly_counts.join(out_of_order_counts, "hour_start", "left").fillna(
        {"n_out_of_order": 0}
    )


def compute_monitoring_coverage(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Compute the share of windows that could have alerted between each patient's first and last reading.

    An alert requires ``rule.consecutive`` adjacent windows with a usable average. A low ``alertable_share``
    indicates poor monitoring coverage, even if the patient has few alerts.
    """
    is_usable = is_number(F.col("avg_hr"))
    n_windows = F.max("slot") - F.min("slot") + 1
    windows = with_neighbours(
        aggregate_by_slot(readings, rule),
        ["patient_id"],
        lambda window_spec: {
            "could_alert": has_consecutive_breaches(
                is_usable, rule.consecutive, window_spec
            )
        },
        before=rule.consecutive - 1,
    )
    return windows.groupBy("patient_id").agg(
        F.min(window_start(rule)).alias("first_window_start"),
        n_windows.alias("n_windows"),
        (n_windows - F.count("*")).alias("n_empty"),
        F.count_if(~is_usable).alias("n_unusable"),
        (F.count_if("could_alert") / n_windows).alias("alertable_share"),
    )


def summarize_arrival_delays(
    readings: DataFrame, allowed_lateness_seconds: int = STANDARD_RULE.watermark_seconds
) -> DataFrame:
    """Count readings that exceed the allowed lateness and estimate delay quantiles per hour of ``received_at``."""
    delay = seconds_between(F.col("event_time"), F.col("received_at"))
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], DELAY_QUANTILE_ACCURACY)
    return (
        filter_with_key_and_time(readings)
        .groupBy(floor_time(F.col("received_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(delay > allowed_lateness_seconds).alias(
                f"n_over_{allowed_lateness_seconds}"
            ),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def find_heavy_hitters(readings: DataFrame, share: float = 0.02) -> DataFrame:
    """Return every patient with at least ``share`` of a delivery's rows, and none with less than ``share / 2``.

    Counts come from a frequent-items sketch, so only one small sketch per delivery and task is shuffled,
    regardless of the number of patients. The sketch is sized to keep the error below ``share / 10``.
    """
    require(0.0001 <= share <= 1, "share must be between 0.0001 and 1")
    top_k = math.ceil(2 / share)
    top_patients = F.call_function(
        "approx_top_k", F.col("patient_id"), F.lit(top_k), F.lit(20 * top_k)
    )
    return (
        readings.filter(F.col("patient_id").isNotNull())
        .groupBy("delivery_no")
        .agg(F.count("*").alias("n_delivery"), top_patients.alias("leaders"))
        .select(
            "delivery_no",
            F.inline("leaders").alias("patient_id", "est_readings"),
            "n_delivery",
        )
        .filter(F.col("est_readings") >= 0.75 * share * F.col("n_delivery"))
    )
