"""Distributions of heart rates: overall, per period and per patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds, is_finite
from wardpulse.functions.times import DAY, HOUR, floor_time
from wardpulse.operators.windows import filter_valid_readings
from wardpulse.settings import STANDARD_RULE

# Accuracy for percentile_approx: the relative rank error is at most 1 / RATE_QUANTILE_ACCURACY.
RATE_QUANTILE_ACCURACY = 500
# HyperLogLog sketches use 2 ** PATIENT_SKETCH_BITS registers, for a standard error under 1%.
PATIENT_SKETCH_BITS = 14


def profile_readings(
    readings: DataFrame, threshold: float = STANDARD_RULE.threshold
) -> DataFrame:
    """Return one row with exact reading and patient counts, the mean rate, and the percentage above ``threshold``."""
    return readings.agg(
        *build_profile_aggregates(F.count_distinct("patient_id"), threshold)
    )


def build_profile_aggregates(
    n_patients: Column, threshold: float = STANDARD_RULE.threshold
) -> list[Column]:
    """Return the four aggregate expressions of a profile, using ``n_patients`` as the patient count."""
    return [
        F.count("*").alias("n_readings"),
        n_patients.alias("n_patients"),
        F.avg("heart_rate").alias("mean_hr"),
        _percent_above(threshold).alias("pct_above"),
    ]


def format_profile(profile: Row, threshold: float = STANDARD_RULE.threshold) -> str:
    """Format a ``profile_readings`` row as text, with the mean and percentage to one decimal place."""
    counts = f"{profile.n_readings} readings of {profile.n_patients} patients"
    if not profile.n_readings:
        return counts
    return f"{counts}, mean {profile.mean_hr:.1f} bpm, {profile.pct_above:.1f}% above {threshold:g} bpm"


def profile_by_period(
    readings: DataFrame, threshold: float = STANDARD_RULE.threshold
) -> DataFrame:
    """Return exact reading counts, and approximate distinct patient counts and rate quantiles, per UTC hour and day."""
    quantiles = F.percentile_approx("heart_rate", [0.5, 0.95], RATE_QUANTILE_ACCURACY)
    return (
        filter_valid_readings(readings)
        .withColumns(
            {
                "hour": floor_time(F.col("event_time"), HOUR),
                "day": floor_time(F.col("event_time"), DAY),
            }
        )
        .groupingSets([["hour"], ["day"]], "hour", "day")
        .agg(
            F.when(F.col("hour").isNull(), "day").otherwise("hour").alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            F.count("*").alias("n_readings"),
            _percent_above(threshold).alias("pct_above"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("patient_id", PATIENT_SKETCH_BITS)
            ).alias("n_patients"),
            quantiles[0].alias("median_hr"),
            quantiles[1].alias("p95_hr"),
        )
        .drop("hour", "day")
    )


def estimate_patient_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each patient's finite rates with a mergeable sketch."""
    quantiles = F.percentile_approx(
        "heart_rate", [0.05, 0.5, 0.95], RATE_QUANTILE_ACCURACY
    )
    return (
        readings.filter(
            F.col("patient_id").isNotNull() & is_finite(F.col("heart_rate"))
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_readings"),
            quantiles[0].alias("p05_hr"),
            quantiles[1].alias("median_hr"),
            quantiles[2].alias("p95_hr"),
        )
    )


def _percent_above(threshold: float) -> Column:
    return F.try_divide(
        100.0 * F.count_if(exceeds(F.col("heart_rate"), threshold)), F.count("*")
    )
