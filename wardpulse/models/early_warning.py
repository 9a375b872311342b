"""One-step-ahead models: the next window's average, and the probability that a first breach becomes an alert.

A window's features come only from that patient's readings before the window's end.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds
from wardpulse.models.features import (
    TEST_FROM,
    clamp,
    learned_probability,
    learned_value,
    window_shapes,
)
from wardpulse.operators.timeline import adjacent, with_neighbours
from wardpulse.operators.windows import window_start
from wardpulse.settings import STANDARD_RULE, AlertRule
from wardpulse.storage.scratch import materialize

RECENT_WINDOWS = 5
BASELINE_WINDOWS = 30

# A change of more than this many bpm within minutes is more likely a sensor fault than a trend.
MAX_PLAUSIBLE_STEP = 20


def next_window_forecast(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """For each window, predict the next average as ``forecast_hr``, training on the windows before ``test_from``."""
    windows = materialize(_with_history(readings, rule, test_from), "history")
    delta = learned_value(
        windows.filter("NOT is_test"),
        F.col("next_mean") - F.col("core"),
        _build_shape_features(),
    )
    return windows.select(
        "patient_id",
        "window_start",
        "avg_hr",
        "next_avg_hr",
        "is_test",
        (F.col("core") + delta).alias("forecast_hr"),
    )


def breach_continuation(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """For the first breach of each run, predict the probability that the next window also breaches, as ``score``."""
    first_breaches = materialize(
        _with_history(readings, rule, test_from)
        .filter(F.col("is_breach") & ~exceeds(F.col("prev_avg_hr"), rule.threshold))
        .withColumn("became_alert", exceeds(F.col("next_avg_hr"), rule.threshold)),
        "breaches",
    )
    features = _build_shape_features() | {
        f"{name}_excess": clamp(
            F.col(name) - rule.threshold, -MAX_PLAUSIBLE_STEP, MAX_PLAUSIBLE_STEP
        )
        for name in ("core", "last")
    }
    score = learned_probability(
        first_breaches.filter("NOT is_test"), F.col("became_alert"), features
    )
    return first_breaches.select(
        "patient_id", "window_start", "became_alert", "is_test", score.alias("score")
    )


def _with_history(
    readings: DataFrame, rule: AlertRule, test_from: datetime
) -> DataFrame:
    def build_history_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "prev_avg_hr": adjacent("avg_hr", -1, window_spec),
            "next_avg_hr": adjacent("avg_hr", 1, window_spec),
            "next_mean": adjacent("mean", 1, window_spec),
            "prev_core": F.coalesce(adjacent("core", -1, window_spec), "core"),
            "recent": F.avg("core").over(window_spec.rangeBetween(-RECENT_WINDOWS, 0)),
            "usual": F.avg("core").over(window_spec.rangeBetween(-BASELINE_WINDOWS, 0)),
        }

    return (
        with_neighbours(
            window_shapes(readings, rule),
            ["patient_id"],
            build_history_columns,
            before=BASELINE_WINDOWS,
            after=1,
        )
        .withColumn("window_start", window_start(rule))
        .withColumn("is_test", F.col("window_start") >= F.lit(test_from))
        .drop("slot", "total")
    )


def _build_shape_features() -> dict[str, Column]:
    robust_mean = F.col("core")
    rate_range = F.col("range")
    trend = F.col("last") - robust_mean
    step = robust_mean - F.col("prev_core")
    # With only one or two readings, the robust mean cannot exclude an outlier.
    may_include_outlier = (F.col("n") == 1) | (
        (F.col("n") == 2) & (rate_range > MAX_PLAUSIBLE_STEP)
    )
    return {
        "spike": F.col("mean") - robust_mean,
        "trend": F.when(F.abs(trend) < MAX_PLAUSIBLE_STEP, trend).otherwise(0),
        "spread": F.log1p(rate_range),
        "step": clamp(step, -MAX_PLAUSIBLE_STEP, MAX_PLAUSIBLE_STEP),
        "doubtful_step": F.when(may_include_outlier, step).otherwise(0),
        "from_recent": robust_mean - F.col("recent"),
        "from_usual": robust_mean - F.col("usual"),
    }
