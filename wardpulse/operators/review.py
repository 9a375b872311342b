"""Diagnose alerts and near misses using the surrounding readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds, finite_or_null, is_number
from wardpulse.functions.times import slot_start
from wardpulse.operators.alerts import has_consecutive_breaches
from wardpulse.operators.skew import join_lookup_table
from wardpulse.operators.timeline import (
    adjacent,
    assign_overlapping_blocks,
    with_neighbours,
)
from wardpulse.operators.windows import average, aggregate_by_slot, window_start
from wardpulse.session import compute_task_count
from wardpulse.settings import STANDARD_RULE, AlertRule, require


def compute_alert_context(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE, context_windows: int = 5
) -> DataFrame:
    """Count and average the finite heart rates before, during and after each alert.

    Each period consists of whole windows, so summing window totals avoids a join back to the readings.
    """
    rate = finite_or_null(F.col("heart_rate"))
    start_offset = 1 - rule.consecutive
    periods = {
        "before": (start_offset - context_windows, start_offset - 1),
        "during": (start_offset, 0),
        "after": (1, context_windows),
    }

    def build_context_columns(window_spec: WindowSpec) -> dict[str, Column]:
        columns = {
            "is_alert": has_consecutive_breaches(
                F.col("is_breach"), rule.consecutive, window_spec
            )
        }
        for period, bounds in periods.items():
            frame = window_spec.rangeBetween(*bounds)
            columns[f"n_{period}"] = F.coalesce(F.sum("n_rates").over(frame), F.lit(0))
            columns[f"total_{period}"] = F.sum("total").over(frame)
        return columns

    windows = aggregate_by_slot(
        readings, rule, total=F.sum(rate), n_rates=F.count(rate)
    )
    return (
        with_neighbours(
            windows,
            ["patient_id"],
            build_context_columns,
            before=context_windows - start_offset,
            after=context_windows,
        )
        .filter("is_alert")
        .select(
            "patient_id",
            window_start(rule).alias("curr_window_start"),
            *(f"n_{period}" for period in periods),
            *(
                F.try_divide(f"total_{period}", f"n_{period}").alias(f"mean_{period}")
                for period in periods
            ),
        )
    )


def classify_high_readings(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Count each patient's high readings by window category: no breach, isolated breach or consecutive breaches."""
    is_breach = F.col("is_breach")
    has_adjacent_breach = F.col("has_company")
    n_high = F.count_if(finite_or_null(F.col("heart_rate")) > rule.threshold)
    windows = with_neighbours(
        aggregate_by_slot(readings, rule, n_high=n_high).filter(
            is_breach | (F.col("n_high") > 0)
        ),
        ["patient_id"],
        lambda window_spec: {
            "has_company": F.count_if(is_breach).over(window_spec.rangeBetween(-1, 1))
            > 1
        },
        before=1,
        after=1,
    )
    categories = {
        "n_no_breach": ~is_breach,
        "n_isolated": is_breach & ~has_adjacent_breach,
        "n_sustained": is_breach & has_adjacent_breach,
    }
    return (
        windows.filter(F.col("n_high") > 0)
        .groupBy("patient_id")
        .agg(
            F.sum("n_high").alias("n_high"),
            *(
                F.sum(F.when(condition, F.col("n_high")).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ),
        )
    )


def spike_driven_alerts(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Find two-window alerts in which either window would not breach without its single highest reading."""
    require(
        rule.consecutive == 2, "spike_driven_alerts describes alerts of two windows"
    )
    rate = F.col("heart_rate")
    finite_rate = finite_or_null(F.col("heart_rate"))
    # An infinite spike cannot be subtracted from the total, so use the finite sum, which already excludes it.
    total = F.sum(rate)
    n_non_finite = F.count(rate) - F.count(finite_rate)
    trimmed_total = (
        F.when(n_non_finite == 0, total - F.max(rate))
        .when(n_non_finite == 1, F.sum(finite_rate))
        .otherwise(total)
    )
    breaches = aggregate_by_slot(
        readings, rule, curr_trimmed_hr=F.try_divide(trimmed_total, F.count(rate) - 1)
    ).filter("is_breach")
    pairs = with_neighbours(
        breaches,
        ["patient_id"],
        lambda window_spec: {
            "is_alert": adjacent("is_breach", -1, window_spec),
            "prev_trimmed_hr": adjacent("curr_trimmed_hr", -1, window_spec),
        },
        before=1,
    )
    is_trimmed_alert = exceeds(F.col("prev_trimmed_hr"), rule.threshold) & exceeds(
        F.col("curr_trimmed_hr"), rule.threshold
    )
    return pairs.filter(F.col("is_alert") & ~is_trimmed_alert).select(
        "patient_id",
        window_start(rule).alias("curr_window_start"),
        "prev_trimmed_hr",
        "curr_trimmed_hr",
    )


def find_artifact_driven_alerts(
    readings: DataFrame, artifacts: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Find alerts that would not fire without the readings whose ``reading_id`` is in ``artifacts``.

    ``n_artifacts`` counts those readings in the alert's windows, and ``clean_avg_hr`` is the last window's
    average without them. The join is salted with a hash of all columns, so rows with a heavily duplicated
    ID are spread across partitions as long as they differ in some column.
    Triggers a count of ``readings`` to choose the number of tasks.
    """
    n_tasks = compute_task_count(readings.sparkSession, readings.count())
    artifact_ids = (
        artifacts.select("reading_id").repartition(n_tasks, "reading_id").distinct()
    )
    artifact_flags = artifact_ids.withColumn("is_artifact", F.lit(True))
    windows = aggregate_by_slot(
        join_lookup_table(
            readings,
            artifact_flags,
            ["reading_id"],
            F.xxhash64(*readings.columns),
            "left",
            n_tasks=n_tasks,
        ),
        rule,
        clean_avg_hr=average(
            F.when(F.col("is_artifact").isNull(), F.col("heart_rate")), rule
        ),
        n_artifacts=F.count("is_artifact"),
    )

    def build_alert_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "is_alert": has_consecutive_breaches(
                F.col("is_breach"), rule.consecutive, window_spec
            ),
            "holds_up": has_consecutive_breaches(
                exceeds(F.col("clean_avg_hr"), rule.threshold),
                rule.consecutive,
                window_spec,
            ),
            "n_artifacts": F.sum("n_artifacts").over(
                window_spec.rangeBetween(1 - rule.consecutive, 0)
            ),
        }

    breaches = windows.filter("is_breach")
    return (
        with_neighbours(
            breaches,
            ["patient_id"],
            build_alert_columns,
            before=rule.consecutive - 1,
            n_tasks=n_tasks,
        )
        .filter("is_alert AND NOT holds_up")
        .select(
            "patient_id",
            window_start(rule).alias("curr_window_start"),
            "n_artifacts",
            "avg_hr",
            "clean_avg_hr",
        )
    )


def find_runs_broken_by_gaps(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE, max_gap_windows: int = 5
) -> DataFrame:
    """Find pairs of breaches separated by 1 to ``max_gap_windows`` windows, none of which has a usable average."""
    slot, previous = F.col("slot"), F.col("previous")
    is_usable = is_number(F.col("avg_hr"))
    windows, is_primary_block = assign_overlapping_blocks(
        aggregate_by_slot(readings, rule), before=max_gap_windows + 1
    )
    window_spec = Window.partitionBy("patient_id", "block").orderBy("slot")
    n_gap_windows = slot - previous["slot"] - 1
    n_unusable = F.col("position") - previous["position"] - 1
    return (
        windows.withColumn("position", F.row_number().over(window_spec))
        .filter(is_usable)
        .withColumn(
            "previous",
            F.lag(F.struct("slot", "position", "is_breach")).over(window_spec),
        )
        .filter(
            is_primary_block
            & F.col("is_breach")
            & previous["is_breach"]
            & n_gap_windows.between(1, max_gap_windows)
        )
        .select(
            "patient_id",
            slot_start(previous["slot"], rule.window_seconds).alias(
                "prev_window_start"
            ),
            window_start(rule).alias("curr_window_start"),
            n_gap_windows.alias("n_blind"),
            (n_gap_windows - n_unusable).alias("n_empty"),
            "avg_hr",
        )
    )
