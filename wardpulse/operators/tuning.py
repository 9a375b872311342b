"""Backtests for choosing a threshold, run length and window type."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds, is_finite
from wardpulse.functions.times import time_to_slot
from wardpulse.operators.ordering import with_running_aggregates
from wardpulse.operators.timeline import adjacent, with_neighbours
from wardpulse.operators.windows import aggregate_by_slot
from wardpulse.settings import STANDARD_GRID, STANDARD_RULE, AlertRule, require
from wardpulse.storage.scratch import materialize


def sweep_thresholds(
    readings: DataFrame,
    thresholds: Sequence[float] = range(80, 141, 5),
    max_consecutive: int = 5,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Count episodes, alerts and alerted patients for every threshold and every run length up to ``max_consecutive``.

    N consecutive windows alert at every threshold below their minimum average, so one pass over the windows
    covers the whole parameter grid. Each episode has exactly one more alert for run length N than for N + 1,
    so the difference between those alert counts is the episode count.
    """
    run_lengths = range(1, max_consecutive + 2)
    threshold_grid = sorted(set(thresholds))
    n_exceeded = sum(
        (F.col("avg_hr") > threshold).cast("int") for threshold in threshold_grid
    )
    windows = (
        aggregate_by_slot(readings, rule)
        .filter(exceeds(F.col("avg_hr"), threshold_grid[0]))
        .withColumn("level", n_exceeded)
    )

    def build_level_columns(window_spec: WindowSpec) -> dict[str, Column]:
        levels = [
            F.coalesce(adjacent("level", 1 - length, window_spec), F.lit(0))
            for length in run_lengths
        ]
        return {
            f"level_{length}": F.least("level", *levels[:length])
            for length in run_lengths
        }

    def aggregate_totals(length: int) -> Column:
        n_alerts = F.col(f"alerts_{length}")
        n_alerts_next_length = F.col(f"alerts_{length + 1}")
        return F.struct(
            F.lit(length).alias("consecutive"),
            F.coalesce(F.sum(n_alerts - n_alerts_next_length), F.lit(0)).alias(
                "n_episodes"
            ),
            F.coalesce(F.sum(n_alerts), F.lit(0)).alias("n_alerts"),
            F.count_if(n_alerts > 0).alias("n_patients"),
        )

    patient_alert_counts = (
        with_neighbours(
            windows, ["patient_id"], build_level_columns, before=max_consecutive
        )
        .select(
            "*",
            F.posexplode(F.slice(F.lit(threshold_grid), 1, F.col("level_1"))).alias(
                "rank", "threshold"
            ),
        )
        .groupBy("threshold", "patient_id")
        .agg(
            *(
                F.count_if(F.col(f"level_{length}") > F.col("rank")).alias(
                    f"alerts_{length}"
                )
                for length in run_lengths
            )
        )
    )
    all_thresholds = readings.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(threshold_grid)).alias("threshold")
    )
    return (
        patient_alert_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(F.array(*map(aggregate_totals, run_lengths[:-1])).alias("totals"))
        .select("threshold", F.inline("totals"))
    )


def find_threshold_for_budget(
    readings: DataFrame,
    budgets_per_mille: Sequence[int] = (1, 5, 10, 50, 100),
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Find the lowest threshold that keeps the alert rate of adjacent window pairs within each budget.

    A pair's ``level`` is the lower of its two averages. The result is exact because it uses a running count
    over all distinct levels in descending order.
    """
    pairs = with_neighbours(
        aggregate_by_slot(readings, rule).filter(is_finite(F.col("avg_hr"))),
        ["patient_id"],
        lambda window_spec: {"prev_avg_hr": adjacent("avg_hr", -1, window_spec)},
        before=1,
    ).filter(F.col("prev_avg_hr").isNotNull())
    level_counts = materialize(
        pairs.groupBy(F.least("avg_hr", "prev_avg_hr").alias("level")).count(), "levels"
    )
    n_pairs = F.lit(level_counts.agg(F.sum("count")).first()[0]).cast("long")
    ranked = with_running_aggregates(
        level_counts.withColumn("depth", -F.col("level")),
        ["depth"],
        sums={"n_above": F.col("count")},
    )
    return (
        ranked.withColumn("budget_per_mille", F.explode(F.lit(list(budgets_per_mille))))
        .filter(F.col("n_above") * 1000 <= n_pairs * F.col("budget_per_mille"))
        .groupBy("budget_per_mille")
        .agg(
            F.min("level").alias("threshold"),
            F.max("n_above").alias("n_alerts"),
            n_pairs.alias("n_pairs"),
        )
    )


def sliding_versus_tumbling(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    slide_seconds: int = STANDARD_GRID.tick_seconds,
) -> DataFrame:
    """Count each patient's breaches and two-window alerts for both tumbling and sliding windows.

    Each tumbling window is pre-aggregated into panes of one slide interval. Sliding windows are built from
    consecutive panes of two adjacent tumbling windows, so no reading is replicated or shuffled more than once.
    """
    require(
        rule.consecutive == 2, "sliding_versus_tumbling compares alerts of two windows"
    )
    require(
        rule.window_seconds % slide_seconds == 0,
        "slide_seconds must divide the window length",
    )
    n_panes = rule.window_seconds // slide_seconds
    pane = F.pmod(time_to_slot(F.col("event_time"), slide_seconds), n_panes)
    pane_aggs = {
        f"{name}_{index}": aggregate(F.when(pane == index, F.col("heart_rate")))
        for name, aggregate in (("total", F.sum), ("n_rates", F.count))
        for index in range(n_panes)
    }

    def build_neighbour_columns(window_spec: WindowSpec) -> dict[str, Column]:
        prev_panes = {
            f"prev_{name}": adjacent(name, -1, window_spec) for name in pane_aggs
        }
        return prev_panes | {"is_last": adjacent("slot", 1, window_spec).isNull()}

    def sum_panes(start: int, name: str) -> Column:
        pane_columns = [
            f"{prefix}{name}_{index}"
            for prefix in ("prev_", "")
            for index in range(n_panes)
        ]
        return sum(
            F.coalesce(column, F.lit(0))
            for column in pane_columns[start : start + n_panes]
        )

    # Each row evaluates the sliding windows that end in its slot, plus those that extend into an empty next slot.
    breaches = {
        f"breach_{start}": exceeds(
            F.try_divide(sum_panes(start, "total"), sum_panes(start, "n_rates")),
            rule.threshold,
        )
        & (F.col("is_last") if start > n_panes else F.lit(True))
        for start in range(2 * n_panes)
    }
    breach_flags = [F.col(name) for name in breaches]
    return (
        with_neighbours(
            aggregate_by_slot(readings, rule, **pane_aggs),
            ["patient_id"],
            build_neighbour_columns,
            before=1,
            after=1,
        )
        .withColumns(breaches)
        .groupBy("patient_id")
        .agg(
            F.count_if(breach_flags[n_panes]).alias("n_tumbling_breaches"),
            sum(map(F.count_if, breach_flags[1:])).alias("n_sliding_breaches"),
            F.count_if(breach_flags[0] & breach_flags[n_panes]).alias(
                "n_tumbling_alerts"
            ),
            sum(F.count_if(prev & curr) for prev, curr in pairwise(breach_flags)).alias(
                "n_sliding_alerts"
            ),
        )
    )
