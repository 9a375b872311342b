"""Evaluate a table of alert rules in one scan of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from wardpulse.functions.arrays import array_literal
from wardpulse.functions.numbers import exceeds
from wardpulse.functions.times import HOUR, time_to_slot, slot_start
from wardpulse.operators.skew import join_lookup_table
from wardpulse.operators.timeline import adjacent, assign_overlapping_blocks
from wardpulse.operators.windows import filter_with_key_and_time
from wardpulse.session import compute_task_count


def detect_alerts_by_rule(readings: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Detect alerts for every rule, tagged by ``rule_id``. Averages are computed once per window length.

    Watermarks do not apply to batch data. Rules without a positive window length and run length are skipped.
    Triggers a count of ``readings`` to choose the number of tasks. Readings are pre-aggregated by hour so that
    a long window is not processed by a single task.
    """
    rules = rule_table.filter("window_seconds > 0 AND consecutive > 0").select(
        "rule_id", "window_seconds", "threshold", "consecutive"
    )
    window_lengths, max_consecutive = rules.agg(
        F.collect_set("window_seconds"), F.max("consecutive")
    ).first()
    slot = F.col("slot")
    event_time = F.col("event_time")
    n_tasks = compute_task_count(readings.sparkSession, readings.count())
    partial_sums = (
        filter_with_key_and_time(readings)
        .withColumn("hour", time_to_slot(event_time, HOUR))
        .repartition(n_tasks, "patient_id", "hour")
        .withColumn(
            "window_seconds", F.explode(array_literal(window_lengths, IntegerType()))
        )
        .groupBy(
            "patient_id",
            "hour",
            "window_seconds",
            time_to_slot(event_time, F.col("window_seconds")).alias("slot"),
        )
        .agg(F.sum("heart_rate").alias("total"), F.count("heart_rate").alias("n_rates"))
    )
    # Partition by block so that the final aggregation and run detection share one shuffle.
    blocked_sums, is_primary_block = assign_overlapping_blocks(
        partial_sums, before=(max_consecutive or 1) - 1
    )
    partition_keys = ("patient_id", "window_seconds", "block")
    windows = (
        blocked_sums.repartition(n_tasks, *partition_keys)
        .groupBy(*partition_keys, "slot")
        .agg(F.try_divide(F.sum("total"), F.sum("n_rates")).alias("avg_hr"))
    )
    windows_with_rules = join_lookup_table(
        windows, rules, ["window_seconds"], F.struct("patient_id", "slot")
    )
    breaches = windows_with_rules.filter(exceeds(F.col("avg_hr"), F.col("threshold")))
    window_spec = Window.partitionBy(*partition_keys, "rule_id").orderBy("slot")
    runs = breaches.withColumn(
        "run_start",
        F.max(F.when(adjacent(slot, -1, window_spec).isNull(), slot)).over(window_spec),
    )
    return to_rule_alerts(
        runs.filter(
            is_primary_block & (slot - F.col("run_start") + 1 >= F.col("consecutive"))
        )
    )


def to_rule_alerts(windows: DataFrame) -> DataFrame:
    """Convert alerting windows to alert rows. Requires their rule's ``rule_id``, ``window_seconds`` and ``consecutive``."""
    slot = F.col("slot")
    window_seconds = F.col("window_seconds")
    return windows.select(
        "rule_id",
        "patient_id",
        slot_start(slot - F.col("consecutive") + 1, window_seconds).alias(
            "prev_window_start"
        ),
        slot_start(slot, window_seconds).alias("curr_window_start"),
        "avg_hr",
    )
