"""Throttle alerts to one notification per patient per cooldown period.

Whether an alert is sent depends on every earlier decision for that patient. However, a block of the
timeline has only a few possible initial states, one for each amount of remaining cooldown. Each block
computes its final state for every initial state, these small summaries are chained per patient to find
the actual initial states, and all blocks are then throttled in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.operators.alerts import has_consecutive_breaches
from wardpulse.operators.timeline import assign_overlapping_blocks
from wardpulse.operators.windows import aggregate_by_slot, window_start
from wardpulse.settings import COOLDOWN_SECONDS, STANDARD_RULE, AlertRule, require


def build_alert_notifications(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Return one row per alert that occurs at least ``cooldown_seconds`` after the patient's last notification.

    ``n_held`` counts the alerts suppressed before the next notification.
    """
    return throttle_alerts(
        aggregate_by_slot(readings, rule).filter("is_breach"),
        rule,
        cooldown_slots(rule, cooldown_seconds),
    )


def cooldown_slots(rule: AlertRule, cooldown_seconds: int) -> int:
    """Return the cooldown as a number of windows, rounded up."""
    require(cooldown_seconds > 0, "cooldown_seconds must be positive")
    return math.ceil(cooldown_seconds / rule.window_seconds)


def throttle_alerts(breaches: DataFrame, rule: AlertRule, cooldown: int) -> DataFrame:
    """Find the alerts in ``breaches`` (``patient_id``, ``slot``) and keep those at least ``cooldown`` slots apart."""
    blocks = _group_alerts_by_block(breaches, rule, cooldown)

    def append_if_allowed(sent: Column, alert: Column) -> Column:
        next_allowed_slot = F.coalesce(
            F.try_element_at(sent, F.lit(-1))["slot"] + cooldown, F.col("free_at")
        )
        return F.when(
            alert["slot"] >= next_allowed_slot, F.array_append(sent, alert)
        ).otherwise(sent)

    empty_array = F.array().cast("array<struct<slot: long, n_held: long>>")
    return (
        blocks.join(
            _compute_block_initial_states(blocks, cooldown), ["patient_id", "block"]
        )
        .select(
            "patient_id",
            F.inline(F.aggregate("alerts", empty_array, append_if_allowed)),
        )
        .select("patient_id", window_start(rule).alias("curr_window_start"), "n_held")
    )


def _group_alerts_by_block(
    breaches: DataFrame, rule: AlertRule, cooldown: int
) -> DataFrame:
    """Collect each block's alerts in time order, each with the number of alerts it would suppress if sent."""
    block_rows, is_own_block = assign_overlapping_blocks(
        breaches, before=rule.consecutive - 1, after=cooldown - 1
    )
    window_spec = Window.partitionBy("patient_id", "block").orderBy("slot")
    sorted_alerts = F.sort_array(F.collect_list(F.struct("slot", "n_held")))
    return (
        block_rows.withColumn(
            "is_alert",
            has_consecutive_breaches(F.lit(True), rule.consecutive, window_spec),
        )
        .filter("is_alert")
        .withColumn(
            "n_held", F.count("*").over(window_spec.rangeBetween(0, cooldown - 1)) - 1
        )
        .filter(is_own_block)
        .groupBy("patient_id", "block")
        .agg(F.min("slot").alias("first_slot"), sorted_alerts.alias("alerts"))
    )


def _compute_block_initial_states(blocks: DataFrame, cooldown: int) -> DataFrame:
    """Return each block's ``free_at``: the first slot at which the preceding blocks allow a notification."""

    def apply_alert(next_allowed_slot: Column, alert: Column) -> Column:
        return F.when(
            alert["slot"] >= next_allowed_slot, alert["slot"] + cooldown
        ).otherwise(next_allowed_slot)

    def apply_block(states: Column, block: Column) -> Column:
        remaining_cooldown = F.greatest(
            F.element_at(states, -1) - block["first_slot"], F.lit(0)
        )
        return F.array_append(
            states, F.get(block["exits"], remaining_cooldown.cast("int"))
        )

    final_states = F.transform(
        F.sequence(F.lit(0), F.lit(cooldown - 1)),
        lambda remaining_cooldown: F.aggregate(
            "alerts", F.col("first_slot") + remaining_cooldown, apply_alert
        ),
    )
    summaries = F.col("chain")
    states = F.aggregate(summaries, F.array(summaries[0]["first_slot"]), apply_block)
    return (
        blocks.groupBy("patient_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("block", "first_slot", final_states.alias("exits"))
                )
            ).alias("chain")
        )
        .select(
            "patient_id",
            F.inline(
                F.arrays_zip(summaries["block"].alias("block"), states.alias("free_at"))
            ),
        )
    )
