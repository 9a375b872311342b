"""Detect sensor artifacts in heart rate readings with a model trained on clinicians' verdicts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.times import time_to_slot
from wardpulse.models.features import (
    TEST_FROM,
    bounded_rate,
    clamp,
    learned_probability,
)
from wardpulse.operators.skew import salted_join
from wardpulse.operators.timeline import with_neighbours
from wardpulse.operators.windows import filter_valid_readings
from wardpulse.session import compute_task_count
from wardpulse.settings import STANDARD_GRID
from wardpulse.storage.scratch import materialize

CONTEXT_TICKS = 10


def score_artifacts(
    readings: DataFrame, verdicts: DataFrame, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return a ``score`` for each distinct finite reading: the predicted probability that it is an artifact.

    A reading has a ``label`` only if all its verdicts agree. The model is trained only on labelled readings before
    ``test_from``, and verdicts never leak into the features. Runs a count of the readings first to choose the number
    of tasks.
    """
    n_tasks = compute_task_count(readings.sparkSession, readings.count())
    valid_readings = filter_valid_readings(readings).withColumn("rate", bounded_rate())
    labelled = _with_jump(
        _deduplicate_and_label(valid_readings, verdicts, n_tasks),
        valid_readings,
        n_tasks,
    )
    is_test = F.col("event_time") >= F.lit(test_from)
    examples = materialize(
        labelled.select(
            "reading_id", "label", is_test.alias("is_test"), "rate", "jump"
        ),
        "rows",
    )
    rate, jump = F.col("rate"), F.col("jump")
    features = {
        "small_jump": clamp(jump, 0, 8),
        "clear_jump": clamp(jump, 8, 16),
        "large_jump": clamp(jump, 16, 40),
        "too_slow": clamp(rate, 20, 50),
        "too_fast": clamp(rate, 130, 180),
    }
    score = learned_probability(
        examples.filter("NOT is_test"), F.col("label"), features
    )
    return examples.select("reading_id", "label", "is_test", score.alias("score"))


def _deduplicate_and_label(
    readings: DataFrame, verdicts: DataFrame, n_tasks: int
) -> DataFrame:
    """Deduplicate ``readings`` by ``reading_id`` and add ``label``, which is null unless all its verdicts agree.

    Rows with the same id are exact duplicates. They are unioned with the verdicts and aggregated once, so each task
    holds a single table keyed by id. A join would require grouping and sorting each side.
    """
    value_cols = ("patient_id", "event_time", "rate")
    valid_verdicts = verdicts.filter("reading_id IS NOT NULL").select(
        "reading_id", "is_artifact"
    )
    all_true = F.bool_and("is_artifact")
    any_true = F.bool_or("is_artifact")
    return (
        readings.select("reading_id", *value_cols)
        .unionByName(valid_verdicts, allowMissingColumns=True)
        .repartition(n_tasks, "reading_id")
        .groupBy("reading_id")
        .agg(
            *(F.min(name).alias(name) for name in value_cols),
            F.when(all_true == any_true, all_true).alias("label"),
        )
        .filter("patient_id IS NOT NULL")
    )


def _with_jump(
    readings: DataFrame, context_readings: DataFrame, n_tasks: int
) -> DataFrame:
    """Add ``jump``: the rate's smallest absolute difference from the means of the previous, current and next ticks.

    A real rate change is close to at least one of these means, while a spike is close to none. Aggregating per tick
    avoids sorting all of a high-volume monitor's readings in one task, and hot keys caused by a stuck clock are salted.
    """
    rate, slot = F.col("rate"), F.col("slot")
    tick = time_to_slot(F.col("event_time"), STANDARD_GRID.tick_seconds).alias("slot")

    def get_neighbour_means(window: WindowSpec) -> dict[str, Column]:
        def get_mean_at(offset: int) -> Column:
            is_in_range = (
                F.abs(F.lead(slot, offset).over(window) - slot) <= CONTEXT_TICKS
            )
            return F.when(
                is_in_range, F.lead(F.col("total") / F.col("n"), offset).over(window)
            )

        return {"before": get_mean_at(-1), "after": get_mean_at(1)}

    slotted_readings = readings.select("*", tick)
    slotted_context = context_readings.select("*", tick)
    tick_stats = (
        slotted_context.repartition(n_tasks, "patient_id", "slot")
        .groupBy("patient_id", "slot")
        .agg(F.sum(rate).alias("total"), F.count("*").alias("n"))
    )
    tick_context = with_neighbours(
        tick_stats,
        ["patient_id"],
        get_neighbour_means,
        before=CONTEXT_TICKS,
        after=CONTEXT_TICKS,
        n_tasks=n_tasks,
    )
    # Skip sparse ticks, where the other readings may just be duplicates of this one.
    leave_one_out_mean = F.when(
        F.col("n") > 3, (F.col("total") - rate) / (F.col("n") - 1)
    )
    jump = F.least(
        *(
            F.abs(rate - mean_rate)
            for mean_rate in (F.col("before"), leave_one_out_mean, F.col("after"))
        )
    )
    joined = salted_join(
        slotted_readings,
        tick_context,
        ["patient_id", "slot"],
        F.col("reading_id"),
        sampled=slotted_context,
        n_tasks=n_tasks,
    )
    return joined.withColumn("jump", jump)
