"""Detect monitors stuck on one value, which can mask a sustained high rate or cause a false alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.times import seconds_between, time_to_slot
from wardpulse.operators.timeline import adjacent, aggregate_runs, with_neighbours
from wardpulse.operators.windows import filter_valid_readings
from wardpulse.session import compute_task_count
from wardpulse.settings import require


def find_frozen_runs(
    readings: DataFrame, min_seconds: int = 240, max_gap_seconds: int = 120
) -> DataFrame:
    """Return each run of equal finite rates lasting at least ``min_seconds``, with no gap over ``max_gap_seconds``.

    Readings are deduplicated by patient and event time, keeping the highest ``reading_id``, and bucketed into slots of
    ``max_gap_seconds``. A qualifying run cannot fit inside one slot, so each slot is reduced to its first and last run,
    and no task sorts more than one slot of a high-volume monitor. The readings are counted first to size the tasks.
    """
    require(
        0 < max_gap_seconds <= min_seconds,
        "max_gap_seconds must be positive and at most min_seconds",
    )
    head, tail = F.col("head"), F.col("tail")

    def can_merge(earlier: Column, later: Column) -> Column:
        is_within_gap = (
            seconds_between(earlier["run_end"], later["run_start"]) <= max_gap_seconds
        )
        return is_within_gap & (earlier["heart_rate"] == later["heart_rate"])

    def build_merge_flags(window_spec: WindowSpec) -> dict[str, Column]:
        prev_tail = adjacent(tail, -1, window_spec)
        next_head = adjacent(head, 1, window_spec)
        return {
            "continues": can_merge(prev_tail, head),
            "goes_on": can_merge(tail, next_head),
        }

    n_tasks = compute_task_count(readings.sparkSession, readings.count())
    slots = _get_slot_boundary_runs(readings, max_gap_seconds, n_tasks)
    flagged_slots = with_neighbours(
        slots, ["patient_id"], build_merge_flags, before=1, after=1, n_tasks=n_tasks
    )
    # Expand each slot into four sub-slots: link to the previous slot, head, head-to-tail link, and tail.
    link = head.withField("n_readings", F.lit(0).cast("long"))
    inner_link = F.when(head == tail, link)
    subslot_array = F.array(
        F.when(F.col("continues"), link), head, inner_link, F.coalesce(inner_link, tail)
    )
    subslots = (
        flagged_slots.filter("continues OR goes_on")
        .select(
            "patient_id", "slot", F.posexplode(subslot_array).alias("place", "stretch")
        )
        .filter("stretch IS NOT NULL")
        .select(
            "patient_id",
            (4 * F.col("slot") + F.col("place")).alias("slot"),
            "stretch.*",
        )
    )
    return (
        aggregate_runs(
            subslots,
            ["patient_id", "heart_rate"],
            {"run_start": F.min, "run_end": F.max, "n_readings": F.sum},
        )
        .filter(seconds_between(F.col("run_start"), F.col("run_end")) >= min_seconds)
        .select("patient_id", "run_start", "run_end", "heart_rate", "n_readings")
    )


def _get_slot_boundary_runs(
    readings: DataFrame, slot_seconds: int, n_tasks: int
) -> DataFrame:
    """Return the first and last run of equal rates per patient and slot, as ``head`` and ``tail``."""
    rate = F.col("heart_rate")
    slot_window = Window.partitionBy("patient_id", "slot").orderBy("event_time")
    bounds = F.min("event_time").alias("run_start"), F.max("event_time").alias(
        "run_end"
    )
    run_summary = F.struct(*bounds, rate, F.count("*").alias("n_readings"))
    return (
        filter_valid_readings(readings)
        .withColumn("slot", time_to_slot(F.col("event_time"), slot_seconds))
        .repartition(n_tasks, "patient_id", "slot")
        .groupBy("patient_id", "slot", "event_time")
        .agg(F.max_by(rate, "reading_id").alias("heart_rate"))
        .withColumn(
            "n_changes",
            F.count_if(rate != F.lag(rate).over(slot_window)).over(slot_window),
        )
        .groupBy("patient_id", "slot", "n_changes", rate)
        .agg(run_summary.alias("stretch"))
        .groupBy("patient_id", "slot")
        .agg(F.min("stretch").alias("head"), F.max("stretch").alias("tail"))
    )
