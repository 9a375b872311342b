"""Index, align, timestamp and resample patient time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds
from wardpulse.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    time_to_slot,
    slot_start,
    tick_time,
)
from wardpulse.operators.ordering import with_running_aggregates, with_row_index
from wardpulse.operators.timeline import with_neighbours
from wardpulse.operators.windows import filter_valid_readings, filter_with_key_and_time
from wardpulse.settings import STANDARD_GRID, STANDARD_RULE, TickGrid, require


def get_min_series_length(readings: DataFrame) -> int:
    """Return the length of the shortest series, or 0 if there are no readings."""
    return readings.groupBy("patient_id").count().agg(F.min("count")).first()[0] or 0


def align_series(
    readings: DataFrame, order_by: str, n_ticks: int, grid: TickGrid = STANDARD_GRID
) -> DataFrame:
    """Keep each patient's first ``n_ticks`` readings, sorted by ``order_by``, and add ``tick`` and ``event_time``."""
    return (
        with_row_index(readings, "tick", [order_by], "patient_id")
        .filter(F.col("tick") < n_ticks)
        .withColumn("event_time", tick_time(F.col("tick"), grid))
    )


def compute_alignment_loss(
    readings: DataFrame, threshold: float = STANDARD_RULE.threshold
) -> DataFrame:
    """Count the total and high readings dropped per patient when truncating to the shortest series in ``line_id`` order."""
    n_ticks = F.lit(get_min_series_length(readings)).cast("long")
    is_dropped = F.col("tick") >= n_ticks
    return (
        with_row_index(readings, "tick", ["line_id"], "patient_id")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_readings"),
            n_ticks.alias("n_ticks"),
            F.count_if(is_dropped).alias("n_cut"),
            F.count_if(is_dropped & exceeds(F.col("heart_rate"), threshold)).alias(
                "n_cut_high"
            ),
            F.max(F.when(~is_dropped, F.col("line_id"))).alias("last_kept_line_id"),
        )
    )


def build_flush_rows(
    readings: DataFrame, grid: TickGrid = STANDARD_GRID, last_time: Column | None = None
) -> DataFrame:
    """Build one sentinel reading per patient to advance the watermark and close every real window of a stream.

    The rows are timestamped ``grid.flush_gap_seconds`` after ``last_time``, which defaults to the maximum
    ``event_time``. Their own window never closes, so they never appear in the output.
    """
    if last_time is None:
        last_time = readings.agg(F.max("event_time")).scalar()
    return readings.select(
        "patient_id",
        F.lit(float(grid.flush_rate)).alias("heart_rate"),
        add_seconds(last_time, grid.flush_gap_seconds).alias("event_time"),
    ).distinct()


def number_readings(
    readings: DataFrame, tie_breaks: tuple[str, ...] = ("reading_id",)
) -> DataFrame:
    """Add a per-patient ``tick`` index in event-time order, and ``gap_seconds`` since the previous reading."""
    micros = F.col("micros")
    numbered = with_running_aggregates(
        filter_with_key_and_time(readings).withColumn(
            "micros", F.unix_micros("event_time")
        ),
        ["micros", *tie_breaks],
        "patient_id",
        sums={"tick": F.lit(1)},
        maxima={"previous_micros": micros},
    )
    gap_seconds = (micros - F.col("previous_micros")) / MICROS_PER_SECOND
    return numbered.withColumn("gap_seconds", gap_seconds).drop(
        "micros", "previous_micros"
    )


def resample_to_ticks(
    readings: DataFrame,
    tick_seconds: int = STANDARD_GRID.tick_seconds,
    hold_ticks: int = 4,
) -> DataFrame:
    """Forward-fill each patient's latest finite rate onto epoch-aligned ticks while it is under ``hold_ticks`` ticks old.

    Only the last reading between two ticks can appear in the output, so the others are dropped before the shuffle.
    """
    require(hold_ticks > 0, "hold_ticks must be positive")
    slot = F.col("slot")
    next_tick = (
        time_to_slot(F.timestamp_micros(F.unix_micros("event_time") - 1), tick_seconds)
        + 1
    )
    latest_per_tick = (
        filter_valid_readings(readings)
        .groupBy("patient_id", next_tick.alias("slot"))
        .agg(F.max(F.struct("event_time", "reading_id", "heart_rate")).alias("latest"))
        .select(
            "patient_id",
            "slot",
            "latest.heart_rate",
            F.col("latest.event_time").alias("measured_at"),
        )
    )
    fill_ranges = with_neighbours(
        latest_per_tick,
        ["patient_id"],
        lambda window_spec: {
            "replaced_at": F.least(F.lead(slot).over(window_spec), slot + hold_ticks)
        },
        after=hold_ticks - 1,
    )
    return fill_ranges.withColumn(
        "slot", F.explode(F.sequence(slot, F.col("replaced_at") - 1))
    ).select(
        "patient_id",
        slot_start(slot, tick_seconds).alias("tick_time"),
        "heart_rate",
        "measured_at",
    )
