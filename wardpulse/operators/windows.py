"""Tumbling-window averages of stored readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from wardpulse.functions.numbers import exceeds, is_finite
from wardpulse.functions.times import ntz_to_utc_timestamp, time_to_slot, slot_start
from wardpulse.settings import HEART_RATE, STANDARD_RULE, AlertRule, SeriesColumns


def filter_with_key_and_time(
    readings: DataFrame, columns: SeriesColumns = HEART_RATE
) -> DataFrame:
    """Keep readings with a non-null key and timestamp. Timestamps without a time zone are interpreted as UTC."""
    filtered_df = readings.filter(
        F.col(columns.key).isNotNull() & F.col(columns.time).isNotNull()
    )
    if isinstance(readings.schema[columns.time].dataType, TimestampNTZType):
        return filtered_df.withColumn(
            columns.time, ntz_to_utc_timestamp(F.col(columns.time))
        )
    return filtered_df


def filter_valid_readings(
    readings: DataFrame, columns: SeriesColumns = HEART_RATE
) -> DataFrame:
    """Keep readings with a non-null key, a non-null timestamp and a finite value."""
    return filter_with_key_and_time(readings, columns).filter(
        is_finite(F.col(columns.value))
    )


def average(value: Column, rule: AlertRule) -> Column:
    """Return the average that ``rule`` compares with its threshold. Nulls are ignored and NaN propagates."""
    if rule.decimals is None:
        return F.avg(value)
    scale = 10**rule.decimals
    return F.try_divide(F.sum(F.rint(value * scale)), F.count(value) * scale)


def aggregate_by_slot(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
    **measures: Column,
) -> DataFrame:
    """Return ``slot``, the average, row count ``n``, extra ``measures`` and ``is_breach`` per key and non-empty window.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per window and task.
    """
    return (
        filter_with_key_and_time(readings, columns)
        .groupBy(
            columns.key,
            time_to_slot(F.col(columns.time), rule.window_seconds).alias("slot"),
        )
        .agg(
            average(F.col(columns.value), rule).alias(columns.average),
            F.count("*").alias("n"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .withColumn("is_breach", exceeds(F.col(columns.average), rule.threshold))
    )


def window_start(rule: AlertRule, offset: int = 0) -> Column:
    """Return the start time of the window ``offset`` windows after a row's ``slot``."""
    return slot_start(F.col("slot") + offset, rule.window_seconds)


def compute_window_averages(
    readings: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    columns: SeriesColumns = HEART_RATE,
) -> DataFrame:
    """Return the window bounds, average, row count ``n`` and ``is_breach`` per key and non-empty window."""
    return aggregate_by_slot(readings, rule, columns).select(
        columns.key,
        window_start(rule).alias("window_start"),
        window_start(rule, 1).alias("window_end"),
        columns.average,
        "n",
        "is_breach",
    )
