"""Queries that profile the recorded feed: ordering, data quality and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.operators import frozen, profiles, quality, series
from wardpulse.sources.tables import load_readings, with_origin


def patient_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's readings by event time and compute the gap since the previous reading."""
    numbered_df = series.number_readings(
        with_origin(load_readings(spark, data_dir)), ("reading_id", "origin")
    )
    return numbered_df.select(
        "patient_id", "tick", "reading_id", "event_time", "heart_rate", "gap_seconds"
    )


def resample_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to a common 30-second grid, forward-filling gaps under two minutes."""
    return series.resample_to_ticks(load_readings(spark, data_dir))


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, reloaded duplicates, future timestamps and out-of-order arrivals per hour."""
    return quality.compute_feed_quality(
        with_origin(load_readings(spark, data_dir)), "origin"
    )


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each patient's stay with enough data to raise an alert."""
    return quality.compute_monitoring_coverage(load_readings(spark, data_dir))


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least four minutes in which a sensor reported a constant value."""
    return frozen.find_frozen_runs(load_readings(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail arrival delays per hour and compare them with the four-minute watermark delay."""
    return quality.summarize_arrival_delays(load_readings(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: patients whose devices send at least 2% of a delivery."""
    return quality.find_heavy_hitters(load_readings(spark, data_dir))


def approx_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile reading counts, patient counts and heart rate quantiles by hour and by day."""
    return profiles.profile_by_period(load_readings(spark, data_dir))


def approx_patient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heart rate quantiles for each patient."""
    return profiles.estimate_patient_quantiles(load_readings(spark, data_dir))
