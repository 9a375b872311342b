"""Queries that evaluate the alert rule and compare alternative settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.operators import lateness, review, tuning
from wardpulse.sources.tables import load_readings


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the heart rate during each alert and in the ten minutes before and after it."""
    return review.compute_alert_context(load_readings(spark, data_dir))


def spike_versus_sustained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's high readings by category: non-breaching spike, isolated breach or sustained breach."""
    return review.classify_high_readings(load_readings(spark, data_dir))


def spike_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that would not fire if a single reading were removed."""
    return review.spike_driven_alerts(load_readings(spark, data_dir))


def runs_broken_by_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaches that raised no alert only because the windows since the previous breach had no usable data."""
    return review.find_runs_broken_by_gaps(load_readings(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes, alerts and patients for thresholds from 80 to 140 and one to five consecutive windows."""
    return tuning.sweep_thresholds(load_readings(spark, data_dir))


def threshold_for_alert_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold that satisfies each alert budget."""
    return tuning.find_threshold_for_budget(load_readings(spark, data_dir))


def sliding_versus_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each patient's breach and alert counts under sliding and tumbling windows."""
    return tuning.sliding_versus_tumbling(load_readings(spark, data_dir))


def watermark_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and windows that each candidate watermark delay would drop."""
    return lateness.count_watermark_losses(load_readings(spark, data_dir))


def late_data_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that were missed, spurious or changed because of late-arriving readings."""
    return lateness.audit_live_alerts(load_readings(spark, data_dir))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live alert's latency from the end of its window to its earliest possible emission."""
    return lateness.compute_alert_latency(load_readings(spark, data_dir))


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with forward clock skew and count the on-time readings each made late via the global watermark."""
    return lateness.compute_clock_skew_impact(load_readings(spark, data_dir))
