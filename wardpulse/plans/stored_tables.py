"""Queries that build a stored table incrementally, one delivery at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardpulse import schemas
from wardpulse.jobs import deliveries
from wardpulse.jobs.retention import RetentionStore
from wardpulse.sources.tables import load_readings
from wardpulse.storage.scratch import create_scratch_folder


def window_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into the window table and return its contents."""
    table = deliveries.get_window_table(spark, create_scratch_folder(spark, "windows"))
    _for_each_delivery(
        _load_delivery_readings(spark, data_dir),
        partial(deliveries.merge_windows, table),
    )
    return table.read().drop("total", "n_rates")


def alert_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery to the alert table and return the changelog of inserted, updated and retracted alerts."""
    base_dir = create_scratch_folder(spark, "repair")
    window_table = deliveries.get_window_table(spark, f"{base_dir}/windows")
    alert_table = deliveries.get_alert_table(spark, f"{base_dir}/alerts")
    _for_each_delivery(
        _load_delivery_readings(spark, data_dir),
        partial(deliveries.repair_alerts, alert_table, window_table),
    )
    return deliveries.get_alert_changelog(alert_table)


def reading_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivery and return the latest reading for each patient and event time."""
    table = deliveries.get_corrected_reading_table(
        spark, create_scratch_folder(spark, "corrections")
    )
    _for_each_delivery(
        load_readings(spark, data_dir), partial(deliveries.merge_corrections, table)
    )
    return table.read()


def reading_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings older than a day into hourly summaries and return each patient's hourly data."""
    store = RetentionStore(spark, create_scratch_folder(spark, "retention"))
    _for_each_delivery(load_readings(spark, data_dir), store.load)
    return store.read_hours()


def _load_delivery_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, data_dir).select(*schemas.READING.names, "delivery_no")


def _for_each_delivery(
    readings_df: DataFrame, merge_fn: Callable[[deliveries.Delivery], None]
) -> None:
    with deliveries.split_deliveries(readings_df) as delivery_batches:
        for delivery in delivery_batches:
            merge_fn(delivery)
