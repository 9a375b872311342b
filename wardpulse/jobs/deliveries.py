"""Incrementally merge each delivery into the stored tables, including late-arriving readings.

A merge looks up only the stored rows near the delivery's keys, and writes only the rows that change.
Merges are idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wardpulse.functions.numbers import exceeds, round_exact
from wardpulse.functions.times import HOUR, time_to_slot
from wardpulse.operators.alerts import has_consecutive_breaches
from wardpulse.operators.timeline import with_neighbours
from wardpulse.operators.windows import (
    filter_with_key_and_time,
    aggregate_by_slot,
    window_start,
)
from wardpulse.session import compute_task_count
from wardpulse.settings import STANDARD_RULE, AlertRule, require
from wardpulse.storage import files
from wardpulse.storage.outputs import record_or_validate_settings
from wardpulse.storage.scratch import cached, create_scratch_space, write_partitioned
from wardpulse.storage.tables import KeyedTable, KeySet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A numbered batch of readings that were loaded together."""

    number: int
    readings: DataFrame

    @property
    def name(self) -> str:
        """The commit name that identifies this delivery in a table."""
        return f"delivery-{self.number}"

    @cached_property
    def per_hour(self) -> Mapping[int, int]:
        """Reading counts keyed by event-time hour since the epoch."""
        return dict(
            self.readings.groupBy(time_to_slot(F.col("event_time"), HOUR))
            .count()
            .collect()
        )


@contextmanager
def split_deliveries(readings: DataFrame) -> Iterator[Iterator[Delivery]]:
    """Yield an iterator of deliveries in ascending order, valid only inside the ``with`` block.

    Readings without a patient ID or event time are dropped. The rest are written in one pass, partitioned by
    delivery, so that each delivery is read from its own files regardless of the input layout.
    """
    spark = readings.sparkSession
    valid_readings = filter_with_key_and_time(readings)
    scratch = create_scratch_space(spark, "deliveries")
    try:
        write_partitioned(
            valid_readings.withColumn("part", F.col("delivery_no")),
            "part",
            f"{scratch.path}/rows",
        )
        delivery_numbers = sorted(
            int(name.removeprefix("part="))
            for name in files.list_names(spark, f"{scratch.path}/rows")
        )
        reader = spark.read.schema(valid_readings.schema)
        yield (
            Delivery(number, reader.parquet(f"{scratch.path}/rows/part={number}"))
            for number in delivery_numbers
        )
    finally:
        scratch.remove()


def merge_deliveries(
    readings: DataFrame, tables_dir: str, rule: AlertRule = STANDARD_RULE
) -> None:
    """Merge every delivery into the ``windows``, ``alerts`` and ``readings`` tables under ``tables_dir``."""
    spark = readings.sparkSession
    record_or_validate_settings(
        spark, tables_dir, rule.parts("window_seconds", "threshold", "consecutive")
    )
    windows = get_window_table(spark, f"{tables_dir}/windows")
    alerts = get_alert_table(spark, f"{tables_dir}/alerts")
    corrected_readings = get_corrected_reading_table(spark, f"{tables_dir}/readings")
    with split_deliveries(readings) as deliveries:
        for delivery in deliveries:
            repair_alerts(alerts, windows, delivery, rule)
            merge_corrections(corrected_readings, delivery)
            log.info("The tables in %s hold %s", tables_dir, delivery.name)


def get_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``merge_windows``. It stores sums so that late readings can be added."""
    schema = (
        "patient_id long, window_start timestamp, avg_hr double, n long, n_deliveries long, last_delivery int, "
        "total double, n_rates long"
    )
    return KeyedTable(
        spark, path, schema, key=["patient_id", "window_start"], time="window_start"
    )


def merge_windows(
    table: KeyedTable, delivery: Delivery, rule: AlertRule = STANDARD_RULE
) -> None:
    """Upsert the delivery's windows, adding to the stored aggregates where a window already exists."""
    if not table.has(delivery.name):
        table.commit(delivery.name, _compute_merged_windows(table, delivery, rule))


def get_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``repair_alerts``. Each row records the delivery that set it and its previous value."""
    schema = "patient_id long, curr_window_start timestamp, avg_hr double, old_avg_hr double, delivery_no int"
    key_cols = ["patient_id", "curr_window_start"]
    return KeyedTable(
        spark,
        path,
        schema,
        key_cols,
        time="curr_window_start",
        is_deleted=F.col("avg_hr").isNull(),
    )


def repair_alerts(
    alerts: KeyedTable,
    windows: KeyedTable,
    delivery: Delivery,
    rule: AlertRule = STANDARD_RULE,
) -> None:
    """Merge a delivery into ``windows``, and insert, update and delete ``alerts`` to keep both tables consistent.

    Only the affected windows and their neighbours are evaluated, before and after the merge. Alerts are committed
    first, so if the job fails between the two commits, the old windows are still available for comparison.
    """
    if windows.has(delivery.name):
        require(
            alerts.has(delivery.name),
            f"{delivery.name} was merged into the windows without repairing the alerts",
        )
        return
    margin_slots = rule.consecutive - 1
    old_avg = F.col("old_avg_hr")
    new_avg = F.col("avg_hr")

    def build_alert_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            name: F.when(
                has_consecutive_breaches(
                    exceeds(avg, rule.threshold), rule.consecutive, window_spec
                ),
                round_exact(avg),
            )
            for name, avg in (("old_avg_hr", old_avg), ("avg_hr", new_avg))
        }

    with cached(
        _compute_merged_windows(windows, delivery, rule, margin_slots)
    ) as merged_windows:
        if not alerts.has(delivery.name):
            breaches = merged_windows.filter(
                exceeds(old_avg, rule.threshold) | exceeds(new_avg, rule.threshold)
            )
            changes = (
                with_neighbours(
                    breaches, ["patient_id"], build_alert_columns, before=margin_slots
                )
                .filter(~old_avg.eqNullSafe(new_avg))
                .withColumns(
                    {
                        "curr_window_start": F.col("window_start"),
                        "delivery_no": F.lit(delivery.number),
                    }
                )
            )
            alerts.commit(delivery.name, changes)
        windows.commit(
            delivery.name, merged_windows.filter("is_touched").hint("rebalance")
        )


def get_alert_changelog(alerts: KeyedTable) -> DataFrame:
    """Return every ``insert``, ``update`` and ``delete`` that deliveries have applied to the alert table."""
    old_avg = F.col("old_avg_hr")
    new_avg = F.col("avg_hr")
    kind = (
        F.when(old_avg.isNull(), "insert")
        .when(new_avg.isNull(), "delete")
        .otherwise("update")
    )
    return alerts.history().select(
        "delivery_no",
        *alerts.key,
        kind.alias("change_kind"),
        old_avg,
        new_avg.alias("new_avg_hr"),
    )


def get_corrected_reading_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``merge_corrections``: the latest reading per patient and event time."""
    schema = (
        "patient_id long, event_time timestamp, heart_rate double, received_at timestamp, reading_id long, "
        "n_versions long"
    )
    return KeyedTable(
        spark, path, schema, key=["patient_id", "event_time"], time="event_time"
    )


def merge_corrections(table: KeyedTable, delivery: Delivery) -> None:
    """Upsert a delivery, keeping the most recently received reading per key regardless of merge order.

    All rows with the same ``reading_id`` arrive in one delivery, so ``n_versions`` can be summed across deliveries.
    """
    if table.has(delivery.name):
        return
    order_cols = ("received_at", "reading_id", "heart_rate")
    # Spark uses a sort aggregate for max(struct), which is faster with the higher-cardinality key first.
    candidates = (
        delivery.readings.select(*table.key, *order_cols)
        .repartition(
            compute_task_count(table.spark, sum(delivery.per_hour.values())), *table.key
        )
        .distinct()
        .groupBy("event_time", "patient_id")
        .agg(
            F.max(F.struct(*order_cols)).alias("candidate"),
            F.count("*").alias("n_versions"),
        )
    )
    latest = F.greatest(
        "candidate", F.struct(*(f"stored.{name}" for name in order_cols))
    )
    merged = table.with_stored(
        candidates, KeySet(delivery.readings, delivery.per_hour)
    ).select(
        *table.key,
        *(latest[name].alias(name) for name in order_cols),
        add_stored_value("n_versions").alias("n_versions"),
    )
    table.commit(delivery.name, merged)


def _compute_merged_windows(
    table: KeyedTable, delivery: Delivery, rule: AlertRule, margin_slots: int = 0
) -> DataFrame:
    """Return the post-merge state of the delivery's windows and of those up to ``margin_slots`` slots away."""
    require(
        rule.decimals is None,
        "stored windows are summed as doubles, so the rule cannot set decimals",
    )
    sum_cols = ("total", "n_rates", "n")
    deltas = aggregate_by_slot(
        delivery.readings,
        rule,
        total=F.sum("heart_rate"),
        n_rates=F.count("heart_rate"),
    )
    if margin_slots:
        shift = F.col("shift")
        deltas = (
            deltas.withColumn(
                "shift", F.explode(F.lit(list(range(-margin_slots, margin_slots + 1))))
            )
            .groupBy("patient_id", (F.col("slot") + shift).alias("slot"))
            .agg(
                *(
                    F.sum(F.when(shift == 0, F.col(name))).alias(name)
                    for name in sum_cols
                )
            )
        )
    is_touched = F.col("n").isNotNull()
    deltas = deltas.withColumns(
        {
            "window_start": window_start(rule),
            "is_touched": is_touched,
            "n_deliveries": is_touched.cast("long"),
        }
    )
    hourly_counts = {
        hour: n_readings * (2 * margin_slots + 1)
        for hour, n_readings in delivery.per_hour.items()
    }
    return (
        table.with_stored(
            deltas,
            KeySet(
                deltas,
                hourly_counts,
                margin_seconds=(margin_slots + 1) * rule.window_seconds,
            ),
        )
        .withColumns(
            {name: add_stored_value(name) for name in (*sum_cols, "n_deliveries")}
        )
        .withColumns(
            {
                "avg_hr": F.try_divide("total", "n_rates"),
                "old_avg_hr": F.col("stored.avg_hr"),
            }
        )
        .withColumn(
            "last_delivery", F.greatest("stored.last_delivery", F.lit(delivery.number))
        )
        .drop("stored")
    )


def add_stored_value(col_name: str) -> Column:
    """Return the sum of a column and its ``stored`` value, treating nulls as 0."""
    return F.coalesce(col_name, F.lit(0)) + F.coalesce(f"stored.{col_name}", F.lit(0))
