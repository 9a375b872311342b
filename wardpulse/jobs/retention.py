"""Bound storage by rolling up expired readings into hourly summaries and dropping the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import schemas
from wardpulse.functions.numbers import finite_or_null
from wardpulse.functions.times import (
    MIN_TIME_SENTINEL,
    DAY,
    HOUR,
    floor_time,
    time_to_slot,
)
from wardpulse.jobs.deliveries import Delivery, add_stored_value
from wardpulse.storage.scratch import cached
from wardpulse.storage.tables import KeyedTable

_HOURLY_SCHEMA = "patient_id long, hour_start timestamp, n_rows long, n_rates long, total double, min_hr double, max_hr double"


class RetentionStore:
    """A two-tier store in one directory: raw readings in ``recent`` and summaries in ``hourly``.

    Args:
        spark: The Spark session.
        folder: The root directory of both tables. It does not need to exist.
        keep_seconds: The retention period. An hour expires once its end is this far behind the latest
            ``received_at`` loaded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_seconds: int = DAY
    ) -> None:
        reading_schema = schemas.RECORDED_READING.toDDL()
        self.recent = KeyedTable(
            spark,
            f"{folder}/recent",
            reading_schema,
            key=[],
            time="event_time",
            period="hour",
        )
        self.hourly = KeyedTable(
            spark,
            f"{folder}/hourly",
            _HOURLY_SCHEMA,
            key=["patient_id", "hour_start"],
            time="hour_start",
        )
        self._keep_seconds = keep_seconds

    def load(self, delivery: Delivery) -> None:
        """Idempotently load a delivery and roll up expired readings, including the delivery's own late readings.

        Summaries are committed first, so a failure between the two commits cannot drop readings that were not rolled up.
        Files for expired hours are deleted if this run wrote them; ``recent.superseded`` lists those from earlier runs.
        """
        if self.recent.has(delivery.name):
            return
        max_received_at = delivery.readings.agg(
            F.max(F.unix_seconds("received_at"))
        ).first()[0]
        prev_cutoff = self.recent.kept_from()
        cutoff_hour = max(
            (max_received_at - self._keep_seconds) // HOUR,
            MIN_TIME_SENTINEL if prev_cutoff is None else prev_cutoff,
        )
        is_expired = time_to_slot(F.col("event_time"), HOUR) < cutoff_hour
        if not self.hourly.has(delivery.name):
            late_readings = delivery.readings.filter(is_expired).select(
                *self.recent.schema.names
            )
            with cached(
                _aggregate_hourly(self.recent.before(cutoff_hour).union(late_readings))
            ) as summaries:
                joined_summaries = self.hourly.with_stored(
                    summaries, self.hourly.keys_of(summaries)
                )
                self.hourly.commit(
                    delivery.name, _merge_stored_summaries(joined_summaries)
                )
        self.recent.commit(
            delivery.name, delivery.readings.filter(~is_expired), keep_from=cutoff_hour
        )
        self.recent.free_superseded(grace_seconds=0)

    def read_hours(self) -> DataFrame:
        """Return one row per patient and hour across both tables, with a ``tier`` of ``summary`` or ``raw``."""
        raw_tier = _aggregate_hourly(self.recent.read()).withColumn(
            "tier", F.lit("raw")
        )
        hourly_stats = raw_tier.unionByName(
            self.hourly.read().withColumn("tier", F.lit("summary"))
        )
        mean_hr = F.try_divide("total", "n_rates").alias("mean_hr")
        return hourly_stats.select(
            "patient_id",
            "hour_start",
            "tier",
            "n_rows",
            "n_rates",
            mean_hr,
            "min_hr",
            "max_hr",
        )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    rate = finite_or_null(F.col("heart_rate"))
    return readings.groupBy(
        "patient_id", floor_time(F.col("event_time"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(rate).alias("n_rates"),
        F.sum(rate).alias("total"),
        F.min(rate).alias("min_hr"),
        F.max(rate).alias("max_hr"),
    )


def _merge_stored_summaries(summaries: DataFrame) -> DataFrame:
    min_max_cols = {
        "min_hr": F.least("min_hr", "stored.min_hr"),
        "max_hr": F.greatest("max_hr", "stored.max_hr"),
    }
    return summaries.withColumns(
        {name: add_stored_value(name) for name in ("n_rows", "n_rates", "total")}
        | min_max_cols
    )
