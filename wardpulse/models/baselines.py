"""Per-patient baseline heart rate and standard deviation, computed by sigma clipping.

Sigma clipping removes every rate more than a few standard deviations from the mean of the remaining rates, and
repeats until convergence. Each scan aggregates a patient's readings into a histogram of bounded size, which a task
clips iteratively as long as only whole bins are removed. If a clipping bound splits a bin, the next scan applies it to
that patient's raw readings. Monitor resolution is coarser than the bin width, so one scan is usually enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.numbers import is_finite
from wardpulse.models import kernels
from wardpulse.models.features import clamp
from wardpulse.operators.skew import join_lookup_table
from wardpulse.settings import require
from wardpulse.storage.scratch import create_scratch_folder

# Histogram resolution within the range. Rates outside it go to an underflow or overflow bin.
BINS_PER_BEAT = 8
BINNED_RANGE = (-24.0, 1000.0)
TOLERANCE = 1e-6

_RESULT_SCHEMA = "patient_id long, n_readings long, n_kept long, baseline_hr double, sd_hr double, n_rounds int"
_STATE_SCHEMA = f"{_RESULT_SCHEMA}, is_settled boolean, low double, high double"

cloudpickle.register_pickle_by_value(kernels)


def compute_patient_baselines(
    readings: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Return each patient's sigma-clipped mean and standard deviation.

    Also returns the reading counts before and after clipping, and the number of iterations that removed outliers.
    """
    require(deviations >= 1, "deviations must be at least 1")
    spark = readings.sparkSession
    rate = F.col("heart_rate")
    rates = readings.filter(F.col("patient_id").isNotNull() & is_finite(rate))
    rates = rates.select(
        F.col("patient_id").cast("long").alias("patient_id"),
        rate,
        F.xxhash64("*").alias("spread"),
    )
    scratch_dir = create_scratch_folder(spark, "baselines")
    remaining = rates.withColumns(
        {"n_readings": F.lit(None).cast("long"), "n_rounds": F.lit(0)}
    )
    for scan in count():
        _sigma_clip(remaining, deviations).write.parquet(f"{scratch_dir}/scan={scan}")
        unconverged = (
            spark.read.schema(_STATE_SCHEMA)
            .parquet(f"{scratch_dir}/scan={scan}")
            .filter("NOT is_settled")
        )
        if unconverged.isEmpty():
            break
        remaining = join_lookup_table(
            rates, unconverged, ["patient_id"], F.col("spread")
        ).filter("heart_rate BETWEEN low AND high")
    return (
        spark.read.schema(_STATE_SCHEMA)
        .parquet(scratch_dir)
        .filter("is_settled")
        .drop("is_settled", "low", "high", "scan")
    )


def compute_personal_thresholds(
    baselines: DataFrame,
    deviations: float = 3.0,
    min_margin: float = 15.0,
    min_readings: int = 30,
) -> DataFrame:
    """Return a ``threshold`` (baseline plus margin, rounded up) for each patient whose baseline has enough readings."""
    margin = F.greatest(deviations * F.col("sd_hr"), F.lit(min_margin))
    threshold = F.ceil(F.col("baseline_hr") + margin - TOLERANCE).cast("double")
    return baselines.filter(F.col("n_kept") >= min_readings).select(
        "patient_id", threshold.alias("threshold")
    )


def _sigma_clip(rates: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip each patient's histogram of ``rates`` until it converges or a clipping bound splits a bin."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_bins = pa.RecordBatch.from_struct_array(batch["bins"].flatten())
            bins = {name: flat_bins[name].to_numpy() for name in flat_bins.schema.names}
            state = kernels.sigma_clip(
                bins, batch["bins"].value_lengths().to_numpy(), deviations, TOLERANCE
            )
            state["n_rounds"] += batch["n_rounds"].to_numpy()
            yield pa.record_batch(
                {
                    "patient_id": batch["patient_id"],
                    "n_readings": batch["n_readings"],
                    **state,
                }
            )

    rate = F.col("heart_rate")
    bin_aggs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "lowest": F.min,
        "highest": F.max,
    }
    bins = F.sort_array(F.collect_list(F.struct(*bin_aggs))).alias("bins")
    return (
        rates.groupBy(
            "patient_id",
            "n_readings",
            "n_rounds",
            F.floor(clamp(rate, *BINNED_RANGE) * BINS_PER_BEAT),
        )
        .agg(*(agg_func(rate).alias(name) for name, agg_func in bin_aggs.items()))
        .groupBy("patient_id", "n_rounds")
        .agg(F.coalesce(F.first("n_readings"), F.sum("n")).alias("n_readings"), bins)
        .mapInArrow(clip_batches, _STATE_SCHEMA)
    )
