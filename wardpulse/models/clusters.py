"""Cluster patients by heart-rate profile to identify groups for which a fixed threshold is a poor fit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.windows import filter_valid_readings
from wardpulse.settings import STANDARD_RULE
from wardpulse.storage.scratch import materialize

FEATURE_COLUMNS = ("mean_hr", "sd_hr", "share_above")
SEEDS = (1, 2, 3)

_CONSTANT_FEATURE_TOLERANCE = 1e-12


def cluster_patients(
    readings: DataFrame, n_clusters: int = 4, threshold: float = STANDARD_RULE.threshold
) -> DataFrame:
    """Return each patient's mean rate, standard deviation, fraction of rates above ``threshold``, and ``cluster_no``.

    Features are standardised, k-means is fitted once per seed, and the model with the lowest training cost is used.
    """
    rate = F.col("heart_rate")
    patients = materialize(
        filter_valid_readings(readings)
        .groupBy("patient_id")
        .agg(
            F.avg(rate).alias("mean_hr"),
            F.stddev_pop(rate).alias("sd_hr"),
            F.avg((rate > threshold).cast("int")).alias("share_above"),
        ),
        "patients",
    )
    means, stddevs = patients.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    standardised = [
        (F.col(feature) - mean) / stddev
        for feature, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not standardised:
        return patients.withColumn("cluster_no", F.lit(0))
    features_df = patients.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_no"
        ).fit(features_df)

    with ThreadPoolExecutor(len(SEEDS)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(readings.sparkSession)(fit_kmeans), seed
            )
            for seed in SEEDS
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
