"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import at, readings, rows_of
from wardpulse.models import artifacts, clusters, early_warning
from wardpulse.operators.alerts import sustained_alerts
from wardpulse.plans import shared_sql
from wardpulse.sources.tables import load_readings, load_table

DAY = 86_400

FINITE_READINGS_CTE = f"WITH {shared_sql.READINGS_CTE}, finite AS (SELECT * FROM readings WHERE isfinite(heart_rate))"
IS_TEST = "s >= epoch(TIMESTAMP '2026-06-15') AS is_test"
ADJACENT_WINDOWS_CTE = f"""{FINITE_READINGS_CTE}, {shared_sql.windows_cte("finite")},
neighboured AS (
    SELECT w.*, {shared_sql.at("w.s")} AS window_start, w.{IS_TEST}, prev.is_breach AS follows_breach,
           next.avg_hr AS next_avg_hr, coalesce(next.is_breach, false) AS became_alert
    FROM windows w LEFT JOIN windows prev ON prev.patient_id = w.patient_id AND prev.s = w.s - 120
    LEFT JOIN windows next ON next.patient_id = w.patient_id AND next.s = w.s + 120
)"""


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return str(data_root / request.param)


def compute_roc_auc(labels, scores):
    assert scores.between(0, 1).all()
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    "model", [early_warning.next_window_forecast, early_warning.breach_continuation]
)
def test_future_readings_do_not_leak_into_predictions(spark, data_root, model):
    def predict_before_cutoff(df):
        result_df = model(df)
        return result_df.where(F.col("window_start") < cutoff).select(
            "patient_id", "window_start", result_df.columns[-1]
        )

    readings_df = load_readings(spark, str(data_root / "sf0.01"))
    cutoff = F.lit(at(1.5 * DAY))
    full = rows_of(predict_before_cutoff(readings_df))
    truncated = rows_of(
        predict_before_cutoff(readings_df.where(F.col("event_time") < cutoff))
    )
    np.testing.assert_allclose(full, truncated, atol=1e-6)


def test_held_out_labels_do_not_leak_into_scores(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    readings_df = load_readings(spark, data_dir)
    labels_df = load_table(spark, data_dir, "artifact_labels")
    train_labels_df = labels_df.join(
        readings_df.where(F.col("event_time") < F.lit(at(DAY))),
        "reading_id",
        "left_semi",
    )
    score_dfs = [
        artifacts.score_artifacts(readings_df, df).select("reading_id", "score")
        for df in (labels_df, train_labels_df)
    ]
    np.testing.assert_allclose(*map(rows_of, score_dfs), atol=1e-6)


@pytest.mark.parametrize(
    ("rates", "n_clusters"), [([80], 1), ([80, 80], 1), ([80, 120, 120], 2)]
)
def test_clustering_handles_fewer_profiles_than_clusters(spark, rates, n_clusters):
    clusters_df = clusters.cluster_patients(
        readings(
            spark, [(patient_id, rate, 0) for patient_id, rate in enumerate(rates)]
        )
    )
    assert (
        clusters_df.count(),
        clusters_df.select("cluster_no").distinct().count(),
    ) == (len(rates), n_clusters)
