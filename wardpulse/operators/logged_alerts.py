"""Deduplicate and rank alerts read from logs, which may contain duplicates after a crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.times import utc_date


def deduplicate_alerts(logged_alerts: DataFrame) -> DataFrame:
    """Return the latest record of each alert by ``line_id``, with its number of copies and whether they conflict."""
    conflicts = {
        name: F.min(name) != F.max(name) for name in ("prev_window_start", "avg_hr")
    }
    return (
        logged_alerts.groupBy("patient_id", "curr_window_start")
        .agg(
            *(F.max_by(name, "line_id").alias(name) for name in conflicts),
            F.count("*").alias("n_copies"),
            (conflicts["prev_window_start"] | conflicts["avg_hr"]).alias(
                "has_conflict"
            ),
        )
        .select(
            "patient_id",
            "prev_window_start",
            "curr_window_start",
            "avg_hr",
            "n_copies",
            "has_conflict",
        )
    )


def get_top_alerting_patients(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` patients per UTC date, ranked by number of alerts and then by peak average.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole day's patients.
    """
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("n_alerts"), F.desc("peak_avg_hr"), "patient_id"
    )
    return (
        alerts.groupBy(
            utc_date(F.col("curr_window_start")).alias("alert_date"), "patient_id"
        )
        .agg(F.count("*").alias("n_alerts"), F.max("avg_hr").alias("peak_avg_hr"))
        .select(
            "alert_date",
            F.row_number().over(rank_window).alias("place"),
            "patient_id",
            "n_alerts",
            "peak_avg_hr",
        )
        .filter(F.col("place") <= top_n)
    )
