"""Rebuild windows and alerts from an archive of tick files, in one batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.times import time_to_slot
from wardpulse.operators.alerts import to_alerts, round_for_alert_log, flag_alerts
from wardpulse.operators.windows import aggregate_by_slot, window_start
from wardpulse.settings import STANDARD_RULE, AlertRule
from wardpulse.sinks.csv_files import write_alert_log
from wardpulse.sources.lines import read_lines
from wardpulse.sources.ticks import first_landings, parse_tick_lines
from wardpulse.storage.outputs import resolve_latest_version, replace_output

WINDOWS_DIR = "windows"
ALERTS_DIR = "alerts"


def backfill(
    spark: SparkSession,
    archive: str | DataFrame,
    output_dir: str,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Write the Parquet table ``windows`` and the CSV log ``alerts`` under ``output_dir``, replacing existing output.

    No watermark is applied, so late readings that the streaming monitor dropped are included.

    Args:
        spark: The Spark session.
        archive: A path to JSON Lines files, or a DataFrame of their lines, which may include redelivered file names.
        output_dir: The output directory.
        rule: The window duration, threshold and required number of consecutive breaches.

    Returns:
        The window table, read back from the output.
    """
    lines_df = (
        first_landings(archive)
        if isinstance(archive, DataFrame)
        else read_lines(spark, archive, "tick files")
    )
    windows_df = flag_alerts(
        aggregate_by_slot(parse_tick_lines(lines_df), rule), rule
    ).select(
        "patient_id",
        window_start(rule).alias("window_start"),
        "avg_hr",
        "n",
        "is_breach",
        "is_alert",
    )
    with replace_output(spark, f"{output_dir}/{WINDOWS_DIR}") as staging_path:
        windows_df.write.parquet(staging_path)
    saved_windows_df = spark.read.schema(windows_df.schema).parquet(
        resolve_latest_version(spark, f"{output_dir}/{WINDOWS_DIR}")
    )
    alert_windows_df = saved_windows_df.filter("is_alert").withColumn(
        "slot", time_to_slot(F.col("window_start"), rule.window_seconds)
    )
    with replace_output(spark, f"{output_dir}/{ALERTS_DIR}") as staging_path:
        write_alert_log(
            round_for_alert_log(to_alerts(alert_windows_df, rule)), staging_path
        )
    return saved_windows_df
