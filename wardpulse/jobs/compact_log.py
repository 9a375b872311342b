"""Compact alert logs into one log, deduplicating replayed alerts and quarantining malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.operators.logged_alerts import deduplicate_alerts
from wardpulse.sinks.csv_files import write_alert_log
from wardpulse.sources.csv_lines import parse_alert_log
from wardpulse.sources.lines import read_lines
from wardpulse.storage.outputs import replace_output
from wardpulse.storage.scratch import materialize

ALERTS_DIR = "alerts"
MALFORMED_DIR = "torn"


def compact_alert_logs(
    spark: SparkSession, logs: str | DataFrame, output_dir: str
) -> DataFrame:
    """Write the latest record for each alert to ``output_dir/alerts``, and malformed lines to ``output_dir/torn``.

    Args:
        spark: The Spark session.
        logs: A path to alert logs, or a DataFrame of their lines.
        output_dir: The output directory. Existing output is replaced.

    Returns:
        The deduplicated alerts, with ``n_copies`` and ``has_conflict`` columns.
    """
    parsed_df = parse_alert_log(read_lines(spark, logs, "alert logs"))
    with replace_output(spark, f"{output_dir}/{MALFORMED_DIR}") as staging_path:
        parsed_df.filter("NOT is_valid").select(
            "line_id", "file_name", "line_text"
        ).write.parquet(staging_path)
    alerts_df = materialize(deduplicate_alerts(parsed_df.filter("is_valid")), "alerts")
    with replace_output(spark, f"{output_dir}/{ALERTS_DIR}") as staging_path:
        write_alert_log(alerts_df, staging_path)
    return alerts_df
