"""CSV writers for readings and the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse import schemas
from wardpulse.functions.times import iso_text


def write_readings_csv(pooled_readings: DataFrame, path: str) -> None:
    """Write pooled readings as CSV with a header. ``row_idx`` preserves their order across files."""
    pooled_readings.select(*schemas.INDEXED_READINGS_CSV.names).write.csv(
        path, header=True
    )


def select_alert_log_fields(alerts: DataFrame) -> DataFrame:
    """Select the four alert log columns, formatting timestamps as UTC strings without an offset."""
    formatted_times = {
        name: iso_text(F.col(name), offset=False)
        for name in ("prev_window_start", "curr_window_start")
    }
    return alerts.withColumns(formatted_times).select(*schemas.ALERT.names)


def write_alert_log(alerts: DataFrame, path: str) -> None:
    """Write alerts as CSV. The header is written even if there are no alerts."""
    select_alert_log_fields(alerts).write.csv(path, header=True)
