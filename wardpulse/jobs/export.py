"""Export readings for the monitor as timestamped JSON Lines slices, followed by flush rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import schemas
from wardpulse.functions.times import time_to_tick, tick_time
from wardpulse.operators.series import align_series, build_flush_rows
from wardpulse.operators.windows import filter_with_key_and_time
from wardpulse.settings import STANDARD_GRID, TickGrid, require
from wardpulse.sinks.tick_files import publish_slices
from wardpulse.sources.csv_lines import has_row_index, parse_readings_csv
from wardpulse.sources.lines import read_lines
from wardpulse.storage.outputs import replace_output
from wardpulse.storage.scratch import cached, materialized

log = logging.getLogger(__name__)


def export_tick_files(
    spark: SparkSession,
    readings_csv: str | DataFrame,
    feed_dir: str,
    quarantine_dir: str | None = None,
    grid: TickGrid = STANDARD_GRID,
    max_ticks: int | None = None,
    slice_rows: int | None = None,
) -> int:
    """Truncate all patient series to a common length, align them to ``grid``, and publish them to ``feed_dir``.

    Args:
        spark: The Spark session.
        readings_csv: A path to readings CSV files, or a DataFrame of two-column CSV lines. Files whose header starts
            with ``row_idx`` are ordered by that column, and others by file name and line.
        feed_dir: The directory that the monitor watches.
        quarantine_dir: The directory for malformed lines. If omitted, a malformed line fails the job.
        grid: The base time, tick interval and flush row settings.
        max_ticks: The maximum number of readings to export per patient.
        slice_rows: The maximum number of readings per file.

    Returns:
        The number of ticks, excluding the flush rows.

    Raises:
        FileNotFoundError: If there is no CSV at the path.
        ValueError: If some of the files have ``row_idx`` and others do not.
    """
    lines = read_lines(spark, readings_csv, "readings CSV")
    is_indexed = isinstance(readings_csv, str) and has_row_index(lines)
    schema, order_col = (
        (schemas.INDEXED_READINGS_CSV, "row_idx")
        if is_indexed
        else (schemas.READINGS_CSV, "line_id")
    )
    bad_record = F.when(
        ~F.col("is_valid"), F.struct("line_id", "file_name", "line_text")
    )
    typed_rows = parse_readings_csv(lines, schema, strict=quarantine_dir is None)
    with materialized(
        typed_rows.select(
            order_col, "patient_id", "heart_rate", bad_record.alias("fault")
        ),
        "csv",
    ) as parsed:
        if quarantine_dir is not None:
            with replace_output(spark, quarantine_dir) as staging_dir:
                parsed.filter(F.col("patient_id").isNull()).select(
                    "fault.*"
                ).write.parquet(staging_dir)

        readings = parsed.filter(F.col("patient_id").isNotNull()).drop("fault")
        with cached(readings.groupBy("patient_id").count()) as patient_counts:
            n_ticks = _cap_ticks(
                patient_counts.agg(F.min("count")).first()[0] or 0, max_ticks
            )
            _publish_feed(
                align_series(readings, order_col, n_ticks, grid),
                patient_counts,
                n_ticks,
                feed_dir,
                grid,
                slice_rows,
            )
    return n_ticks


def export_pooled_readings(
    pooled: DataFrame,
    n_readings: int,
    n_patients: int,
    feed_dir: str,
    grid: TickGrid = STANDARD_GRID,
    max_ticks: int | None = None,
) -> int:
    """Like ``export_tick_files``, but for readings already assigned round-robin to patients 1 to ``n_patients``.

    Ticks and the common series length are derived from ``row_idx``, which avoids recounting or reindexing the rows.
    """
    n_ticks = _cap_ticks(n_readings // max(n_patients, 1), max_ticks)
    series = (
        pooled.filter(F.col("row_idx") < n_ticks * n_patients)
        .withColumn("tick", F.expr(f"row_idx div {max(n_patients, 1)}"))
        .withColumn("event_time", tick_time(F.col("tick"), grid))
    )
    _publish_feed(
        series,
        pooled.sparkSession.range(1, n_patients + 1).toDF("patient_id"),
        n_ticks,
        feed_dir,
        grid,
    )
    return n_ticks


def export_recorded_readings(
    readings: DataFrame, feed_dir: str, grid: TickGrid = STANDARD_GRID
) -> None:
    """Publish stored readings to ``feed_dir`` with their original event times, for replay through the monitor."""
    series = filter_with_key_and_time(readings).withColumn(
        "tick", time_to_tick(F.col("event_time"), grid)
    )
    tiebreaker_cols = [
        name
        for name in ("event_time", "reading_id", "origin")
        if name in readings.columns
    ]
    publish_slices(series, build_flush_rows(series, grid), feed_dir, tiebreaker_cols)


def _cap_ticks(n_ticks: int, max_ticks: int | None) -> int:
    require(max_ticks is None or max_ticks > 0, "max_ticks must be positive")
    return min(n_ticks, max_ticks or n_ticks)


def _publish_feed(
    series: DataFrame,
    patients: DataFrame,
    n_ticks: int,
    feed_dir: str,
    grid: TickGrid,
    slice_rows: int | None = None,
) -> None:
    flush_rows = build_flush_rows(
        patients, grid, last_time=tick_time(F.lit(n_ticks - 1), grid)
    )
    publish_slices(series, flush_rows, feed_dir, slice_rows=slice_rows)
    log.info(
        "Published %d ticks of %d seconds and a flush to %s",
        n_ticks,
        grid.tick_seconds,
        feed_dir,
    )
