"""Queries that transform workbooks, sheet rows and readings CSV files into a timestamped feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardpulse.jobs import export, prepare
from wardpulse.operators import pooling, profiles, series
from wardpulse.sinks.tick_files import read_slices
from wardpulse.sources import workbooks
from wardpulse.sources.csv_lines import parse_readings_csv, read_pooled_readings
from wardpulse.sources.tables import load_lines, load_readings, load_table, with_origin
from wardpulse.storage.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workbook row's patient number, heart rate and source, and report unreadable workbooks."""
    cells_df = materialize(
        workbooks.extract_cells(load_table(spark, data_dir, "source_workbooks")),
        "cells",
    )
    workbooks.report_unreadable_workbooks(
        cells_df, create_scratch_folder(spark, "unread")
    )
    return workbooks.filter_numeric_rows(cells_df)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation status and rejection reason, if any."""
    cells_df = workbooks.extract_cells(load_table(spark, data_dir, "source_workbooks"))
    return workbooks.validate_workbooks(cells_df).drop("file_name", "missing_headers")


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the workbooks and read back the resulting readings CSV."""
    workbooks_df = load_table(spark, data_dir, "source_workbooks")
    result = prepare.prepare_readings(
        spark, workbooks_df, create_scratch_folder(spark, "prepare")
    )
    return read_pooled_readings(spark, result.readings_path)


def sheet_rate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, missing and invalid heart rate cells per source file."""
    return pooling.count_rate_cells(load_table(spark, data_dir, "sheet_rows"))


def pool_sheet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extracted sheet rows, index them consecutively and assign them round-robin to the patient pool."""
    return prepare.pool_sheet_rows(
        load_table(spark, data_dir, "sheet_rows"),
        create_scratch_folder(spark, "bad-rates"),
    )


def pooled_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the readings CSV files into typed columns, flagging invalid lines."""
    parsed_df = parse_readings_csv(load_lines(spark, data_dir, "pooled_csv_lines"))
    return parsed_df.select("line_id", "patient_id", "heart_rate", "is_valid")


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the readings CSV profile: reading and patient counts, mean rate and percent above threshold."""
    profile_df = materialize(
        profiles.profile_readings(pooled_csv_scan(spark, data_dir).filter("is_valid")),
        "profile",
    )
    log.info(profiles.format_profile(profile_df.first()))
    return profile_df


def series_alignment_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV readings dropped per patient when all series are truncated to the shortest."""
    return series.compute_alignment_loss(
        materialize(pooled_csv_scan(spark, data_dir).filter("is_valid"), "csv")
    )


def export_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings CSV files as JSON slices with flush rows and read them back."""
    export_dir = create_scratch_folder(spark, "export")
    lines_df = load_lines(spark, data_dir, "pooled_csv_lines")
    export.export_tick_files(
        spark, lines_df, f"{export_dir}/feed", f"{export_dir}/quarantine"
    )
    return read_slices(spark, f"{export_dir}/feed").select(
        "patient_id", "tick", "heart_rate", "event_time"
    )


def export_reading_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recorded readings as JSON slices with flush rows, preserving event times, and read them back."""
    export_dir = create_scratch_folder(spark, "export")
    export.export_recorded_readings(
        with_origin(load_readings(spark, data_dir)), export_dir
    )
    return read_slices(spark, export_dir).select(
        "tick", "patient_id", "heart_rate", "event_time_text", "is_flush"
    )
