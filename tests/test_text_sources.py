"""Tests for the CSV and JSON Lines sources. All malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from tests.builders import at, lines, rows_of
from wardpulse import schemas
from wardpulse.sources.csv_lines import parse_alert_log, parse_readings_csv
from wardpulse.sources.lines import read_lines


def decode(line):
    """Parse a reading from a line with Python's JSON parser, as a reference implementation."""
    try:
        fields = json.loads(line)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None
    patient_id, heart_rate, event_time = map(fields.get, schemas.READING.names)
    try:
        event_time = datetime.fromisoformat(event_time)
        event_time = (
            event_time if event_time.tzinfo else event_time.replace(tzinfo=timezone.utc)
        )
    except (TypeError, ValueError):
        event_time = None
    return (
        (
            patient_id
            if type(patient_id) is int and -(2**63) <= patient_id < 2**63
            else None
        ),
        (
            float(heart_rate)
            if type(heart_rate) in (int, float) and not math.isinf(heart_rate)
            else None
        ),
        event_time and (event_time - at(0)).total_seconds(),
    )


def test_csv_parser_rejects_partially_valid_lines(spark):
    valid = ["1,80", '"2","92.5"\r', " 3 , 1.01e2 "]
    skipped = ["patient_id,heart_rate", "", "  \r"]
    invalid = [
        "4,",
        ",80",
        "4",
        "4,80,5",
        "4,nan",
        "4.0,80",
        f"{2**63},80",
        '"4,80',
        "Patient_id,heart_rate",
    ]
    parsed_df = parse_readings_csv(lines(spark, valid + skipped + invalid))
    expected = [
        (1, 80.0, True),
        (2, 92.5, True),
        (3, 101.0, True),
        *[(None, None, False)] * len(invalid),
    ]
    assert rows_of(parsed_df.select("patient_id", "heart_rate", "is_valid")) == expected


def test_strict_mode_fails_on_invalid_line_regardless_of_projection_or_filter(spark):
    assert (
        parse_readings_csv(
            lines(spark, ["patient_id,heart_rate", "1,80", ""]), strict=True
        ).count()
        == 1
    )
    parsed_df = parse_readings_csv(lines(spark, ["1,80", "2,88 bpm"]), strict=True)
    for df in (parsed_df, parsed_df.filter("is_valid")):
        with pytest.raises(PySparkException, match="Invalid CSV line: 2,88 bpm"):
            df.count()


def test_truncated_alert_lines_are_invalid(spark):
    full_line = "3,2026-06-14T00:00:00,2026-06-14T00:02:00,1"
    parsed_df = parse_alert_log(
        lines(spark, [full_line[:length] for length in range(len(full_line) + 1)])
    )
    assert rows_of(parsed_df.filter("is_valid").select(*schemas.ALERT.names)) == [
        (3, 0, 120, 1.0)
    ]


def test_line_ids_preserve_order_across_file_splits(spark, tmp_path):
    for name in ("b", "a"):
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(3000))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 4
        line_texts = [row.line_text for row in sorted(lines_df.collect())]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert line_texts == [
        f"{name}{line_no}" for name in "ab" for line_no in range(3000)
    ]
