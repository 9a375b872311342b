"""Test numeric, timestamp and message expressions against their plain Python equivalents."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at
from wardpulse import AlertRule, TickGrid
from wardpulse.functions import messages, numbers, times


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"x": values}))
    return df.select(column_fn(F.col("x"))).toArrow()[0].to_pylist()


def test_round_scaled_and_round_exact_differ_on_near_ties(spark):
    values = [100.125, 100.115, 100.025, 100.035, 100.005]
    assert evaluate(spark, numbers.round_scaled, values) == [
        100.12,
        100.12,
        100.02,
        100.04,
        100.0,
    ]
    assert evaluate(spark, numbers.round_exact, values) == [
        100.12,
        100.11,
        100.03,
        100.03,
        100.0,
    ]


def test_rounding_matches_python_and_numpy_on_thousandths_and_adjacent_floats(spark):
    thousandths = np.arange(-20_000, 200_000) / 1000
    values = np.concatenate(
        [thousandths, np.nextafter(thousandths, 999), np.nextafter(thousandths, -999)]
    ).tolist()
    assert evaluate(spark, numbers.round_exact, values) == [
        round(value, 2) for value in values
    ]
    assert evaluate(spark, numbers.round_scaled, values) == np.round(values, 2).tolist()


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=50, max_size=200), st.integers(0, 2))
def test_format_fixed_point_matches_python_formatting(spark, values, decimals):
    values = [
        *values,
        0.005,
        0.05,
        -0.001,
        -0.0,
        0.5,
        1234567.125,
        math.inf,
        -math.inf,
        math.nan,
    ]
    formatted = evaluate(
        spark, lambda x: numbers.format_fixed_point(x, decimals), values
    )
    assert formatted == [f"{value:.{decimals}f}" for value in values]


def test_exceeds_is_strict_and_false_for_nan_and_null(spark):
    values = [100.0, math.nextafter(100, 101), math.inf, math.nan, None]
    assert evaluate(spark, lambda x: numbers.exceeds(x, 100.0), values) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_decimals_are_parsed_strictly(spark):
    good = {"72": 72.0, " +8.07E+01 ": 80.7, "-.5": -0.5, "5.": 5.0}
    bad = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "72,5",
        "88 bpm",
        "0x1p3",
        "7d",
        "7\n",
        "\t7",
        "٧",
        "1_0",
        ".",
        None,
    ]
    assert evaluate(spark, numbers.parse_decimal, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_parse_whole_number_preserves_precision(spark):
    cases = {
        "9007199254740993": 9007199254740993,
        " 1.2e3 ": 1200,
        "7.0": 7,
        "7.5": None,
        "1e30": None,
        "x": None,
    }
    cases |= {"9007199254740993.0": 9007199254740993, "9223372036854775808": None}
    assert evaluate(spark, numbers.parse_whole_number, list(cases)) == list(
        cases.values()
    )


def test_timestamps_format_as_utc_and_round_trip(spark):
    rng = random.Random(0)
    # The second timestamp falls in the daylight saving gap of the test session's time zone.
    timestamps = [
        at(0),
        datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc),
        at(0.5),
        at(-1e-6),
    ]
    timestamps += [
        at(0) + timedelta(microseconds=rng.randrange(-(10**16), 10**16))
        for _ in range(500)
    ]
    formatted = evaluate(spark, times.iso_text, timestamps)
    assert formatted == [ts.isoformat() for ts in timestamps]
    assert evaluate(spark, times.parse_iso_time, formatted) == timestamps
    assert evaluate(spark, times.clock_text, timestamps) == [
        f"{ts:%H:%M:%S}" for ts in timestamps
    ]
    assert evaluate(spark, times.utc_date, timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate(
            spark,
            lambda text: times.ntz_to_utc_timestamp(text.cast("timestamp_ntz")),
            formatted,
        )
        == timestamps
    )


def test_parse_iso_time_requires_complete_valid_date(spark):
    good = [
        "2026-06-14T00:00:00",
        "2026-06-14T00:00:00Z",
        "2026-06-13T18:30:00-05:30",
        "2026-06-14 02:00:00+0200",
    ]
    good += [
        "2026-06-14",
        "2026-06-14T00:00",
        "2026-06-14T01:00+01",
        "2026-06-14T00:00:00.000000999Z",
    ]
    bad = [
        "2026",
        "2026-06",
        "2026-02-30T00:00:00",
        "2026-06-14T25:00:00",
        "14/06/2026 08:00",
        "now",
        "1781395200",
    ]
    assert evaluate(spark, times.parse_iso_time, good + bad) == [at(0)] * len(good) + [
        None
    ] * len(bad)


def test_ticks_round_down_before_and_after_base_time(spark):
    timestamps = [at(-1e-6), at(0), at(29.999999), at(30)]
    assert evaluate(spark, lambda x: times.time_to_tick(x, TickGrid()), timestamps) == [
        -1,
        0,
        0,
        1,
    ]


def test_report_lines_are_padded_but_never_truncated(spark):
    rows = [(3, 99.5, False), (12345, 1234.565, True), (-1, None, False)]
    windows_df = spark.createDataFrame(
        rows, "patient_id long, avg_hr double, is_breach boolean"
    ).withColumns({"window_start": F.lit(at(-120)), "window_end": F.lit(at(0))})
    assert [
        line for (line,) in windows_df.select(messages.format_window_line()).collect()
    ] == [
        "  patient  3 | window 23:58:00-00:00:00 | avg HR  99.50 bpm",
        "  patient 12345 | window 23:58:00-00:00:00 | avg HR 1234.57 bpm  <-- HIGH",
        "  patient -1 | window 23:58:00-00:00:00 | avg HR    nan bpm",
    ]


def test_alert_message_uses_rule_parameters(spark):
    message = messages.format_alert_message(
        AlertRule(threshold=92.5, consecutive=4), F.lit(at(0)), F.lit(at(360))
    )
    assert spark.sql("SELECT 7 AS patient_id, 100.25D AS avg_hr").select(
        message
    ).first()[0] == (
        "  *** CLINICAL ALERT *** patient 7: avg HR > 92.5 bpm in 4 consecutive windows (00:00-00:06), "
        "latest avg 100.2 bpm"
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: AlertRule(window_seconds=0),
        lambda: AlertRule(watermark_seconds=-1),
        lambda: AlertRule(consecutive=0),
        lambda: TickGrid(base_time=datetime(2026, 6, 14)),
        lambda: TickGrid(flush_gap_seconds=359).check_flush(AlertRule()),
    ],
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError):
        build()
