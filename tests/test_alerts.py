"""Test batch evaluation of the alert rule against hand-computed results."""

import pytest

from tests.builders import readings, rows_of
from tests.cases import EDGE_ALERTS, EDGE_READINGS
from wardpulse import AlertRule, SeriesColumns
from wardpulse.operators import alerts, lateness, notifications, review, series, tuning


def breaches(patient_id, windows, rate=110):
    return [(patient_id, rate, 120 * window) for window in windows]


def test_alert_rule_edge_cases(spark):
    assert (
        rows_of(alerts.sustained_alerts(readings(spark, EDGE_READINGS))) == EDGE_ALERTS
    )


def test_longer_runs_report_their_first_window(spark):
    alerts_df = alerts.sustained_alerts(
        readings(spark, EDGE_READINGS), AlertRule(consecutive=3)
    )
    assert rows_of(alerts_df) == [(5, 0, 240, 112.0), (5, 120, 360, 113.0)]


def test_supports_custom_column_names(spark):
    df = readings(spark, EDGE_READINGS).selectExpr(
        "patient_id AS bed", "heart_rate AS pulse", "event_time AS t"
    )
    alerts_df = alerts.sustained_alerts(
        df, columns=SeriesColumns("bed", "pulse", "t", "mean")
    )
    assert alerts_df.columns == [
        "bed",
        "prev_window_start",
        "curr_window_start",
        "mean",
    ]
    assert rows_of(alerts_df) == EDGE_ALERTS


def test_fixed_point_average_equal_to_threshold_does_not_breach(spark):
    rates = [100.01, 100.02, 100.04, 99.93]
    df = readings(
        spark,
        [(1, rate, start + n) for start in (0, 120) for n, rate in enumerate(rates)],
    )
    assert rows_of(alerts.sustained_alerts(df, AlertRule(decimals=2))) == []
    assert rows_of(
        alerts.sustained_alerts(df, AlertRule(threshold=99.999999, decimals=2))
    ) == [(1, 0, 120, 100.0)]


def test_long_episode_is_counted_once_with_earliest_peak(spark, tiny_blocks):
    rows = (
        breaches(1, range(100)) + breaches(1, [30, 80], rate=150) + breaches(1, [101])
    )
    assert rows_of(alerts.find_breach_episodes(readings(spark, rows))) == [
        (1, 0, 12_000, 100, 130.0, 3600, 11_300 / 102)
    ]


@pytest.mark.parametrize("cooldown", [1, 500, 600, 3000])
def test_notifications_match_sequential_cooldown_reference(
    spark, tiny_blocks, cooldown
):
    windows = [
        window for window in range(200) if window % 13 != 5 and not 90 < window < 110
    ]
    expected = []
    for start in (120 * window for window in windows if window - 1 in windows):
        if expected and start - expected[-1][1] < cooldown:
            expected[-1][2] += 1
        else:
            expected.append([1, start, 0])
    sent_df = notifications.build_alert_notifications(
        readings(spark, breaches(1, windows)), cooldown_seconds=cooldown
    )
    assert rows_of(sent_df) == [tuple(row) for row in expected]


def test_only_windows_without_valid_data_count_as_gaps(spark):
    gaps_df = review.find_runs_broken_by_gaps(readings(spark, EDGE_READINGS))
    assert rows_of(gaps_df) == [
        (4, 0, 240, 1, 1, 130.0),
        (9, 0, 240, 1, 0, 110.0),
        (10, 0, 240, 1, 0, 110.0),
    ]


def test_artifact_in_either_window_can_trigger_alert(spark):
    df = readings(
        spark,
        [
            (1, 200, 0),
            (1, 80, 30),
            (1, 110, 120),
            (1, 200, 130),
            (1, 110, 240),
            (1, 200, 360),
        ],
    )
    artifacts_df = df.filter("heart_rate = 200")
    alerts_df = review.find_artifact_driven_alerts(df, artifacts_df.union(artifacts_df))
    assert rows_of(alerts_df) == [(1, 120, 2, 155.0, 110.0), (1, 360, 1, 200.0, None)]


def test_resampling_forward_fills_for_under_two_minutes(spark):
    ticks_df = series.resample_to_ticks(
        readings(spark, [(1, 60, 0), (1, 61, 0), (1, 70, 150.5), (1, 80, 210)])
    )
    assert [row[1:3] for row in rows_of(ticks_df)] == [
        *((tick, 61) for tick in (0, 30, 60, 90)),
        (180, 70),
        *((tick, 80) for tick in (210, 240, 270, 300)),
    ]


def test_sweep_accepts_fractional_thresholds(spark):
    df = readings(spark, breaches(1, range(3), rate=93) + breaches(2, [0], rate=120))
    assert rows_of(tuning.sweep_thresholds(df, [100, 92.5], max_consecutive=2)) == [
        (92.5, 1, 2, 4, 2),
        (92.5, 2, 1, 2, 1),
        (100, 1, 1, 1, 1),
        (100, 2, 0, 0, 0),
    ]


def test_late_readings_are_attributed_to_the_skewed_clock(spark):
    df = readings(
        spark, [(9, 70, 1000), (8, 70, 20)], [(1, 70, 1), (2, 70, 2), (3, 70, -5000)]
    )
    assert rows_of(lateness.compute_clock_skew_impact(df)) == [
        (8, 1, 19.0, 0),
        (9, 1, 999.0, 2),
    ]
