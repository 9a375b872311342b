"""Test that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_edge_case_tables, write_tables
from wardpulse.plans import feed


@pytest.fixture(scope="module", params=["sample", "borderline"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("tables"), **make_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def recorded(data_dir):
    return pd.read_parquet(f"{data_dir}/hr_readings.parquet").dropna(
        subset="patient_id"
    )


def assert_quantiles(values, estimates, tolerance):
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (quantile + tolerance) * len(values)
        assert (values <= estimate).sum() >= (quantile - tolerance) * len(values)


def to_indexed_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols), verify_integrity=True)


def test_period_profile(spark, data_dir, recorded):
    profile = to_indexed_pandas(
        feed.approx_period_profile(spark, data_dir), "grain", "period_start"
    )
    valid_readings = recorded[np.isfinite(recorded.heart_rate)]
    periods = {
        (grain, start): group
        for grain, freq in (("hour", "h"), ("day", "D"))
        for start, group in valid_readings.groupby(
            valid_readings.event_time.dt.floor(freq)
        )
    }
    assert set(profile.index) == set(periods)
    for row in profile.itertuples():
        rates = periods[row.Index].heart_rate
        n_patients = periods[row.Index].patient_id.nunique()
        assert (row.n_readings, row.pct_above) == (
            len(rates),
            pytest.approx(100 * (rates > 100).mean()),
        )
        assert abs(row.n_patients - n_patients) <= max(2, 0.05 * n_patients)
        assert_quantiles(rates, {0.5: row.median_hr, 0.95: row.p95_hr}, 0.01)


def test_patient_quantiles(spark, data_dir, recorded):
    quantiles = to_indexed_pandas(
        feed.approx_patient_quantiles(spark, data_dir), "patient_id"
    )
    rates = dict(
        iter(
            recorded[np.isfinite(recorded.heart_rate)].groupby("patient_id").heart_rate
        )
    )
    assert quantiles.n_readings.to_dict() == {
        patient: len(patient_rates) for patient, patient_rates in rates.items()
    }
    for row in quantiles.itertuples():
        assert_quantiles(
            rates[row.Index].to_numpy(),
            {0.05: row.p05_hr, 0.5: row.median_hr, 0.95: row.p95_hr},
            0.01,
        )


def test_arrival_delay(spark, data_dir, recorded):
    hourly_stats = to_indexed_pandas(
        feed.approx_arrival_delay(spark, data_dir), "hour_start"
    )
    timestamped = recorded.dropna(subset="event_time")
    delay_seconds = (
        (timestamped.received_at - timestamped.event_time)
        // pd.Timedelta(microseconds=1)
        / 1e6
    )
    delays_by_hour = dict(
        iter(delay_seconds.groupby(timestamped.received_at.dt.floor("h")))
    )
    assert set(hourly_stats.index) == set(delays_by_hour)
    for row in hourly_stats.itertuples():
        delays = delays_by_hour[row.Index]
        assert (row.n_readings, row.n_over_240) == (len(delays), (delays > 240).sum())
        assert_quantiles(
            delays,
            {0.5: row.p50_seconds, 0.95: row.p95_seconds, 0.99: row.p99_seconds},
            0.002,
        )


def test_heavy_senders(spark, data_dir, recorded):
    reported = to_indexed_pandas(
        feed.approx_heavy_senders(spark, data_dir), "delivery_no", "patient_id"
    )
    counts = recorded.groupby(["delivery_no", "patient_id"]).size()
    totals = recorded.groupby("delivery_no").size()
    shares = counts / totals
    assert (
        set()
        < set(shares[shares >= 0.02].index)
        <= set(reported.index)
        <= set(shares[shares >= 0.01].index)
    )
    for row in reported.itertuples():
        assert row.n_delivery == totals[row.Index[0]]
        assert abs(row.est_readings - counts[row.Index]) <= 0.01 * row.n_delivery
