"""Physical plan checks for scalability: scan and shuffle counts, column pruning and predicate pushdown."""

import re

import pytest

from wardpulse.plans import alerting, feed, preparation, rule_review

# Maximum number of shuffles allowed in each query's final plan.
EXPECTED_SHUFFLES = {
    alerting.window_averages: 1,
    alerting.sustained_alerts: 2,
    alerting.alerts_by_rule: 2,
    alerting.breach_episodes: 3,
    alerting.patient_day_summary: 3,
    rule_review.alert_context: 2,
    rule_review.spike_driven_alerts: 2,
    rule_review.runs_broken_by_gaps: 2,
    rule_review.sliding_versus_tumbling: 3,
    rule_review.threshold_sweep: 4,
    feed.patient_sequence: 1,
    feed.resample_to_ticks: 2,
    feed.approx_period_profile: 1,
    feed.approx_heavy_senders: 1,
    preparation.pool_sheet_readings: 1,
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        query(spark, str(data_root / "sf0.01")).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_bounded_shuffles_and_no_bottlenecks(plan_of, query):
    plan = plan_of(query)
    assert steps(plan, "Scan parquet") - plan.count("monitor_rules.parquet") == 1
    assert 0 < steps(plan, "Exchange") <= EXPECTED_SHUFFLES[query]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


def test_alerts_plan_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(alerting.sustained_alerts)
    assert (
        "ReadSchema: struct<patient_id:bigint,heart_rate:double,event_time:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(patient_id), IsNotNull(event_time)]" in plan
