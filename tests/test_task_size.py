"""Tests that task count scales with input size while task size stays bounded."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tests.builders import at, readings, rows_of, write_tables
from wardpulse import session
from wardpulse.jobs import deliveries
from wardpulse.models import artifacts
from wardpulse.operators import review
from wardpulse.operators.rules import detect_alerts_by_rule
from wardpulse.operators.skew import join_lookup_table
from wardpulse.plans import feed, stored_tables
from wardpulse.sources.tables import load_readings
from wardpulse.storage import scratch
from wardpulse.streaming import replay

RULE_SCHEMA = "rule_id long, window_seconds int, threshold double, consecutive int"
N_PATIENTS = 40
N_TICKS = 20


@pytest.fixture
def n_tasks(spark, monkeypatch):
    """Limit rows per task to one patient's row count and return the expected task count for the ``ward`` data."""
    monkeypatch.setattr(session, "TASK_ROWS", N_TICKS, raising=False)
    return max(N_PATIENTS, spark.sparkContext.defaultParallelism)


@pytest.fixture
def ward(tmp_path):
    """Return a data directory of synthetic readings: 110 bpm every 30 seconds for each patient."""
    rows = [
        (n, n // N_TICKS, 110.0, at(n % N_TICKS * 30), at(600), 1)
        for n in range(N_PATIENTS * N_TICKS)
    ]
    return write_tables(tmp_path, hr_readings=rows)


@pytest.fixture
def tasks_after_scan(capsys):
    """Return a function that lists the repartition count after each scan of ``column``.

    An entry is None if the scan is aggregated, sorted or shuffled without being explicitly repartitioned first.
    """

    def get_partition_counts(df, column):
        df.explain()
        *plans_above_scans, _ = re.split(
            rf"FileScan parquet \[[^\]]*\b{column}#", capsys.readouterr().out
        )
        first_operators = (
            re.findall(r"(?:Aggregate\(|Sort \[|Exchange ).*", plan)[-1]
            for plan in plans_above_scans
        )
        matches = (
            re.search(r"(\d+)\), REPARTITION_BY_NUM", operator)
            for operator in first_operators
        )
        return [match and int(match[1]) for match in matches]

    return get_partition_counts


def test_frozen_sensor_runs_repartitions_before_grouping(
    spark, ward, n_tasks, tasks_after_scan
):
    runs_df = feed.frozen_sensor_runs(spark, ward)
    assert tasks_after_scan(runs_df, "heart_rate") == [n_tasks]
    assert rows_of(runs_df) == [
        (patient_id, 0, 570, 110.0, N_TICKS) for patient_id in range(N_PATIENTS)
    ]


def test_detect_alerts_by_rule_repartitions_before_averaging(
    spark, ward, n_tasks, tasks_after_scan
):
    alerts_df = detect_alerts_by_rule(
        load_readings(spark, ward),
        spark.createDataFrame([(1, 300, 100.0, 2)], RULE_SCHEMA),
    )
    assert tasks_after_scan(alerts_df, "heart_rate") == [n_tasks]
    assert rows_of(alerts_df) == [
        (1, patient_id, 0, 300, 110.0) for patient_id in range(N_PATIENTS)
    ]


def test_multi_hour_window_weights_readings_equally(spark):
    readings_df = readings(
        spark,
        [(1, 90, 0), (1, 120, 3600), (1, 120, 3630), (1, None, 7200), (2, None, 0)],
    )
    alerts_df = detect_alerts_by_rule(
        readings_df, spark.createDataFrame([(1, 10_800, 100.0, 1)], RULE_SCHEMA)
    )
    assert rows_of(alerts_df) == [(1, 1, 0, 0, 110.0)]


def test_feed_quality_repartitions_before_detecting_duplicates(
    spark, ward, n_tasks, tasks_after_scan
):
    hourly_quality_df = feed.feed_quality(spark, ward)
    assert tasks_after_scan(hourly_quality_df, "reading_id") == [n_tasks]
    assert rows_of(hourly_quality_df) == [(0, N_PATIENTS * N_TICKS, 0, 0, 0, 0, 0, 0)]


@pytest.fixture
def unheld_readings(spark, tmp_path, monkeypatch):
    """Return two interleaved deliveries in a single partition.

    The task fails if it buffers all rows, i.e. no scratch file appears before the input is exhausted.
    """
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))

    def await_first_file(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not any(tmp_path.rglob("part-*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError(
                    "The task holds all of its rows before it writes any"
                )
            time.sleep(0.1)

    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id AS patient_id",
        "timestamp_seconds(id) AS event_time",
        "int(id % 2) AS delivery_no",
    )
    return df.mapInArrow(await_first_file, df.schema)


def test_split_deliveries_writes_without_buffering_all_rows(unheld_readings):
    with deliveries.split_deliveries(unheld_readings) as loads:
        assert [(load.number, load.readings.count()) for load in loads] == [
            (0, 50_000),
            (1, 50_000),
        ]


def test_stored_table_is_repartitioned_before_deduplicating_versions(
    spark, ward, n_tasks, tasks_after_scan
):
    latest_df = stored_tables.reading_corrections_upsert(spark, ward)
    assert tasks_after_scan(latest_df, "n_versions") == [n_tasks]
    assert rows_of(latest_df.groupBy("n_versions").agg(F.count("*"))) == [
        (1, N_PATIENTS * N_TICKS)
    ]


def test_replay_writes_batches_without_buffering_all_rows(unheld_readings):
    with replay.by_delivery(unheld_readings) as replay_feed:
        assert replay_feed.n_batches == 2


@pytest.fixture
def stored_features(monkeypatch):
    """Capture the feature DataFrames built by artifact scoring before they are materialized."""
    captured_dfs = []

    def capture_and_materialize(df, label):
        captured_dfs.append(df)
        return scratch.materialize(df, label)

    monkeypatch.setattr(artifacts, "materialize", capture_and_materialize)
    return captured_dfs


def test_labels_are_grouped_with_readings_without_a_join(
    spark, stored_features, capsys
):
    readings_df = readings(
        spark, [(1, 80, 30 * n) for n in range(6)] + [(1, None, 180)]
    )
    readings_df = readings_df.withColumn("reading_id", F.nullif("reading_id", F.lit(5)))
    matched_labels = [
        (0, True),
        (0, None),
        (1, False),
        (1, False),
        (2, True),
        (2, False),
        (3, None),
    ]
    unmatched_labels = [(None, True), (6, True), (7, True)]
    labels_df = spark.createDataFrame(
        matched_labels + unmatched_labels, "reading_id long, is_artifact boolean"
    )
    scored_df = (
        artifacts.score_artifacts(readings_df.union(readings_df), labels_df)
        .orderBy("reading_id")
        .select("reading_id", "label")
    )
    assert scored_df.collect() == [
        (None, None),
        (0, True),
        (1, False),
        (2, None),
        (3, None),
        (4, None),
    ]
    stored_features[0].explain()
    assert not re.search(r"Join \[reading_id#", capsys.readouterr().out)


@pytest.fixture(params=[scratch.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run the test once with a broadcast lookup join and once with a shuffle join."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", request.param)


def test_find_artifact_driven_alerts_repartitions_before_averaging(
    spark, ward, n_tasks, tasks_after_scan, either_join
):
    readings_df = load_readings(spark, ward)
    alerts_df = review.find_artifact_driven_alerts(
        readings_df, readings_df.filter("reading_id BETWEEN 3 AND 7")
    )
    # The first scan feeds the window aggregation. Any other heart_rate scan only samples readings to detect hot keys.
    assert tasks_after_scan(alerts_df, "heart_rate")[0] == n_tasks
    assert tasks_after_scan(alerts_df, "reading_id").count(n_tasks) == 2
    assert rows_of(alerts_df) == [(0, 120, 5, 110.0, None), (0, 240, 4, 110.0, 110.0)]


def test_lookup_join_with_task_count_spreads_hot_key(spark, either_join):
    skewed_df, lookup_df = (
        spark.range(n, numPartitions=1).withColumn("key", F.floor(F.col("id") / n))
        for n in (6000, 1)
    )
    joined_df = join_lookup_table(
        skewed_df, lookup_df.select("key"), ["key"], F.col("id"), "left", n_tasks=20
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000
