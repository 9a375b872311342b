"""Tests that the partitioned ordering and timeline operators match a single sequential pass."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import at, rows_of, write_tables
from wardpulse.operators import ordering
from wardpulse.operators.ordering import with_running_aggregates, with_row_index
from wardpulse.operators.timeline import adjacent, aggregate_runs, with_neighbours
from wardpulse.plans import feed


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("key", ["key", None])
@pytest.mark.parametrize("seed", range(3))
def test_running_aggregates_match_sequential_scan(spark, tiny_blocks, key, seed):
    rng = random.Random(seed)
    sort_keys = rng.sample(range(-(2**61), 2**61), 300)
    rows = [
        (
            rng.choice("aaaaabcdeé"),
            sort_key,
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for sort_key in sort_keys
    ]
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda row: row[1]):
        preceding_values = values_by_key.setdefault(row[0] if key else None, [])
        expected.append(
            (*row, sum(preceding_values), max(preceding_values, default=None))
        )
        preceding_values.extend(value for value in row[2:] if value is not None)

    df = spark.createDataFrame(rows, "key string, place long, value long")
    result_df = with_running_aggregates(
        df,
        ["place"],
        key,
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
    )
    assert Counter(rows_of(result_df)) == Counter(expected)
    assert len(partition_sizes(result_df)) == 8


def test_row_index_sorts_by_struct_column(spark, tiny_blocks):
    sort_keys = [
        (file_name, line_no)
        for file_name in ("b", "a", "ab")
        for line_no in range(40, 0, -1)
    ]
    df = spark.createDataFrame(
        [(sort_key,) for sort_key in sort_keys],
        "place struct<file: string, line: long>",
    )
    indexed_rows = with_row_index(df, "number", ["place"]).collect()
    assert [(row.number, tuple(row.place)) for row in indexed_rows] == list(
        enumerate(sorted(sort_keys))
    )


def test_large_input_uses_more_ranges_than_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_RANGE_ROWS", 10_000)
    indexed_df = with_row_index(spark.range(400_000), "number", ["id"])
    assert 30 < len(partition_sizes(indexed_df)) < 50
    assert indexed_df.filter("number != id").isEmpty()


def test_duplicate_rows_do_not_skew_partitions(spark, tmp_path):
    duplicate_rows = [(1, 7, 80.0, at(0), at(5), 1)] * 60_000
    unique_rows = [(n, n % 50, 80.0, at(n), at(n), 1) for n in range(2, 60_000)]
    sequence_df = feed.patient_sequence(
        spark, write_tables(tmp_path, hr_readings=duplicate_rows + unique_rows)
    )
    assert max(partition_sizes(sequence_df)) < 25_000
    assert rows_of(
        sequence_df.filter("reading_id = 1").agg(
            F.count_distinct("tick"), F.max("tick")
        )
    ) == [(60_000, 59_999)]


@pytest.fixture(params=[0.3, 0.9, 1.0])
def slots(request):
    rng = random.Random(0)
    return [
        (key, slot)
        for key in (1, 2)
        for slot in range(-60, 60)
        if rng.random() <= request.param
    ]


def test_runs_are_merged_across_block_boundaries(spark, tiny_blocks, slots):
    expected = []
    for _, group in groupby(
        enumerate(slots), key=lambda item: (item[1][0], item[1][1] - item[0])
    ):
        run = [row for _, row in group]
        expected.append((*run[0], len(run), sum(slot for _, slot in run)))
    df = spark.createDataFrame(slots, "key long, slot long").withColumn(
        "total", F.col("slot")
    )
    assert rows_of(aggregate_runs(df, ["key"], {"total": F.sum})) == expected


@pytest.mark.parametrize("reach", [2, 20])
def test_neighbour_lookups_cross_block_boundaries(spark, tiny_blocks, slots, reach):
    def build_columns(window_spec):
        return {
            "near": F.count("*").over(window_spec.rangeBetween(-reach, 1)),
            "next": adjacent("slot", 1, window_spec),
        }

    df = spark.createDataFrame(slots, "key long, slot long")
    assert rows_of(
        with_neighbours(df, ["key"], build_columns, before=reach, after=1)
    ) == [
        (
            key,
            slot,
            sum((key, slot + offset) in slots for offset in range(-reach, 2)),
            slot + 1 if (key, slot + 1) in slots else None,
        )
        for key, slot in slots
    ]
