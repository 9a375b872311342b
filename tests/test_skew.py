"""Tests for salted joins on skewed keys, unique column names and array prefix scans."""

import operator

import pytest
from pyspark.sql import functions as F

from wardpulse.functions.arrays import prefix_scan
from wardpulse.operators.skew import salted_join, unique_column_name


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 6,000 rows: 50% with key 0 and 10% with a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 50)
    return spark.range(6000).withColumns({"key": key, "_salt": F.lit("kept")})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (77, "e")], "key int, label string"
    )
    salted_df = salted_join(lopsided, lookup_df, ["key"], F.col("id"), how)
    unsalted_df = lopsided.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert sorted(map(str, salted_df.collect())) == sorted(
        map(str, unsalted_df.collect())
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(50).withColumnRenamed("id", "key")
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        joined_df = salted_join(lopsided, lookup_df, ["key"], F.col("id"))
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    assert sum(partition_sizes) == 5400 and max(partition_sizes) < 2000


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        unique_column_name(
            "salt", spark.range(1).toDF("_SALT"), spark.range(1).toDF("_salt_")
        )
        == "_salt__"
    )


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4, 5, 8, 9, 100])
def test_prefix_scan_computes_running_sums(spark, length):
    values = F.slice(F.sequence(F.lit(1), F.lit(100)), 1, length)
    sums = spark.range(1).select(prefix_scan(values, operator.add)).first()[0]
    assert sums == [n * (n + 1) // 2 for n in range(1, length + 1)]
