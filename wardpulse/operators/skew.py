"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.session import get_shuffle_partitions
from wardpulse.storage.scratch import is_small

# Hot keys are detected from a 1-in-SAMPLE_EVERY sample and split into salt buckets of about ROWS_PER_SALT rows.
SAMPLE_EVERY = 16
ROWS_PER_SALT = 128

# Only the most frequent keys are salted: any other key has less than a quarter of an average partition's rows.
HOT_KEYS_PER_PARTITION = 4


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a stored lookup table, using a broadcast join if the table is small and ``salted_join`` otherwise.

    If ``n_tasks`` is set, both strategies repartition ``df`` into that many partitions, which also bounds the
    input per task of a downstream aggregation.
    """
    if is_small(lookup_df):
        partitioned_df = (
            df.repartition(n_tasks, *join_keys, salt_source) if n_tasks else df
        )
        return partitioned_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_source, how, n_tasks=n_tasks)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
    sampled: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join like ``df.join(lookup_df, join_keys, how)``, salting hot keys to spread their rows across partitions.

    Args:
        df: The skewed side. Detecting its hot keys takes an extra scan.
        lookup_df: The other side. Its rows for a hot key are replicated to each of that key's salt buckets.
        join_keys: The columns to join on.
        salt_source: An expression that varies across the rows of a key and is deterministic across task retries.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        sampled: A cheaper DataFrame with a similar key distribution, scanned for hot keys instead of ``df``.
        n_tasks: The number of join tasks. By default, Spark chooses.
    """
    join_keys, n_partitions = list(join_keys), n_tasks or get_shuffle_partitions(
        df.sparkSession
    )
    n_salts_col, salt_col, key_hash_col = (
        unique_column_name(name, df, lookup_df)
        for name in ("n_salts", "salt", "hot_hash")
    )
    hot_keys = (
        (df if sampled is None else sampled)
        .filter(F.pmod(F.hash(salt_source), SAMPLE_EVERY) == 0)
        .groupBy(F.xxhash64(*join_keys).alias(key_hash_col))
        .agg(F.ceil(F.count("*") * SAMPLE_EVERY / ROWS_PER_SALT).alias(n_salts_col))
        .filter(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col), key_hash_col)
        .limit(HOT_KEYS_PER_PARTITION * n_partitions)
    )
    n_buckets = F.least(F.coalesce(n_salts_col, F.lit(1)), F.lit(n_partitions))

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = side.withColumn(key_hash_col, F.xxhash64(*join_keys)).join(
            F.broadcast(hot_keys), key_hash_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, salt_expr).drop(
            key_hash_col, n_salts_col
        )

    # Join key types must match on both sides for equal keys to produce the same hash.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in join_keys}
    )
    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_source), n_buckets))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    if n_tasks:
        salted_df, replicated_df = (
            side.repartition(n_tasks, *join_keys, salt_col)
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)
