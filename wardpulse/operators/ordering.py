"""Row numbers and running aggregates over sequences too large for a single task.

A plain window function sends a whole key, or the whole table, to one task. This module range-partitions
the sort order into ranges of roughly equal size, so a skewed key spans many tasks. Each range evaluates its
own window and applies an offset from the preceding ranges. The range boundaries are literals in the query
plan, so task retries are deterministic.

The input is scanned three times (sample, offsets, result) and shuffled once. Materialize it first if
it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardpulse.functions.arrays import array_literal
from wardpulse.session import get_shuffle_partitions

# Sample one in every SAMPLE_EVERY rows, and keep a fixed number of those per range.
SAMPLE_EVERY = 128
SAMPLES_PER_RANGE = 64
MIN_SAMPLES_PER_RANGE = 8
MAX_SAMPLES = 1 << 20

# Bounds on the rows per range. The minimum applies only when there are more than FEW_RANGES ranges.
FEW_RANGES = 8
MIN_RANGE_ROWS = 50_000
MAX_RANGE_ROWS = 20_000_000

_RANGE = "_range"


def with_row_index(
    df: DataFrame, name: str, order: Sequence[str], key: str | None = None
) -> DataFrame:
    """Add a contiguous zero-based row index sorted by ``order``, per ``key`` or over the whole table."""
    return with_running_aggregates(df, order, key, sums={name: F.lit(1)})


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    key: str | None = None,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima that exclude the current row. The result is sorted across partitions.

    Args:
        df: The input. Its ``key`` and ``order`` columns must not contain nulls.
        order: Sort columns: numeric, string, or structs of those. Rows tied on all of them stay in one task.
        key: A numeric or string grouping column. The aggregates restart for each of its values.
        sums: Maps each output column name to a numeric expression to sum; 0 in the first row.
        maxima: Maps each output column name to a numeric expression to take the maximum of; null in the first row.
    """
    sums, maxima = sums or {}, maxima or {}
    keys = [key] if key else []
    sort_key = list(_iter_leaf_fields(df.select(*keys, *order).schema))
    boundaries = _sample_range_boundaries(df, sort_key)
    ranged_df = _with_range_id(df, sort_key, boundaries)
    offsets = _compute_range_offsets(ranged_df, key, boundaries, sums, maxima)

    preceding_rows = (
        Window.partitionBy(_RANGE, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        name: F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        + F.coalesce(offsets[name], F.lit(0))
        for name, value in sums.items()
    }
    running_maxima = {
        name: F.greatest(F.max(value).over(preceding_rows), offsets[name])
        for name, value in maxima.items()
    }
    return (
        ranged_df.repartitionById(len(boundaries) + 1, _RANGE)
        .sortWithinPartitions(_RANGE, *keys, *order)
        .withColumns(running_sums | running_maxima)
        .drop(_RANGE)
    )


def _iter_leaf_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name


def _sample_range_boundaries(df: DataFrame, sort_key: list[str]) -> list[tuple]:
    """Return the sort keys at which ranges start, evenly spaced in a hash sample of bounded size.

    There is one range per shuffle partition, unless that would make the ranges too small or too large.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*sort_key)
    sample = (
        df.filter(F.pmod(key_hash, SAMPLE_EVERY) == 0)
        .groupBy(
            F.pmod(
                F.hash(key_hash), min(n_partitions * SAMPLES_PER_RANGE, MAX_SAMPLES)
            ).alias("seat")
        )
        .agg(*(F.min_by(name, key_hash) for name in sort_key), F.count("*"))
        .drop("seat")
    )
    sample_rows = sorted(sample.collect())
    n_rows = SAMPLE_EVERY * sum(row[-1] for row in sample_rows)
    target_ranges = max(
        min(n_partitions, max(n_rows // MIN_RANGE_ROWS, FEW_RANGES)),
        n_rows // MAX_RANGE_ROWS,
    )
    n_ranges = min(target_ranges, len(sample_rows) // MIN_SAMPLES_PER_RANGE + 1)
    return [
        sample_rows[len(sample_rows) * range_id // n_ranges][:-1]
        for range_id in range(1, n_ranges)
    ]


def _with_range_id(
    df: DataFrame, sort_key: list[str], boundaries: list[tuple]
) -> DataFrame:
    """Add each row's range id: the number of boundaries at or before it.

    The binary search is unrolled so that it stays in whole-stage codegen.
    """
    dtypes = [field.dataType for field in df.select(*sort_key).schema]
    boundary_fields = [
        (F.col(name), array_literal(values, dtype))
        for name, values, dtype in zip(sort_key, zip(*boundaries), dtypes)
    ]
    range_id = F.col(_RANGE)
    df = df.withColumn(_RANGE, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        is_at_or_after = F.lit(True)
        for value, boundary_values in reversed(boundary_fields):
            boundary = F.get(boundary_values, range_id + (2**bit - 1))
            is_at_or_after = (value > boundary) | ((value == boundary) & is_at_or_after)
        df = df.withColumn(
            _RANGE, F.when(is_at_or_after, range_id + 2**bit).otherwise(range_id)
        )
    return df


def _compute_range_offsets(
    ranged_df: DataFrame,
    key: str | None,
    boundaries: list[tuple],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> dict[str, Column]:
    """Return each aggregate's value over the preceding ranges for the row's key, or null if there is none."""
    if not boundaries:
        return dict.fromkeys([*sums, *maxima], F.lit(None))
    keys = [key] if key else []
    # Only a key that appears in a boundary can span multiple ranges, and each range has at most two such keys.
    spanning_df = (
        ranged_df.filter(F.col(key).isin(*{boundary[0] for boundary in boundaries}))
        if key
        else ranged_df
    )
    partial_aggs = spanning_df.groupBy(_RANGE, *keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    combiners = dict.fromkeys(sums, sum) | dict.fromkeys(maxima, max)
    offsets_by_range: dict[int, dict] = {}
    acc: dict = {}
    for partial in map(Row.asDict, sorted(partial_aggs.collect())):
        if partial.get(key) == acc.get(key):
            for name, combine in combiners.items():
                non_null = [
                    value
                    for value in (acc.get(name), partial[name])
                    if value is not None
                ]
                partial[name] = combine(non_null) if non_null else None
        offsets_by_range[partial[_RANGE] + 1] = acc = partial

    def lookup_offset(name: str) -> Column:
        values = [
            offsets_by_range.get(range_id, {}).get(name)
            for range_id in range(len(boundaries) + 1)
        ]
        return F.get(
            array_literal(values, partial_aggs.schema[name].dataType), F.col(_RANGE)
        )

    is_same_key = lookup_offset(key) == F.col(key) if key else F.lit(True)
    return {name: F.when(is_same_key, lookup_offset(name)) for name in combiners}
