"""Neighbour lookups and run aggregation over arbitrarily long timelines of slots.

Both operations expect one row per key and ``slot``. They partition each key's timeline into blocks of slots,
so a task never sorts more than one block's rows for a key, even if that key is heavily skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_SLOTS = 4096


def assign_overlapping_blocks(
    df: DataFrame, *, before: int = 0, after: int = 0, size: int | None = None
) -> tuple[DataFrame, Column]:
    """Add a ``block`` column, replicating rows near a boundary so that each block contains its rows' neighbours.

    Args:
        df: A DataFrame with a ``slot`` column.
        before: The number of preceding slots that must be available within a row's block.
        after: The number of following slots that must be available within a row's block.
        size: Slots per block. Defaults to ``BLOCK_SLOTS``.

    Returns:
        The rows including replicas, and a condition that is true for a row in its primary block, the one
        its ``slot`` belongs to.
    """
    size = max(size or BLOCK_SLOTS, before + after)
    slot = F.col("slot")
    block_ids = F.sequence(
        F.floor((slot - after) / size), F.floor((slot + before) / size)
    )
    return df.withColumn("block", F.explode(block_ids)), F.col("block") == F.floor(
        slot / size
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add window function columns that look at most ``before`` slots back and ``after`` slots ahead.

    ``columns`` receives a window spec ordered by slot and returns the new columns by name. If ``n_tasks`` is set,
    the blocks are repartitioned into that many partitions; otherwise Spark chooses the number.
    """
    blocked_df, is_primary_block = assign_overlapping_blocks(
        df, before=before, after=after
    )
    if n_tasks:
        blocked_df = blocked_df.repartition(n_tasks, *keys, "block")
    window_spec = Window.partitionBy(*keys, "block").orderBy("slot")
    return (
        blocked_df.withColumns(dict(columns(window_spec)))
        .filter(is_primary_block)
        .drop("block")
    )


def adjacent(value: Column | str, offset: int, window_spec: WindowSpec) -> Column:
    """Return ``value`` from ``offset`` slots later (earlier if negative), or null if any slot in that range is missing."""
    is_contiguous = F.lead("slot", offset).over(window_spec) == F.col("slot") + offset
    return F.when(is_contiguous, F.lead(value, offset).over(window_spec))


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Aggregate each maximal run of consecutive slots into one row of ``keys``, ``first_slot`` and ``n_slots``.

    Runs are first aggregated within blocks. Only partial runs that touch a block boundary, at most two per
    block, are then merged across the key's blocks.

    Args:
        df: One row per key and ``slot``.
        keys: Columns that must be equal throughout a run.
        measures: Maps each column name to an aggregate that can merge its own partial results, such as ``F.sum``.
    """
    agg_exprs = [
        aggregate(name).alias(name) for name, aggregate in (measures or {}).items()
    ]
    slot = F.col("slot")
    first_slot = F.col("first_slot")
    n_slots = F.col("n_slots")

    # Gaps and islands: slot minus the running slot count is constant within a run, so it serves as the run ID.
    partial_runs = (
        df.withColumn("block", F.floor(slot / BLOCK_SLOTS))
        .withColumn(
            "run",
            slot
            - F.row_number().over(Window.partitionBy(*keys, "block").orderBy("slot")),
        )
        .groupBy(*keys, "block", "run")
        .agg(F.min(slot).alias("first_slot"), F.count("*").alias("n_slots"), *agg_exprs)
    )
    is_interior_run = (first_slot % BLOCK_SLOTS != 0) & (
        (first_slot + n_slots) % BLOCK_SLOTS != 0
    )
    cumulative_frame = (
        Window.partitionBy(*keys, "block")
        .orderBy("first_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_runs.withColumn("block", F.when(is_interior_run, F.col("block")))
        .withColumn("run", first_slot + n_slots - F.sum(n_slots).over(cumulative_frame))
        .groupBy(*keys, "block", "run")
        .agg(
            F.min(first_slot).alias("first_slot"),
            F.sum(n_slots).alias("n_slots"),
            *agg_exprs,
        )
        .drop("block", "run")
    )
