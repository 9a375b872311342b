"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.skew import join_lookup_table
from wardpulse.storage.scratch import Materializer


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees. The node count at
    least halves every two iterations. Each step is materialized with ``store`` to truncate the query plan and
    tolerate executor loss.

    Args:
        edges: Edges between distinct nodes ``a`` and ``b``.
        store: Materializes a DataFrame and returns the result.
    """
    edges = store(_canonicalize_edges(edges))
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = store(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        )
        while not join_lookup_table(
            parents,
            parents.select(F.col("node").alias("root")),
            ["root"],
            F.col("node"),
        ).isEmpty():
            parents = store(map_to_roots(parents, "root", parents))
        roots = (
            parents
            if roots.isEmpty()
            else store(map_to_roots(roots, "root", parents).unionByName(parents))
        )
        edges = store(
            _canonicalize_edges(
                map_to_roots(map_to_roots(edges, "a", parents), "b", parents)
            )
        )
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge so that ``a < b``, and deduplicate."""
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined = join_lookup_table(
        df, root_lookup, [column], F.xxhash64(*df.columns), "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
