"""Exact top-k maximum inner product search.

Query and corpus vectors are hash-partitioned into blocks that fit in a task. For each pair of blocks, a task builds
a cover tree per side and runs a dual-tree search. It emits only its local top k per query, and these are merged into
a global ranking. Pruning is effective on clustered vectors. On unclustered, high-dimensional vectors nothing can be
pruned, and the search costs a full matrix multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardpulse.llm.cover_tree import NO_SCORE, DualTreeSearch
from wardpulse.settings import require

# Target maximum number of vector components per block.
BLOCK_VALUES = 1 << 20

# Inner products cannot overflow 64 bits when both squared norms are below this limit.
MAX_SQUARED_NORM = 9e18


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or to null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_product(
    queries: DataFrame, corpus: DataFrame, k: int = 5, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` highest-scoring corpus rows per query, breaking ties by ascending ``vec_id``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. A query never matches a row with its own id.
    Shorter vectors are zero-padded. A vector is excluded if it or its id is null, if it contains a null, or if its
    norm is so large that a score could overflow. Duplicate corpus rows count as separate matches, duplicate queries
    are deduplicated, and distinct queries that share an id are ranked separately.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    require(k >= 1, "k must be at least 1")
    queries, corpus = _filter_valid_vectors(queries), _filter_valid_vectors(corpus)
    (n_queries, query_dim), (n_rows, row_dim) = (
        df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        for df in (queries, corpus)
    )
    dim = max(query_dim, row_dim, 1)
    n_query_blocks = n_queries * dim // block_values + 1
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(n_rows * dim // block_values + 1, n_cores // n_query_blocks)

    def search_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        matches = dict.fromkeys(
            ["query_id", "query_hash", "vec_id", "score"], np.zeros(0, np.int64)
        )
        if query_block.num_rows and row_block.num_rows:
            query_ids = query_block["vec_id"].to_numpy()
            row_ids = row_block["vec_id"].to_numpy()
            top_k = DualTreeSearch(
                _block_to_matrix(query_block, dim),
                query_ids,
                _block_to_matrix(row_block, dim),
                row_ids,
                k,
            )
            query_idx, slot = np.nonzero(top_k.scores != NO_SCORE)
            hashes = query_block["hash"].to_numpy()
            values = (
                query_ids[query_idx],
                hashes[query_idx],
                top_k.ids[query_idx, slot],
                top_k.scores[query_idx, slot],
            )
            matches = dict(zip(matches, values))
        return pa.table(matches)

    # Cap duplicate rows at k copies, since no query can return more.
    copies = F.explode(F.sequence(F.lit(1), F.least(F.col("count"), F.lit(k))))
    corpus = (
        corpus.groupBy("vec_id", "vector")
        .count()
        .select("vec_id", "vector", copies)
        .drop("col")
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        _replicate_to_blocks(
            queries.distinct(), "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        .cogroup(
            _replicate_to_blocks(
                corpus, "row_block", n_row_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            search_block_pair, "query_id long, query_hash long, vec_id long, score long"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )


def _replicate_to_blocks(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash-partition vectors into blocks, replicate them for each block of the other side, and group by block pair."""
    return (
        vectors.withColumn("hash", F.xxhash64("vec_id", "vector"))
        .withColumn(block_col, F.pmod("hash", n_blocks).cast("int"))
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
        .groupBy("query_block", "row_block")
    )


def _block_to_matrix(block: pa.Table, dim: int) -> np.ndarray:
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
