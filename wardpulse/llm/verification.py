"""Blockwise verification of candidate pairs by exact Jaccard similarity.

Candidates are grouped into *cells*, each containing probe nodes and their candidate matches. One row per pair would be
quadratic in the cell size, so each cell is split into blocks of bounded size, and a task counts the shingles shared by
two blocks with a matrix product. Pairs that meet the threshold are then verified against the actual words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm import ragged
from wardpulse.llm.segments import SimilarityConfig, exact_shingles, hashed_shingles
from wardpulse.llm.texts import TextBatch
from wardpulse.operators.skew import join_lookup_table
from wardpulse.storage.scratch import Materializer

# Target number of shingles per block. Each node adds an overhead of NODE_SHINGLES, which also limits the node count.
BLOCK_SHINGLES = 1 << 19
NODE_SHINGLES = 256

_COLUMNS_AT_ONCE = 2048
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


def verify_cells(
    members: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
    *,
    spanning: bool,
) -> DataFrame:
    """Return edges ``(a, b, jaccard)`` from each cell's probe nodes to similar candidates in a different group.

    Args:
        members: Rows of ``cell``, ``node``, ``size`` (shingle count), current ``group`` and ``is_probing``.
        nodes: Rows of ``node`` and ``text``.
        similarity: Shingle size and the similarity threshold for an edge.
        store: Materializes a DataFrame and returns the result.
        spanning: Skip edges between groups that a task has already merged. The connected components are unchanged.
    """
    is_probing = F.col("is_probing")

    def count_blocks(side_filter: Column) -> Column:
        return F.ceil(
            F.sum(F.when(side_filter, F.col("size") + NODE_SHINGLES)) / BLOCK_SHINGLES
        )

    def assign_blocks(side_filter: Column, count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), F.col(count_col)))
        return F.explode(
            F.when(side_filter, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    members = store(members)
    cells = members.groupBy("cell").agg(
        count_blocks(is_probing).alias("n_rows"),
        count_blocks(~is_probing).alias("n_columns"),
    )
    return (
        join_lookup_table(members, store(cells.dropna()), ["cell"], F.col("node"))
        .join(nodes.select("node", "text"), "node")
        .withColumn("row", assign_blocks(is_probing, "n_rows"))
        .withColumn("column", assign_blocks(~is_probing, "n_columns"))
        .groupBy("cell", "row", "column")
        .applyInArrow(
            lambda block_pair: _link_blocks(block_pair, similarity, spanning),
            "a long, b long, jaccard double",
        )
    )


def _link_blocks(
    members: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    nodes, first_rows, node_indices = np.unique(
        members["node"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = members["text"].take(first_rows).cast(pa.large_binary())
    groups = members["group"].to_numpy()[first_rows]
    is_probing = members["is_probing"].to_numpy()
    probes = node_indices[is_probing]
    candidates = node_indices[~is_probing]
    shingles, offsets = hashed_shingles(TextBatch.of(texts), similarity.shingle_words)
    sizes = np.diff(offsets)

    @lru_cache(maxsize=4)
    def get_shingle_set(node_index: int) -> set:
        return exact_shingles(texts[node_index].as_py(), similarity.shingle_words)

    edges = []
    for probe, overlaps in zip(
        probes, _count_shared_shingles(shingles, offsets, probes, candidates)
    ):
        meets_threshold = 100 * overlaps >= similarity.percent * (
            sizes[probe] + sizes[candidates] - overlaps
        )
        for candidate in candidates[
            meets_threshold & (groups[candidates] != groups[probe])
        ]:
            if groups[candidate] == groups[probe]:
                continue
            intersection_size = len(get_shingle_set(probe) & get_shingle_set(candidate))
            union_size = (
                len(get_shingle_set(probe))
                + len(get_shingle_set(candidate))
                - intersection_size
            )
            if 100 * intersection_size >= similarity.percent * union_size:
                edges.append(
                    {
                        "a": nodes[probe],
                        "b": nodes[candidate],
                        "jaccard": intersection_size / union_size,
                    }
                )
                if spanning:
                    groups[groups == groups[candidate]] = groups[probe]
    return pa.Table.from_pylist(edges, _LINKS)


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared shingle counts for the sets in ``rows`` and ``columns``. Not valid for self-pairs."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(ragged.find_run_offsets(shingles[order]))
    set_ids = ragged.offsets_to_row_ids(offsets)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    posting_offsets = ragged.lengths_to_offsets(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(posting_offsets) - 1, _COLUMNS_AT_ONCE):
        chunk_offsets = posting_offsets[start : start + _COLUMNS_AT_ONCE + 1]
        incidence = np.zeros((len(offsets) - 1, len(chunk_offsets) - 1), np.float32)
        incidence[
            set_ids[chunk_offsets[0] : chunk_offsets[-1]],
            ragged.offsets_to_row_ids(chunk_offsets),
        ] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int32)
    return overlaps
