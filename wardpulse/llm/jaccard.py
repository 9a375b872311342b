"""Exact Jaccard similarity join on word shingles using universe partitioning (Deng, Li, Wen and Feng, VLDB 2015).

If similar sets differ in at most H elements, all matches of a set can be found by allocating H + 1 probe units across
its segments. A segment's first unit looks up sets with an identical subset in that segment. Its second unit uses
one-deletion neighbourhoods to also find sets that differ there by one element. Any set that no probe finds differs in
more than H elements.

1. *Filter.* A text with H + 1 unshared segments has a zero-cost allocation and no match. This eliminates most of a
   corpus using only packed signatures, before any neighbourhood is built.
2. *Index.* Each remaining distinct text becomes a node, indexed by its subsets and their one-deletion neighbourhoods.
3. *Allocate.* Each node allocates its units to the shortest inverted lists, which avoids probing boilerplate.
4. *Verify.* Similar texts co-occur in many lists, so lists with the same *hub* (their most central member) are merged
   into one *cell*. The candidates in each cell are compared exactly, in blocks.

A large group of near-duplicates has too many pairs to enumerate, so grouping first compares nodes with their hubs.
Two nodes already assigned to their hub's group need not be compared, so such a group takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.columns import WORD_PATTERN, text_hash, total_bytes, text_or_empty
from wardpulse.llm.components import connected_components, map_to_roots
from wardpulse.llm.repeats import Entries, find_duplicate_entries
from wardpulse.llm.segments import (
    BandAssignments,
    SimilarityConfig,
    hashed_shingles,
    place,
    compute_signatures,
)
from wardpulse.llm.texts import TextBatch
from wardpulse.llm.verification import verify_cells
from wardpulse.operators.skew import join_lookup_table, salted_join, unique_column_name
from wardpulse.storage.scratch import Materializer, materialize, scratch_tables

_INDEX_SCHEMA = "signature long, segment long, node long, rank long, size long, band long, is_home boolean, n_unspent long"


class _SearchCandidates(NamedTuple):
    """Candidate texts and their cell memberships, in the format expected by ``verify_cells``."""

    nodes: DataFrame
    members: DataFrame


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component of matches.

    ASCII letters are lowercased, and words are delimited by ASCII whitespace. A text shorter than the shingle size
    produces a single shingle of all its words. Null or blank text has no shingles and never matches. The similarity
    threshold is inclusive. Rows are matched on text alone, even if they share an ID. Rows with a null ID are excluded
    from matching and get a null ``component_id``.
    """

    def count_shingles(column: pa.Array) -> pa.Array:
        _, offsets = hashed_shingles(TextBatch.of(column), similarity.shingle_words)
        return pa.array(np.diff(offsets))

    rep_col = unique_column_name("first", docs)
    output_columns = {
        "n_shingles": F.arrow_udf(count_shingles, "long")("text"),
        "component_id": F.coalesce(F.col(rep_col)["doc_id"], F.col("doc_id")),
    }
    return (
        _with_group_representative(docs, rep_col, similarity)
        .withColumns(output_columns)
        .drop(rep_col)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, as defined by ``group_near_duplicates``.

    Ties are broken by the smallest text digest, then the smallest row hash. Rows with a null ID or no words are
    always kept.
    """
    labelled = _with_group_representative(
        docs.select("doc_id", "text", F.struct("*").alias("row")), "first", similarity
    )
    representatives = (
        labelled.filter(F.col("first") == F.struct("doc_id", _digest().alias("digest")))
        .groupBy("first")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return (
        labelled.filter("first IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``(doc_id, other_id, jaccard)``, with ``doc_id <= other_id``.

    Exact duplicates are represented by their smallest ID. Edge cases are handled as in ``group_near_duplicates``.
    The output is quadratic in the size of a near-duplicate group, so use that function if only the groups are needed.
    """
    with scratch_tables("jaccard") as store:
        candidates = _prepare_search(_select_eligible_texts(docs), similarity, store)
        edges = store(
            verify_cells(
                candidates.members, candidates.nodes, similarity, store, spanning=False
            )
        )
        doc_ids = candidates.nodes.select("node", F.col("doc_id").alias("root"))
        doc_edges = map_to_roots(map_to_roots(edges, "a", doc_ids), "b", doc_ids)
        pairs = doc_edges.select(
            F.least("a", "b").alias("doc_id"),
            F.greatest("a", "b").alias("other_id"),
            "jaccard",
        )
        return materialize(pairs.distinct(), "similar-pairs")


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _has_id_and_words() -> Column:
    return F.col("doc_id").isNotNull() & text_or_empty().rlike(WORD_PATTERN)


def _select_eligible_texts(docs: DataFrame) -> DataFrame:
    texts = docs.filter(_has_id_and_words()).select("doc_id", "text")
    return texts.withColumns({"text_hash": text_hash(), "digest": _digest()})


def _with_group_representative(
    docs: DataFrame, output_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Add a struct with the ``doc_id`` and ``digest`` of each row's group representative, or null if ungrouped."""
    texts = _select_eligible_texts(docs)
    doc_key = F.struct("doc_id", "digest")
    group_size = F.count("*").alias("size")
    with scratch_tables("jaccard") as store:
        candidates = _prepare_search(texts, similarity, store)
        members = candidates.nodes.select("doc_id", "digest", "node")
        members = store(
            map_to_roots(
                members, "node", _find_components(candidates, similarity, store)
            )
        )
        representatives = store(
            members.groupBy("node")
            .agg(F.min(doc_key).alias("first"), group_size)
            .filter("size > 1")
        )
        near_duplicates = join_lookup_table(
            members, representatives, ["node"], F.col("digest")
        )
        exact_duplicates = (
            texts.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), group_size)
            .filter("size > 1")
        )
        grouped = near_duplicates.select("digest", "first").union(
            exact_duplicates.select("digest", doc_key)
        )
        join_key = unique_column_name("digest", docs)
        lookup = materialize(
            grouped.groupBy(F.col("digest").alias(join_key)).agg(
                F.min("first").alias(output_col)
            ),
            "groups",
        )
    keyed_docs = docs.withColumn(join_key, F.when(_has_id_and_words(), _digest()))
    return join_lookup_table(
        keyed_docs, lookup, [join_key], F.xxhash64("doc_id", "text"), "left"
    ).drop(join_key)


def _prepare_search(
    texts: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> _SearchCandidates:
    candidates = join_lookup_table(
        texts,
        store(_filter_candidates(texts, similarity)),
        ["text_hash"],
        F.col("doc_id"),
    )
    nodes = store(
        candidates.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("text", "bands", "rank")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    def build_index(is_deletion: bool) -> DataFrame:
        index_fn = partial(_index_nodes, similarity=similarity, is_deletion=is_deletion)
        return nodes.mapInArrow(index_fn, _INDEX_SCHEMA).withColumn(
            "is_deletion", F.lit(is_deletion)
        )

    subsets = store(build_index(is_deletion=False))
    # Deletion signatures are only matched against subset signatures, so drop those with no matching subset.
    subset_keys = subsets.select("signature").distinct()
    deletions = store(
        salted_join(
            build_index(is_deletion=True),
            subset_keys,
            ["signature"],
            F.col("node"),
            "left_semi",
        )
    )
    index = subsets.unionByName(deletions)
    postings = index.filter("is_home").select(
        _list(F.col("is_deletion")), "node", "size", "rank"
    )
    list_stats = store(
        postings.groupBy("list").agg(
            F.count("*").alias("length"), F.max_by("node", "rank").alias("cell")
        )
    )
    probes = store(_allocate_probes(index, list_stats))
    size_bounds = probes.groupBy("list", "cell").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    may_match = F.expr(
        f"node = cell OR (size <= largest AND 100 * size >= {similarity.percent} * smallest)"
    )
    matched_postings = salted_join(
        postings, size_bounds, ["list"], F.col("node")
    ).filter(may_match)
    members = probes.select("cell", "node", "size", F.lit(True).alias("is_probing"))
    members = members.union(
        matched_postings.select("cell", "node", "size", F.lit(False))
    ).distinct()
    return _SearchCandidates(nodes, store(members).withColumn("group", F.col("node")))


def _list(is_deletion_list: Column) -> Column:
    """Return the inverted list key. Each signature has one list for subset postings and one for deletion postings."""
    return F.col("signature").bitwiseXOR(is_deletion_list.cast("long")).alias("list")


def _filter_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return texts with enough shared segments to have a match, with a bitmask of qualifying bands and a ``rank``.

    The text with the most shared segments ranks highest, as it is likely the original among its near-duplicates.
    """
    shared_signatures = find_duplicate_entries(
        texts.select("text_hash", "text").sortWithinPartitions("text_hash"),
        partial(_generate_subset_signatures, similarity=similarity),
        fields={"key": "long", "text_hash": "long", "band": "int", "n_needed": "int"},
        owner=("text_hash",),
        n_expected=total_bytes(texts)
        * (100 - similarity.percent)
        // (3 * similarity.percent),
    )
    rank = F.shiftleft(F.max("n_shared"), 32) + F.shiftrightunsigned("text_hash", 32)
    return (
        shared_signatures.groupBy("text_hash", "band")
        .agg(
            F.size(F.collect_set("key")).cast("long").alias("n_shared"),
            F.min("n_needed").alias("n_needed"),
        )
        .filter("n_shared >= n_needed")
        .groupBy("text_hash")
        .agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"), rank.alias("rank"))
    )


def _generate_subset_signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Entries]:
    """Yield each text's subset signatures and the minimum number that a match must share."""
    text_hashes = batch["text_hash"].to_numpy()
    for rows, texts in TextBatch.of(batch["text"]).portions():
        shingles, offsets = hashed_shingles(texts, similarity.shingle_words)
        assignments = place(np.diff(offsets), similarity)
        subsets, _ = compute_signatures(shingles, offsets, assignments)
        n_needed = assignments.n_segments - similarity.max_difference(
            assignments.size, assignments.largest_partner
        )
        metadata = {
            "text_hash": text_hashes[rows][assignments.row],
            "band": assignments.band,
            "n_needed": n_needed,
        }
        yield {"key": subsets.value} | {
            name: values[subsets.placement] for name, values in metadata.items()
        }


def _index_nodes(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, is_deletion: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ranks, bands = (
            batch[name].to_numpy() for name in ("node", "rank", "bands")
        )
        for rows, texts in TextBatch.of(batch["text"]).portions():
            shingles, offsets = hashed_shingles(texts, similarity.shingle_words)
            assignments = place(np.diff(offsets), similarity)
            is_candidate = bands[rows][assignments.row] >> assignments.band & 1 == 1
            assignments = BandAssignments(
                *(values[is_candidate] for values in assignments)
            )
            signatures = compute_signatures(shingles, offsets, assignments)[is_deletion]
            metadata = {
                "node": nodes[rows][assignments.row],
                "rank": ranks[rows][assignments.row],
                "size": assignments.size,
                "band": assignments.band,
                "is_home": assignments.is_home,
                "n_unspent": 2 * assignments.n_segments
                - (similarity.max_difference(assignments.size, assignments.size) + 1),
            }
            columns = {
                name: values[signatures.placement] for name, values in metadata.items()
            }
            yield pa.record_batch(
                {
                    "signature": signatures.value.view(np.int64),
                    "segment": signatures.segment,
                }
                | columns
            )


def _allocate_probes(index: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Select the inverted lists each node probes, skipping its most expensive units (each segment has two).

    Each node allocates enough units to find matches up to its own size. Larger matches find it with their own probes.
    """
    is_deletion = F.col("is_deletion")
    unit = F.col("unit")
    lookups = index.withColumn(
        "unit", F.explode(F.sequence(1 + is_deletion.cast("int"), F.lit(2)))
    )
    lookups = lookups.select("*", _list(~is_deletion & (unit == 2))).drop(
        "signature", "rank", "is_deletion"
    )
    n_candidates = F.col("length") - (F.col("is_home") & (unit == 1)).cast("long")
    # Units with no candidates have zero cost, so they are always allocated and need no row.
    unit_costs = (
        salted_join(lookups, list_stats, ["list"], F.col("node"))
        .filter(n_candidates > 0)
        .repartition("node")
        .groupBy("node", "band", "segment", "size", "n_unspent")
        .agg(
            F.array(F.sum(F.when(unit == 1, n_candidates)), F.sum(n_candidates)).alias(
                "costs"
            ),
            F.collect_list(F.struct("unit", "list", "cell")).alias("lookups"),
        )
        .select("*", F.posexplode("costs").alias("units_before", "cost"))
        .filter("cost > 0")
    )
    cost_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("units_before"), "segment"
    )
    return (
        unit_costs.withColumn("place", F.row_number().over(cost_window))
        .filter("place > n_unspent")
        .select("node", "size", "units_before", F.inline("lookups"))
        .filter("unit = units_before + 1")
        .select("list", "node", "size", "cell")
    )


def _find_components(
    candidates: _SearchCandidates, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component."""
    verify = partial(
        verify_cells,
        nodes=candidates.nodes,
        similarity=similarity,
        store=store,
        spanning=True,
    )
    roots = connected_components(
        verify(candidates.members.filter("is_probing != (node = cell)")), store
    )

    # Split each cell in two: nodes outside the hub's group probe all members, and nodes in it probe only those outside.
    members = map_to_roots(
        map_to_roots(candidates.members.withColumn("hub", F.col("cell")), "hub", roots),
        "group",
        roots,
    )
    in_hub_group = F.col("group") == F.col("hub")
    subcell = F.col("half")
    subcell_members = (
        members.withColumn("half", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(
            F.when(F.col("is_probing"), subcell == in_hub_group).otherwise(
                ~(subcell & in_hub_group)
            )
        )
        .select(
            (2 * F.col("cell") + subcell.cast("long")).alias("cell"),
            "node",
            "size",
            "group",
            "is_probing",
        )
    )
    return connected_components(
        verify(subcell_members).select("a", "b").union(roots), store
    )
