"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of the given length. A suffix array of the whole corpus would not fit in one task, so windows
are partitioned such that equal windows land in the same shard:

1. Compute each window's *anchor* (minimizer), the minimum hash of its shorter substrings. Equal windows have equal
   anchors, and adjacent windows usually share one, so a single record represents many windows.
2. Skip windows whose anchor occurs in no other document, since they cannot be duplicates. Shard the rest by the
   position of their anchor's first occurrence, so that copies of a passage are shuffled as contiguous fragments.
3. Sort the suffixes in each shard. Equal windows are then adjacent, and only those with the smallest id are kept.

A hot anchor is salted across several shards. The windows that remain in those shards have not been compared with all
their potential duplicates, so they go through another pass, with the whole window as the anchor. Each pass at least
halves the number of documents that contain a window. Hashes are used only for partitioning; every removal is based on
a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm import ragged
from wardpulse.llm.columns import text_hash, total_bytes
from wardpulse.llm.repeats import Entries, find_duplicate_entries
from wardpulse.llm.spans import with_removal_spans, text_without_spans
from wardpulse.llm.suffix_array import build_lcp_array, build_suffix_array
from wardpulse.llm.texts import (
    GOLDEN_RATIO_64,
    PORTION_BYTES,
    TextBatch,
    sliding_uint64_view,
    mix,
)
from wardpulse.operators.skew import salted_join
from wardpulse.session import get_shuffle_partitions
from wardpulse.settings import require
from wardpulse.storage.scratch import Materializer, materialized, scratch_tables

ANCHOR_BYTES = 24

# Target shard size, assuming no overlap between the text of its anchors. The actual size is usually a quarter of this.
SHARD_BYTES = 2 << 20

# Anchors that first occur within the same HOME_BYTES of a document go to the same shard.
HOME_BYTES = 1024

# An anchor whose windows cover more text than this is salted into partitions of one to two times this size.
PART_BYTES = 32 << 10

# Schema of a fragment (``stretch`` in column names): ``text`` is a slice of a document at byte offset ``start``.
_STRETCH = "doc_id long, text_hash long, start long, text binary"
_ANCHOR = {
    "key": "long",
    "doc_id": "long",
    "stretch": "int",
    "first": "int",
    "stop": "int",
}


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are always evaluated against the
    original input. Rows with the same id, identical or not, are not deduplicated against each other. Rows with a null
    id are excluded from matching and keep their text. Null text is treated as empty.

    Returns:
        ``docs`` with ``spans`` (the removed byte ranges), ``n_bytes`` (the original size), ``n_removed`` and ``kept``
        (the remaining bytes). A multi-byte character at a span boundary may be truncated in ``kept``.
    """
    require(length >= 8, "Strings must be at least 8 bytes long")
    doc_id, text = F.col("doc_id"), F.col("text")
    fragments = docs.filter(
        doc_id.isNotNull() & (F.octet_length(text) >= length)
    ).select(
        doc_id.cast("long"),
        text_hash().alias("text_hash"),
        F.lit(0).alias("start"),
        text.cast("binary"),
    )
    removed_ranges = []
    with scratch_tables("suffixes") as store:
        for pass_index in count():
            fragments = fragments.withColumn(
                "stretch", F.hash("text_hash").bitwiseXOR(F.col("start").cast("int"))
            )
            results = store(
                _find_duplicate_ranges(
                    fragments,
                    _assign_shards(fragments, length, pass_index, store),
                    length,
                )
            )
            removed_ranges.append(results.filter("text IS NULL"))
            fragments = results.filter("text IS NOT NULL").drop("end")
            if fragments.isEmpty():
                break
        docs_with_spans = with_removal_spans(
            docs, reduce(DataFrame.union, removed_ranges)
        )
    return docs_with_spans.withColumn("kept", text_without_spans().cast("binary"))


def _assign_shards(
    fragments: DataFrame, length: int, pass_index: int, store: Materializer
) -> DataFrame:
    """Materialize the shard of each run of candidate windows. The anchors are released before any text is shuffled."""
    anchor_bytes = length if pass_index else min(length, ANCHOR_BYTES)
    duplicate_anchors = find_duplicate_entries(
        fragments.sortWithinPartitions("doc_id", "stretch"),
        partial(_find_anchors, length=length, anchor_bytes=anchor_bytes),
        fields=_ANCHOR,
        owner=("doc_id",),
        n_expected=2 * total_bytes(fragments) // (length - anchor_bytes + 2),
    )
    with materialized(duplicate_anchors, "anchors") as anchors, materialized(
        _plan_anchor_partitions(anchors, length), "homes"
    ) as plan:
        n_partitions = get_shuffle_partitions(fragments.sparkSession)
        candidate_bytes = plan.agg(F.sum("volume")).first()[0] or 0
        n_shards = n_partitions * (candidate_bytes // (SHARD_BYTES * n_partitions) + 1)
        salt = F.pmod(F.xxhash64("doc_id", F.lit(pass_index)), F.col("n_parts"))
        shard = F.pmod(F.xxhash64("home", salt), n_shards).cast("int")
        route = F.struct(
            "first",
            "stop",
            shard.alias("shard"),
            (F.col("n_parts") > 1).alias("is_split"),
        )
        return store(
            salted_join(
                anchors, plan.drop("volume"), ["key"], F.struct("doc_id", "first")
            )
            .groupBy("doc_id", "stretch")
            .agg(F.sort_array(F.collect_set(route)).alias("routes"))
        )


def _find_duplicate_ranges(
    fragments: DataFrame, routes: DataFrame, length: int
) -> DataFrame:
    """Return the duplicate ranges (with null ``text``) and the unresolved fragments that need another pass."""
    return (
        fragments.dropDuplicates(["doc_id", "stretch"])
        .join(routes.hint("merge"), ["doc_id", "stretch"])
        .mapInArrow(
            partial(_slice_for_shards, length=length),
            f"{_STRETCH}, shard int, is_split boolean",
        )
        .repartitionById(get_shuffle_partitions(fragments.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_duplicates(shard, length), f"{_STRETCH}, end long"
        )
    )


def _plan_anchor_partitions(anchors: DataFrame, length: int) -> DataFrame:
    """Return each anchor's first-position hash (``home``), bytes covered (``volume``) and salt count (``n_parts``)."""
    target_parts = F.greatest(
        F.least(F.col("volume") / PART_BYTES, F.col("n_docs") / 2), F.lit(1)
    )
    return (
        anchors.groupBy("key").agg(
            F.min_by(
                F.xxhash64("doc_id", "stretch", F.floor(F.col("first") / HOME_BYTES)),
                "doc_id",
            ).alias("home"),
            F.sum(F.col("stop") - F.col("first") + (length - 1)).alias("volume"),
            F.count_distinct("doc_id").alias("n_docs"),
        )
        # Round down to a power of two so that adjacent anchors in a passage usually give a document the same salt.
        .select(
            "key",
            "home",
            "volume",
            F.pow(2, F.floor(F.log2(target_parts))).cast("long").alias("n_parts"),
        )
    )


def _find_anchors(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> Iterator[Entries]:
    """Yield one record per run of consecutive windows ``[first, stop)`` with the same anchor."""
    doc_ids = batch["doc_id"].to_numpy()
    fragment_ids = batch["stretch"].to_numpy()
    texts = TextBatch.of(batch["text"])
    starts = texts.offsets[:-1]
    stops = texts.offsets[1:] - (length - 1)
    for chunk_start in range(0, len(texts.data) - (length - 1), PORTION_BYTES):
        blocks = (
            sliding_uint64_view(
                texts.data[chunk_start : chunk_start + PORTION_BYTES + length - 1]
            )
            * GOLDEN_RATIO_64
        )
        blocks ^= blocks >> np.uint64(29)
        hashes = np.zeros(len(blocks) - anchor_bytes + 1, np.uint64)
        for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
            hashes += blocks[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        anchors = ragged.sliding_minimum(hashes, length - anchor_bytes + 1)

        starts_in_chunk = starts[
            slice(*np.searchsorted(starts, [chunk_start, chunk_start + len(anchors)]))
        ]
        boundaries = np.sort(
            np.concatenate(
                [ragged.find_run_offsets(anchors) + chunk_start, starts_in_chunk]
            )
        )
        run_starts, row_ids = (
            boundaries[:-1],
            np.searchsorted(starts, boundaries[:-1], "right") - 1,
        )
        run_ends = np.minimum(boundaries[1:], stops[row_ids])
        run_starts, run_ends, row_ids = (
            values[run_ends > run_starts] for values in (run_starts, run_ends, row_ids)
        )
        yield {
            "key": mix(anchors[run_starts - chunk_start]),
            "doc_id": doc_ids[row_ids],
            "stretch": fragment_ids[row_ids],
            "first": run_starts - starts[row_ids],
            "stop": run_ends - starts[row_ids],
        }


def _slice_for_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by each run of adjacent windows assigned to the same shard."""
    for batch in batches:
        for row_slice, texts in TextBatch.of(batch["text"]).portions(4 * PORTION_BYTES):
            chunk = batch[row_slice]
            row_ids = ragged.offsets_to_row_ids(chunk["routes"].offsets.to_numpy())
            starts, stops, shards, is_split = map(
                np.asarray, chunk["routes"].flatten().flatten()
            )
            cumulative_gaps = starts - ragged.lengths_to_offsets(stops - starts)[:-1]
            run_offsets = ragged.find_run_offsets(
                row_ids, cumulative_gaps, shards, is_split
            )
            row_ids, starts, shards, is_split = (
                values[run_offsets[:-1]]
                for values in (row_ids, starts, shards, is_split)
            )
            sizes = stops[run_offsets[1:] - 1] - starts + (length - 1)
            fragments = _extract_subranges(chunk, texts, row_ids, starts, sizes)
            yield pa.record_batch(fragments | {"shard": shards, "is_split": is_split})


def _find_shard_duplicates(shard: pa.Table, length: int) -> pa.Table:
    texts = TextBatch.of(shard["text"])
    byte_to_row = ragged.offsets_to_row_ids(texts.offsets)
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[ragged.ranges(texts.offsets[:-1], texts.lengths - (length - 1))] = (
        True
    )

    suffixes = build_suffix_array(texts.data, length)
    group_ids = np.cumsum(build_lcp_array(texts.data, suffixes, length) < length)
    # Suffixes whose window crosses into the next fragment were sorted with the rest, but are not valid windows.
    is_valid = is_window_start[suffixes]
    suffixes = suffixes[is_valid]
    group_offsets = ragged.find_run_offsets(group_ids[is_valid])
    doc_ids = shard["doc_id"].to_numpy()[byte_to_row[suffixes]]
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[suffixes] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    is_unresolved = (
        is_window_start
        & ~is_duplicate
        & np.repeat(shard["is_split"].to_numpy(), texts.lengths)
    )

    def extract_covered_ranges(
        window_mask: np.ndarray,
    ) -> dict[str, pa.Array | np.ndarray]:
        starts, stops, _ = texts.words(window_mask)
        row_ids = byte_to_row[starts]
        sizes = stops - starts + (length - 1)
        fragments = _extract_subranges(
            shard, texts, row_ids, starts - texts.offsets[row_ids], sizes
        )
        return fragments | {"end": fragments["start"] + sizes}

    duplicates = extract_covered_ranges(is_duplicate)
    duplicates["text"] = pa.nulls(len(duplicates["text"]), pa.binary())
    return pa.concat_tables(
        [pa.table(duplicates), pa.table(extract_covered_ranges(is_unresolved))]
    )


def _extract_subranges(
    fragments: pa.Table | pa.RecordBatch,
    texts: TextBatch,
    row_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    """Return new fragments of ``sizes`` bytes, taken at offsets ``starts`` within the rows ``row_ids``."""
    content = texts.data[ragged.ranges(texts.offsets[row_ids] + starts, sizes)]
    return {
        "doc_id": fragments["doc_id"].to_numpy()[row_ids],
        "text_hash": fragments["text_hash"].to_numpy()[row_ids],
        "start": fragments["start"].to_numpy()[row_ids] + starts.astype(np.int64),
        "text": ragged.to_binary(content, ragged.lengths_to_offsets(sizes)),
    }
