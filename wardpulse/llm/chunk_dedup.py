"""Passage-level deduplication using content-defined chunking.

Each text is split at the local minima of a rolling gear hash. A boundary depends only on the surrounding bytes, so a
passage produces the same chunks regardless of its position, and an insertion affects only the chunks it touches.
Among chunks with the same digest, the first occurrence in the corpus is kept.

Only digests and positions are shuffled to find duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm import ragged
from wardpulse.llm.columns import text_hash, total_bytes
from wardpulse.llm.repeats import Entries, find_duplicate_entries
from wardpulse.llm.spans import with_removal_spans, text_without_spans
from wardpulse.llm.texts import TextBatch, hash_ranges, mix, is_char_start
from wardpulse.operators.skew import salted_join
from wardpulse.storage.scratch import materialized

# The 16-bit gear hash shifts by one bit per byte, so it depends only on this many trailing bytes.
GEAR_WINDOW = 16
GEAR_TABLE = mix(np.arange(1, 257)).astype(np.uint16)

# The two halves of a chunk's 128-bit digest, and the chunk's position in the corpus.
_DIGEST_FIELDS = {"key": "long", "check": "long"}
_POSITION_FIELDS = {"doc_id": "long", "text_hash": "long", "start": "int"}


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings and the minimum duplicate span to remove.

    Attributes:
        radius: A boundary has the minimum hash within this many bytes, so chunks average ``2 * radius + 1`` bytes.
            Tied boundaries, as in periodic text, are pruned to give chunks longer than the radius.
        max_bytes: Ranges with no content-defined boundary are split at this interval.
        min_span_bytes: Adjacent duplicate chunks are removed only if they total at least this many bytes, which
            preserves common phrases.
    """

    radius: int = 16
    max_bytes: int = 256
    min_span_bytes: int = 100


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that already occur earlier in the same document or in one with a smaller ``doc_id``.

    Exact duplicate rows are treated as one document and get the same result. Different texts with the same ID are
    ordered by text hash. Rows with a null ID are skipped and keep their text, and null text stays null.

    Returns:
        ``docs`` with the deduplicated ``text``, the removed byte ranges in ``spans``, the original size in
        ``n_bytes``, and ``n_removed``.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", text_hash().alias("text_hash"), "text"
    )
    duplicates = find_duplicate_entries(
        texts.sortWithinPartitions("doc_id", "text_hash"),
        partial(_hash_chunks, chunking=chunking),
        fields=_DIGEST_FIELDS | _POSITION_FIELDS | {"end": "int"},
        owner=tuple(_POSITION_FIELDS),
        n_expected=total_bytes(texts) // (2 * chunking.radius + 1),
    )
    position = F.struct(*_POSITION_FIELDS)
    with (
        materialized(duplicates, "chunks") as chunks,
        materialized(
            chunks.groupBy(*_DIGEST_FIELDS).agg(F.min(position).alias("first")),
            "first-chunks",
        ) as first_seen,
    ):
        to_remove = salted_join(
            chunks, first_seen, list(_DIGEST_FIELDS), position
        ).filter(position != F.col("first"))
        docs_with_spans = with_removal_spans(docs, to_remove, chunking.min_span_bytes)
    return docs_with_spans.withColumn(
        "text", F.when(F.col("text").isNotNull(), text_without_spans())
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte position."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << np.uint16(window)
        window *= 2
    return hashes


def find_chunk_boundaries(
    texts: TextBatch, chunking: ChunkingConfig = ChunkingConfig()
) -> np.ndarray:
    """Return each chunk's start byte offset, then the final end offset. Boundaries never split a character."""
    radius = chunking.radius
    hashes = compute_gear_hashes(texts.data)
    window_min = ragged.sliding_minimum(hashes, radius)
    inner = hashes[radius:-radius]
    cuts = (
        np.flatnonzero(
            (inner <= window_min[: len(inner)]) & (inner <= window_min[radius + 1 :])
        )
        + radius
    )
    # Drop cut points near either end of a text, where the comparison would involve adjacent texts in the batch.
    end_idx = np.searchsorted(texts.offsets, cuts, "right")
    cuts = cuts[
        (cuts - texts.offsets[end_idx - 1] >= radius + GEAR_WINDOW)
        & (texts.offsets[end_idx] - cuts > radius)
    ]
    cuts = _prune_tied_boundaries(cuts, radius)

    # Align each cut point to the next word start if one is nearby, so that removing chunks leaves whole words.
    word_starts = np.append(texts.words().starts, len(texts.data))
    next_starts = word_starts[np.searchsorted(word_starts, cuts)]
    boundaries = np.sort(
        np.concatenate(
            [np.where(next_starts - cuts < radius, next_starts, cuts), texts.offsets]
        )
    )

    n_parts = -(-np.diff(boundaries) // chunking.max_bytes)
    starts = np.repeat(boundaries[:-1], n_parts) + chunking.max_bytes * ragged.ranges(
        0, n_parts
    )
    is_char_boundary = np.append(is_char_start(texts.data), True)
    is_char_boundary[texts.offsets] = True
    for _ in range(3):
        starts -= ~is_char_boundary[starts]
    return np.append(starts[ragged.find_run_offsets(starts)[:-1]], len(texts.data))


def _prune_tied_boundaries(cuts: np.ndarray, radius: int) -> np.ndarray:
    """Downsample each run of cut points at most ``radius`` apart, keeping its endpoints and evenly spaced points."""
    gaps = np.diff(cuts, prepend=-radius - 1)
    run_offsets = np.append(np.flatnonzero(gaps > radius), len(cuts))
    run_lengths = np.diff(run_offsets)
    strides = radius // np.minimum.reduceat(gaps, run_offsets[:-1]) + 1
    keep_mask = ragged.ranges(0, run_lengths) % np.repeat(strides, run_lengths) == 0
    keep_mask[run_offsets[1:] - 1] = True
    return cuts[keep_mask]


def _hash_chunks(batch: pa.RecordBatch, chunking: ChunkingConfig) -> Iterator[Entries]:
    doc_ids = batch["doc_id"].to_numpy()
    text_hashes = batch["text_hash"].to_numpy()
    for rows, texts in TextBatch.of(batch["text"]).portions():
        cuts = find_chunk_boundaries(texts, chunking)
        starts = cuts[:-1]
        ends = cuts[1:]
        text_idx = ragged.offsets_to_row_ids(np.searchsorted(cuts, texts.offsets))
        yield {
            "key": hash_ranges(texts.data, starts, ends, seed=1),
            "check": hash_ranges(texts.data, starts, ends, seed=2),
            "doc_id": doc_ids[rows][text_idx],
            "text_hash": text_hashes[rows][text_idx],
            "start": starts - texts.offsets[text_idx],
            "end": ends - texts.offsets[text_idx],
        }
