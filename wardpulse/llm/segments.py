"""Shingle sets and partition-based signatures for set similarity joins.

Two sets with Jaccard similarity of at least t differ in a bounded number of elements. If shingles are hashed into
more segments than that bound, the pigeonhole principle guarantees that some segments are identical in both sets. The
required segment count depends on the set sizes, so sizes are bucketed into *bands*. A pair is compared in the band
of its smaller set: each set is assigned to its own (*home*) band, and also to the band below if a similar set could
be that small.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wardpulse.llm import ragged
from wardpulse.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    hash_ranges,
    hash_windows,
    mix,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (``shingle_words``) and minimum Jaccard similarity (``percent``) for matching documents."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def band_starts(self) -> np.ndarray:
        """Return the minimum set size of each band, spaced so that similar sets are at most one band apart."""
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(
                max(-(-starts[-1] * 3 // 2), -(-starts[-1] * 100 // self.percent))
            )
        return np.array(starts)

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class BandAssignments(NamedTuple):
    """Parallel arrays with one entry per (set, band) assignment.

    Attributes:
        row: The row index of the text.
        size: The size of its shingle set.
        band: The band index.
        is_home: Whether the set's own size falls in this band.
        n_segments: The number of segments in the band.
        largest_partner: The maximum size of a set that it can be paired with in this band.
    """

    row: np.ndarray
    size: np.ndarray
    band: np.ndarray
    is_home: np.ndarray
    n_segments: np.ndarray
    largest_partner: np.ndarray


class Signatures(NamedTuple):
    """Subset hashes, each with its band assignment index (``placement``) and segment index."""

    value: np.ndarray
    placement: np.ndarray
    segment: np.ndarray


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` lowercased words. A shorter, non-empty text is a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hashed_shingles(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ``exact_shingles``, and the per-text offsets."""
    hashes, sizes = zip(
        *(_hash_batch_shingles(chunk, width) for _, chunk in texts.portions())
    )
    return np.concatenate(hashes), ragged.lengths_to_offsets(np.concatenate(sizes))


def _hash_batch_shingles(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.lower_ascii()
    words = texts.words()
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, width)
    n_windows = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = ragged.ranges(words.offsets[:-1], n_windows)
    offsets = ragged.lengths_to_offsets(n_windows)
    hashes = hash_windows(
        hash_ranges(texts.data, words.starts, words.ends),
        starts,
        np.repeat(widths, n_windows),
    )
    dedup_keys = hashes + ragged.offsets_to_row_ids(offsets).view(np.uint64)
    order = np.argsort(dedup_keys)
    keep_mask = np.zeros(len(hashes), bool)
    keep_mask[order[ragged.find_run_offsets(dedup_keys[order])[:-1]]] = True
    return hashes[keep_mask], ragged.row_sums(keep_mask, offsets)


def place(sizes: np.ndarray, similarity: SimilarityConfig) -> BandAssignments:
    """Assign sets to bands by size, skipping empty sets."""
    starts = similarity.band_starts()
    percent = similarity.percent
    home_band = np.searchsorted(starts, sizes, "right") - 1
    min_band = np.searchsorted(starts, -(-sizes * percent // 100), "right") - 1
    n_bands = np.where(sizes > 0, home_band - min_band + 1, 0)
    row = ragged.offsets_to_row_ids(ragged.lengths_to_offsets(n_bands))
    band = ragged.ranges(min_band, n_bands)
    size = sizes[row]
    is_home = band == home_band[row]
    max_size = starts[band + 1] - 1
    # Use 20% more segments than the pigeonhole bound requires, so empty and frequent segments can be skipped.
    n_segments = (
        similarity.max_difference(max_size, max_size * 100 // percent) * 6 // 5 + 2
    )
    return BandAssignments(
        row,
        size,
        band,
        is_home,
        n_segments,
        np.where(is_home, size * 100 // percent, max_size),
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, assignments: BandAssignments
) -> tuple[Signatures, Signatures]:
    """Return the signatures of every segment's subset, and of those subsets with one shingle deleted.

    A signature is the sum of a subset's hashes and a hash of its band and segment, so a deletion is a subtraction.
    """
    slot_offsets = ragged.lengths_to_offsets(assignments.n_segments)
    assignment_idx = ragged.offsets_to_row_ids(slot_offsets)
    segment = ragged.ranges(0, assignments.n_segments)
    subsets = Signatures(
        mix(
            (assignments.band[assignment_idx] << 40 | segment).view(np.uint64)
            + GOLDEN_RATIO_64
        ),
        assignment_idx,
        segment,
    )

    shingle_hashes = shingles[ragged.ranges(offsets[assignments.row], assignments.size)]
    assignment_idx = ragged.offsets_to_row_ids(
        ragged.lengths_to_offsets(assignments.size)
    )
    segment = (shingle_hashes >> np.uint64(33)).view(np.int64) * assignments.n_segments[
        assignment_idx
    ] >> 31
    slot = slot_offsets[assignment_idx] + segment
    np.add.at(subsets.value, slot, shingle_hashes)
    return subsets, Signatures(
        subsets.value[slot] - shingle_hashes, assignment_idx, segment
    )
