"""Suffix array and LCP array construction for one shard, using two-stage sorting (Itoh and Tanaka, SPIRE 1999).

Only S-type suffixes (those smaller than the next suffix, about half) are sorted by comparing bytes. The order of the
remaining L-type suffixes is induced: each starts one byte before a smaller suffix, so a left-to-right scan of the
buckets reaches that suffix first and can insert the L-type suffix into the next free slot of its own bucket.

Suffixes are ordered by their first ``depth`` bytes, treating the text as zero-padded. Suffixes that tie on that
prefix are adjacent, in unspecified order.
"""

from __future__ import annotations

import numpy as np

from wardpulse.llm import ragged
from wardpulse.llm.texts import sliding_uint64_view

_BYTE_STEPS = np.array([1 << 8 * n_bytes for n_bytes in range(8)], np.uint64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of a non-empty byte array, sorted by their first ``depth`` bytes."""
    run_offsets = ragged.find_run_offsets(text)
    # Suffixes in a run of equal bytes are all S-type if that byte is smaller than the next different byte.
    is_s_type_run = np.append(text[run_offsets[:-2]] < text[run_offsets[1:-1]], False)
    s_suffixes = np.flatnonzero(np.repeat(is_s_type_run, np.diff(run_offsets)))
    return _induced_sort(
        text,
        _radix_sort_suffixes(text, s_suffixes, depth),
        ragged.ranges(0, np.diff(run_offsets)),
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth``; 0 for the first."""
    sort_keys = _build_sort_keys(text, depth)
    lcp = np.zeros(len(suffixes), np.int32)
    prefix_matches = np.ones(len(suffixes) - 1, bool)
    lcp[1:] = depth
    for offset in range(0, depth, 8):
        keys = sort_keys[offset:].take(suffixes)
        mismatches = np.flatnonzero(prefix_matches & (keys[1:] != keys[:-1]))
        lcp[mismatches + 1] = (
            offset
            + 8
            - np.searchsorted(
                _BYTE_STEPS, keys[mismatches] ^ keys[mismatches + 1], "right"
            )
        )
        prefix_matches[mismatches] = False
    return np.minimum(lcp, depth)


def _build_sort_keys(text: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return sliding_uint64_view(text, depth, ">").astype(np.uint64)


def _radix_sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only the tied groups whose next eight bytes are out of order."""
    sort_keys = _build_sort_keys(text, depth)
    suffixes = suffixes[np.argsort(sort_keys.take(suffixes))]
    is_group_start = np.zeros(len(suffixes), bool)
    for offset in range(0, depth, 8):
        keys = sort_keys[offset:].take(suffixes)
        group_ids = np.cumsum(is_group_start)
        is_unsorted = np.zeros(len(suffixes), bool)
        is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
        unsorted_idx = np.flatnonzero(is_unsorted[group_ids])
        key_order = unsorted_idx[np.argsort(keys[unsorted_idx])]
        sorted_idx = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(unsorted_idx)))
            & 0xFFFFFFFF
        ]
        suffixes[unsorted_idx], keys[unsorted_idx] = (
            suffixes[sorted_idx],
            keys[sorted_idx],
        )
        is_group_start[1:] |= keys[1:] != keys[:-1]
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, offset_in_run: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at the bucket tails, then induce the L-type suffixes into the bucket heads."""
    bucket_offsets = ragged.lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffixes = np.empty(len(text), np.int64)
    suffixes[ragged.ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    next_free = bucket_offsets[:-1].copy()

    def append_to_buckets(starts: np.ndarray) -> None:
        first_bytes = text[starts]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[ragged.ranges(next_free, counts)] = starts[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    append_to_buckets(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Runs of this byte induce suffixes into the current bucket: all those one byte longer, then two, and so on.
        seeds = suffixes[bucket_offsets[byte] : next_free[byte]]
        seeds = seeds[offset_in_run[seeds] > 0]
        steps = ragged.ranges(1, offset_in_run[seeds])
        append_to_buckets(
            (np.repeat(seeds, offset_in_run[seeds]) - steps)[
                np.argsort(steps, kind="stable")
            ]
        )
        predecessors = suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        )
    return suffixes
