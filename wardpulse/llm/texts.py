"""Text batches stored as NumPy byte arrays, with vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardpulse.llm import ragged

# Texts are processed in chunks of this size to keep intermediate arrays small.
PORTION_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte ranges of all words in a batch, with offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch(NamedTuple):
    """The concatenated UTF-8 bytes of several texts, with the offsets that delimit them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of an Arrow column, treating nulls as empty texts."""
        return cls(*ragged.from_binary(column, np.uint8))

    @property
    def lengths(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def portions(self, size: int = PORTION_BYTES) -> Iterator[tuple[slice, TextBatch]]:
        """Yield ``(row_slice, chunk)`` pairs of about ``size`` bytes each, without splitting any text."""
        for start, stop in ragged.portions(self.offsets, size):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def each(self) -> Iterator[bytes]:
        """Yield each text as bytes."""
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield self.data[start:end].tobytes()

    def lower_ascii(self) -> TextBatch:
        """Return the texts with ASCII letters converted to lowercase."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Find the runs of bytes selected by ``word_mask`` (default: all but ASCII whitespace) within each text."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64_view(
    data: np.ndarray, padding: int = 0, byte_order: str = "<"
) -> np.ndarray:
    """View the eight bytes at each offset as a zero-padded uint64, including ``padding`` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=1)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Different seeds give independent hashes."""
    lengths = ends - starts
    n_blocks = (lengths + 7) // 8
    remaining = np.repeat(lengths, n_blocks) - 8 * ragged.ranges(0, n_blocks)
    blocks = (
        sliding_uint64_view(data)[np.repeat(ends, n_blocks) - remaining]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    blocks += (remaining + (seed << 32)).view(np.uint64) * GOLDEN_RATIO_64
    return ragged.row_sums(mix(blocks), ragged.lengths_to_offsets(n_blocks), np.uint64)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each window ``hashes[start : start + width]``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in reversed(range(np.max(widths, initial=0))):
        combined *= GOLDEN_RATIO_64
        combined += hashes[starts + np.minimum(offset, widths - 1)] * (
            offset < np.asarray(widths)
        )
    return mix(combined)
