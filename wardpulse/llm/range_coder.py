"""An adaptive context-mixing range coder for one block of token ids.

The probability of each id is a weighted sum of three predictions: its frequency so far (order 0), whether it is the
predicted successor of the previous id (order 1), and whether it is that of the previous two ids (order 2). The
weights are learned from each prediction's hit rate at the same confidence levels. The model is reset for every block
and uses only integer arithmetic, so blocks decode independently and identically on any machine.

Arithmetic coding is sequential. To vectorize it with NumPy, a block is split into *lanes* of consecutive ids. Each
lane has its own range coder, and all lanes advance in lockstep and update a shared model.

Block layout (little-endian):

    magic "WPT1" | CRC-32 of the remaining bytes | CRC-32 of the ids | number of ids | alphabet size
    16-bit word count of each lane | the 32-bit words of each lane
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from wardpulse.llm import ragged

MAGIC = b"WPT1"
LANE_IDS = 512

# Order-0 frequencies sum to 2**FREQUENCY_BITS, and the three mixture weights to 2**WEIGHT_BITS.
FREQUENCY_BITS = 20
WEIGHT_BITS = 10
MAX_ALPHABET = 1 << FREQUENCY_BITS - 1

ORDER_2_BITS = 20
N_CONFIDENCES = 4

# The tables derived from the counts are rebuilt after 1, 2, 4, ... steps, and then at this interval.
REBUILD_STEPS = 64

_CHECKSUM, _HEADER = "<4sI", "<III"
_CHECKSUM_BYTES = struct.calcsize(_CHECKSUM)
_HEADER_BYTES = struct.calcsize(_HEADER)
_TOTAL_BITS = np.uint64(FREQUENCY_BITS + WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(0xFFFFFFFF)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _SuccessorTable:
    """Maps each context to a predicted next id and a confidence that rises on hits and falls on misses."""

    def __init__(self, n_contexts: int) -> None:
        self._cells = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = self._cells.take(contexts)
        self._contexts, self._expected, self._confidence = (
            contexts,
            cells >> 2,
            cells & 3,
        )
        return self._expected, self._confidence

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the contexts from the last ``predict`` call and return a mask of the correct predictions."""
        is_hit = self._expected == ids
        expected = ids + (self._expected - ids) * (self._confidence > 1)
        confidence = np.minimum(
            np.maximum(self._confidence - 1 + is_hit + is_hit, 1), N_CONFIDENCES - 1
        )
        # NumPy assigns in order, so the last write wins when several lanes share a context.
        self._cells[self._contexts] = expected << 2 | confidence
        return is_hit


class _MixtureModel:
    """The mixture distribution of each lane's next id. Each step calls ``predict``, ``interval`` and ``learn``."""

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._counts = np.zeros(alphabet_size, np.int64)
        self._orders = _SuccessorTable(alphabet_size), _SuccessorTable(
            1 << ORDER_2_BITS
        )
        # Outcome counts per confidence pair and agreement flag: no hit, order-1 hit only, order-2 hit.
        self._outcomes = np.tile([8, 1, 1], (2 * N_CONFIDENCES**2, 1))
        self._history = np.zeros((2, n_lanes), np.uint32)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_steps = 0
        self._rebuild()

    def predict(self) -> None:
        prev1, prev2 = self._history
        hashes = (
            prev1 * np.uint32(0x9E3779B1) + prev2 * np.uint32(0x85EBCA77)
        ) >> np.uint32(32 - ORDER_2_BITS)
        self._first, order1_confidence = self._orders[0].predict(prev1.astype(np.intp))
        self._second, order2_confidence = self._orders[1].predict(
            hashes.astype(np.intp)
        )
        self._situation = (
            order1_confidence * N_CONFIDENCES + order2_confidence
        ) * 2 + (self._first == self._second)
        self._scale, self._first_mass, self._second_mass = self._weights.take(
            self._situation, axis=1
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's coding interval: the cumulative probability mass of smaller ids, and its own mass."""
        mass = self._scale * self._frequencies.take(ids)
        mass += self._first_mass * (self._first == ids) + self._second_mass * (
            self._second == ids
        )
        return self._below(ids).astype(np.uint64), mass.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``, subtracting higher-order mass for an order-0 lookup."""
        if self._id_at is None:
            alphabet_size = len(self._counts)
            self._id_at = np.repeat(
                np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
                self._frequencies,
            )
        order1_start = self._below(self._first)
        order2_start = self._below(self._second) + self._first_mass * (
            self._first == self._second
        )
        context_mass = np.minimum(
            np.maximum(targets - order1_start, 0), self._first_mass
        )
        context_mass += np.minimum(
            np.maximum(targets - order2_start, 0), self._second_mass
        )
        return self._id_at.take((targets - context_mass) // self._scale)

    def learn(self, ids: np.ndarray) -> None:
        order1_hit, order2_hit = (table.learn(ids) for table in self._orders)
        self._unlearned.append(
            (ids, self._situation * 3 + order2_hit + (order1_hit | order2_hit))
        )
        self._history = ids.view(np.uint32), self._history[0]
        self._n_steps += 1
        if self._n_steps % REBUILD_STEPS == 0 or self._n_steps.bit_count() == 1:
            observed_ids, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(observed_ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 3)
            self._unlearned.clear()
            self._rebuild()

    def _below(self, ids: np.ndarray) -> np.ndarray:
        context_mass = self._first_mass * (self._first < ids) + self._second_mass * (
            self._second < ids
        )
        return self._scale * self._cumulative.take(ids) + context_mass

    def _rebuild(self) -> None:
        self._frequencies = _normalize_frequencies(
            self._counts[None, :] * 64 + 1, FREQUENCY_BITS
        )[0]
        self._cumulative = ragged.lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at = None
        self._weights = np.ascontiguousarray(
            _normalize_frequencies(self._outcomes, WEIGHT_BITS).T
        )
        self._weights[1:] <<= FREQUENCY_BITS


def _normalize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row of counts to positive integers that sum to 2**bits."""
    frequencies = (
        counts * ((1 << bits) - counts.shape[1]) // counts.sum(axis=1, keepdims=True)
        + 1
    )
    frequencies[np.arange(len(counts)), counts.argmax(axis=1)] += (
        1 << bits
    ) - frequencies.sum(axis=1)
    return frequencies.astype(np.int32)


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)``. The last lane is zero-padded."""
    n_lanes = max(1, -(-n_ids // LANE_IDS))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids into one block. Every id must be below ``MAX_ALPHABET``."""
    ids = ids.astype("<u4", copy=False)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"Ids must be below {MAX_ALPHABET}")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )
    model = _MixtureModel(alphabet_size, n_lanes)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, ~np.uint64(0))
    # Row n holds the n-th word of every lane, and ``cursor`` is the flat index of each lane's next word.
    words = np.zeros((n_steps + 2) * n_lanes, np.uint32)
    cursor = np.arange(n_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        words[cursor[lanes]] = low[lanes] >> _WORD_BITS
        cursor[lanes] += n_lanes
        low[lanes] <<= _WORD_BITS
        width[lanes] <<= _WORD_BITS

    for step_ids in ids_by_step:
        model.predict()
        interval_start, mass = model.interval(step_ids)
        width >>= _TOTAL_BITS
        interval_start *= width
        low += interval_start
        width *= mass
        carry_indices = cursor[low < interval_start]
        while len(carry_indices):
            carry_indices -= n_lanes
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0]
        emit_words(np.flatnonzero(width <= _WORD))
        model.learn(step_ids)
    for _ in range(2):
        emit_words(np.arange(n_lanes))

    n_words = cursor // n_lanes
    words_by_lane = words.reshape(-1, n_lanes).T[
        np.arange(n_steps + 2) < n_words[:, None]
    ]
    header = struct.pack(
        _HEADER, zlib.crc32(np.ascontiguousarray(ids)), len(ids), alphabet_size
    )
    body = (
        header + n_words.astype("<u2").tobytes() + words_by_lane.astype("<u4").tobytes()
    )
    return struct.pack(_CHECKSUM, MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block and return its token ids as little-endian unsigned 32-bit integers.

    Raises:
        CorruptBlockError: If the stored bytes or the decoded ids fail checksum validation.
    """
    body = memoryview(block)[_CHECKSUM_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_CHECKSUM, block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("A block of token ids is damaged")
    checksum, n_ids, alphabet_size = struct.unpack_from(_HEADER, body)
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    cursor = (
        ragged.lengths_to_offsets(
            np.frombuffer(body, "<u2", n_lanes, _HEADER_BYTES).astype(np.int64)
        )[:-1]
        + 2
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).astype(
        np.uint64
    )
    model = _MixtureModel(alphabet_size, n_lanes)
    value = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(n_lanes, ~np.uint64(0))
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)

    for step_ids in ids_by_step:
        model.predict()
        width >>= _TOTAL_BITS
        step_ids[:] = model.find((value // width).astype(np.int32))
        interval_start, mass = model.interval(step_ids)
        value -= interval_start * width
        width *= mass
        lanes = np.flatnonzero(width <= _WORD)
        value[lanes] = value[lanes] << _WORD_BITS | words[cursor[lanes]]
        width[lanes] <<= _WORD_BITS
        cursor[lanes] += 1
        model.learn(step_ids)

    ids = ids_by_step.T.astype("<u4", order="C").reshape(-1)[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "A block of token ids does not decode to what was written"
        )
    return ids
