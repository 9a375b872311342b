"""Cutting texts into the pieces that a byte-level BPE tokenizer encodes one by one.

A corpus repeats its words, so a batch is reduced to its distinct pieces, those are encoded once, and the ids are
gathered back into documents. The pieces are the matches of the byte-level split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found for a whole batch at a time from the classes of neighbouring characters.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from wardpulse.llm import ragged
from wardpulse.llm.texts import TextBatch, is_char_start
from wardpulse.settings import require

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are passed between steps as binary columns packed with this dtype.
ID_TYPE = np.dtype("<u4")

# Bytes of text whose pieces are deduplicated together, and the number of encodings cached for later batches.
SHARED_BYTES = 12 << 20
MAX_KNOWN_PIECES = 500_000

PieceEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to the one in the ``TOKENIZER_DIR`` directory.

    Raises:
        ValueError: If it is not a plain byte-level BPE tokenizer.
    """
    require(
        bool(path or os.environ.get("TOKENIZER_DIR")),
        "Pass a tokenizer file, or set TOKENIZER_DIR",
    )
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    require(not any(unsupported), "Only plain byte-level BPE tokenizers are supported")
    return content


def added_tokens(config: Mapping) -> dict[bytes, int]:
    """Map each added token to its id. An added token encodes to a single id wherever it occurs."""
    return {token["content"].encode(): token["id"] for token in config["added_tokens"]}


def byte_alphabet() -> str:
    """Return the characters that represent bytes 0 to 255 in tokenizer files. Visible characters map to themselves."""
    placeholders = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    )


class PieceTokenizer:
    """Encodes batches of valid UTF-8 texts.

    Args:
        special_tokens: The added tokens, each treated as a separate piece.
        encode_pieces: A function that takes distinct pieces and returns their ids and offsets.
        max_cache_size: The maximum number of cached encodings. Does not affect the result.
    """

    def __init__(
        self,
        special_tokens: Mapping[bytes, int],
        encode_pieces: PieceEncoder,
        max_cache_size: int = MAX_KNOWN_PIECES,
    ) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._classes = np.zeros(0x110000, np.uint8)
        self._encode_pieces = encode_pieces
        self._max_known = max_cache_size
        self._forget()

    def encode(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets for each sub-batch of texts, in input order."""
        for _, group in texts.portions(SHARED_BYTES):
            piece_arrays, text_offsets = [], []
            for _, sub_batch in group.portions():
                boundaries = self.edges(sub_batch)
                piece_arrays.append(ragged.to_binary(sub_batch.data, boundaries))
                text_offsets.append(np.searchsorted(boundaries, sub_batch.offsets))
            dict_array = pa.concat_arrays(piece_arrays).dictionary_encode()
            encodings = self._encodings_of(dict_array.dictionary)
            start = 0
            for pieces, offsets in zip(piece_arrays, text_offsets):
                ids, piece_offsets = ragged.from_binary(
                    encodings.take(dict_array.indices.slice(start, len(pieces))),
                    ID_TYPE,
                )
                start += len(pieces)
                yield ids, piece_offsets[offsets]

    def edges(self, texts: TextBatch) -> np.ndarray:
        """Return the start byte offset of each piece, followed by the end offset of the last piece."""
        raw = texts.data.tobytes()
        byte_offsets = np.append(np.flatnonzero(is_char_start(texts.data)), len(raw))
        code_points = np.frombuffer(raw.decode().encode("utf-32-le") + bytes(12), "<u4")
        classes = self._classify(code_points)
        special_byte_spans = (
            [match.span() for match in self._specials.finditer(raw)]
            if self._specials
            else []
        )
        special_spans = np.searchsorted(
            byte_offsets, np.array(special_byte_spans, np.int64).reshape(-1, 2)
        )

        # Matching restarts at each hard boundary: the start or end of a text or an added token.
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True
        is_hard_boundary[special_spans] = True

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run, and attach it to the next piece if it is a space.
        is_whitespace_end = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:]
        )
        is_boundary[:-1] |= is_whitespace_end
        is_boundary[1:] &= ~(is_whitespace_end & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTION_SUFFIXES:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[
                    (code_points[starts + offset] == ord(letter))
                    & ~is_hard_boundary[starts + offset]
                ]
            is_boundary[starts + 1] = False
            is_boundary[starts + 1 + len(suffix)] = True

        is_boundary[
            ragged.ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return byte_offsets[is_boundary[: len(byte_offsets)]]

    def _forget(self) -> None:
        self._known = self._encodings = pa.array([], pa.binary())

    def _encodings_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed ids of distinct pieces, encoding only cache misses."""
        if (
            len(self._known) > self._max_known
            or self._encodings.nbytes > 4 * SHARED_BYTES
        ):
            self._forget()
        # Build the hash table on the smaller input, and probe it with the larger set of cached pieces.
        matches = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        encoded = ragged.to_binary(
            *self._encode_pieces(
                pieces.take(cache_misses).to_numpy(zero_copy_only=False).tolist()
            )
        )
        self._known = pa.concat_arrays([self._known, pieces.take(cache_misses)])
        self._encodings = pa.concat_arrays([self._encodings, encoded])
        return self._encodings.take(cache_indices)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            self._classes[code_point] = _classify_char(chr(code_point))
        return self._classes.take(code_points)


def _classify_char(char: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
    return next(
        (
            char_class
            for char_class, example in examples
            if len(pre_tokenize(example + char)) == 1
        ),
        _SPACE,
    )
