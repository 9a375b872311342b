"""Byte-level BPE encoding using a trie of distinct words, and the corresponding decoder.

Every prefix of a BPE encoding is itself the encoding of the bytes it covers. A word can therefore be encoded with
dynamic programming as a shorter prefix plus one final token: the unique token that is a suffix of the word and that
BPE would not merge with the prefix's last token. A depth-first traversal of the trie of a batch's distinct words
stores this state for each node on the current path, so common prefixes are processed once. This requires neither a
merge loop nor a shuffle.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.arrays import let
from wardpulse.llm import ragged
from wardpulse.llm.pieces import (
    ID_TYPE,
    PieceTokenizer,
    added_tokens,
    byte_alphabet,
    read_tokenizer,
)
from wardpulse.llm.texts import TextBatch
from wardpulse.llm.workers import limit_arrow_batch_size
from wardpulse.settings import require

# Each memoization cache is cleared when it exceeds this many entries.
MAX_CACHE_SIZE = 250_000


class Vocabulary(NamedTuple):
    """Lookup tables built from a tokenizer file.

    Attributes:
        spellings: Token bytes, indexed by token ID.
        merges: Maps each mergeable pair of token IDs to its merge rank.
        origins: The ``(rank, left, right)`` merge that produces each token ID, or None for a single byte.
        ids: Maps token bytes to token ID, for single bytes and merged tokens.
        specials: Maps each added token to its ID.
    """

    spellings: list[bytes]
    merges: dict[tuple[int, int], int]
    origins: list[tuple[int, int, int] | None]
    ids: dict[bytes, int]
    specials: dict[bytes, int]


def load_vocabulary(tokenizer_path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer in which each token is made by one merge of earlier tokens."""
    config = json.loads(read_tokenizer(tokenizer_path))
    vocab = config["model"]["vocab"]
    specials = added_tokens(config)
    alphabet = byte_alphabet()
    to_latin = str.maketrans(alphabet, "".join(map(chr, range(256))))
    id_to_bytes = {
        token_id: token.translate(to_latin).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in specials.items()}
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    require(
        all(char in vocab for char in alphabet),
        "The tokenizer lacks a token for some byte",
    )
    ids = {tokens[vocab[char]]: vocab[char] for char in alphabet}
    merges, origins = {}, [None] * len(tokens)
    for rank, pair in enumerate(config["model"]["merges"]):
        first, second = pair.split(" ") if isinstance(pair, str) else pair
        left = vocab[first]
        right = vocab[second]
        merged = vocab[first + second]
        is_valid_merge = (
            tokens[left] in ids and tokens[right] in ids and tokens[merged] not in ids
        )
        require(
            is_valid_merge,
            "Each token must be made by one merge, of tokens made before it",
        )
        merges[left, right], origins[merged], ids[tokens[merged]] = (
            rank,
            (rank, left, right),
            merged,
        )
    vocabulary = Vocabulary(tokens, merges, origins, ids, specials)

    # Drop unreachable tokens: if BPE merges a token's bytes differently, it never appears in any encoding.
    for (left, right), rank in merges.items():
        if not (
            tokens[left] in ids
            and tokens[right] in ids
            and is_compatible_pair(vocabulary, left, right, rank)
        ):
            del ids[tokens[left] + tokens[right]]
    return vocabulary


def is_compatible_pair(
    vocabulary: Vocabulary, left: int, right: int, rank_limit: int | None = None
) -> bool:
    """Return whether BPE produces two adjacent tokens with no cross-boundary merge ranked below ``rank_limit``.

    Undoes the merges that produced the tokens in reverse order, checking at each step that the two boundary tokens
    have no higher-priority merge. Merges of equal rank are applied left to right.
    """
    merges = vocabulary.merges
    origins = vocabulary.origins
    limit = len(merges) if rank_limit is None else rank_limit
    while merges.get((left, right), limit) >= limit:
        left_merge = origins[left]
        right_merge = origins[right]
        if left_merge and (not right_merge or left_merge[0] > right_merge[0]):
            limit, left = left_merge[0], left_merge[2]
        elif right_merge:
            limit, right = right_merge[0] + 1, right_merge[1]
        else:
            return True
    return False


class TrieEncoder:
    """Encodes distinct words, computing the state of each shared prefix once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._starts = {
            token[:end] for token in vocabulary.ids for end in range(1, len(token) + 1)
        }
        self._steps: dict[bytes, tuple[bytes, tuple[tuple[int, int], ...]]] = {}
        self._apart: dict[int, bool] = {}
        self.n_nodes = 0

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and the per-word offsets."""
        for cache in (self._steps, self._apart):
            if len(cache) > MAX_CACHE_SIZE:
                cache.clear()
        order, branches = build_trie(words)
        ids, lengths = self._walk(branches)
        inverse_order = np.argsort(order)
        starts = ragged.lengths_to_offsets(lengths)[inverse_order]
        lengths = lengths[inverse_order]
        return ids[ragged.ranges(starts, lengths)], ragged.lengths_to_offsets(lengths)

    def _walk(
        self, branches: Iterator[tuple[int, bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie depth-first and return the token IDs and per-word token counts.

        ``last_tokens[d]`` is the last token of the path's first d bytes, and ``suffixes[d]`` is the longest suffix of
        those bytes that is a prefix of some token.
        """
        vocabulary = self._vocabulary
        transitions = self._steps
        pair_cache = self._apart
        token_sizes = [len(token_bytes) for token_bytes in vocabulary.spellings]
        last_tokens, suffixes = [0], [b""]
        ids, lengths = array("I"), array("q")
        for prefix_len, word in branches:
            del last_tokens[prefix_len + 1 :], suffixes[prefix_len + 1 :]
            self.n_nodes += len(word) - prefix_len
            for depth in range(prefix_len + 1, len(word) + 1):
                extended_suffix = suffixes[-1] + word[depth - 1 : depth]
                suffix, candidates = transitions.get(extended_suffix) or self._step(
                    extended_suffix
                )
                for token, size in candidates:
                    if size == depth:
                        break
                    key = last_tokens[depth - size] << 32 | token
                    compatible = pair_cache.get(key)
                    if compatible is None:
                        compatible = pair_cache[key] = is_compatible_pair(
                            vocabulary, last_tokens[depth - size], token
                        )
                    if compatible:
                        break
                last_tokens.append(token)
                suffixes.append(suffix)
            encoding, depth = [], len(word)
            while depth:
                encoding.append(last_tokens[depth])
                depth -= token_sizes[last_tokens[depth]]
            if word in vocabulary.specials:
                encoding = [vocabulary.specials[word]]
            ids.extend(reversed(encoding))
            lengths.append(len(encoding))
        return np.array(ids, ID_TYPE), np.array(lengths, np.int64)

    def _step(self, data: bytes) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Return the longest suffix of ``data`` that is a token prefix, and ``(id, size)`` for each suffix token."""
        transition = (
            (self._steps.get(data[1:]) or self._step(data[1:]))
            if len(data) > 1
            else (b"", ())
        )
        if data in self._starts:
            token = self._vocabulary.ids.get(data)
            transition = data, (
                transition[1] if token is None else ((token, len(data)), *transition[1])
            )
        self._steps[data] = transition
        return transition


def build_trie(words: list[bytes]) -> tuple[list[int], Iterator[tuple[int, bytes]]]:
    """Build an implicit trie of distinct ``words`` in depth-first order, without allocating a node per byte.

    In sorted order, each word branches off the previous word's path and adds a single chain of nodes.

    Returns:
        The indices that sort the words, and an iterator of ``(prefix_len, word)`` in that order, where ``prefix_len``
        is the length of the longest common prefix with the previous word.
    """
    order = sorted(range(len(words)), key=words.__getitem__)

    def iter_branches() -> Iterator[tuple[int, bytes]]:
        prev_word = b""
        for word in map(words.__getitem__, order):
            depth = min(len(prev_word), len(word))
            diff_bits = int.from_bytes(prev_word[:depth]) ^ int.from_bytes(word[:depth])
            yield depth - (diff_bits.bit_length() + 7) // 8, word
            prev_word = word

    return order, iter_branches()


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian uint32 values) and the count ``n_tokens``.

    The IDs match the tokenizers library with no special tokens inserted; an added token that appears in the text is
    encoded as its ID. Encoding depends only on the text, so null document IDs and duplicate rows are allowed. Null or
    empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        tuple(load_vocabulary(tokenizer_path))
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*broadcast_vocab.value)
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or PieceTokenizer(
                vocabulary.specials, TrieEncoder(vocabulary)
            )
            for ids, offsets in tokenizer.encode(TextBatch.of(batch)):
                yield ragged.to_binary(ids, offsets)

    encoded = limit_arrow_batch_size(docs).withColumn(
        "token_ids", F.arrow_udf(encode, "binary")(F.make_valid_utf8("text"))
    )
    return encoded.withColumn(
        "n_tokens", (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode the packed ``token_ids``, including added tokens, into a ``decoded`` text column.

    Null or empty input decodes to an empty string. Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path).spellings
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_bytes = pa.array([*broadcast_tokens.value, b""], pa.large_binary())
        for batch in batches:
            ids, offsets = ragged.from_binary(batch, ID_TYPE)
            for start, stop in ragged.portions(offsets, 1 << 18):
                clipped_ids = np.minimum(
                    ids[offsets[start] : offsets[stop]], len(id_to_bytes) - 1
                )
                tokens = TextBatch.of(id_to_bytes.take(clipped_ids))
                texts = TextBatch(
                    tokens.data,
                    tokens.offsets[offsets[start : stop + 1] - offsets[start]],
                )
                yield pa.array(
                    [text.decode(errors="replace") for text in texts.each()],
                    pa.string(),
                )

    return limit_arrow_batch_size(encoded).withColumn(
        "decoded", F.arrow_udf(decode, "string")("token_ids")
    )


def unpack_ids(token_ids: Column) -> Column:
    """Unpack binary ``token_ids`` into an array of longs."""

    def unpack(packed: Column) -> Column:
        def read_id(_: Column, index: Column) -> Column:
            hex_bytes = (
                F.hex(F.substring(packed, 4 * index + byte, 1)) for byte in (4, 3, 2, 1)
            )
            return F.conv(F.concat(*hex_bytes), 16, 10).cast("long")

        return F.transform(
            F.array_repeat(F.lit(0), (F.octet_length(packed) / 4).cast("int")), read_id
        )

    return let(token_ids, unpack)
