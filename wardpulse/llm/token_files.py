"""Read and write a corpus as a compressed stream of token ids, in ascending ``doc_id`` order.

A token directory contains two Parquet tables, so it can be stored on any file system that Spark supports:

    blocks   one row per range-coded block of whole documents, with their ids and lengths
    shards   one row per write task, with the total token count of all preceding shards

Each block is checksummed and decoded independently, so reads parallelize as well as writes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, count
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Token, Tokenizer

from wardpulse.llm import ragged
from wardpulse.llm.columns import text_hash
from wardpulse.llm.pieces import ID_TYPE, PieceTokenizer, byte_alphabet, read_tokenizer
from wardpulse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from wardpulse.llm.texts import TextBatch
from wardpulse.operators.ordering import with_running_aggregates
from wardpulse.storage.outputs import publishing
from wardpulse.storage.scratch import broadcast_if_small

BLOCK_IDS = 1 << 21

_PIECE_BATCH_SIZE = 256
_PIECE_CACHE_SIZE = 1_500_000

_BLOCKS_SCHEMA = "shard int, start_in_shard long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
_SHARDS_SCHEMA = "shard int, shard_start long"

# Payloads are large and already compressed, so use small row groups without compression or dictionary encoding.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "8",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode each text with the tokenizers library, append ``end_id``, and publish a new token directory at ``path``.

    All rows are written, including duplicates. Rows with the same ``doc_id`` are ordered by text hash, and null ids
    sort last. A null or empty text is encoded as just ``end_id``. A block is flushed at a document boundary once it
    has at least ``block_ids`` tokens, so a very long document produces a larger block.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"tokenizer_file": read_tokenizer(tokenizer_path)}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its piece cache.
        if "splitter" not in (worker_cache := tokenizer_broadcast.value):
            worker_cache["splitter"] = _load_piece_tokenizer(
                worker_cache["tokenizer_file"]
            )
        return _pack_blocks(
            _tokenize(batches, worker_cache["splitter"], end_id), block_ids
        )

    sort_keys = F.asc_nulls_last("doc_id"), text_hash()
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    blocks = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _BLOCKS_SCHEMA)
    )
    with publishing(spark, path) as staging_path:
        blocks.write.options(**_BLOCK_OPTIONS).parquet(f"{staging_path}/blocks")
        sizes = (
            spark.read.schema(_BLOCKS_SCHEMA)
            .parquet(f"{staging_path}/blocks")
            .groupBy("shard")
            .agg(F.sum("n_ids").alias("size"))
        )
        with_running_aggregates(
            sizes, ["shard"], sums={"shard_start": F.col("size")}
        ).write.parquet(f"{staging_path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode a token directory. The read fails if a block is corrupt.

    Returns:
        One row per document, with ``doc_id``, ``start`` (its offset in the token stream), ``n_tokens`` (including the
        end id), ``token_ids`` (little-endian unsigned 32-bit integers) and ``ids_crc32`` (their checksum).
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    blocks_with_offsets = blocks.join(shards, "shard").withColumn(
        "start", F.col("shard_start") + F.col("start_in_shard")
    )
    output_schema = (
        "doc_id long, start long, n_tokens long, token_ids binary, ids_crc32 long"
    )
    return blocks_with_offsets.select(
        "start", "doc_ids", "lengths", "payload"
    ).mapInArrow(_unpack_blocks, output_schema)


def _load_piece_tokenizer(tokenizer_json: str) -> PieceTokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special_tokens = {
        str(token).encode(): token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return PieceTokenizer(
        special_tokens,
        partial(_encode_pieces, tokenizer, special_tokens),
        _PIECE_CACHE_SIZE,
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: PieceTokenizer, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and token counts for each chunk of documents."""
    for batch in batches:
        row_offset = 0
        for token_ids, offsets in tokenizer.encode(TextBatch.of(batch["text"])):
            lengths = np.diff(offsets) + 1
            yield batch["doc_id"].slice(row_offset, len(lengths)), np.insert(
                token_ids, offsets[1:], end_id
            ), lengths
            row_offset += len(lengths)


def _encode_pieces(
    tokenizer: Tokenizer, special_tokens: Mapping[bytes, int], pieces: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Map pieces to the byte-level alphabet and encode them with the tokenizer model. No Python code runs per piece."""
    sizes = np.fromiter(map(len, pieces), np.int64)
    code_points = np.array(list(map(ord, byte_alphabet())), "<u2")[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    piece_strings = (
        np.insert(code_points, np.cumsum(sizes), ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split()
    )
    overrides = {
        pieces.index(piece): [Token(special_tokens[piece], "", (0, 0))]
        for piece in special_tokens.keys() & pieces
    }
    token_ids, lengths = [], []
    for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
        encodings = list(
            map(
                tokenizer.model.tokenize,
                piece_strings[start : start + _PIECE_BATCH_SIZE],
            )
        )
        encodings = list(map(overrides.get, count(start), encodings))
        token_ids += map(attrgetter("id"), chain.from_iterable(encodings))
        lengths += map(len, encodings)
    return np.array(token_ids, ID_TYPE), ragged.lengths_to_offsets(
        np.array(lengths, np.int64)
    )


def _pack_blocks(
    chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered, n_written = [], 0, 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[1])
        if n_buffered >= block_ids:
            yield _build_block(buffer, n_written)
            buffer, n_buffered, n_written = [], 0, n_written + n_buffered
    if buffer:
        yield _build_block(buffer, n_written)


def _build_block(
    chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]], start: int
) -> pa.RecordBatch:
    doc_ids, token_ids, lengths = zip(*chunks)
    token_ids = np.concatenate(token_ids)
    return pa.record_batch(
        {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_shard": [start],
            "n_ids": [len(token_ids)],
            "doc_ids": pa.array([pa.concat_arrays(doc_ids)], pa.list_(pa.int64())),
            "lengths": [np.concatenate(lengths)],
            "payload": [encode_block(token_ids)],
        }
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            token_ids, offsets = decode_block(
                payload.as_py()
            ), ragged.lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "The lengths of a block's documents do not add up to its ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "token_ids": ragged.to_binary(token_ids, offsets),
                    "ids_crc32": [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(token_ids, offsets[1:-1])
                    ],
                }
            )
