"""Lossless round-trip tests for the range coder and token files. Corruption tests alter blocks deliberately."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, in_order, make_edge_case_rows, generate_text
from wardpulse.llm.range_coder import (
    LANE_IDS,
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from wardpulse.llm.token_files import read_token_files, write_token_files


def bits_per_id(ids):
    block = encode_block(ids)
    np.testing.assert_array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 50_256), max_size=60))
def test_short_blocks_round_trip(ids):
    bits_per_id(np.array(ids, np.uint32))


@pytest.mark.parametrize(
    "n_ids", [LANE_IDS - 1, LANE_IDS, LANE_IDS + 1, 40 * LANE_IDS + 7]
)
def test_blocks_round_trip_at_lane_boundaries(n_ids):
    bits_per_id(np.random.default_rng(n_ids).integers(MAX_ALPHABET, size=n_ids))


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.choice([7, 900, 31_000, 50_000], 100_000)) < 2.6

    # IDs are uniformly distributed: the first sequence is predictable from order-1 context, the second needs order-2.
    cycle = rng.permutation(256)
    assert bits_per_id(np.resize(cycle[:251], 100_000)) < 1
    order2_ids = [1, 1]
    while len(order2_ids) < 100_000:
        order2_ids.append((order2_ids[-1] - 2 * order2_ids[-2]) % 61)
    assert len(set(zip(order2_ids, order2_ids[1:]))) > 10 * 61
    assert bits_per_id(np.array(order2_ids)) < 1.5


def test_detects_corruption_at_any_offset():
    block = encode_block(np.arange(300) % 17)
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="Ids must be below"):
        encode_block(np.array([MAX_ALPHABET]))


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, tokenizer, tmp_path
):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(3000)))
        for doc_id in rng.sample(range(-300, 300), 400)
    ]
    rows += [*make_edge_case_rows(), (950, "a<|endoftext|>!")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            documents(spark, rows), f"{tmp_path}/tokens", block_ids=100_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks_per_shard = (
        spark.read.parquet(f"{tmp_path}/tokens/blocks")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert (
        len(blocks_per_shard) > 1
        and min(n_blocks for _, n_blocks in blocks_per_shard) > 1
    )

    actual = (
        read_token_files(spark, f"{tmp_path}/tokens")
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )
    assert actual["doc_id"] == [doc_id for doc_id, _ in in_order(rows)]
    assert actual["start"] == [0, *np.cumsum(actual["n_tokens"])[:-1]]
    assert actual["ids_crc32"] == list(map(zlib.crc32, actual["token_ids"]))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = (
        (row[0], np.array([*enc.ids, 0], "<u4").tobytes(), len(enc) + 1)
        for row, enc in zip(rows, encodings)
    )
    assert in_order(
        zip(actual["doc_id"], actual["token_ids"], actual["n_tokens"])
    ) == in_order(expected)


def test_write_accepts_empty_input_and_rejects_existing_directory(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/tokens")
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), f"{tmp_path}/tokens")
