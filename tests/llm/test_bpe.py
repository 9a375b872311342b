"""Test the trie-based BPE encoder against the ``tokenizers`` library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_and_check, documents, in_order, make_edge_case_rows
from wardpulse.llm.bpe import (
    TrieEncoder,
    decode_documents,
    encode_documents,
    load_vocabulary,
    unpack_ids,
)
from wardpulse.llm.pieces import PieceTokenizer, read_tokenizer
from wardpulse.llm.texts import TextBatch

# Fragments that cover every branch of the pre-tokenizer regex, plus repeated characters with tied merge ranks.
FRAGMENTS = (
    "a s t d l ll re ve S ' ' 1 ² é 中 ! 😀 aaaa ===== 0000 <|endoftext|> <|".split()
)
FRAGMENTS += [" ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "\0", "́"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_edge_case_encodings_match_reference(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr("wardpulse.llm.pieces.SHARED_BYTES", 20_000)
    monkeypatch.setattr("wardpulse.llm.pieces.MAX_KNOWN_PIECES", 3000)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [
        f"a{chr(codepoint)}1{chr(codepoint)}! "
        for codepoint in range(0, 0x32000, 37)
        if not 0xD800 <= codepoint < 0xE000
    ]
    encoded_batches = PieceTokenizer(
        vocabulary.specials, TrieEncoder(vocabulary)
    ).encode(TextBatch.of(pa.array(texts)))
    actual = [
        token_ids.tolist()
        for ids, offsets in encoded_batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encodes_batches_without_new_pieces(vocabulary):
    piece_tokenizer = PieceTokenizer(vocabulary.specials, TrieEncoder(vocabulary))
    batches = (
        TextBatch.of(pa.array(texts, pa.string()))
        for texts in ([None, ""], ["!"], ["!", "!"])
    )
    assert [
        ids.tolist() for batch in batches for ids, _ in piece_tokenizer.encode(batch)
    ] == [[], [0], [0, 0]]


def test_trie_visits_shared_prefix_once(vocabulary):
    encoder = TrieEncoder(vocabulary)
    encoder([b"interned", b"zoo", b"inter", b"internal"])
    assert encoder.n_nodes == len("intern" + "al" + "ed" + "zoo")


def test_document_encoding_matches_reference_and_round_trips(spark, tokenizer):
    rows = [*make_edge_case_rows(), (1, "it's  here<|endoftext|> we'll\n\n go")]
    result_df = decode_documents(encode_documents(documents(spark, rows)))
    result_df = result_df.withColumn("listed", unpack_ids(F.col("token_ids")))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    )
    expected = [
        (doc_id, text or "", len(ids), pack_ids(ids), ids)
        for (doc_id, text), ids in zip(rows, encodings)
    ]
    assert collect_and_check(
        result_df, "doc_id", "decoded", "n_tokens", "token_ids", "listed"
    ) == in_order(expected)


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(100, 260), 50_256, 99_999], k=rng.randrange(9))
        for _ in range(500)
    ]
    encoded_df = spark.createDataFrame(
        [(pack_ids(ids),) for ids in id_sequences] + [(None,)], "token_ids binary"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert [row.decoded for row in decode_documents(encoded_df).collect()] == [
        *expected,
        "",
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        decode_documents(encode_documents(invalid_df)).select("decoded").first()[0]
        == "a�b"
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_handles_empty_input(spark):
    assert (
        collect_and_check(
            decode_documents(encode_documents(documents(spark, []))), "decoded"
        )
        == []
    )
