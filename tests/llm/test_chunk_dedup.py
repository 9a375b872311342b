"""Test content-defined chunking, and compare chunk deduplication with an in-memory reference implementation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_and_check,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
)
from wardpulse.llm.chunk_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from wardpulse.llm.texts import TextBatch


def split_into_chunks(*texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    boundaries = find_chunk_boundaries(batch)
    return [
        batch.data[start:end].tobytes()
        for start, end in zip(boundaries, boundaries[1:])
    ]


def reference_chunk_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in in_order({row for row in rows if None not in row}):
        duplicate_mask = ""
        for chunk in split_into_chunks(text):
            duplicate_mask += "-x"[chunk in seen] * len(chunk)
            seen.add(chunk)
        deduped_bytes = bytearray(text.encode())
        for span in reversed(list(re.finditer("x{100,}", duplicate_mask))):
            del deduped_bytes[span.start() : span.end()]
        results[doc_id, text] = deduped_bytes.decode(), len(duplicate_mask) - len(
            deduped_bytes
        )
    return in_order(
        (doc_id, *results.get((doc_id, text), (text, 0))) for doc_id, text in rows
    )


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(200), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        )
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_are_size_bounded_valid_utf8_and_batch_independent():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(300)] + [
        "",
        "安" * 999,
        "ab" * 999,
        None,
        "😀",
    ]
    chunks = split_into_chunks(*texts)
    assert chunks == [chunk for text in texts for chunk in split_into_chunks(text)]
    assert "".join(chunk.decode() for chunk in chunks) == "".join(filter(None, texts))
    assert max(map(len, chunks)) <= ChunkingConfig().max_bytes + 3


def test_insertion_only_changes_nearby_chunks():
    text = generate_text(random.Random(2), 2000)
    for offset in range(0, 5000, 97):
        assert (
            len(
                set(split_into_chunks(text[:offset] + " inserted " + text[offset:]))
                - set(split_into_chunks(text))
            )
            <= 5
        )


@pytest.mark.parametrize("is_large", [False, True])
def test_removes_duplicate_passages_and_preserves_other_text(spark, request, is_large):
    if is_large:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(3)
    passage = generate_text(rng, 55)
    phrase = "all rights are reserved by the makers of this page"
    rows = [
        (n, f"{generate_text(rng, n)} {passage} {generate_text(rng, 30)}")
        for n in range(40)
    ]
    rows += [
        (n, f"{generate_text(rng, 50)} {phrase} {generate_text(rng, 50)}")
        for n in range(40, 60)
    ] + make_edge_case_rows()
    actual = collect_and_check(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text", "n_removed"
    )
    assert actual == reference_chunk_dedup(rows)
    assert [n_removed > 0 for _, _, n_removed in actual[:60]] == [
        0 < n < 40 for n in range(60)
    ]


def test_removes_duplicate_passages_with_short_period(spark):
    rng = random.Random(4)
    passages = [
        "spam " * 51,
        "buy now " * 26,
        "安静 " * 40,
        "=" * 240,
        "fifteen-letters " * 16,
    ]
    rows = [
        (n, f"{generate_text(rng, 20 + n)} {passages[n % 5]} {generate_text(rng, 30)}")
        for n in range(30)
    ]
    actual = collect_and_check(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text", "n_removed"
    )
    assert actual == reference_chunk_dedup(rows)
    assert all(n_removed >= 100 for _, _, n_removed in actual[5:])
    assert len(split_into_chunks("=" * 1600)) <= 1600 // ChunkingConfig().radius


def test_handles_empty_input(spark):
    assert collect_and_check(remove_repeated_chunks(documents(spark, [])), "text") == []
