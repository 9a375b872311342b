"""Test suffix arrays against a naive sort, and substring deduplication against a sliding-window reference."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
)
from wardpulse.llm import repeats, suffix_dedup
from wardpulse.llm.suffix_array import build_lcp_array, build_suffix_array
from wardpulse.llm.suffix_dedup import remove_repeated_strings


def reference_substring_dedup(rows, length):
    first_doc_by_window, results = {}, []
    for doc_id, text in in_order(rows):
        data = (text or "").encode()
        dup_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
                < doc_id
            ):
                dup_mask[offset : offset + length] = True
        span_bounds = (
            np.flatnonzero(np.diff(dup_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in span_bounds]
        results.append(
            (
                doc_id,
                len(data),
                int(dup_mask.sum()),
                spans,
                np.frombuffer(data, "u1")[~dup_mask].tobytes(),
            )
        )
    return in_order(results)


def check(spark, rows, length):
    deduplicated_df = remove_repeated_strings(documents(spark, rows), length)
    actual = collect_and_check(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    )
    assert actual == reference_substring_dedup(rows, length)
    return actual


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"c", b"\0", b"\xff", b"b" * 9, b"abcabcab"]),
        min_size=1,
    ),
    st.data(),
)
def test_suffixes_are_sorted_to_requested_depth(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.sampled_from([3, 8, 13, len(text)]))
    suffixes = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(np.frombuffer(text, np.uint8), suffixes, depth).tolist() == [
        0,
        *expected_lcp,
    ]


def test_substring_dedup_matches_reference(spark):
    rng = random.Random(0)
    source = generate_text(rng, 400)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(30, 120)]

    letters = "".join(rng.choices("ABCDEFGH", k=200))
    rows = [
        (-4, letters),
        (-3, f"<{letters[:49]}>"),
        (-2, f"<{letters[60:110]}>"),
        (-1, letters[::-1] * 2),
    ]
    rows += [
        (
            n,
            "".join(
                sample_excerpt() + generate_text(rng, rng.randrange(4))
                for _ in range(5)
            ),
        )
        for n in range(80)
    ]
    actual = check(spark, rows + make_edge_case_rows(), 50)
    assert [row[2] for row in actual[:4]] == [0, 0, 50, 0]


def test_deduplicates_frequent_passage_across_shards_and_passes(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 500)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1000)
    monkeypatch.setattr(suffix_dedup, "PORTION_BYTES", 300)
    monkeypatch.setattr(repeats, "RECORDS_AT_ONCE", 100)
    rng = random.Random(1)
    passage = generate_text(rng, 12)
    check(
        spark,
        [
            (n, passage.join("".join(rng.choices("aé", k=14)) for _ in range(2)))
            for n in range(200)
        ],
        30,
    )


def test_empty_input_returns_no_rows(spark):
    assert check(spark, [], 50) == []
