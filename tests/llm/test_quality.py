"""Test the quality rules against a pure-Python reference implementation. Low-quality texts are synthetic."""

import base64
import random
from collections import Counter

from tests.llm.corpus import (
    collect_and_check,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wardpulse.llm import queries
from wardpulse.llm.quality import assess_quality, drop_low_quality
from wardpulse.sources.tables import load_table

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_counts_match_reference(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "é#",
        "|",
        "a\0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "long-enough-for-three-limbs",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(200)))) for n in range(300)
    ] + make_edge_case_rows()
    boundary_text = "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))
    rows += [(800, boundary_text), (801, boundary_text.removesuffix(" w39"))]
    expected = in_order((doc_id, *reference_base_counts(text)) for doc_id, text in rows)
    assert (
        collect_and_check(
            assess_quality(documents(spark, rows)), "doc_id", *BASE_COLUMNS
        )
        == expected
    )
    assert [row[-1] for row in expected if row[0] in (800, 801)] == [False, True]


def test_each_band_rejects_low_quality_text_that_passes_base_rules(spark):
    rng = random.Random(1)

    def generate_base64_text(n_words):
        return " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
        )

    text_by_reason = {
        None: generate_text(rng, 500),
        "too_short": generate_text(rng, 9),
        "repeated_words": generate_text(rng, 30) + " " + "buy now " * 40,
        "repetitive": " ".join(
            f"click-here-for-the-best-offer-of-the-day-{n}" for n in range(200)
        ),
        "incompressible": generate_base64_text(100),
        "odd_chunks": generate_text(rng, 1200) + " " + generate_base64_text(110),
    }
    docs_df = documents(spark, list(enumerate(text_by_reason.values())))
    actual = collect_and_check(assess_quality(docs_df), "doc_id", "reason", "kept")
    assert actual == [
        (n, reason, reason is None) for n, reason in enumerate(text_by_reason)
    ]
    assert drop_low_quality(docs_df).collect() == docs_df.where("doc_id = 0").collect()


def test_keeps_prose_of_any_length(spark):
    rng = random.Random(2)
    rows = [
        (n_words, generate_text(rng, n_words))
        for n_words in (10, 15, 30, 60, 120, 250, 1000, 5000, 40_000)
    ]
    assert all(
        kept
        for (kept,) in collect_and_check(assess_quality(documents(spark, rows)), "kept")
    )


def test_bands_keep_all_high_quality_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        load_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.where("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


def test_bands_reject_labelled_low_quality_documents_without_false_positives(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    base_passed_df = assess_quality(load_table(spark, data_dir, "documents")).where(
        "NOT base_failed"
    )
    labelled_df = base_passed_df.join(load_table(spark, data_dir, "labels"), "doc_id")
    results = (
        labelled_df.selectExpr("quality", "kept", "octet_length(text) AS n_bytes")
        .toArrow()
        .to_pandas()
    )
    low_quality = results[results.quality == 0]
    assert results[results.quality == 1].kept.all()
    assert low_quality.kept.mean() <= 0.5
    assert low_quality[low_quality.n_bytes >= 2900].kept.mean() <= 0.05


def test_keeps_prose_with_two_byte_utf8_characters(spark):
    rng = random.Random(3)
    cyrillic = {ord("a") + n: 0x430 + n for n in range(26)}
    rows = [
        (n_words, generate_text(rng, n_words).translate(cyrillic))
        for n_words in (15, 60, 250, 1000, 5000)
    ]
    assert all(
        kept
        for (kept,) in collect_and_check(assess_quality(documents(spark, rows)), "kept")
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check(assess_quality(documents(spark, [])), "kept") == []
