"""End-to-end tests for the corpus pipeline, from documents to token ids. The email address is synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def run(spark, tmp_path, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == docs.columns
    return collect_and_check(
        result_df,
        "doc_id",
        "text",
        "source",
        "n_chars",
        "token_ids",
        "size",
        "spans",
        "kept",
    )


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    clean_text = generate_text(rng, 200)
    contact_text = generate_text(rng, 50)
    small_source_rows = [
        (1, clean_text),
        (2, clean_text + " fin"),
        (3, "spam " * 99),
        (4, f"{contact_text} ann@example.org"),
    ]
    large_source_rows = [
        (n, generate_text(rng, 100)) for n in range(10, 60)
    ] + make_edge_case_rows()
    actual = run(
        spark,
        tmp_path,
        [(*row, "small") for row in small_source_rows]
        + [(*row, None) for row in large_source_rows],
    )

    expected = {(1, clean_text): 3, (4, f"{contact_text} [EMAIL]"): 3}
    assert Counter(row[:2] for row in actual if row[2] == "small") == expected
    large_source_output = [row for row in actual if row[2] is None]
    assert (
        len(large_source_output) == len({row[:2] for row in large_source_output}) > 40
    )
    assert not {row[0] for row in large_source_output} & {
        900,
        901,
        902,
        903,
        904,
        906,
        908,
        2**62,
    }
    for _, text, _, n_chars, token_ids, *extra_values in actual:
        assert (
            len(split_words(text)) >= 10
            and n_chars == len(text)
            and set(extra_values) == {"extra"}
        )
        assert (
            np.frombuffer(token_ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
