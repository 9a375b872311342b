"""Test source mixing against pure-Python reference targets and the optimality conditions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    split_words,
)
from wardpulse.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix

COLUMNS = (
    "doc_id",
    "source",
    "size",
    "source_size",
    "target",
    "rate",
    "copies",
    "taken",
)


def reference_targets(sizes):
    weights = {
        name: 1 + n % 3
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: size_per_weight * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_sources_meet_targets_with_exponentially_tilted_rates(
    spark, capsys, tiny_blocks
):
    rng = random.Random(0)
    doc_counts = {
        "": 20,
        "Z": 400,
        "a": 3,
        "b": 40,
        "é": 70,
        "😀": 150,
        "￿": 45,
        None: 60,
    }
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(5, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [(950, None, "wordless")]
    docs = documents(spark, rows)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs))
    actual = collect_and_check(plan_df, *COLUMNS)
    assert Counter(row[:3] for row in actual) == Counter(
        (n, name, len(split_words(text))) for n, text, name in rows
    )

    sizes = {
        name: sum(row[2] for row in actual if row[1] == name) for _, _, name in rows
    }
    for name, target in reference_targets(sizes).items():
        size, source_size, actual_target, rate, copies, sampled_size = np.array(
            [row[2:] for row in actual if row[1] == name]
        ).T
        assert set(source_size) == {sizes[name]} and actual_target == pytest.approx(
            target
        )
        assert rate @ size == pytest.approx(target, rel=2e-3)
        assert abs(sampled_size.sum() - target) <= size.max() / 2
        assert (
            (sampled_size == copies * size).all()
            and (abs(copies - rate) <= 1).all()
            and copies.max() <= 3
        )
        tilts = [
            math.log(doc_rate) / n_words
            for doc_rate, n_words in zip(rate, size)
            if 1e-200 < doc_rate < 3 and n_words
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert (
        collect_and_check(
            plan_mix(docs.repartition(5), assign_cyclic_weights(docs)), *COLUMNS
        )
        == actual
    )
    plan_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_resamples_rows_with_custom_weights_and_sizes(spark):
    docs = documents(spark, [(n, "", "abc"[n % 3]) for n in range(300)]).withColumn(
        "n_tokens", F.lit(10)
    )
    weights_df = spark.createDataFrame(
        [("a", 9.0), ("b", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(
        docs,
        weights_df,
        MixConfig(total_share=0.8, max_copies=2),
        size=F.col("n_tokens"),
    )
    assert mixed_df.columns == docs.columns
    actual = collect_and_check(mixed_df, "source", "size", "rate")
    assert Counter(actual) == {
        ("a", "extra", "extra"): 200,
        ("b", "extra", "extra"): 40,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    docs = documents(spark, rows)
    assert collect_and_check(
        plan_mix(docs, assign_cyclic_weights(docs)), "target", "copies", "taken"
    ) == [(0.0, 1, 0)] * len(rows)
