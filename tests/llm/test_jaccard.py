"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import string
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    collect_and_check,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wardpulse.llm import queries, queries_sql, verification
from wardpulse.llm.components import connected_components
from wardpulse.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from wardpulse.llm.segments import SimilarityConfig
from wardpulse.storage.scratch import scratch_tables

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(rows, similarity=SimilarityConfig()):
    shingle_sets = [
        (
            reference_shingles(text, similarity.shingle_words)
            if doc_id is not None
            else set()
        )
        for doc_id, text in rows
    ]
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= similarity.percent * (
            union := len(shingles_a) + len(shingles_b) - overlap
        ):
            yield a, b, overlap / union


def expected_groups(rows):
    groups = [{i} for i in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(rows):
        merged = groups[a] | groups[b]
        for i in merged:
            groups[i] = merged
    component_ids = (min(rows[i][0] for i in group) for group in groups)
    return in_order(
        (doc_id, len(reference_shingles(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    )


def make_near_duplicate_texts(seed):
    """Generate texts of varying length, each with chained mutations above and below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for n_words in (2, 5, 8, 9, 13, 16, 22, 30, 44, 60, 67, 100, 140, 300):
        variants = [generate_text(rng, n_words).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            edit_length = rng.randrange(len(words) // 4 + 1)
            if rng.random() < 0.5:
                words = rng.choice(
                    [
                        words[edit_length:],
                        words + generate_text(rng, edit_length + 1).split(),
                    ]
                )
            else:
                for _ in range(rng.randint(1, n_words // 40 + 1)):
                    words[rng.randrange(len(words))] = generate_text(rng, 1)
            variants.append(words)
        texts += map(" ".join, variants)
    texts = list(dict.fromkeys(texts))
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=2, percent=50)]
)
def test_similar_pairs_match_brute_force(spark, similarity):
    rows = make_near_duplicate_texts(0)
    expected = [
        (*sorted([rows[a][0], rows[b][0]]), jaccard)
        for a, b, jaccard in brute_force_similar_pairs(rows, similarity)
    ]
    assert similarity.percent / 100 in {jaccard for _, _, jaccard in expected}
    assert in_order(
        similar_pairs(documents(spark, rows), similarity).collect()
    ) == in_order(expected)


def test_groups_are_connected_components_of_similarity_graph(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 20_000)
    rng = random.Random(1)
    boilerplate = generate_text(rng, 60)
    rows = (
        make_near_duplicate_texts(1)
        + make_edge_case_rows()
        + [(1000 + n, f"{boilerplate} {generate_text(rng, n)}") for n in range(3, 40)]
    )
    # Variants of a text that is not in the corpus. Most pairs fall just below the similarity threshold.
    base_words = generate_text(rng, 120).split()
    for n in range(2000, 2150):
        edit_positions = rng.sample(range(120), rng.randint(1, 3))
        rows.append(
            (
                n,
                " ".join(
                    str(n) if i in edit_positions else word
                    for i, word in enumerate(base_words)
                ),
            )
        )
    rows += [
        (-1, "Five Short\tWORDS"),
        (-2, "five short words\n"),
        (-3, "École"),
        (-4, "école"),
        (-5, ""),
        (-6, None),
    ]
    actual = collect_and_check(
        group_near_duplicates(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == expected_groups(rows)


def test_keeps_one_row_per_duplicate_group(spark, no_broadcasts):
    text = generate_text(random.Random(2), 100)
    rows = (
        [(n, text if n % 2 else f"{text} {n}") for n in range(5, 400)]
        + make_edge_case_rows()
        + [(909, "")]
    )
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [5, 900, 901, 902, 903, 904, 905, 907, 907, 908, 909, None, None, None]
    assert [doc_id for (doc_id,) in collect_and_check(deduped_df, "doc_id")] == expected


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [
        edge for chain in (nodes[:50], nodes[50:]) for edge in zip(chain, chain[1:])
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    with scratch_tables("test") as store:
        roots = dict(connected_components(edges_df, store).collect())
    assert [roots.get(node, node) for node in nodes] == [min(nodes[:50])] * 50 + [
        min(nodes[50:])
    ] * 10


def test_groups_match_reference_sql_on_sample_data(spark, data_root):
    actual = queries.near_duplicate_groups(spark, str(data_root / "sf0.01")).toArrow()
    assert_same_rows(
        actual, run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, data_root / "sf0.01")
    )


def test_handles_empty_input(spark):
    assert (
        collect_and_check(group_near_duplicates(documents(spark, [])), "component_id")
        == []
    )
