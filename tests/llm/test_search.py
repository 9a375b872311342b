"""Test dual-tree search against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import in_order
from wardpulse.llm import cover_tree, queries, queries_sql
from wardpulse.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from wardpulse.llm.search import quantize, top_k_inner_product


def brute_force_top_k(query_id, query, rows, k):
    scored = (
        (sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
    )
    return sorted(
        (pair for pair in scored if pair[1] != query_id),
        key=lambda pair: (-pair[0], pair[1]),
    )[:k]


def make_clustered_vectors(n_points, scale=1):
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (40, 6))
    return (
        centres[rng.integers(40, size=n_points)] + rng.integers(-2, 3, (n_points, 6))
    ) * scale


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_POINTS", 2)
    tree = CoverTree(make_clustered_vectors(600))
    stack = [tree.root]
    while stack:
        node = stack.pop()
        offsets = tree.points[node.start : node.stop] - tree.points[node.start]
        assert np.linalg.norm(offsets, axis=1).max() <= node.radius
        if node.children:
            assert [child.start for child in node.children] == [node.start] + [
                c.stop for c in node.children[:-1]
            ]
            assert max(child.radius for child in node.children) <= node.radius / BASE
        for left, right in combinations(node.children, 2):
            assert (
                math.dist(tree.points[left.start], tree.points[right.start])
                > node.radius / BASE
            )
        stack += node.children


@pytest.mark.parametrize("scale", [1, 5_000_001])
def test_pruning_skips_most_pairs_and_matches_brute_force(monkeypatch, scale):
    monkeypatch.setattr(cover_tree, "LEAF_POINTS", 8)
    vectors = make_clustered_vectors(1500, scale)
    ids = np.random.default_rng(1).permutation(1500)
    search = DualTreeSearch(vectors[:150], ids[:150], vectors, ids, 5)
    expected = [
        brute_force_top_k(ids[i], vectors[i], zip(ids, vectors), 5) for i in range(150)
    ]
    np.testing.assert_array_equal(np.dstack([search.scores, search.ids]), expected)
    assert search.n_scored < 0.5 * 150 * 1500


def test_top_k_handles_multiple_blocks_ties_and_edge_case_vectors(spark):
    rng = np.random.default_rng(2)
    valid = [(n - 20, rng.integers(-2, 3, 3).tolist()) for n in range(120)]
    valid += [(500, [9, 9, 9])] * 8 + [(501, []), (502, [7]), (503, [0, 0, 0, 5])]
    invalid = [(None, [99, 0, 0]), (600, None), (601, [99, None]), (602, [2**40, 0, 0])]
    df = spark.createDataFrame(
        valid + invalid, "vec_id long, vector array<long>"
    ).withColumn("score", F.lit("x"))
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in dict(valid).items()
        for rank, (score, vec_id) in enumerate(
            brute_force_top_k(query_id, query, valid, 5), 1
        )
    ]
    assert in_order(
        top_k_inner_product(df, df, block_values=200).collect()
    ) == in_order(expected)


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, -2), (1, 1, 0, -2)])]
)
def test_top_k_handles_fewer_than_k_rows(spark, n_rows, expected):
    df = spark.createDataFrame(
        [(0, [1]), (1, [-2])][:n_rows], "vec_id long, vector array<int>"
    )
    assert in_order(top_k_inner_product(df, df).collect()) == expected


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    df = spark.createDataFrame(
        [([0.999, -0.001, math.nan, -math.inf, None, 3e38],)], "x array<float>"
    )
    assert df.select(quantize(F.col("x"))).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark, data_root):
    actual = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).toArrow()
    assert_same_rows(
        actual, run_sql(queries_sql.NEAREST_EMBEDDINGS, data_root / "sf0.1")
    )
