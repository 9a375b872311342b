"""Test toxicity scoring accuracy on held-out rows. The toxic examples are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardpulse.llm import queries
from wardpulse.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from wardpulse.sources.tables import load_table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        load_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scores_df.where("held_out").toArrow().to_pandas()
    toxic = held_out[held_out.toxic == 1]
    non_toxic = held_out[held_out.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()).mean() >= 0.95
    assert toxic.predicted.mean() >= 0.75 and non_toxic.predicted.mean() <= 0.01


def test_learns_skip_gram_pattern_with_sparse_model(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        first, last = ("you", "turnip") if doc_id % 4 == 0 else ("turnip", "you")
        return f"{generate_text(rng, 20)} a{doc_id} {first} b{doc_id} {last} c{doc_id} {generate_text(rng, 20)}"

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(800)])
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )
    three_shard_config = TrainingConfig(shard_bytes=60_000)
    model = train_toxicity_model(docs_df, labels_df, three_shard_config)
    assert len(model.features) < 300
    predictions = collect_and_check(
        score_toxicity(docs_df.where("doc_id >= 600"), model), "doc_id", "predicted"
    )
    assert (
        np.mean([predicted == (doc_id % 4 == 0) for doc_id, predicted in predictions])
        >= 0.98
    )
    np.testing.assert_equal(
        train_toxicity_model(docs_df.repartition(5), labels_df, three_shard_config),
        model,
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = make_edge_case_rows()
    labels = [
        (900, 1),
        (901, 0),
        (903, None),
        (904, 0),
        (905, 0),
        (907, 1),
        (907, 0),
        (908, 1),
        (None, 1),
        (5, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = collect_and_check(
        score_toxicity(documents(spark, rows), model), "text", "score", "predicted"
    )
    assert len(scores) == len(rows) and len(set(scores)) == len(
        {text for _, text in rows}
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label here")]])
def test_scores_default_to_one_half_without_training_examples(spark, rows):
    model = train_toxicity_model(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_and_check(
        score_toxicity(documents(spark, rows), model), "score"
    ) == [(0.5,)] * len(rows)
