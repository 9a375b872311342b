"""Toxicity scoring with logistic regression, trained by FTRL-proximal (McMahan et al., KDD 2013).

Each document is represented as a set of hashed unigrams, bigrams, and skip-grams that skip one or two words. FTRL uses
per-feature learning rates, and L1 regularization keeps a weight at exactly zero until its accumulated gradient exceeds
the penalty. Few of the millions of features get a nonzero weight, so the model is broadcast and scoring needs no
shuffle.

Labelled documents are partitioned into shards of bounded size. One task trains on each shard and the weights are
averaged (Mann et al., NIPS 2009), so training is a single Spark job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm import ragged
from wardpulse.llm.columns import text_hash, total_bytes
from wardpulse.llm.texts import GOLDEN_RATIO_64, TextBatch, hash_ranges, mix
from wardpulse.storage.scratch import materialized

# Distances between the two words of a pair: 1 produces bigrams, and larger values produce skip-grams.
PAIR_DISTANCES = (1, 2, 3)

# Id of the bias feature, which is present in every document. Its weight is the intercept.
INTERCEPT = 0

_HIGH_BITS_SHIFT = np.uint64(32)
_PREFILTER_MASK = np.uint32((1 << 20) - 1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Attributes:
        alpha, beta: A feature's learning rate is ``alpha / (beta + sqrt(n))``, where n is its sum of squared gradients.
        l1, l1_growth: A feature's L1 penalty is ``l1 + l1_growth * sqrt(n)``. The gradients of an irrelevant feature
            sum to about ``sqrt(n)`` by chance, so the second term keeps the weights of common words at zero.
        l2: L2 penalty.
        epochs: Number of passes over each shard.
        max_examples: Maximum number of labelled documents to train on. Larger inputs are sampled by id hash.
        shard_bytes: Target bytes of training text per task.
        max_weights: Maximum number of weights to keep, by descending magnitude. Limits the broadcast size.
    """

    alpha: float = 12.0
    beta: float = 1.0
    l1: float = 3.0
    l1_growth: float = 1.5
    l2: float = 0.0
    epochs: int = 8
    max_examples: int = 1_000_000
    shard_bytes: int = 24 << 20
    max_weights: int = 1 << 20


class ToxicityModel(NamedTuple):
    """A sparse linear model: feature hashes in ascending order, and their weights."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Labels with a null in either column are ignored, and multiple labels for a document are averaged. Identical texts
    are deduplicated into one example. With no examples, the model has no weights and scores every text 0.5.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        model = fit_ftrl(
            _to_lowercase_texts(shard["text"]), shard["label"].to_numpy(), config
        )
        return pa.table(
            {"feature": model.features.astype(np.int64), "weight": model.weights}
        )

    with materialized(sample, "labels") as sampled_labels:
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        n_shards = total_bytes(labelled_docs) // config.shard_bytes + 1
        examples = (
            labelled_docs.groupBy(F.make_valid_utf8("text").alias("text"))
            .agg(F.avg("label").alias("label"))
            .withColumns(
                {
                    "draw": text_hash(),
                    "shard": F.pmod(text_hash(), n_shards).cast("int"),
                }
            )
        )
        weight_sums = (
            examples.repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(
                F.sum(F.col("weight").cast("decimal(24, 9)")).alias("weight"),
                F.count("*").alias("n_shards"),
            )
            .orderBy(F.col("feature") != INTERCEPT, F.abs("weight").desc(), "feature")
            .limit(config.max_weights)
            .withColumn("weight", F.col("weight").cast("double"))
            .toArrow()
            .sort_by("feature")
        )
    features, weights, shard_counts = (
        column.to_numpy() for column in weight_sums.columns
    )
    return ToxicityModel(
        features.astype(np.uint32), weights / shard_counts.max(initial=1)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Only the text is read, so ids may be null and duplicate rows get the same score. A null or empty text is scored
    using only the intercept.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(column: pa.Array) -> pa.Array:
        return pa.array(
            predict(ToxicityModel(*model_broadcast.value), _to_lowercase_texts(column))
        )

    # Marked as nondeterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    scored = docs.withColumn(
        "score",
        F.arrow_udf(score_batch, "double").asNondeterministic()(
            F.make_valid_utf8("text")
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_ftrl(
    texts: TextBatch, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Run FTRL-proximal on one shard of lowercase texts, updating after each example."""
    vocabulary, examples = _build_feature_index(texts)
    z = np.zeros(len(vocabulary))
    sqrt_n = np.zeros(len(vocabulary))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Solve the proximal step. The first coordinate is the intercept, which has no L1 penalty."""
        penalty = config.l1 + config.l1_growth * sqrt_n
        penalty[0] = 0
        soft_thresholded = np.minimum(np.maximum(z, -penalty), penalty) - z
        return soft_thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for row in rng.permutation(len(examples)):
            active = examples[row].astype(np.intp)
            active_z = z[active]
            active_sqrt_n = sqrt_n[active]
            active_weights = compute_weights(active_z, active_sqrt_n)
            gradient = (1 + math.tanh(active_weights.sum() / 2)) / 2 - labels[row]
            sqrt_n[active] = new_sqrt_n = np.sqrt(
                active_sqrt_n * active_sqrt_n + gradient * gradient
            )
            z[active] = (
                active_z
                + gradient
                - (new_sqrt_n - active_sqrt_n) / config.alpha * active_weights
            )
    weights = compute_weights(z, sqrt_n)
    keep_mask = (weights != 0) | (vocabulary == INTERCEPT)
    return ToxicityModel(vocabulary[keep_mask], weights[keep_mask])


def predict(model: ToxicityModel, texts: TextBatch) -> np.ndarray:
    """Return the toxicity score of each lowercase text."""
    # Most features have no weight, so prefilter them with a lookup table on their low bits before sorting.
    prefilter = np.zeros(int(_PREFILTER_MASK) + 1, bool)
    prefilter[model.features & _PREFILTER_MASK] = True
    margins = np.zeros(len(texts.lengths))
    for row_slice, chunk in texts.portions():
        row_ids, features = _extract_hashed_features(chunk)
        is_candidate = prefilter.take(features & _PREFILTER_MASK)
        row_ids, features = _deduplicate_features(
            row_ids[is_candidate], features[is_candidate]
        )
        indices, in_vocabulary = _lookup_features(model.features, features)
        margins[row_slice] = np.bincount(
            row_ids[in_vocabulary],
            model.weights[indices],
            row_slice.stop - row_slice.start,
        )
    return (1 + np.tanh(margins / 2)) / 2


def _to_lowercase_texts(column: pa.Array | pa.ChunkedArray) -> TextBatch:
    return TextBatch.of(pc.utf8_lower(column))


def _extract_hashed_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every feature occurrence."""
    data = texts.data
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # E2 80 is the UTF-8 prefix of typographic spaces, dashes and quotes.
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[punctuation_starts[:, None] + np.arange(3)] = False
    words = texts.words(word_mask)
    hashes = hash_ranges(data, words.starts, words.ends)
    row_ids = ragged.offsets_to_row_ids(words.offsets)
    n_texts = len(texts.lengths)
    feature_groups = [
        (np.arange(n_texts), np.full(n_texts, INTERCEPT, np.uint64)),
        (row_ids, hashes),
    ]
    for distance in PAIR_DISTANCES:
        is_same_text = row_ids[distance:] == row_ids[:-distance]
        pair_hashes = mix(
            hashes[:-distance] * GOLDEN_RATIO_64
            + hashes[distance:]
            + np.uint64(distance)
        )
        feature_groups.append(
            (row_ids[distance:][is_same_text], pair_hashes[is_same_text])
        )
    row_ids, features = map(np.concatenate, zip(*feature_groups))
    return row_ids, features.astype(np.uint32)


def _deduplicate_features(
    row_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by row and feature, and drop duplicate features within each row."""
    packed = np.sort(row_ids.view(np.uint64) << _HIGH_BITS_SHIFT | features)
    packed = packed[ragged.find_run_offsets(packed)[:-1]]
    return (packed >> _HIGH_BITS_SHIFT).view(np.int64), packed.astype(np.uint32)


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` indices of the matching features, and a mask of which features matched."""
    indices = np.searchsorted(vocabulary, features)
    in_vocabulary = vocabulary.take(indices, mode="clip") == features
    return indices[in_vocabulary], in_vocabulary


def _build_feature_index(texts: TextBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary and each text's feature indices. Drop features unique to one text to avoid overfitting."""
    features_by_text = []
    for _, chunk in texts.portions():
        row_ids, features = _deduplicate_features(*_extract_hashed_features(chunk))
        features_by_text += np.split(features, ragged.find_run_offsets(row_ids)[1:-1])
    all_features = np.concatenate([np.array([INTERCEPT], np.uint32), *features_by_text])
    all_features.sort()
    duplicates = all_features[1:][all_features[1:] == all_features[:-1]]
    vocabulary = duplicates[ragged.find_run_offsets(duplicates)[:-1]]
    return vocabulary, [
        _lookup_features(vocabulary, features)[0].astype(np.int32)
        for features in features_by_text
    ]
