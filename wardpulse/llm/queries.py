"""Predefined queries that apply each corpus operator to the tables in a data directory.

The queries read ``documents``, ``labels`` and ``embeddings``, and return digests instead of large values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.llm.bpe import decode_documents, encode_documents
from wardpulse.llm.chunk_dedup import remove_repeated_chunks
from wardpulse.llm.jaccard import group_near_duplicates
from wardpulse.llm.mixing import assign_cyclic_weights, plan_mix
from wardpulse.llm.pii import ENTITY_PATTERNS, sanitise
from wardpulse.llm.quality import assess_quality
from wardpulse.llm.search import quantize, top_k_inner_product
from wardpulse.llm.suffix_dedup import remove_repeated_strings
from wardpulse.llm.token_files import read_token_files, write_token_files
from wardpulse.llm.toxicity import score_toxicity, train_toxicity_model
from wardpulse.sources.tables import load_table
from wardpulse.storage.scratch import create_scratch_folder

N_FOLDS = 5
QUERY_STRIDE = 50


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return group_near_duplicates(_load_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, and read back each document's offset, length and checksum."""
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    write_token_files(_load_texts(spark, data_dir), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five label folds held out, and score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    docs = _load_texts(spark, data_dir)
    model = train_toxicity_model(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repeated_chunk_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages whose content-defined chunks occur earlier in the corpus from each document."""
    cleaned = remove_repeated_chunks(_load_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        "spans",
        "text",
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return removal counts and a digest of the kept text."""
    cleaned = remove_repeated_strings(_load_texts(spark, data_dir))
    summary_cols = _array_size("spans").alias("n_spans"), F.sha2("kept", 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, compression metrics and quality filter result."""
    return assess_quality(_load_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "reason",
            "ratio",
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    decoded = decode_documents(encode_documents(_load_texts(spark, data_dir)))
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain PII or terms that reveal it."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_spans_by_kind(kind)).alias(f"n_{kind}")
            for kind in ENTITY_PATTERNS
        ),
        F.sha2(format_spans(filter_spans_by_kind(*ENTITY_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a mix with source weights 1, 2 and 3 assigned round-robin."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
