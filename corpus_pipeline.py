"""Corpus preprocessing pipeline: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Each stage's operator documents how it handles null ids, texts and sources, duplicate rows
and empty tables. Extra columns pass through unchanged.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.llm.bpe import encode_documents
from wardpulse.llm.jaccard import drop_near_duplicates
from wardpulse.llm.mixing import assign_cyclic_weights, mix_sources
from wardpulse.llm.pii import sanitise
from wardpulse.llm.quality import drop_low_quality
from wardpulse.session import build_session
from wardpulse.sources.tables import load_table
from wardpulse.storage.outputs import replace_output
from wardpulse.storage.scratch import materialize, materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including all null and empty texts."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that disclose it, keeping every row. Recompute ``n_chars`` where the text changes."""
    sanitised_df = sanitise(docs.select("doc_id", "text", F.struct("*").alias("row")))
    masked_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("spans") > 0, masked_row).otherwise(F.col("row"))
    return sanitised_df.select(F.inline(F.array(output_row)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights of 1, 2 and 3, with at most three copies per row. Copies keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens`` to each row, replacing any existing columns with those names."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is materialized as Parquet in the shared checkpoint directory and deleted once the next is written.
    """
    docs = load_table(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    with previous_stack:
        for name, stage in STAGES[:-1]:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), name)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)


def main() -> None:
    """Run the pipeline on a directory containing ``documents.parquet`` and publish the result as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with replace_output(spark, args.output) as staging_path:
        run(spark, args.data).write.parquet(staging_path)


if __name__ == "__main__":
    main()
