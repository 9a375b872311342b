"""Helpers for joining detected spans to their documents and removing byte ranges from document text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.arrays import evaluate_once, let
from wardpulse.llm.columns import text_hash, text_or_empty
from wardpulse.operators.skew import unique_column_name
from wardpulse.storage.scratch import broadcast_if_small, materialize


def with_spans(
    docs: DataFrame, doc_spans: DataFrame, *, is_rare: bool = False
) -> DataFrame:
    """Left-join ``spans`` from ``doc_spans`` on ``doc_id`` and ``text_hash``, defaulting to an empty array.

    Set ``is_rare`` when few documents have spans: ``doc_spans`` is then broadcast if it is small enough. Otherwise it
    is assumed to have about as many rows as ``docs``, and a sort-merge join is used.
    """
    key_col = unique_column_name("document", docs)
    spans_col = unique_column_name("spans", docs)

    def build_join_key(hash_col: Column) -> Column:
        return F.struct("doc_id", hash_col.alias("text_hash"))

    lookup = materialize(
        doc_spans.select(
            build_join_key(F.col("text_hash")).alias(key_col),
            F.col("spans").alias(spans_col),
        ),
        "spans",
    )
    lookup = broadcast_if_small(lookup) if is_rare else lookup.hint("merge")
    joined = docs.withColumn(key_col, build_join_key(text_hash())).join(
        lookup, key_col, "left"
    )
    return joined.withColumn("spans", F.coalesce(spans_col, F.array())).drop(
        key_col, spans_col
    )


def with_removal_spans(
    docs: DataFrame, ranges: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Merge overlapping or adjacent byte ranges marked for removal, and join them to their documents.

    Args:
        docs: The documents.
        ranges: Byte ranges with ``doc_id``, ``text_hash``, ``start`` and ``end`` (exclusive).
        min_bytes: Minimum length of a merged range. Shorter ranges are dropped.

    Returns:
        ``docs`` with ``spans`` (sorted ``(start, end)`` pairs), ``n_removed`` (their total length) and ``n_bytes``.
    """
    spans = F.filter(
        _merge_ranges(F.col("ranges")),
        lambda span: span["end"] - span["start"] >= min_bytes,
    )
    doc_spans = (
        ranges.groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
        .withColumn("spans", evaluate_once(spans))
        .filter(F.size("spans") > 0)
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    size_cols = {
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        "n_removed": n_removed,
    }
    return with_spans(docs, doc_spans).withColumns(size_cols)


def text_without_spans() -> Column:
    """Return the document text with its ``spans`` removed."""
    return F.array_join(between(F.col("spans.start"), F.col("spans.end")), "")


def between(starts: Column, ends: Column) -> Column:
    """Return the n + 1 parts of the document text around n byte ranges. ``starts`` and ``ends`` must be ascending."""

    def extract_parts(text_bytes: Column) -> Column:
        part_starts = F.array_prepend(ends, 0)
        part_ends = F.array_append(starts, F.octet_length(text_bytes))
        return F.zip_with(
            part_starts,
            part_ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return let(text_or_empty().cast("binary"), extract_parts)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    Starts and ends are sorted independently. There is a gap wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))

    return let(
        F.sort_array(ranges["start"]),
        lambda starts: let(F.sort_array(ranges["end"]), partial(merge, starts)),
    )
