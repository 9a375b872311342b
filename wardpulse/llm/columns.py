"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.skew import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def text_hash() -> Column:
    """Return a 64-bit hash of ``text``, used to distinguish rows with the same ``doc_id``."""
    return F.xxhash64(text_or_empty())


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row, and add or replace a column for each of its fields."""
    tmp_col = unique_column_name("result", docs)
    df = docs.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
