"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "an be ca do el fi gu ho in ja ke lo mu na or pe qui ra so tu ve wa é ñ ü".split()
)
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_result _document _spans _digest _first _key _source _salt _root row first key text_hash start end node count "
    "size rate score kept spans reason ratio term mask n_shingles n_tokens token_ids n_removed TARGET"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate words of one to three Zipf-distributed syllables, with occasional punctuation and line breaks."""
    weights = [1 / rank for rank in range(1, len(_SYLLABLES) + 1)]
    words = (
        "".join(rng.choices(_SYLLABLES, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build ``(doc_id, text)`` rows with ids from 900: nulls, empty and very long texts, ties and duplicate rows."""
    rng = random.Random(9)
    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "x" * 300_000),
        (905, long_text),
        (906, long_text[100:] + " ende"),
        (907, duplicate_text),
        (907, duplicate_text),
        (907, generate_text(rng, 70)),
        (908, "﻿安静 😀 a b \x00 İ ΟΔΟΣ \x1c\x85 " * 12),
        (None, duplicate_text),
        (None, generate_text(rng, 60)),
        (None, None),
        (2**62, duplicate_text),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ``(doc_id, text[, source])`` with conflicting and dotted extra columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "a.b": F.create_map(F.lit("k"), F.lit(1))
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_and_check(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted rows, asserting unique column names and unchanged pass-through columns."""
    table = df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in {
        "_result",
        "_document",
        "_spans",
        "_digest",
        "_key",
        "_salt",
        "row",
        "key",
        "text_hash",
        "first",
    }:
        assert set(table[name].to_pylist()) <= {"extra"}
    return in_order(zip(*(table[name].to_pylist() for name in columns)))


def in_order(rows) -> list[tuple]:
    """Sort rows that may contain nulls."""
    return sorted(
        map(tuple, rows), key=lambda row: (row[0] is None, row[0], repr(row[1:]))
    )
