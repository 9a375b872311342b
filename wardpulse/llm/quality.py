"""Document quality filtering based on repetition counts and compression ratio bands.

Prose has a predictable compression ratio, which decreases as texts get longer. Boilerplate and spam compress far
better; encoded blobs and noise compress far worse. The two can cancel out over a whole document, so its fixed-size
chunks are checked too. Each row is processed independently, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm import ragged
from wardpulse.llm.columns import with_struct_fields
from wardpulse.llm.texts import (
    TextBatch,
    WordSpans,
    hash_ranges,
    hash_windows,
    is_space,
    is_char_start,
)
from wardpulse.llm.workers import limit_arrow_batch_size

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: The minimum word count required by the base rules.
        max_repeat_percent: The maximum percentage of words in repeated five-word windows allowed by the base rules.
        bands: ``(bytes, min ratio, max ratio)``, where a ratio is compressed size over raw size. Bounds are
            interpolated between sizes on a log scale, and clamped outside the listed range. The default lower bounds
            are just below the ratios of clean prose in the sample tables; recalibrate them for other kinds of text.
            The upper bounds exclude Base64, which stays above 0.75.
        character_bytes: The mean bytes per character up to which the lower bounds apply unscaled. Multi-byte scripts
            compress better purely because of their encoding, so their lower bounds are scaled down proportionally.
        chunk_bytes: The chunk size. Chunks are checked against the band for this size.
        max_outside_share: The maximum fraction of a document's chunks that may fall outside their band.
        level: The zstandard compression level the bands were calibrated for.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = (
        (16, 0.900, 2.00),
        (64, 0.740, 1.25),
        (128, 0.640, 1.09),
        (256, 0.575, 0.93),
        (512, 0.525, 0.845),
        (768, 0.484, 0.795),
        (1024, 0.468, 0.76),
        (1448, 0.463, 0.75),
        (2048, 0.451, 0.74),
        (4096, 0.424, 0.72),
        (8192, 0.406, 0.71),
        (16384, 0.392, 0.70),
        (65536, 0.372, 0.68),
        (262144, 0.355, 0.68),
    )
    character_bytes: float = 1.15
    chunk_bytes: int = 1024
    max_outside_share: float = 0.3
    level: int = 3

    def band(
        self, n_bytes: np.ndarray | int, n_chars: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratios for texts of the given sizes."""
        sizes, min_ratios, max_ratios = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_band_sizes = np.log(sizes)
        bytes_per_char = 1 if n_chars is None else n_bytes / np.maximum(n_chars, 1)
        return np.interp(log_bytes, log_band_sizes, min_ratios) / np.maximum(
            bytes_per_char / self.character_bytes, 1
        ), np.interp(log_bytes, log_band_sizes, max_ratios)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail result to each document.

    Words are split on ASCII whitespace. The result depends only on the text, so ids may be null and duplicate rows
    get the same result. A null or empty text has no words and a ratio of 1, and fails as too short. A value exactly
    at a threshold passes.

    Returns:
        ``docs`` with ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the
        non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words in five-word windows that occur
        more than once; ``ratio``, ``min_ratio`` and ``max_ratio``; ``n_chunks``, ``n_repetitive_chunks`` and
        ``n_incompressible_chunks``; ``base_failed``; ``reason``, the first failed rule or null; and ``kept``.
    """

    def compute_metrics(column: pa.Array) -> pa.Array:
        batch_metrics = [
            _compute_base_counts(texts) | _compute_compression_metrics(texts, rules)
            for _, texts in TextBatch.of(column).portions()
        ]
        return pa.concat_arrays(
            [pa.record_batch(metrics).to_struct_array() for metrics in batch_metrics]
        )

    # Marked as nondeterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    docs_with_metrics = with_struct_fields(
        limit_arrow_batch_size(docs),
        F.arrow_udf(compute_metrics, _METRICS_SCHEMA).asNondeterministic()("text"),
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            n_outlier_chunks > rules.max_outside_share * F.col("n_chunks"), "odd_chunks"
        )
    )
    return docs_with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns."""
    assessed = assess_quality(docs.select("text", F.struct("*").alias("row")), rules)
    return assessed.filter("kept").select("row.*")


def _compute_base_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    in_word = ~is_space(texts.data)
    words = texts.words(in_word)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": ragged.row_sums(
            in_word & is_char_start(texts.data), texts.offsets
        ),
        "n_symbols": texts.lengths
        - [len(text.translate(None, SYMBOLS)) for text in texts.each()],
        "n_dup_lines": np.array([_count_repeated_lines(text) for text in texts.each()]),
        "n_repeat_words": _count_repeated_words(texts, words),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(texts: TextBatch, words: WordSpans) -> np.ndarray:
    n_windows = np.maximum(np.diff(words.offsets) - (REPEAT_WINDOW_WORDS - 1), 0)
    window_starts = ragged.ranges(words.offsets[:-1], n_windows)
    window_hashes = hash_windows(
        hash_ranges(texts.data, words.starts, words.ends),
        window_starts,
        REPEAT_WINDOW_WORDS,
    )
    window_hashes += ragged.offsets_to_row_ids(
        ragged.lengths_to_offsets(n_windows)
    ).view(np.uint64)
    order = np.argsort(window_hashes)
    run_lengths = np.diff(ragged.find_run_offsets(window_hashes[order]))
    repeated_starts = window_starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    in_repeated_window = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        in_repeated_window[repeated_starts + offset] = True
    return ragged.row_sums(in_repeated_window, words.offsets)


def _compute_compression_metrics(
    texts: TextBatch, rules: QualityRules
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    chunk_size = rules.chunk_bytes
    n_chunks = np.where(texts.lengths < chunk_size, 0, -(-texts.lengths // chunk_size))
    # The last chunk overlaps the previous one, so all chunks have the same size and every byte is covered.
    starts = np.minimum(
        np.repeat(texts.offsets[:-1], n_chunks)
        + chunk_size * ragged.ranges(0, n_chunks),
        np.repeat(texts.offsets[1:], n_chunks) - chunk_size,
    )
    chunk_ratios = (
        np.array(
            [
                len(compress(texts.data[start : start + chunk_size]))
                for start in starts.tolist()
            ]
        )
        / chunk_size
    )
    char_start_mask = is_char_start(texts.data)
    chunk_chars = np.array(
        [
            np.count_nonzero(char_start_mask[start : start + chunk_size])
            for start in starts.tolist()
        ]
    )
    min_ratios, max_ratios = rules.band(
        texts.lengths, ragged.row_sums(char_start_mask, texts.offsets)
    )
    chunk_min_ratios, chunk_max_ratio = rules.band(chunk_size, chunk_chars)
    return {
        "ratio": np.array(
            [len(compress(text)) / len(text) if text else 1.0 for text in texts.each()]
        ),
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": ragged.row_sums(
            chunk_ratios < chunk_min_ratios, ragged.lengths_to_offsets(n_chunks)
        ),
        "n_incompressible_chunks": ragged.row_sums(
            chunk_ratios > chunk_max_ratio, ragged.lengths_to_offsets(n_chunks)
        ),
    }
