"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from wardpulse.llm.workers import MAX_BATCH_BYTES, limit_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_batch_sizes(session, n_texts, n_bytes):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = session.range(n_texts, numPartitions=1).select(
        F.repeat(F.lit("x"), n_bytes).alias("text")
    )
    return [
        size
        for (size,) in limit_arrow_batch_size(texts_df)
        .mapInArrow(measure, "size long")
        .collect()
    ]


def test_batches_respect_byte_limit(spark):
    sizes = measure_batch_sizes(spark.newSession(), 200, 100_000)
    assert sum(sizes) == 20_000_000 and max(sizes) <= MAX_BATCH_BYTES + 100_000


def test_oversized_text_is_not_split(spark):
    assert (
        measure_batch_sizes(spark.newSession(), 2, MAX_BATCH_BYTES + 1)
        == [MAX_BATCH_BYTES + 1] * 2
    )


def test_existing_session_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 32 << 20)
    assert measure_batch_sizes(session, 200, 100_000) == [20_000_000]
