"""Limit the memory usage of Python workers.

Workers run outside the executor heap, are reused across stages, and retain the memory used by their largest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at ``MAX_BATCH_BYTES`` unless the session already sets a limit, and return ``df`` unchanged.

    By default a batch of texts can reach 64 MB, and the JVM and the worker each hold several copies. The limit is read
    at query execution time, so it is left set on the session. A text larger than the limit is still passed whole.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    return df
