"""Distributed duplicate detection over large sets of mostly unique hash keys.

The deduplication operators extract a key for every few bytes of a corpus. One Spark row per key would dominate their
cost, so keys are shuffled as packed NumPy records and only duplicates are expanded into rows. A key that is
duplicated within a task is flagged on the map side (``settled``), and only one of its records is routed by key. The
rest are salted across buckets, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardpulse.llm import ragged
from wardpulse.llm.workers import limit_arrow_batch_size
from wardpulse.session import get_shuffle_partitions

# Target number of records a task holds in memory, on both the map and the reduce side of the shuffle.
RECORDS_AT_ONCE = 1 << 19

Entries = Mapping[str, np.ndarray]

_TYPES = {"long": "<i8", "int": "<i4"}


def find_duplicate_entries(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Iterable[Entries]],
    fields: Mapping[str, str],
    owner: tuple[str, ...],
    n_expected: int,
) -> DataFrame:
    """Return the entries whose ``key`` occurs with more than one distinct owner.

    Args:
        df: The input, sorted within partitions so that task retries emit the same records, and so that identical
            rows are adjacent and processed only once per batch.
        extract: Yields the entries of a batch, as one array per field.
        fields: The type, ``long`` or ``int``, of each field. ``key`` is a well-mixed 64-bit hash.
        owner: The fields that identify an entry's source. Entries must differ in at least one to count as duplicates.
        n_expected: Estimated number of entries. Determines the bucket count and does not affect the result.
    """
    record_dtype = np.dtype(
        [
            *((name, _TYPES[sql_type]) for name, sql_type in fields.items()),
            ("settled", "?"),
        ]
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * (n_expected // (RECORDS_AT_ONCE * n_partitions) + 1)

    def pack_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            entries
            for batch in batches
            for entries in extract(_drop_adjacent_duplicates(batch))
        )
        for records in _batch_records(parts, record_dtype):
            records["settled"], is_first = _mark_duplicates(records, owner)
            needs_salt = records["settled"] & ~is_first
            buckets = (
                records["key"] + needs_salt * np.arange(len(records))
            ) % n_buckets
            sort_keys = np.sort(buckets << 32 | np.arange(len(records)))
            offsets = ragged.find_run_offsets(sort_keys >> 32)
            packed = ragged.to_binary(records.take(sort_keys & 0xFFFFFFFF), offsets)
            yield pa.record_batch(
                {
                    "bucket": (sort_keys[offsets[:-1]] >> 32).astype(np.int32),
                    "records": packed,
                }
            )

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        records, _ = ragged.from_binary(bucket["records"], record_dtype)
        duplicates = records.compress(_mark_duplicates(records, owner)[0])
        return pa.table(
            {name: np.ascontiguousarray(duplicates[name]) for name in fields}
        )

    return (
        limit_arrow_batch_size(df)
        .mapInArrow(pack_into_buckets, "bucket int, records binary")
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            select_duplicates,
            ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items()),
        )
    )


def _drop_adjacent_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    change_masks = [
        pc.not_equal(column[1:], column[:-1]).fill_null(True)
        for column in batch.columns
    ]
    return batch.filter(np.append(True, np.any(change_masks, axis=0)))


def _batch_records(
    parts: Iterable[Entries], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for entries in parts:
        records = np.zeros(len(entries["key"]), record_dtype)
        for name, values in entries.items():
            records[name] = values
        buffer.append(records.view(np.uint8))
        n_buffered += len(records)
        if n_buffered >= RECORDS_AT_ONCE:
            yield np.concatenate(buffer).view(record_dtype)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer).view(record_dtype)


def _mark_duplicates(
    records: np.ndarray, owner: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: records whose key is flagged ``settled`` or has multiple owners, and one record per key."""
    order = np.argsort(records["key"])
    offsets = ragged.find_run_offsets(records["key"][order])
    owner_changed = np.zeros(len(records) + 1, bool)
    owner_changed[
        ragged.find_run_offsets(*(records[name][order] for name in owner))
    ] = True
    owner_changed[offsets] = False
    is_duplicate_key = np.logical_or.reduceat(
        owner_changed[:-1] | records["settled"][order], offsets[:-1]
    )
    is_duplicate, is_first = np.zeros((2, len(records)), bool)
    is_duplicate[order] = np.repeat(is_duplicate_key, np.diff(offsets))
    is_first[order[offsets[:-1]]] = True
    return is_duplicate, is_first
