"""A Parquet table that supports upserts, for clusters without a transactional table format."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardpulse.functions.times import DAY, HOUR
from wardpulse.session import compute_task_count
from wardpulse.storage import files
from wardpulse.storage.manifests import Manifest
from wardpulse.storage.outputs import STAGING, empty_dataframe

# Minimum number of a partition's folders to compact. They are compacted once the oldest is a small share of the total.
FAN_IN = 16

# How long a writer retains superseded files so that in-flight reads can finish.
GRACE_SECONDS = HOUR

# Limits on the number and the fraction of a lookup's keys that are broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 2_000_000
TAIL_SHARE = 0.1

_COMPACTION = "compaction"
_PERIODS = {"day": DAY, "hour": HOUR}


@dataclass(frozen=True)
class KeySet:
    """Lookup keys and their distribution over time.

    A load is mostly recent rows with a small tail of late arrivals. Only the tail is broadcast, to filter
    the older stored rows down to its few matches before the shuffle.

    Attributes:
        rows: A DataFrame with the key columns.
        per_hour: An upper bound on the row count for each hour since the epoch.
        margin_seconds: How far a row's timestamp may fall outside the hour it is counted in.
    """

    rows: DataFrame
    per_hour: Mapping[int, int]
    margin_seconds: int = 0

    def periods(self, seconds: int) -> set[int]:
        """Return the indexes of the epoch-aligned periods of length ``seconds`` that may contain a key."""
        spans = (
            (hour * HOUR - self.margin_seconds, (hour + 1) * HOUR + self.margin_seconds)
            for hour in self.per_hour
        )
        return {
            period
            for start, end in spans
            for period in range(start // seconds, (end - 1) // seconds + 1)
        }

    def tail_end(self) -> int:
        """Return a cutoff, in epoch seconds, before which there are few enough keys to broadcast."""
        max_keys = min(MAX_BROADCAST_KEYS, TAIL_SHARE * sum(self.per_hour.values()))
        hours = sorted(self.per_hour)
        cumulative_counts = accumulate(self.per_hour[hour] for hour in hours)
        cutoff_hour = next(
            (
                hour
                for hour, n_keys in zip(hours, cumulative_counts)
                if n_keys > max_keys
            ),
            0,
        )
        return cutoff_hour * HOUR - self.margin_seconds


class KeyedTable:
    """A single-writer, merge-on-read table that is updated by key in atomic, named loads.

    A load writes only its changed rows, to ``commit=N/load=NAME/day=D``, and readers take the latest version per key.
    A manifest tracks the live folders and committed loads, so duplicate loads can be skipped and lookups can prune
    partitions. Each partition uses size-tiered compaction, so a row is rewritten a logarithmic number of times.
    Anything that the latest manifest does not reference may be deleted.

    Args:
        spark: The Spark session.
        path: The table's root folder. It need not exist.
        schema: The table schema, as a DDL string.
        key: Primary key columns. If empty, the table is append-only.
        time: The timestamp column to partition by. Must be part of ``key`` if there is one.
        is_deleted: A predicate that identifies tombstones, the row versions that delete their key.
        period: The partition granularity, a UTC ``day`` or ``hour``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str | None = None,
        is_deleted: Column | None = None,
        period: str = "day",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._values = [name for name in self.schema.names if name not in self.key]
        self._is_timed = time is not None
        self._second = F.unix_seconds(time) if time else F.lit(0)
        self._is_deleted = F.lit(False) if is_deleted is None else is_deleted
        self._period = period
        self._period_seconds = _PERIODS[period]
        self._written: tuple[Manifest, files.ManagedFolder] | None = None
        self._own_commits: dict[str, files.ManagedFolder] = {}
        self._removals: deque[tuple[float, Callable[[], None]]] = deque()

    def has(self, load_name: str) -> bool:
        """Return whether the load has been committed."""
        return self._manifest().has(load_name)

    def kept_from(self) -> int | None:
        """Return the retention cutoff: the most recently committed ``keep_from``."""
        return self._manifest().kept_from

    def commit(
        self, load_name: str, df: DataFrame, keep_from: int | None = None
    ) -> None:
        """Atomically upsert ``df`` (at most one row per key) and drop the partitions before ``keep_from``."""
        manifest = deepcopy(self._manifest())
        manifest.add(load_name)
        if keep_from is not None:
            manifest.kept_from = keep_from
            manifest.parts = {
                part: folders
                for part, folders in manifest.parts.items()
                if part >= keep_from
            }
        self._write(load_name, df, manifest)

        manifest, paths_to_compact = deepcopy(manifest), []
        for folders in manifest.parts.values():
            start = find_compaction_start([size for _, size in folders])
            paths_to_compact += [path for path, _ in folders[start:]]
            del folders[start:]
        if paths_to_compact:
            self._write(
                _COMPACTION,
                self._newest(self._dealt(self._scan(paths_to_compact))),
                manifest,
            )

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return all current rows or, if ``keys`` is given, a superset of those that match."""
        versions_df = self.versions(keys) if keys else self._dealt(self.versions())
        return self._newest(versions_df).filter(~self._is_deleted)

    def before(self, partition: int) -> DataFrame:
        """Return the current rows of all partitions before ``partition``."""
        return self._newest(
            self._dealt(self._scan_parts(lambda part: part < partition))
        ).filter(~self._is_deleted)

    def versions(self, keys: KeySet | None = None) -> DataFrame:
        """Like ``read``, but return every row version with its ``commit``. Avoids a shuffle for insert-only tables."""
        if keys is None:
            return self._scan_parts(lambda _: True)
        seconds = self._period_seconds
        partitions, tail_end = keys.periods(seconds), keys.tail_end()
        if not self._is_timed and sum(keys.per_hour.values()) <= MAX_BROADCAST_KEYS:
            tail_end = seconds
        is_in_tail = self._second < tail_end
        recent_df = self._scan_parts(
            lambda part: part in partitions and part >= tail_end // seconds
        ).filter(~is_in_tail)
        older_df = self._scan_parts(
            lambda part: part in partitions and part * seconds < tail_end
        ).filter(is_in_tail)
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.schema[name].dataType) for name in self.key)
        )
        tail_hashes_df = F.broadcast(
            keys.rows.filter(is_in_tail).select(key_hash.alias("wanted"))
        )
        return recent_df.unionByName(
            older_df.join(tail_hashes_df, key_hash == F.col("wanted"), "left_semi")
        )

    def history(self) -> DataFrame:
        """Return every row version written by a load, including tombstones, that has not been cleaned up."""
        paths = self._list(f"commit=*/load=*/{self._period}=*")
        commit_numbers = {
            path.partition("/")[2].replace("/", "")
            for path in self._list("_manifests/*/*/*")
        }
        commits = {f"commit={int(number)}" for number in commit_numbers}
        loads = [
            path
            for path in paths
            if path.partition("/")[0] in commits and f"/load={_COMPACTION}/" not in path
        ]
        return self._scan(loads).drop("commit")

    def superseded(self) -> list[str]:
        """List the folders and manifests that only ``history`` still needs. A commit in progress is never listed."""
        manifest = self._manifest()
        folders = (
            set(self._list(f"commit=*/load=*/{self._period}=*")) - manifest.folders()
        )
        stale = [
            path
            for path in folders
            if int(path.partition("/")[0].removeprefix("commit=")) <= manifest.commit
        ]
        stale += [
            path for path in self._list("_manifests/*/*/*") if path < manifest.path
        ]
        return [f"{self.path}/{path}" for path in sorted(stale)]

    def free_superseded(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete the files that this instance wrote and then superseded at least ``grace_seconds`` ago."""
        while self._removals and self._removals[0][0] + grace_seconds <= monotonic():
            self._removals.popleft()[1]()

    def keys_of(self, df: DataFrame) -> KeySet:
        """Build a ``KeySet`` from ``df``, counting rows per hour in one pass over its time column."""
        return KeySet(
            df,
            dict(
                df.groupBy(F.floor(self._second / HOUR).alias("hour")).count().collect()
            ),
        )

    def with_stored(self, df: DataFrame, keys: KeySet | None = None) -> DataFrame:
        """Add a ``stored`` struct column to ``df`` with each key's current values, or null for a new key."""
        stored_df = self.read(keys).select(
            *self.key, F.struct(*self._values).alias("stored")
        )
        return df.join(stored_df.hint("merge"), self.key, "left")

    def _manifest(self) -> Manifest:
        return (
            self._written[0]
            if self._written
            else Manifest.newest(self.spark, self.path)
        )

    def _write(self, load_name: str, df: DataFrame, manifest: Manifest) -> None:
        """Write ``df`` as a new commit, add its folders to ``manifest``, and publish the manifest."""
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = typed_df.withColumn(
            self._period, F.floor(self._second / self._period_seconds)
        ).write
        folder = files.ManagedFolder(self.spark, self.path, STAGING)
        try:
            writer.partitionBy(self._period).parquet(f"{folder.path}/load={load_name}")
        except Exception:
            folder.remove()
            raise
        manifest.commit += 1
        # Skip commit numbers used by a writer that stopped before publishing its manifest.
        while files.exists(self.spark, f"{self.path}/commit={manifest.commit}"):
            manifest.commit += 1
        commit = f"commit={manifest.commit}"
        folder.move_to(f"{self.path}/{commit}")
        for name in files.list_names(self.spark, f"{folder.path}/load={load_name}"):
            path = f"{commit}/load={load_name}/{name}"
            size = files.get_folder_size(self.spark, f"{self.path}/{path}")
            manifest.parts.setdefault(int(name.partition("=")[2]), []).append(
                [path, size]
            )
        previous, self._written = self._written, (
            manifest,
            manifest.publish(self.spark, self.path),
        )
        self._own_commits[commit] = folder
        if previous:
            self._retire(*previous, live=manifest.folders())

    def _retire(
        self, manifest: Manifest, manifest_file: files.ManagedFolder, live: set[str]
    ) -> None:
        """Queue deletion of a superseded manifest and its folders that this instance wrote and are not ``live``."""
        stale = (path.partition("/") for path in manifest.folders() - live)
        owned = self._own_commits
        removals = [
            partial(owned[commit].remove, subfolder)
            for commit, _, subfolder in stale
            if commit in owned
        ]
        removals += [
            owned.pop(commit).remove
            for commit in owned.keys() - {path.partition("/")[0] for path in live}
        ]
        self._removals.extend(
            (monotonic(), remove) for remove in [manifest_file.remove, *removals]
        )

    def _dealt(self, scan_df: DataFrame) -> DataFrame:
        """Repartition a scan by key into tasks of bounded size. The row count reads only the Parquet footers."""
        return (
            scan_df.repartition(
                compute_task_count(self.spark, scan_df.count()), *self.key
            )
            if self.key
            else scan_df
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        if self.key:
            latest_values = (
                F.max_by(name, "commit").alias(name) for name in self._values
            )
            versions_df = versions_df.groupBy(*self.key).agg(*latest_values)
        return versions_df.select(*self.schema.names)

    def _list(self, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in files.glob(self.spark, f"{self.path}/{pattern}")
        ]

    def _scan_parts(self, partition_filter: Callable[[int], bool]) -> DataFrame:
        partitions = self._manifest().parts
        return self._scan(
            [
                path
                for part in filter(partition_filter, partitions)
                for path, _ in partitions[part]
            ]
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit", "long")
        if not (paths := [f"{self.path}/{folder}" for folder in folders]):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index from which a partition's folders should be compacted, or ``len(sizes)`` if none qualify."""
    candidates = (
        start
        for start in range(len(sizes) - FAN_IN + 1)
        if sizes[start] * FAN_IN <= 2 * sum(sizes[start:])
    )
    return next(candidates, len(sizes))
