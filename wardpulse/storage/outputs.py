"""Atomic output publishing.

An output is written to a hidden staging path and then renamed. A replaceable output is a folder of
numbered versions, of which readers use the latest: a failed rerun leaves the previous version in
place, in-flight reads are unaffected, and caller-owned data is never deleted.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardpulse.settings import require
from wardpulse.storage import files

VERSION = "edition"
BATCH = "batch"
STAGING = ".draft"


def numbered_path(folder: str, prefix: str, number: int) -> str:
    """Return a path like ``folder/batch-000012``."""
    return f"{folder}/{prefix}-{number:06d}"


def get_latest_number(spark: SparkSession, folder: str, prefix: str) -> int:
    """Return the highest number among the subfolders with this ``prefix``, or 0 if there are none."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name)
        for name in files.list_names(spark, folder)
    )
    return max((int(match[1]) for match in matches if match), default=0)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``target`` if the block succeeds."""
    staging = files.ManagedFolder(spark, posixpath.dirname(target.rstrip("/")), STAGING)
    try:
        yield staging.path
        staging.move_to(target)
    except Exception:
        staging.remove()
        raise


def replace_output(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Yield a staging path that is published as the next version in ``folder`` if the block succeeds."""
    return publishing(
        spark,
        numbered_path(folder, VERSION, get_latest_number(spark, folder, VERSION) + 1),
    )


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the latest version under ``path``. A file, glob or unversioned folder is returned unchanged."""
    if not files.path_exists(spark, f"{path}/{VERSION}-*"):
        return path
    version = get_latest_number(spark, path, VERSION)
    return numbered_path(path, VERSION, version) if version else path


def append_batch(
    spark: SparkSession, folder: str, batch_no: int, write: Callable[[str], None]
) -> bool:
    """Idempotently append a batch to ``folder`` using ``write(path)``. Return False if it was already published."""
    target = numbered_path(folder, BATCH, batch_no)
    if files.exists(spark, target):
        return False
    with publishing(spark, target) as staging_path:
        write(staging_path)
    return True


def record_or_validate_settings(
    spark: SparkSession, folder: str, settings: Mapping[str, object]
) -> None:
    """Record ``settings`` in ``folder`` on the first run, and fail if a later run uses different ones."""
    settings_path = f"{folder}/_settings"
    requested = " ".join(f"{name}={value}" for name, value in settings.items())
    if not files.exists(spark, settings_path):
        files.write_text_file(spark, settings_path, requested)
    recorded = files.read_text_file(spark, settings_path)
    require(
        recorded == requested,
        f"{folder} was started with {recorded}; use a new folder for {requested}",
    )


def read_published(
    spark: SparkSession, pattern: str, schema: StructType | str
) -> DataFrame:
    """Read all Parquet files under a folder or glob, or return an empty DataFrame if nothing has been published."""
    if not files.path_exists(spark, pattern):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(pattern, recursiveFileLookup=True)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
