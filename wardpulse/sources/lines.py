"""Read text files into DataFrames of raw lines for the CSV and JSON parsers."""

from __future__ import annotations

import logging
import posixpath
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardpulse.storage import files
from wardpulse.storage.outputs import resolve_latest_version

log = logging.getLogger(__name__)

# Metadata files and folders that Spark writes alongside its data files.
_SPARK_METADATA_NAMES = ("_SUCCESS", "_temporary", "_spark_metadata")

# By default, a file stream ignores new files with a modification time over a week older than its newest file.
_UNLIMITED_FILE_AGE = "4000000d"


def read_lines(
    spark: SparkSession,
    source: str | DataFrame,
    description: str = "text files",
    only_files: Column | None = None,
) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``landed_at`` and ``line_text`` for every line under a path.

    Dot-prefixed files are skipped silently; underscore-prefixed files are skipped with a warning. A DataFrame
    ``source`` is assumed to contain these columns and is returned unchanged. ``only_files`` is a predicate on
    ``_metadata`` that selects the files to read.

    Raises:
        FileNotFoundError: If the path matches nothing. The message uses ``description`` to name the expected input.
    """
    if isinstance(source, DataFrame):
        return source
    lines = spark.read.text(
        _validate_source_path(spark, source, description),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    if only_files is not None:
        lines = lines.filter(only_files)
    return lines.select(
        line_id(), *_file_metadata_columns(), F.col("value").alias("line_text")
    )


def list_landed_files(
    spark: SparkSession, source: str, description: str = "text files"
) -> DataFrame:
    """Return each file's ``file_name`` and ``landed_at``, as in ``read_lines``, without opening any file."""
    return spark.read.load(
        _validate_source_path(spark, source, description),
        "binaryFile",
        recursiveFileLookup=True,
    ).select(*_file_metadata_columns())


def line_id() -> Column:
    """Return a sort key that orders a text scan by file and line position, regardless of how Spark splits the input."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    ).alias("line_id")


def create_stream_reader(
    spark: SparkSession, folder: str, warned_paths: set[str] | None = None
) -> DataStreamReader:
    """Return a recursive stream reader that ingests each new file in ``folder`` once, regardless of its age.

    The folder is created if missing, so a query can start before any data arrives. For ``warned_paths``, see
    ``warn_hidden_files``.
    """
    files.make_folder(spark, folder)
    warn_hidden_files(spark, folder, warned_paths)
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )


def warn_hidden_files(
    spark: SparkSession, path: str, warned_paths: set[str] | None = None
) -> None:
    """Log a warning for each underscore-prefixed file or folder under ``path``, since Spark readers ignore them.

    Paths already in ``warned_paths`` are skipped, and newly reported paths are added to it.
    """
    warned_paths = set() if warned_paths is None else warned_paths
    depth_patterns = (path + "/*" * depth for depth in count())
    for pattern in takewhile(
        lambda pattern: files.path_exists(spark, f"{pattern}/*"), depth_patterns
    ):
        for hidden_path in files.glob(spark, f"{pattern}/_*"):
            name = posixpath.basename(hidden_path)
            if (
                name not in _SPARK_METADATA_NAMES
                and "=" not in name
                and hidden_path not in warned_paths
            ):
                warned_paths.add(hidden_path)
                log.warning(
                    "%s is not read, as its name starts with an underscore; rename it",
                    hidden_path,
                )


def _validate_source_path(spark: SparkSession, source: str, description: str) -> str:
    files.require_input(spark, source, description)
    path = resolve_latest_version(spark, source)
    warn_hidden_files(spark, path)
    return path


def _file_metadata_columns() -> tuple[Column, Column]:
    return F.col("_metadata.file_path").alias("file_name"), F.col(
        "_metadata.file_modification_time"
    ).alias("landed_at")
