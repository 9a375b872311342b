"""File operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted disk, as opposed to HDFS or an object store."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches at least one file or folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def require_input(spark: SparkSession, pattern: str, description: str) -> None:
    """Raise ``FileNotFoundError`` with the input's ``description`` if the path or glob matches nothing."""
    if not path_exists(spark, pattern):
        raise FileNotFoundError(f"No {description} at {pattern}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` that are not hidden from Spark, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


class ManagedFolder:
    """A uniquely named folder under ``parent``. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")

    def keep_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        make_folder(self._spark, self.path)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def move_to(self, target: str) -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        rename(self._spark, self.path, target)
        self.path = target

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only ``subfolder`` if given."""
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, posixpath.join(self.path, subfolder)
        )
        fs.delete(hadoop_path, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the content of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_line_blocks(
    spark: SparkSession, path: str, block_bytes: int = 1 << 20
) -> Iterator[list[str]]:
    """Yield the newline-terminated lines of a text file of any size, one block at a time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        partial_line = b""
        while block := stream.readNBytes(block_bytes):
            *lines, partial_line = (partial_line + block).split(b"\n")
            yield [line.decode() for line in lines]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def stamp_in_order(spark: SparkSession, paths: list[str]) -> bool:
    """Set ascending modification times, ending now, so that a file stream source reads ``paths`` in order.

    Returns:
        Whether the file system applied the modification times. Object stores ignore them.
    """
    if not paths:
        return True
    for mtime_ms, path in enumerate(paths, start=int(time.time() * 1000) - len(paths)):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)
    return fs.getFileStatus(hadoop_path).getModificationTime() == mtime_ms


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
