"""Manifests that record a table's state after each commit."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from wardpulse.storage import files

_MANIFEST_DIR = "_manifests"
_DIRECTORY_DEPTH = 3


@dataclass
class Manifest:
    """A snapshot of a table's live folders and committed loads. Its size does not grow with the number of commits.

    Attributes:
        commit: The latest commit number.
        parts: For each partition, the ``[path, bytes]`` of its live folders, oldest first.
        loads: For each load name prefix, the inclusive ``[first, last]`` ranges of committed sequence numbers.
        kept_from: The retention cutoff, if any. All earlier partitions have been dropped.
    """

    commit: int = -1
    parts: dict[int, list[list]] = field(default_factory=dict)
    loads: dict[str, list[list[int]]] = field(default_factory=dict)
    kept_from: int | None = None

    @classmethod
    def newest(cls, spark: SparkSession, table_path: str) -> Manifest:
        """Read the latest manifest. Manifests are nested by commit number, so this takes three small listings."""
        if path := _find_last_leaf(
            spark, f"{table_path}/{_MANIFEST_DIR}", _DIRECTORY_DEPTH
        ):
            data = json.loads(files.read_text_file(spark, path))
            return cls(
                **data
                | {
                    "parts": {
                        int(partition): folders
                        for partition, folders in data["parts"].items()
                    }
                }
            )
        return cls()

    def publish(self, spark: SparkSession, table_path: str) -> files.ManagedFolder:
        """Publish this manifest as the table's current state with a single rename."""
        file = files.ManagedFolder(spark, f"{table_path}/{_MANIFEST_DIR}", ".draft")
        target = f"{table_path}/{self.path}"
        files.write_text_file(spark, file.path, json.dumps(asdict(self)))
        files.make_folder(spark, target.rpartition("/")[0])
        file.move_to(target)
        return file

    @property
    def path(self) -> str:
        """The manifest's path relative to the table root."""
        return f"{_MANIFEST_DIR}/" + f"{self.commit:011_d}".replace("_", "/")

    def folders(self) -> set[str]:
        """Return the paths of all live folders, relative to the table root."""
        return {path for folders in self.parts.values() for path, _ in folders}

    def has(self, load_name: str) -> bool:
        """Return whether the load has been committed."""
        prefix, number = _parse_load_name(load_name)
        return any(
            first <= number <= last for first, last in self.loads.get(prefix, ())
        )

    def add(self, load_name: str) -> None:
        """Record the load as committed."""
        prefix, number = _parse_load_name(load_name)
        merged: list[list[int]] = []
        for first, last in sorted([*self.loads.get(prefix, ()), [number, number]]):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        self.loads[prefix] = merged


def _parse_load_name(load_name: str) -> tuple[str, int]:
    prefix, digits = re.fullmatch(r"(.*?)(0|[1-9]\d*|)", load_name).groups()
    return prefix, int(digits or -1)


def _find_last_leaf(spark: SparkSession, folder: str, depth: int) -> str | None:
    if depth == 0:
        return folder
    leaves = (
        _find_last_leaf(spark, f"{folder}/{name}", depth - 1)
        for name in reversed(files.list_names(spark, folder))
    )
    return next(filter(None, leaves), None)
