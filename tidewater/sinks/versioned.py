"""Warehouse tables kept as numbered Parquet versions.

Plain Parquet has no MERGE and no atomic replace, and overwriting a folder that the same plan
reads deletes the input before the job reads it. So every change writes a new version folder
``v<number>[-<tag>]`` next to the old ones, and readers only see versions whose ``_SUCCESS``
marker exists. A job that dies half way leaves an unmarked folder that no reader sees. One
writer per table is assumed; concurrent writers need a table format with transactions.

A table with whole-number keys can be split by ranges of them (``key_range=<key div size>``).
A change then writes only the ranges that it touches, and readers take each range from the
newest version that has it. Ranges rather than hashes, as new ids lie together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks import fs

_EMPTY = "empty"
_ALL_RANGES, _SOME_RANGES = "ranges", "changes"
#: The range of rows without a key.
NO_KEY = -1
#: Staged rows and tables are written several times a run, and zstd files are smaller than those of Spark's default codec.
COMPRESSION = "zstd"
#: Versions that this process has written, which it may remove again.
_written_here: set[str] = set()
_VERSION = re.compile(r"^v(\d{10})(?:-(.+))?$")


@dataclass(frozen=True)
class Version:
    number: int
    tag: str | None
    path: str


@dataclass(frozen=True)
class KeyRanges:
    """The folder that holds each range of ``size`` keys, after ``changes`` partial versions."""

    size: int
    folders: dict[int, str]
    changes: int

    def of(self, key: str) -> Column:
        return range_of(key, self.size)


def range_of(key: str, size: int) -> Column:
    """The number of the range that a key lies in; rows without a key share one."""
    return F.coalesce(F.expr(f"`{key}` div {size}"), F.lit(NO_KEY))


@dataclass
class VersionedTable:
    spark: SparkSession
    path: str

    def _versions(self) -> list[Version]:
        found = []
        for name in fs.list_subdirs(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                found.append(Version(int(m.group(1)), m.group(2), f"{self.path}/{name}"))
        return sorted(found, key=lambda v: v.number)

    def committed(self) -> list[Version]:
        return [v for v in self._versions() if fs.exists(self.spark, f"{v.path}/_SUCCESS")]

    def current_version(self) -> Version | None:
        """The newest version whose write finished (checked newest first)."""
        for version in reversed(self._versions()):
            if fs.exists(self.spark, f"{version.path}/_SUCCESS"):
                return None if version.tag == _EMPTY else version
        return None

    def superseded(self) -> list[str]:
        """Folders that hold nothing current, for the table's owner to delete when no older reader is left."""
        committed, ranges = self.committed(), self.key_ranges()
        if ranges is None:
            return [v.path for v in committed[:-1]]
        first = max(i for i, v in enumerate(committed) if v.tag == f"{_ALL_RANGES}-{ranges.size}")
        parts = [f"{v.path}/{name}" for v in committed[first:] for name in fs.list_subdirs(self.spark, v.path)]
        return [v.path for v in committed[:first]] + [p for p in parts if p not in ranges.folders.values()]

    def remove_superseded(self) -> None:
        """Remove the superseded folders that this process wrote."""
        for path in self.superseded():
            if path in _written_here or path.rpartition("/")[0] in _written_here:
                fs.delete_own_tree(self.spark, path)

    def mark_empty(self) -> None:
        """Make the table one that holds nothing, without touching older versions."""
        number = max((v.number for v in self._versions()), default=0) + 1
        fs.create_marker(self.spark, f"{self.path}/v{number:010d}-{_EMPTY}/_SUCCESS")

    def exists(self) -> bool:
        return self.current_version() is not None

    def key_ranges(self) -> KeyRanges | None:
        """Where each key range lies, or ``None`` when the current version is in one piece."""
        folders: dict[int, str] = {}
        changes = 0
        for version in reversed(self._versions()):
            if not fs.exists(self.spark, f"{version.path}/_SUCCESS"):
                continue
            kind, _, size = (version.tag or "").partition("-")
            if kind not in (_ALL_RANGES, _SOME_RANGES):
                return None
            for name in fs.list_subdirs(self.spark, version.path):
                folders.setdefault(int(name.partition("=")[2]), f"{version.path}/{name}")
            if kind == _ALL_RANGES:
                return KeyRanges(int(size), folders, changes)
            changes += 1
        return None

    def read(self) -> DataFrame | None:
        """The table's current rows, or ``None`` for a table that was never written."""
        ranges = self.key_ranges()
        if ranges is not None:
            return self.read_ranges(ranges, ranges.folders)
        version = self.current_version()
        return None if version is None else self.spark.read.parquet(version.path)

    def read_ranges(self, ranges: KeyRanges, wanted: Iterable[int]) -> DataFrame:
        """The rows of some key ranges; ranges that the table lacks hold none."""
        folders = [ranges.folders[r] for r in wanted if r in ranges.folders]
        schema = self.spark.read.parquet(next(iter(ranges.folders.values()))).schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write_ranges(self, df: DataFrame, key: str, size: int, partial: bool = False, emptied: Iterable[int] = ()) -> Version:
        """Write ``df`` split by key range: the whole table, or with ``partial`` all rows of some ranges.

        ``emptied`` ranges hold no row any more. Rebalancing gathers a range in few files and still
        splits one that is too large for a task.
        """
        ranged = df.withColumn("key_range", range_of(key, size)).hint("rebalance", F.col("key_range"))
        return self._write(ranged, f"{_SOME_RANGES if partial else _ALL_RANGES}-{size}", ["key_range"], [f"key_range={r}" for r in emptied])

    def write(self, df: DataFrame, tag: str | None = None) -> Version:
        """Write ``df`` as the next version; it becomes current once the write has finished."""
        return self._write(df, tag, [])

    def _write(self, df: DataFrame, tag: str | None, partitions: list[str], emptied: Iterable[str] = ()) -> Version:
        versions = self._versions()
        number = (versions[-1].number + 1) if versions else 1
        name = f"v{number:010d}" + (f"-{tag}" if tag else "")
        path = f"{self.path}/{name}"
        for folder in emptied:
            self.spark.createDataFrame([], df.drop(*partitions).schema).write.parquet(f"{path}/{folder}")
        df.write.option("compression", COMPRESSION).mode("append" if emptied else "errorifexists").partitionBy(*partitions).parquet(path)
        _written_here.add(path)
        return Version(number, tag, path)
