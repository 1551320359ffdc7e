"""Staging areas: each table's batch is written under its own batch id before it is merged.

A batch folder ``<root>/<table>/batch=<id>`` holds numbered versions (``VersionedTable``), so
writing the same batch again, as a retry does, adds a complete new copy that replaces the old
one for every reader. Rows are never doubled. Each run removes only the copy it wrote itself;
if a run that died has left one behind, clearing also marks the batch as empty, so that no
reader takes the old copy for the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_scratch_dir
from tidewater.sinks import fs
from tidewater.sinks.versioned import COMPRESSION, Version, VersionedTable


def written_once(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Rows stored in the scratch folder, so that several uses compute them once, and how to remove them again."""
    spark, path = rows.sparkSession, new_scratch_dir(rows.sparkSession, "batch")
    rows.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(rows.schema).parquet(path), lambda: fs.delete_own_tree(spark, path)


@dataclass
class StagedBatch:
    spark: SparkSession
    table: str
    batch_id: str
    version: Version
    rows: int

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.version.path)

    def clear(self) -> None:
        """Leave the batch empty (after it has been merged)."""
        fs.delete_own_tree(self.spark, self.version.path)
        batch = VersionedTable(self.spark, self.version.path.rpartition("/")[0])
        if batch.exists():
            batch.mark_empty()


@dataclass
class StagingArea:
    spark: SparkSession
    root: str

    def batch_table(self, table: str, batch_id: str | int) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root.rstrip('/')}/{table}/batch={batch_id}")

    def stage(self, df: DataFrame, table: str, batch_id: str | int) -> StagedBatch:
        """Write ``df`` as the batch's newest copy, typed Parquet with the batch's own schema.

        The row count is observed while writing, so no second pass over the batch is needed.
        """
        seen = Observation(f"staged_{table}_{uuid.uuid4().hex[:8]}")
        version = self.batch_table(table, batch_id).write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
        return StagedBatch(self.spark, table, str(batch_id), version, int(seen.get["rows"]))

    def read(self, table: str, batch_id: str | int) -> DataFrame | None:
        """The newest complete copy of a batch, or ``None``."""
        return self.batch_table(table, batch_id).read()
