"""The stored extract watermark: one timestamp shared by all tables of a warehouse job.

It is a one-row Parquet control table kept as versions (see ``VersionedTable``), so storing a
new value never destroys the old one until the new write has finished.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidewater.sinks.versioned import VersionedTable

_SCHEMA = T.StructType([T.StructField("last_extracted_at", T.TimestampNTZType(), False)])

DEFAULT_LOOKBACK = timedelta(days=20)


@dataclass
class WatermarkStore:
    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path)

    def read(self) -> datetime | None:
        df = self._table.read()
        if df is None:
            return None
        row = df.first()
        return None if row is None else row["last_extracted_at"]

    def write(self, value: datetime) -> None:
        self._table.write(self.spark.createDataFrame([(value,)], _SCHEMA).coalesce(1))


def bootstrap_watermark(clock: datetime, lookback: timedelta | None = DEFAULT_LOOKBACK) -> datetime:
    """The first run's watermark: ``clock - lookback``.

    This is not a backfill: rows older than that are never loaded by time-filtered tables.
    ``lookback=None`` means a full backfill, which :func:`resolve_watermark` returns as ``None``.
    """
    if lookback is None:
        return datetime.min
    return clock - lookback


def resolve_watermark(
    store: WatermarkStore | None, clock: datetime, lookback: timedelta | None = DEFAULT_LOOKBACK
) -> datetime | None:
    """The stored watermark, else the bootstrap one; ``None`` asks for every row."""
    stored = store.read() if store is not None else None
    if stored is not None:
        return stored
    if lookback is None:
        return None
    return bootstrap_watermark(clock, lookback)
