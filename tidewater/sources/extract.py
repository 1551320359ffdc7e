"""Incremental extraction of source tables at a watermark.

An extract is a lazy, filtered scan: the change predicate and later column choices reach the
source as pushed filters and a pruned read schema. An empty extract is a zero-row DataFrame
that keeps the table's schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.predicates import change_filter
from tidewater.sources.tables import Source


def extract_table(
    source: Source, name: str, watermark: datetime | None, mode: str = "reference"
) -> DataFrame:
    """New, changed and live rows of ``name`` since ``watermark``; all rows when it is None."""
    df = source.read(name)
    return df if watermark is None else change_filter(df, watermark, mode)


def extract_tables(
    source: Source, names: Iterable[str], watermark: datetime | None, mode: str = "reference"
) -> dict[str, DataFrame]:
    return {name: extract_table(source, name, watermark, mode) for name in names}


def count_report(frames: dict[str, DataFrame], count_name: str = "row_count") -> DataFrame:
    """One row per table with its row count, computed in a single job.

    Each table contributes one partial-aggregated count, and the union of the one-row counts
    is tiny, so nothing but numbers leaves the executors.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_name)).select(
            F.lit(name.lower()).alias("table_name"), F.col(count_name)
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def extract_report(frames: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, skipped)``: a table with no extracted row is skipped."""
    return count_report(frames).withColumn("skipped", F.col("row_count") == 0)
