"""Column profiles that grow with the data: each run reads its new rows only and merges its figures into the stored ones.

Distinct values are counted by sketches, which can be merged without counting a value twice. Their relative standard error
is below 1%, and up to some dozens of values they are exact.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.predicates import watermark_literal
from tidewater.session import new_scratch_dir
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.tables import SOURCE_TABLES, ParquetSource, Source

#: Sketches have 2**14 registers of one byte.
_PRECISION = 14
#: Three runs of the sample period; the last one takes all that is left.
PROFILE_RUNS = (datetime(2026, 3, 1), datetime(2026, 5, 1), datetime(9999, 1, 1))


def profile_columns(rows: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, row_count, null_count, sketch)`` for every column, in one pass over ``rows``."""
    n = F.count(F.lit(1))
    figures = []
    for i, column in enumerate(rows.columns):
        # Hashes let every type in, and empty strings, which sketches skip.
        value = F.when(F.col(f"`{column}`").isNotNull(), F.xxhash64(f"`{column}`"))
        figures += [F.count(f"`{column}`").alias(f"filled_{i}"), F.hll_sketch_agg(value, _PRECISION).alias(f"sketch_{i}")]
    columns = [
        F.struct(
            F.lit(table.lower()).alias("table_name"), F.lit(column.lower()).alias("column_name"), F.col("n").alias("row_count"),
            (F.col("n") - F.col(f"filled_{i}")).alias("null_count"), F.col(f"sketch_{i}").alias("sketch"),
        )
        for i, column in enumerate(rows.columns)
    ]
    return rows.agg(n.alias("n"), *figures).select(F.inline(F.array(*columns)))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One row per table and column from the profiles of separate sets of rows."""
    return profiles.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"),
        F.max("until").alias("until"),
    )


def profile_new_rows(source: Source, tables: tuple[str, ...], store: VersionedTable, until: datetime) -> None:
    """Add the rows created before ``until``, and since the last run, to the profiles in ``store``.

    A run that is repeated changes nothing. Rows without a creation time count in a table's first run. A table that
    has no such column can't tell its new rows: its first run takes all of it, later ones none.
    """
    known = store.read()
    last = {} if known is None else {r.table_name: r["last"] for r in known.groupBy("table_name").agg(F.max("until").alias("last")).collect()}
    parts = [] if known is None else [known]
    for name in tables:
        rows, since = source.read(name), last.get(name.lower())
        if "created_at" in rows.columns:
            if since is not None and since >= until:
                continue
            created, kind = F.col("created_at"), rows.schema["created_at"].dataType
            new = created < watermark_literal(until, kind)
            rows = rows.where(new | created.isNull() if since is None else new & (created >= watermark_literal(since, kind)))
        elif since is not None:
            continue
        parts.append(profile_columns(rows, name).withColumn("until", watermark_literal(until)))
    store.write(merge_profiles(reduce(DataFrame.unionByName, parts)).coalesce(1))


def column_profiles(store: VersionedTable) -> DataFrame:
    """The stored profiles with the estimated number of distinct values that aren't null."""
    return store.read().select("table_name", "column_name", "row_count", "null_count", F.hll_sketch_estimate("sketch").alias("distinct_count"))


def source_profile(spark: SparkSession, source_dir: str, runs: tuple[datetime, ...] = PROFILE_RUNS) -> DataFrame:
    """Rows, nulls and distinct values of every source column after successive runs over the rows that each finds new."""
    source, store = ParquetSource(spark, source_dir), VersionedTable(spark, new_scratch_dir(spark, "profiles"))
    for until in runs:
        profile_new_rows(source, SOURCE_TABLES, store, until)
    return column_profiles(store)
