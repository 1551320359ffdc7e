"""Exact global row positions without moving all rows into one task.

``row_number()`` over an unpartitioned window sorts the whole input in a single task. Here the
rows are range-partitioned on the ordering and sorted within each partition instead; each row
gets its index inside its partition, and a table of per-partition counts (one row per
partition, so its size is bounded by the partition count) gives the offsets. The positioned
rows are checkpointed first, so both passes see the same partitioning and indices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order``, which must be a total order."""
    spark = df.sparkSession
    work_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    indexed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
        .checkpoint()
    )
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        indexed.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_mid", "_part", "_idx", "_offset")
    )


def next_within_key(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """``df`` with ``name`` = ``order`` of the following row of the same ``key`` (null for the last).

    The same as ``lead(order) over (partition by key order by order)``, but a key holding a
    large share of the rows is not sent to one task: rows are numbered along ``(key, order)``
    with ``global_positions`` and each row meets its successor through an equi-join on the
    position, a unique key. Rows must be unique on ``(key, order)``; nulls sort first.
    """
    positioned = global_positions(df, [F.col(key).asc(), F.col(order).asc()], "_pos")
    successor = positioned.select(
        (F.col("_pos") - F.lit(1)).alias("_pos"), F.col(key).alias("_next_key"), F.col(order).alias(name)
    )
    joined = positioned.join(successor, "_pos", "left")
    same_key = F.col(key).eqNullSafe(F.col("_next_key"))
    return joined.withColumn(name, F.when(same_key, F.col(name))).drop("_pos", "_next_key")


def quantile_score(position: Column, n: Column, buckets: int = 5) -> Column:
    """``floor(buckets * (position - 1) / n) + 1``: 1 for the first fifth, ... ``buckets`` for the last."""
    return (F.floor(F.lit(buckets) * (position - F.lit(1)) / n) + F.lit(1)).cast("int")
