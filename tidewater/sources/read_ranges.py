"""Key ranges of even size, for reading a large table over several connections at once.

Equal steps from the smallest to the largest key leave one connection with most of the work when keys are skewed or have
gaps. Here quantiles of the keys give fine cells, every cell is counted exactly, and neighbours are joined into ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantiles for each range; a cell between two of them is a small part of a range.
_CELLS_PER_RANGE = 8


@dataclass(frozen=True)
class ReadRange:
    """Keys from ``first`` to ``last``, both included, and the rows that have them."""

    first: int
    last: int
    rows: int

    def predicate(self, column: str) -> str:
        """The range as a condition in SQL."""
        return f"{column} BETWEEN {self.first} AND {self.last}"


def _bounds_below(value: Column, bounds: list[int], at: int = 0) -> Column:
    """How many of the ascending ``bounds`` are less than ``value``, in a logarithmic number of comparisons."""
    if not bounds:
        return F.lit(at)
    mid = len(bounds) // 2
    return F.when(value > bounds[mid], _bounds_below(value, bounds[mid + 1 :], at + mid + 1)).otherwise(_bounds_below(value, bounds[:mid], at))


def _join_cells(cells: list[ReadRange], most: int) -> list[ReadRange]:
    """Neighbouring cells joined as long as a range keeps to ``most`` rows; a larger cell stays alone."""
    ranges: list[ReadRange] = []
    for cell in cells:
        if ranges and ranges[-1].rows + cell.rows <= most:
            ranges[-1] = ReadRange(ranges[-1].first, cell.last, ranges[-1].rows + cell.rows)
        else:
            ranges.append(cell)
    return ranges


def even_ranges(keys: DataFrame, column: str, ranges: int) -> list[ReadRange]:
    """At most ``ranges`` ranges of the whole-number ``column``, none with more than twice its share of the rows.

    Only a single key may have more; it then has a range of its own. Rows without a key are in no range.
    The driver gets the counts of about sixteen cells a range.
    """
    keys = keys.select(F.col(column).alias("key")).where("key is not null")
    steps = ranges * _CELLS_PER_RANGE
    found = keys.agg(F.percentile_approx("key", [i / steps for i in range(steps + 1)], 100 * steps)).first()[0]
    if found is None:
        return []
    bounds = sorted(set(found))
    below = _bounds_below(F.col("key"), bounds)
    # A key that is a quantile has a cell of its own, as it may hold any share of the rows.
    cell = keys.select("key", below.alias("below")).withColumn("own", F.coalesce(F.get(F.lit(bounds), F.col("below")) == F.col("key"), F.lit(False)))
    counted = cell.groupBy("below", "own").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count(F.lit(1)).alias("rows"))
    cells = sorted((ReadRange(r["first"], r["last"], r["rows"]) for r in counted.collect()), key=lambda c: c.first)
    rows = sum(c.rows for c in cells)
    low, high = -(-rows // ranges), 2 * rows // ranges
    while low < high:  # the smallest limit that needs no more ranges than allowed
        mid = (low + high) // 2
        low, high = (low, mid) if len(_join_cells(cells, mid)) <= ranges else (mid + 1, high)
    return _join_cells(cells, low)


def read_in_ranges(table: DataFrame, column: str, ranges: list[ReadRange]) -> DataFrame:
    """``table`` read range by range, with the number of the range in ``range_no``, from 1."""
    parts = [table.where(r.predicate(f"`{column}`")).withColumn("range_no", F.lit(i)) for i, r in enumerate(ranges, 1)]
    return reduce(DataFrame.unionByName, parts) if parts else table.limit(0).withColumn("range_no", F.lit(0))
