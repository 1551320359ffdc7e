"""Source table scans: Parquet folders and JDBC databases behind one interface.

A scan reads every row and column with the schema the source carries (Parquet footers or
JDBC metadata). Nothing is declared, so the same code reads any table of the source. Filters
and column lists applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.read_ranges import ReadRange

# The operational tables the warehouse job reads, in load order.
SOURCE_TABLES = (
    "users",
    "user_addresses",
    "products",
    "product_variants",
    "product_transactions",
    "cart_items",
    "product_reviews",
    "ticketed_events",
    "event_prices",
    "event_transactions",
    "event_locations",
)


class Source:
    """Anything that can scan a named table."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema


@dataclass
class ParquetSource(Source):
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of files).

    Each table is listed and its schema read once per source object, so every step of a run
    sees the same files (a consistent snapshot) and the footers are not read again.
    """

    spark: SparkSession
    root: str
    suffix: str = ".parquet"
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False, compare=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]


@dataclass
class JdbcSource(Source):
    """Tables of a JDBC database, read in parallel ranges of a numeric column.

    ``partitioning`` maps a table name to ``(column, lower, upper, num_partitions)``. Bounds only
    shape the ranges: rows outside them are still read, by the first and last partitions. For skewed keys
    ``even`` maps a table to ``(column, ranges)`` with the ranges that ``even_ranges`` finds in an earlier copy of the table,
    such as the warehouse's; keys beyond these are read by the outer ranges. A table without an entry would be read by
    one task; only those in ``small_tables`` may be.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)
    small_tables: tuple[str, ...] = ("event_locations",)
    fetch_size: int = 10_000
    even: dict[str, tuple[str, list[ReadRange]]] = field(default_factory=dict)

    def predicates(self, name: str) -> list[str]:
        """One condition for each connection that reads ``name`` in even ranges; every row meets exactly one."""
        column, ranges = self.even[name]
        cuts = [r.first for r in ranges[1:]]
        if not cuts:
            return ["1 = 1"]
        inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
        return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]

    def options(self, name: str) -> dict[str, str]:
        """The reader's options for ``name``. Times without a zone stay as the database has them."""
        found = {"url": self.url, "dbtable": name, "fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true", **self.properties}
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            found |= {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper), "numPartitions": str(parts)}
        elif name not in self.small_tables and name not in self.even:
            raise ValueError(f"{name} needs an entry in partitioning, or one task would read all of it")
        return found

    def read(self, name: str) -> DataFrame:
        if name in self.even:
            found = self.options(name)
            return self.spark.read.jdbc(found.pop("url"), found.pop("dbtable"), predicates=self.predicates(name), properties=found)
        return self.spark.read.format("jdbc").options(**self.options(name)).load()


def scan_table(source: Source, name: str) -> DataFrame:
    """Every stored row of ``name``, exactly as stored, with the source's own schema."""
    return source.read(name)
