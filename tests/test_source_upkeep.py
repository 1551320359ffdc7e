"""Reconciliation, fact upkeep, broken deliveries, column profiles and read ranges on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import types as T

from tests.compare import rows
from tidewater.operators.facts import join_variant_products, product_sales_fact
from tidewater.plans.profiles import column_profiles, profile_new_rows
from tidewater.sinks import fs
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.read_ranges import ReadRange, even_ranges, read_in_ranges
from tidewater.sources.tables import JdbcSource, ParquetSource


# A delivery made up for this test; most of its records are broken on purpose.
DELIVERY = r'''id,name,day,note
1,"a, ""b""
c",2026-01-01,\N
2,"",\N,""
3,x,2026-01-01
4,x
5,x,2026-01-01,n,more
6,x,2026-01-01,\N,\N
7,x,2026-01-01,n,
8,x,someday,n
9z,"y
z",2026-01-01,\N
10,\N,\N,\N
'''


def test_profiles_merge_from_run_to_run(spark, tmp_path):
    moment = lambda day: datetime(2026, 1, day)
    made = [(i % 1000, "" if i % 3 else None, moment(1 + i % 9)) for i in range(5000)] + [(None, "x", None)] * 2
    spark.createDataFrame(made, "a long, b string, created_at timestamp_ntz").write.parquet(f"{tmp_path}/dated.parquet")
    spark.range(20).selectExpr("id", "array(id) AS list", "true AS yes").write.parquet(f"{tmp_path}/Plain.parquet")
    store = VersionedTable(spark, f"{tmp_path}/profiles")
    for until in (3, 3, 6, 20, 20):
        profile_new_rows(ParquetSource(spark, str(tmp_path)), ("dated", "Plain"), store, moment(until))
    found = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in column_profiles(store).collect()}
    assert abs(found["dated", "a"][2] - 1000) <= 50 and found["dated", "a"][:2] == (5002, 2)
    assert found["dated", "b"] == (5002, 1667, 2) and found["dated", "created_at"] == (5002, 2, 9)
    assert found["plain", "id"] == found["plain", "list"] == (20, 0, 20) and found["plain", "yes"] == (20, 0, 1)


@pytest.mark.parametrize("shape", ["hot", "gaps", "few", "even"])
def test_read_ranges_are_even(spark, shape):
    rng = random.Random(shape)
    keys = {
        "hot": [7] * 3000 + [rng.randint(0, 20) for _ in range(500)] + list(range(5000)),
        "gaps": [int(10 ** rng.uniform(0, 18)) * rng.choice((1, -1)) for _ in range(8000)],
        "few": [1] * 10 + [5] * 10 + [9],
        "even": list(range(10_000)),
    }[shape]
    table = spark.createDataFrame([(k,) for k in keys], "key long")
    ranges = even_ranges(table, "key", 16)
    assert 0 < len(ranges) <= 16 and sum(r.rows for r in ranges) == len(keys)
    assert all(a.last < b.first for a, b in zip(ranges, ranges[1:]))
    assert all(r.rows <= 2 * len(keys) / 16 or r.first == r.last for r in ranges)
    assert {r.range_no: r["count"] for r in read_in_ranges(table, "key", ranges).groupBy("range_no").count().collect()} == {i: r.rows for i, r in enumerate(ranges, 1)}


def test_read_ranges_of_nothing_and_of_a_database(spark):
    empty = spark.createDataFrame([(None,)], "key long")
    assert even_ranges(empty, "key", 16) == [] and read_in_ranges(empty, "key", []).isEmpty()
    source = JdbcSource(spark, "jdbc:postgresql://host/shop", even={"cart_items": ("key", [ReadRange(2, 5, 9), ReadRange(7, 7, 30), ReadRange(8, 90, 9)])})
    met = spark.createDataFrame([(k,) for k in (None, -5, 2, 6, 7, 8, 91)], "key long").selectExpr(*[f"coalesce({p}, false) AS p{i}" for i, p in enumerate(source.predicates("cart_items"))])
    assert [list(r).index(True) for r in met.collect()] == [0, 0, 0, 0, 1, 2, 2] and all(sum(r) == 1 for r in met.collect())
    assert "partitionColumn" not in source.options("cart_items")
