"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "users", "user_addresses", "products", "product_variants", "product_transactions", "cart_items",
    "product_reviews", "ticketed_events", "event_prices", "event_transactions", "event_locations",
)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in (*TABLES, "checkout_changes"):
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return [tuple(r) for r in rel.fetchall()], [d[0] for d in rel.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    expected, names = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = sorted(rows(df), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
