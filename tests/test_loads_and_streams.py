"""Loads and streams that stop, restart and receive files in any order, and the helpers below them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, rows
from tidewater.operators.components import connected_components
from tidewater.operators.sales import abandoned_carts
from tidewater.plans import stream_jobs
from tidewater.session import new_scratch_dir, work_root
from tidewater.sinks.staging import StagingArea
from tidewater.sources.tables import JdbcSource


def deliver(spark, frame, root, table, part, parts=3):
    """Put the rows whose id falls into ``part`` into the incoming folder as one file."""
    put_file(frame.where(F.pmod("id", F.lit(parts)) == part), root, f"{table}-{part}")


def put_file(frame, root, name):
    made = f"{root}/made-{name}"
    frame.coalesce(1).write.parquet(made)
    os.makedirs(f"{root}/incoming", exist_ok=True)
    file = next(f for f in os.listdir(made) if f.endswith(".parquet"))
    os.link(f"{made}/{file}", f"{root}/incoming/{name}.parquet")


def stored_as_folders(spark, source, *tables):
    """A source folder in which each table is a folder of several files."""
    root = new_scratch_dir(spark, "folders-test")
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_purchases_stored_as_a_folder_of_files_are_kept_once(spark, sf0001):
    root = stored_as_folders(spark, sf0001, "event_transactions")
    purchases = spark.read.parquet(f"{sf0001}/event_transactions.parquet")
    assert sorted(rows(stream_jobs.stream_event_transactions_dedupe(spark, root)), key=str) == sorted(rows(purchases.distinct()), key=str)


def test_checkouts_stored_as_a_folder_of_files_reach_the_fact(spark, sf0001):
    root = stored_as_folders(spark, sf0001, "product_transactions", "cart_items", "product_variants", "products")
    sql = """SELECT t.id, t.user_id, v.product_id, p.category_id, t.tracsaction_date, c.quantity, t.total_amount, t.transaction_status, t.transaction_method
        FROM product_transactions t JOIN cart_items c USING (cart_id) JOIN product_variants v ON c.product_variant_id = v.id JOIN products p ON v.product_id = p.id"""
    want = [tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in duck(sf0001, sql)[0]]
    assert sorted(rows(stream_jobs.stream_product_fact(spark, root)), key=str) == sorted(want, key=str)


def test_purchases_stored_as_a_folder_of_files_are_counted_by_the_hour(spark, sf0001):
    root = stored_as_folders(spark, sf0001, "event_transactions")
    found = stream_jobs.stream_ticket_sales_hourly(spark, root)
    assert sorted(rows(found), key=str) == sorted(rows(stream_jobs.stream_ticket_sales_hourly(spark, sf0001)), key=str) != []


def test_checkouts_stored_as_a_folder_of_files_are_upserted(spark, sf0001):
    root = stored_as_folders(spark, sf0001, "product_transactions")
    assert stream_jobs.streaming_upsert(spark, root).count() == spark.read.parquet(f"{sf0001}/product_transactions.parquet").count() > 0


def test_staging_is_empty_after_stage_crash_and_rerun(spark):
    area = StagingArea(spark, new_scratch_dir(spark, "staging-test"))
    area.stage(spark.range(5), "users", 1)  # the run that stages this copy dies here
    again = area.stage(spark.range(5), "users", 1)
    assert area.read("users", 1).count() == 5
    again.clear()
    assert area.read("users", 1) is None
    assert area.stage(spark.range(3), "users", 1).read().count() == 3 and area.read("users", 1).count() == 3


def test_work_root_does_not_move(spark):
    first = work_root(spark)
    assert {work_root(spark) for _ in range(200)} == {first}


@pytest.mark.parametrize("order", ["up", "ends", "mixed"])
def test_components_of_long_chains_need_few_rounds(spark, order, monkeypatch):
    n = 300
    chain = {"up": list(range(n)), "ends": [0, *range(n - 1, 0, -1)], "mixed": [i * 7 % n for i in range(n)]}[order]
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(1000, 1001), (5000, 5000)], "a long, b long")
    rounds = []
    frame = type(links)
    empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda self: rounds.append(1) or empty(self))
    found = {r.id: r.label for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(n)} | {1000: 1000, 1001: 1000}
    assert len(rounds) <= 12


def test_refunded_carts_are_not_abandoned(spark):
    checkouts = spark.sql("""select * from values (1L, 1L, timestamp_ntz'2026-01-02 10:00:00', 5.00, 'refunded'),
        (2L, 2L, timestamp_ntz'2026-01-02 11:00:00', 7.00, 'expired') t(id, cart_id, tracsaction_date, total_amount, transaction_status)""")
    items = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "id long, cart_id long")
    assert [(r.carts, r["items"], float(r.open_value)) for r in abandoned_carts(checkouts, items).collect()] == [(1, 2, 7.0)]


def test_database_options():
    source = JdbcSource(None, "jdbc:postgresql://host/shop", {"user": "reader"}, {"users": ("id", 1, 100, 4)})
    found = source.options("users")
    assert found["preferTimestampNTZ"] == "true" and found["user"] == "reader"
    assert (found["partitionColumn"], found["lowerBound"], found["upperBound"], found["numPartitions"]) == ("id", "1", "100", "4")
    assert "partitionColumn" not in source.options("event_locations")
    with pytest.raises(ValueError, match="cart_items"):
        source.options("cart_items")
