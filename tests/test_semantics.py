"""Edge cases on small rows built here: change selection, names, merges, group replacement,
CSV transfer, staging retries and versioned tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions.predicates import change_filter, watermark_literal
from tidewater.functions.text import email_norm, full_name, is_blank, normalized_status, phone_norm
from tidewater.operators import sales
from tidewater.operators.facts import PRODUCT_FACT_COLUMNS, TICKET_FACT_COLUMNS
from tidewater.operators.merge import MergeConflictError, changed_keys, changed_rows, merge_upsert, replace_groups
from tidewater.plans import refresh
from tidewater.session import new_scratch_dir
from tidewater.sinks import fs
from tidewater.sinks.staging import StagingArea, written_once
from tidewater.sinks.versioned import VersionedTable

W = datetime(2024, 1, 21)


def d(day: int) -> datetime:
    return datetime(2024, 1, day)


AUDIT_SCHEMA = "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
AUDIT_ROWS = [
    (1, d(1), d(2), None),  # old and live
    (2, d(21), None, d(22)),  # created exactly at the watermark
    (3, d(1), d(25), d(25)),  # a delete that moved updated_at
    (4, d(1), d(2), d(25)),  # a delete that did not
    (5, d(1), d(2), d(3)),  # an old delete
    (6, None, None, d(3)),  # null OR null OR false
    (7, None, None, None),  # null OR null OR true
]


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_change_filter_reference_mode(spark):
    df = spark.createDataFrame(AUDIT_ROWS, AUDIT_SCHEMA)
    assert ids(change_filter(df, W)) == [1, 2, 3, 7]


def test_change_filter_changed_mode(spark):
    df = spark.createDataFrame(AUDIT_ROWS, AUDIT_SCHEMA)
    assert ids(change_filter(df, W, mode="changed")) == [2, 3, 4]


def test_change_filter_without_audit_columns_keeps_everything(spark):
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert ids(change_filter(df, W)) == [1, 2]
    assert ids(change_filter(df, W, mode="changed")) == [1, 2]


def test_change_filter_on_zoned_timestamps_ignores_session_zone(spark):
    df = spark.createDataFrame([(1, "2024-01-21T00:00:00Z"), (2, "2024-01-20T23:59:59Z")], "id bigint, t string")
    df = df.select("id", F.to_timestamp("t").alias("created_at"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        assert ids(df.where(F.col("created_at") >= watermark_literal(W, df.schema["created_at"].dataType))) == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_change_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame(AUDIT_ROWS, AUDIT_SCHEMA).write.parquet(path)
    plan = change_filter(spark.read.parquet(path), W)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(Or(GreaterThanOrEqual(created_at" in plan


def test_full_name_keeps_spaces_and_nulls(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, "B"), ("A", ""), ("Ana  ", "Lé")], "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["A B", None, None, "A ", "Ana   Lé"]


def test_normalisers(spark):
    # Contact details made up for the test.
    df = spark.createDataFrame(
        [(" PAID ", " Ani@Mail.COM\t", "0812-3456-789"), ("paid", "", "+62 812 3456 789"), ("Pending", None, "8123456789"), ("x", "a@b", "0812")],
        "s string, e string, p string",
    )
    rows = df.select(normalized_status("s"), email_norm("e"), phone_norm("p")).collect()
    assert [r[0] for r in rows] == ["paid", "paid", "pending", "x"]
    assert [r[1] for r in rows] == ["ani@mail.com", None, None, "a@b"]
    assert [r[2] for r in rows] == ["08123456789", "08123456789", "08123456789", None]


def test_is_blank_counts_unicode_space_and_line_breaks(spark):
    df = spark.createDataFrame([(None,), ("",), ("  \n\t 　",), (" a ",)], "r string")
    assert [r[0] for r in df.select(is_blank("r")).collect()] == [True, True, True, False]


# Upsert: the worked example of standard MERGE semantics.
TARGET = [(1, "a", "x"), (2, "b", "y"), (2, "b2", "y2"), (3, "c", "z"), (None, "n", "w")]
SOURCE = [(2, "B"), (3, None), (4, "d"), (4, "e"), (None, "m")]


def test_merge_upsert_follows_merge_semantics(spark):
    target = spark.createDataFrame(TARGET, "id bigint, v string, note string")
    source = spark.createDataFrame(SOURCE, "id bigint, v string")
    got = sorted(merge_upsert(target, source).collect(), key=lambda r: (r.id is None, r.id or 0, r.v or "", r.note or ""))
    assert [tuple(r) for r in got] == [
        (1, "a", "x"), (2, "B", "y"), (2, "B", "y2"), (3, None, "z"), (4, "d", None), (4, "e", None),
        (None, "m", None), (None, "n", "w"),
    ]


def test_merge_refuses_duplicate_matched_keys(spark):
    target = spark.createDataFrame(TARGET, "id bigint, v string, note string")
    source = spark.createDataFrame(SOURCE, "id bigint, v string")
    once = merge_upsert(target, source).cache()
    with pytest.raises(MergeConflictError):
        merge_upsert(once, source)


def test_merge_latest_mode_is_idempotent(spark):
    target = spark.createDataFrame(TARGET, "id bigint, v string, note string")
    source = spark.createDataFrame([(4, "d", 1), (4, "e", 2)], "id bigint, v string, updated_at int")
    first = merge_upsert(target.withColumn("updated_at", F.lit(None).cast("int")), source, on_duplicate="latest", order_by=["updated_at"]).cache()
    second = merge_upsert(first, source, on_duplicate="latest", order_by=["updated_at"])
    assert sorted(map(tuple, first.where("id = 4").collect())) == [(4, "d", None, 1), (4, "e", None, 2)]
    assert sorted(map(tuple, second.where("id = 4").collect())) == [(4, "e", None, 2), (4, "e", None, 2)]
    assert second.count() == first.count()


def test_merge_rejects_batch_only_columns_and_key_only_batch_inserts(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, v string")
    with pytest.raises(ValueError):
        merge_upsert(target, spark.createDataFrame([(1, "a", 1)], "id bigint, v string, extra int"))
    out = merge_upsert(target, spark.createDataFrame([(1,), (5,)], "id bigint"))
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (5, None)]


def test_merge_keeps_digit_text_typed(spark):
    target = spark.createDataFrame([(1, "0812")], "id bigint, phone string")
    out = merge_upsert(target, spark.createDataFrame([(1, "0899"), (2, "0001")], "id int, phone string"))
    assert out.schema["id"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, out.collect())) == [(1, "0899"), (2, "0001")]


def test_replace_groups_replaces_whole_checkouts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "p1", 0), (1, "p2", 0), (2, "p3", 0)], "id bigint, product string, amount int")
    batch = spark.createDataFrame([(1, "p1", 9), (1, "p1", 9), (3, "p4", 5)], "id bigint, product string, amount int")
    once = replace_groups(target, batch).cache()
    twice = replace_groups(once, batch)
    expected = [(1, "p1", 9), (1, "p1", 9), (2, "p3", 0), (3, "p4", 5)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_versioned_table_reads_newest_complete_version(spark):
    table = VersionedTable(spark, new_scratch_dir(spark, "versions"))
    assert table.read() is None
    table.write(spark.range(3))
    table.write(table.read().where("id > 0"))
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    assert [v.number for v in table.committed()] == [1, 2]


def test_changed_rows_tell_nulls_in_different_columns_apart(spark):
    ddl = "id bigint, a bigint, b bigint"
    target = spark.createDataFrame([(1, None, 5), (2, 5, 5)], ddl)
    batch = spark.createDataFrame([(1, 5, None), (2, 5, 5), (None, 1, 1)], ddl)
    assert {r.id for r in changed_rows(target, batch, "id", False).collect()} == {1, None}


def test_staging_retry_replaces_the_batch(spark):
    staging = StagingArea(spark, new_scratch_dir(spark, "staging"))
    batch = spark.range(5)
    staging.stage(batch, "t", 1)
    staging.stage(batch, "t", 1)
    assert staging.read("t", 1).count() == 5


def test_merge_replace_mode_is_idempotent_with_repeated_batch_keys(spark):
    target = spark.createDataFrame(TARGET, "id bigint, v string, note string")
    source = spark.createDataFrame([(2, "B"), (4, "d"), (4, "e")], "id bigint, v string")
    first = merge_upsert(target, source, on_duplicate="replace").cache()
    second = merge_upsert(first, source, on_duplicate="replace")
    expected = [(1, "a", "x"), (2, "B", "y"), (2, "B", "y2"), (3, "c", "z"), (4, "d", None), (4, "e", None)]
    def key(r):
        return (r[0] is None, r[0] or 0, r[1] or "")

    assert sorted(map(tuple, first.where("id IS NOT NULL").collect()), key=key) == expected
    assert sorted(map(tuple, second.where("id IS NOT NULL").collect()), key=key) == expected


def test_identity_clusters_follow_long_chains_and_shared_contacts(spark):
    from tidewater.operators.customers import identity_clusters

    # Made-up accounts: ids 100..139 form one chain, each linked to the next through an e-mail or
    # a phone number (in all three stored phone forms); ids 200..259 share one address; 300 is alone.
    rows = []
    for i in range(40):
        uid = 100 + i
        email = f"chain{i // 2}@mail.test" if i % 2 == 0 else f"CHAIN{(i - 1) // 2}@mail.test "
        phone = ["0812000%04d", "+62812000%04d", "812000%04d"][i % 3] % ((i + 1) // 2) if i % 2 == 1 else None
        if i % 2 == 0 and i > 0:
            phone = "0812000%04d" % (i // 2)
        rows.append((uid, email, phone))
    rows += [(200 + i, " Shared@Mail.test", None) for i in range(60)]
    rows.append((300, None, "12"))
    users = spark.createDataFrame(rows, "id bigint, email string, phone string")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(users).collect()}
    assert {got[100 + i] for i in range(40)} == {(100, 40)}
    assert {got[200 + i] for i in range(60)} == {(200, 60)}
    assert got[300] == (300, 1)


def test_user_history_chains_versions_of_a_hot_customer_like_a_lead_window(spark):
    from pyspark.sql import Window

    from tidewater.operators.dimensions import user_history

    schema = (
        "id bigint, first_name string, last_name string, email string, phone string, gender string, "
        "date_of_birth date, created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
    )
    hot = [(1, "A", "B", None, None, None, None, d(1), datetime(2024, 2, 1, 0, k // 60, k % 60), None) for k in range(3000)]
    odd = [
        (1, "A", "B", None, None, None, None, None, None, None),  # no start time at all: sorts first
        (2, "C", None, None, None, None, None, d(3), None, None),
        (2, "C", None, None, None, None, None, d(3), None, None),  # exact repeat
        (2, "C", "D", None, None, None, None, d(3), d(9), d(10)),
        (3, None, None, None, None, None, None, d(5), None, None),  # a single version
        (None, "E", None, None, None, None, None, d(4), d(6), None),  # null id
        (None, "E", None, None, None, None, None, d(4), d(7), None),
    ]
    users = spark.createDataFrame(hot + odd, schema).repartition(8)
    def key(row):
        return tuple((v is not None, v) for v in row)

    got = sorted((tuple(r) for r in user_history(users).select("id", "valid_from", "valid_to", "is_current").collect()), key=key)

    starts = users.withColumn("valid_from", F.coalesce("updated_at", "created_at")).select("id", "valid_from").distinct()
    nxt = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    expected = sorted(
        (tuple(r) for r in starts.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull()).collect()),
        key=key,
    )
    assert len(got) == 3000 + 1 + 2 + 1 + 2
    assert got == expected


def test_the_sales_cube_counts_buyers_without_copying_them_for_each_subtotal(spark):
    cells = spark.sql("""select date(m) month, c channel, p province, u user_id, n, cast(a as decimal(26,2)) amount from values
        ('2026-01-01', 'products', 'Bali', 1, 2L, 5), ('2026-02-01', 'products', 'Bali', 1, 1L, 1), ('2026-01-01', 'tickets', null, 1, 1L, 2),
        ('2026-01-01', 'tickets', null, 2, 1L, 4), ('2026-01-01', 'tickets', null, null, 3L, null) t(m, c, p, u, n, a)""")
    cube = sales._cube_by_buyer(cells)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    found = {(str(r.month or ""), r.channel, r.province, r.month_total, r.channel_total, r.province_total): (r.sales, r.buyers, r.revenue) for r in cube.collect()}
    assert found["", None, None, True, True, True] == (8, 2, 12)
    assert found["", "products", "Bali", True, False, False] == (3, 1, 6)
    assert found["2026-01-01", None, None, False, True, False] == (5, 2, 6)
    assert found["2026-01-01", None, None, False, True, True] == (7, 2, 11)
    assert len(found) == len(cube.collect())


def test_items_of_paid_carts_are_dealt_out_anew_before_repeats_are_dropped(spark):
    checkouts = spark.createDataFrame([(1, "paid"), (1, " PAID"), (2, "expired"), (None, "paid")], "cart_id long, transaction_status string")
    items = spark.createDataFrame([(1, 1, 7, 2), (1, 1, 7, 2), (1, 1, 7, 3), (None, 1, 7, 1), (2, 2, 7, 1), (3, None, 7, 1)], "id long, cart_id long, product_variant_id long, quantity int")
    paid = sales.paid_cart_items(checkouts, items)
    assert sorted(r.quantity for r in paid.collect()) == [1, 2, 3]
    plan = paid._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Exchange hashpartitioning(id") < plan.index("Join")


def test_top_products_count_repeated_items_once_and_deal_them_out_anew(spark):
    checkouts = spark.createDataFrame([(1, "paid"), (2, "paid")], "cart_id long, transaction_status string")
    items = spark.createDataFrame([(1, 1, 7, 2), (1, 1, 7, 2), (2, 2, 8, 3), (3, 2, 7, 0)], "id long, cart_id long, product_variant_id long, quantity int")
    variants = spark.createDataFrame([(7, 70), (8, 80)], "id long, product_id long")
    top = sales.top_products_by_units(checkouts, items, variants)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, 80, 3), (2, 70, 2)]
    assert "Exchange hashpartitioning(id" in top._jdf.queryExecution().executedPlan().toString()


def test_changed_keys_are_found_by_shuffling_hashes_only(spark):
    target = spark.range(100).selectExpr("id", "'old' AS v")
    batch = spark.createDataFrame([(1, "old"), (3, "new"), (200, "old"), (None, "old")], "id long, v string")
    found = changed_keys(target, batch, "id", True)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in found.collect()} == {(3, True), (200, False), (None, False)}


def test_only_facts_are_stored_again_before_they_are_loaded(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(refresh, "written_once", lambda rows: stored.append(rows.columns) or written_once(rows))
    refresh.warehouse_refresh_job(spark, sf0001)
    assert sorted(stored) == sorted([PRODUCT_FACT_COLUMNS, TICKET_FACT_COLUMNS])
