"""Queries without a single right answer, checked against brute-force computations and the
error bounds or laws they promise."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tidewater.operators.demand import daily_category_units
from tidewater.plans import extract_jobs, report_jobs

PAID = "lower(trim(transaction_status)) = 'paid'"


def test_distinct_buyers_estimate_within_five_percent(spark, sf001):
    est = {r.sale_date: r.buyers_estimate for r in report_jobs.approx_distinct_buyers_daily(spark, sf001).collect()}
    exact, _ = duck(sf001, f"SELECT CAST(tracsaction_date AS DATE), count(DISTINCT user_id) FROM product_transactions WHERE {PAID} AND tracsaction_date IS NOT NULL GROUP BY 1")
    assert len(est) == len(exact)
    for day, n in exact:
        assert est[day] >= 1 and abs(est[day] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_error(spark, sf001):
    got = {r.channel: r for r in report_jobs.approx_amount_quantiles(spark, sf001).collect()}
    amounts = {
        "product": [r[0] for r in duck(sf001, f"SELECT total_amount FROM product_transactions WHERE {PAID}")[0]],
        "ticket": [r[0] for r in duck(sf001, "SELECT total_amount FROM (SELECT DISTINCT * FROM event_transactions) WHERE lower(trim(transaction_status)) = 'success'")[0]],
    }
    for channel, values in amounts.items():
        values = sorted(values)
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[channel], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_frequent_variants_bounds(spark, sf001):
    got = {r.product_variant_id: r.rows_estimate for r in report_jobs.approx_top_variants(spark, sf001).collect()}
    counts, _ = duck(sf001, "SELECT product_variant_id, count(*) FROM cart_items GROUP BY 1")
    total = sum(c for _, c in counts)
    for vid, c in counts:
        if c >= 0.01 * total:
            assert vid in got
        if c < 0.009 * total:
            assert vid not in got
        if vid in got:
            assert abs(got[vid] - c) <= 0.001 * total


def test_stratified_sample_is_repeatable_and_within_bounds(spark, sf001):
    first = extract_jobs.stratified_transaction_sample(spark, sf001)
    a = sorted(r.id for r in first.collect())
    b = sorted(r.id for r in extract_jobs.stratified_transaction_sample(spark, sf001).collect())
    assert a == b
    strata, _ = duck(sf001, "SELECT lower(trim(transaction_status)), count(*) FROM product_transactions GROUP BY 1")
    kept = defaultdict(int)
    for r in first.collect():
        kept[r.status_norm] += 1
    for status, n in strata:
        lo = 0.01 * n - 4 * math.sqrt(0.0099 * n) - 1
        hi = 0.01 * n + 4 * math.sqrt(0.0099 * n) + 1
        assert lo <= kept[status] <= hi


def test_kmeans_partition_is_a_fixed_point(spark, sf001):
    rows = report_jobs.customer_segments_kmeans(spark, sf001).collect()
    z = np.array([[r.z1, r.z2, r.z3] for r in rows])
    seg = np.array([r.segment for r in rows])
    k = len(set(seg))
    assert k == 5
    cents = {s: np.array([r.c1, r.c2, r.c3]) for r, s in zip(rows, seg)}
    for s in range(k):
        assert np.allclose(z[seg == s].mean(axis=0), cents[s], atol=1e-9)
    c = np.array([cents[s] for s in range(k)])
    d = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), seg]
    assert (own <= d.min(axis=1) + 1e-9).all()


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in report_jobs.customer_identity_clusters(spark, path).collect()}
    con = duckdb.connect()
    users = con.execute(f"SELECT id, email, phone FROM read_parquet('{path}/users.parquet')").fetchall()
    find_keys = {}
    pairs = []
    for uid, email, phone in users:
        find_keys.setdefault(("id", uid), uid)
        if email is not None and email.strip().lower():
            pairs.append((uid, ("e", email.strip().lower())))
        if phone is not None:
            digits = "".join(ch for ch in phone if ch.isdigit())
            if digits.startswith("62"):
                digits = "0" + digits[2:]
            if digits.startswith("8"):
                digits = "0" + digits
            if len(digits) >= 8:
                pairs.append((uid, ("p", digits)))
    by_contact = defaultdict(list)
    for uid, contact in pairs:
        by_contact[contact].append(uid)
    links = [(ids[0], other) for ids in by_contact.values() for other in ids[1:]]
    find = _components(links)
    ids = {uid for uid, _, _ in users}
    roots = {uid: find(uid) for uid in ids}
    sizes = defaultdict(int)
    for r in roots.values():
        sizes[r] += 1
    assert set(got) == ids
    for uid in ids:
        assert got[uid] == (roots[uid], sizes[roots[uid]])


def test_pair_affinity_matches_brute_force(spark, sf001):
    got = {(r.product_a, r.product_b): r for r in report_jobs.product_pair_affinity(spark, sf001).collect()}
    baskets, _ = duck(
        sf001,
        f"""SELECT DISTINCT t.id, v.product_id FROM product_transactions t JOIN cart_items c ON t.cart_id = c.cart_id
            JOIN product_variants v ON c.product_variant_id = v.id WHERE {PAID} AND c.quantity > 0""",
    )
    items = defaultdict(set)
    for b, p in baskets:
        items[b].add(p)
    n_total = len(items)
    n = defaultdict(int)
    pair = defaultdict(int)
    for ps in items.values():
        ps = sorted(ps)
        for p in ps:
            n[p] += 1
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                pair[(ps[i], ps[j])] += 1
    want = {k: v for k, v in pair.items() if v >= 3}
    assert set(got) == set(want)
    for (a, b), c in want.items():
        r = got[(a, b)]
        assert r.baskets == c
        assert math.isclose(r.support, c / n_total)
        assert math.isclose(r.confidence_a_to_b, c / n[a]) and math.isclose(r.confidence_b_to_a, c / n[b])
        assert math.isclose(r.lift, (c / n_total) / ((n[a] / n_total) * (n[b] / n_total)))


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    npos, nneg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - npos * (npos + 1) / 2) / (npos * nneg)


def test_repeat_buyer_model_beats_order_count(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = [r for r in report_jobs.repeat_buyer_model(spark, path).collect() if not r.in_training]
    assert len(rows) >= 1000
    labels = [r.repeat for r in rows]
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([r.score for r in rows], labels) >= _auc([r.orders for r in rows], labels) - 0.02


def test_recommendations_skip_bought_products(spark, sf001):
    recs = report_jobs.product_recommendations(spark, sf001).collect()
    bought, _ = duck(
        sf001,
        f"""SELECT DISTINCT t.user_id, v.product_id FROM product_transactions t JOIN cart_items c ON t.cart_id = c.cart_id
            JOIN product_variants v ON c.product_variant_id = v.id WHERE {PAID} AND c.quantity > 0""",
    )
    bought = set(bought)
    per_user = defaultdict(list)
    for r in recs:
        assert (r.user_id, r.product_id) not in bought
        per_user[r.user_id].append(r.rank)
    assert per_user
    for ranks in per_user.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


HELD_OUT = f"""
WITH paid AS (
    SELECT id, user_id, cart_id,
           row_number() OVER (PARTITION BY user_id ORDER BY tracsaction_date DESC, id DESC) AS back,
           count(*) OVER (PARTITION BY user_id) AS checkouts
    FROM product_transactions
    WHERE {PAID} AND cart_id IS NOT NULL AND tracsaction_date IS NOT NULL AND user_id IS NOT NULL
)
SELECT id FROM paid WHERE back = 1 AND checkouts >= 2
"""


def _bought(held: str, keep: bool) -> str:
    """Distinct (user, product) bought in paid checkouts inside (or outside) the held-out ids."""
    where = f"t.id {'IN' if keep else 'NOT IN'} ({held})"
    return f"""SELECT DISTINCT t.user_id, v.product_id FROM product_transactions t
        JOIN cart_items c ON t.cart_id = c.cart_id JOIN product_variants v ON c.product_variant_id = v.id
        WHERE {PAID} AND c.quantity > 0 AND t.user_id IS NOT NULL AND {where}"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_forecast_is_as_good_as_last_months_average(spark, data_root, folder):
    sales = f"{data_root}/{folder}"
    out = report_jobs.category_demand_forecast(spark, sales).collect()
    june, july = ([r for r in out if r.day.month == m] for m in (6, 7))
    assert len(june) == 30 * len({r.category_id for r in out}) and len(july) == 31 * len({r.category_id for r in out})
    assert all(r.forecast is not None and r.forecast >= 0 for r in out) and all(r.units is None for r in july)
    tables = [spark.read.parquet(f"{sales}/{t}.parquet") for t in ("product_transactions", "cart_items", "product_variants", "products")]
    recent = daily_category_units(*tables).where("day >= '2026-05-04' and day < '2026-06-01'")
    average = {r.category_id: r.total / 28 for r in recent.groupBy("category_id").agg(F.sum("units").alias("total")).collect()}
    baseline = sum(abs(average.get(r.category_id, 0) - r.units) for r in june)
    assert sum(r.units for r in june) >= 1000
    assert sum(abs(r.forecast - r.units) for r in june) <= 1.05 * baseline
