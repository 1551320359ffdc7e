"""Physical plans of the jobs: no cartesian products or nested-loop joins, no Python UDF
evaluation, and change filters pushed into the Parquet scans with pruned read schemas."""

from __future__ import annotations

import pytest

from tidewater.plans import extract_jobs as ex
from tidewater.plans import report_jobs as rp
from tidewater.plans import warehouse_jobs as wh

JOBS = {
    "source_table_scan": ex.source_table_scan,
    "change_filter": ex.change_filter_job,
    "change_filter_changed_mode": ex.change_filter_changed_mode_job,
    "multi_table_extract": ex.multi_table_extract_job,
    "stratified_transaction_sample": ex.stratified_transaction_sample,
    **{name: getattr(wh, name) for name in dir(wh) if name.endswith("_job")},
    **{
        name: getattr(rp, name)
        for name in (
            "daily_product_revenue", "daily_ticket_revenue", "running_daily_revenue", "revenue_by_payment_method",
            "transaction_status_summary", "late_arrival_report", "sales_by_province", "product_rating_summary",
            "ticket_tier_sellthrough", "category_unit_share", "cart_size_distribution", "top_products_by_units",
            "top_events_by_tickets", "venue_ticket_sales", "customer_lifetime_value", "customer_360",
            "monthly_active_buyers", "first_purchase_cohorts", "duplicate_user_emails", "approx_top_variants",
            "approx_distinct_buyers_daily", "approx_amount_quantiles", "abandoned_carts", "event_capacity_fill",
        )
    },
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_join_and_no_python(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_fact_plan_pushes_the_change_filter_and_prunes_columns(spark, sf0001):
    plan = _plan(wh.fact_product_transactions_job(spark, sf0001))
    assert "PushedFilters: [Or(GreaterThanOrEqual(created_at,2026-03-01T00:00),GreaterThanOrEqual(updated_at" in plan
    assert "ReadSchema: struct<id:bigint,product_id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,category_id:bigint>" in plan


def test_ticket_fact_reads_only_needed_columns(spark, sf0001):
    plan = _plan(wh.fact_event_transactions_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2026-03-01T00:00)" in plan
    assert "ReadSchema: struct<id:bigint,event_id:bigint>" in plan
