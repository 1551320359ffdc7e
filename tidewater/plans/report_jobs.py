"""Dashboard, customer and model reports over the source tables, as ``(spark, source_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import basket, customers, demand, models, sales
from tidewater.operators.as_of import sales_with_customer
from tidewater.operators.dimensions import primary_addresses
from tidewater.operators.sales import completed_sales, paid_checkouts
from tidewater.plans.settings import DEFAULT_SETTINGS, RunSettings
from tidewater.sources.tables import ParquetSource


def _src(spark: SparkSession, source_dir: str) -> ParquetSource:
    return ParquetSource(spark, source_dir)


def daily_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_product_revenue(_src(spark, source_dir).read("product_transactions"))


def daily_ticket_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_ticket_revenue(_src(spark, source_dir).read("event_transactions"))


def running_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.running_daily_revenue(_src(spark, source_dir).read("product_transactions"))


def revenue_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.revenue_by_payment_method(s.read("product_transactions"), s.read("event_transactions"))


def transaction_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.transaction_status_summary(s.read("product_transactions"), s.read("event_transactions"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.late_arrival_report(s.read("product_transactions"), s.read("event_transactions"))


def sales_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.sales_by_province(s.read("product_transactions"), primary_addresses(s.read("user_addresses")))


def checkout_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.checkout_status_daily(_src(spark, source_dir).read("checkout_changes"), "2026-06-01", "2026-08-31")


def monthly_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.monthly_sales_cube(
        s.read("product_transactions"), primary_addresses(s.read("user_addresses")), s.read("event_transactions"),
        s.read("event_prices"), s.read("ticketed_events"), s.read("event_locations"),
    )


def product_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_rating_summary(_src(spark, source_dir).read("product_reviews"))


def ticket_tier_sellthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.ticket_tier_sellthrough(s.read("event_prices"), s.read("event_transactions"))


def category_unit_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.category_unit_share(
        s.read("product_transactions"), s.read("cart_items"), s.read("product_variants"), s.read("products")
    )


def cart_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.cart_size_distribution(s.read("product_transactions"), s.read("cart_items"))


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.top_products_by_units(s.read("product_transactions"), s.read("cart_items"), s.read("product_variants"))


def top_events_by_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.top_events_by_tickets(s.read("event_transactions"), s.read("event_prices"))


def venue_ticket_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.venue_ticket_sales(
        s.read("event_transactions"), s.read("event_prices"), s.read("ticketed_events"), s.read("event_locations")
    )


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.abandoned_carts(s.read("product_transactions"), s.read("cart_items"))


def event_capacity_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.event_capacity_fill(
        s.read("event_transactions"), s.read("event_prices"), s.read("ticketed_events"), s.read("event_locations")
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return customers.customer_lifetime_value(s.read("product_transactions"), s.read("event_transactions"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return customers.customer_360(
        s.read("users"), s.read("user_addresses"), s.read("product_transactions"), s.read("event_transactions")
    )


def customer_rfm_segments(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return customers.customer_rfm_segments(_src(spark, source_dir).read("product_transactions"), settings.as_of)


def customer_rfm_segments_by_channel(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    s = _src(spark, source_dir)
    return customers.customer_rfm_segments_by_channel(s.read("product_transactions"), s.read("event_transactions"), settings.as_of)


def sales_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales_with_customer(s.read("product_transactions"), s.read("users"))


def category_demand_forecast(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    s = _src(spark, source_dir)
    daily = demand.daily_category_units(*[s.read(t) for t in ("product_transactions", "cart_items", "product_variants", "products")])
    return demand.category_demand_forecast(daily, settings.forecast_test_from, settings.as_of, settings.forecast_until)


def monthly_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return customers.monthly_active_buyers(s.read("product_transactions"), s.read("event_transactions"))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.first_purchase_cohorts(_src(spark, source_dir).read("product_transactions"))


def duplicate_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.duplicate_user_emails(_src(spark, source_dir).read("users"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.identity_clusters(_src(spark, source_dir).read("users"))


def product_pair_affinity(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    s = _src(spark, source_dir)
    return basket.product_pair_affinity(
        s.read("product_transactions"), s.read("cart_items"), s.read("product_variants"), settings.min_baskets
    )


def approx_top_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket.frequent_variants(_src(spark, source_dir).read("cart_items"), 0.01)


def approx_distinct_buyers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per day from a HyperLogLog++ sketch (1% relative standard error)."""
    paid = paid_checkouts(_src(spark, source_dir).read("product_transactions")).where(
        F.col("tracsaction_date").isNotNull()
    )
    return paid.groupBy(F.to_date("tracsaction_date").alias("sale_date")).agg(
        F.greatest(F.approx_count_distinct("user_id", 0.01), F.lit(1)).cast("bigint").alias("buyers_estimate")
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of completed sale amounts per channel, from a
    mergeable quantile sketch (rank error about 1/10,000 of the channel's sales)."""
    s = _src(spark, source_dir)
    done = completed_sales(s.read("product_transactions"), s.read("event_transactions"))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10_000)
    return done.groupBy("channel").agg(q.alias("_q")).select(
        "channel",
        *[F.col("_q")[i].cast("decimal(16,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def customer_segments_kmeans(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feats = models.segment_features(_src(spark, source_dir).read("product_transactions"), settings.as_of)
    return models.kmeans_segments(feats, settings.segments)


def repeat_buyer_model(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return models.repeat_buyer_model(_src(spark, source_dir).read("product_transactions"), settings.model_cutoff)


def product_recommendations(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    s = _src(spark, source_dir)
    return models.recommend_products(
        s.read("product_transactions"), s.read("cart_items"), s.read("product_variants"),
        s.read("product_reviews"), settings.recommendations,
    )


# Reference SQL (DuckDB, over views named after the source tables) for the exact reports above;
# the tests compare each report with it.
_NORM = "lower(regexp_replace(transaction_status, '^\\s+|\\s+$', '', 'g'))"
_PAID = f"(SELECT * FROM product_transactions WHERE {_NORM} = 'paid')"
_SUCCESS = f"(SELECT DISTINCT * FROM event_transactions WHERE {_NORM} = 'success')"
_PURCHASES = "(SELECT DISTINCT * FROM event_transactions)"

DAILY_PRODUCT_REVENUE_SQL = f"""
SELECT CAST(tracsaction_date AS DATE) AS sale_date, count(DISTINCT id) AS checkouts, sum(total_amount) AS revenue
FROM {_PAID} WHERE tracsaction_date IS NOT NULL GROUP BY 1
"""
DAILY_TICKET_REVENUE_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS purchases, sum(quantity) AS tickets,
       sum(total_amount) AS revenue
FROM {_SUCCESS} GROUP BY 1
"""
RUNNING_DAILY_REVENUE_SQL = f"""
SELECT sale_date, revenue, sum(revenue) OVER (ORDER BY sale_date) AS cumulative_revenue FROM (
  SELECT CAST(tracsaction_date AS DATE) AS sale_date, sum(total_amount) AS revenue
  FROM {_PAID} WHERE tracsaction_date IS NOT NULL GROUP BY 1)
"""
REVENUE_BY_PAYMENT_METHOD_SQL = f"""
SELECT 'product' AS channel, transaction_method, count(*) AS transactions, sum(total_amount) AS revenue
FROM {_PAID} GROUP BY 2
UNION ALL
SELECT 'ticket', transaction_method, count(*), sum(total_amount) FROM {_SUCCESS} GROUP BY 2
"""
STATUS_SUMMARY_SQL = f"""
SELECT 'product' AS channel, {_NORM} AS status, count(*) AS transactions, sum(total_amount) AS amount
FROM product_transactions GROUP BY 2
UNION ALL
SELECT 'ticket', {_NORM}, count(*), sum(total_amount) FROM {_PURCHASES} GROUP BY 2
"""
LATE_ARRIVAL_SQL = f"""
SELECT channel, CAST(floor(epoch_us(created_at - sold_at) / 86400000000.0) AS INTEGER) AS lateness_days,
       count(*) AS records
FROM (
  SELECT 'product' AS channel, tracsaction_date AS sold_at, created_at FROM product_transactions
  UNION ALL SELECT 'ticket', transaction_date, created_at FROM {_PURCHASES}
) WHERE sold_at IS NOT NULL GROUP BY 1, 2
"""
SALES_BY_PROVINCE_SQL = f"""
WITH p AS (
  SELECT user_id, province FROM user_addresses WHERE is_primary AND deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, created_at DESC, id DESC) = 1
)
SELECT p.province, count(*) AS checkouts, count(DISTINCT t.user_id) AS buyers, sum(t.total_amount) AS revenue
FROM {_PAID} t LEFT JOIN p ON t.user_id = p.user_id GROUP BY 1
"""
CHECKOUT_STATUS_DAILY_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2026-06-01', TIMESTAMP '2026-09-01', INTERVAL 1 DAY)),
made AS (SELECT DISTINCT id, change_id, total_amount, {_NORM} AS status, coalesce(updated_at, created_at) AS made_at FROM checkout_changes),
states AS (
  SELECT day, id, status, total_amount FROM days JOIN made ON made_at < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY change_id DESC) = 1)
SELECT day, status, count(*) AS checkouts, sum(total_amount) AS amount FROM states GROUP BY 1, 2
"""
MONTHLY_SALES_CUBE_SQL = f"""
WITH p AS (
  SELECT user_id, province FROM user_addresses WHERE is_primary AND deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, created_at DESC, id DESC) = 1),
sold AS (
  SELECT date_trunc('month', tracsaction_date)::DATE AS month, 'products' AS channel, p.province, t.user_id, t.total_amount
  FROM (SELECT DISTINCT * FROM {_PAID}) t LEFT JOIN p ON t.user_id = p.user_id
  UNION ALL
  SELECT date_trunc('month', transaction_date)::DATE, 'tickets', l.province, t.user_id, t.total_amount
  FROM {_SUCCESS} t LEFT JOIN (SELECT DISTINCT id, event_id FROM event_prices) e ON t.event_price_id = e.id
  LEFT JOIN (SELECT DISTINCT id, location_id FROM ticketed_events) v ON e.event_id = v.id
  LEFT JOIN (SELECT DISTINCT id, province FROM event_locations) l ON v.location_id = l.id)
SELECT month, channel, province, grouping(month) = 1 AS month_total, grouping(channel) = 1 AS channel_total,
       grouping(province) = 1 AS province_total, count(*) AS sales, count(DISTINCT user_id) AS buyers, sum(total_amount) AS revenue
FROM sold GROUP BY CUBE (month, channel, province)
"""
PRODUCT_RATING_SUMMARY_SQL = """
SELECT product_id, count(id) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating = 5) AS five_star,
       count(*) FILTER (WHERE review IS NULL OR regexp_matches(review, '^\\s*$')) AS empty_reviews
FROM product_reviews GROUP BY 1
"""
TIER_SELLTHROUGH_SQL = f"""
SELECT e.id AS price_id, e.event_id, e.quota, coalesce(s.sold, 0) AS tickets_sold,
       CASE WHEN e.quota IS NULL OR e.quota = 0 THEN NULL ELSE coalesce(s.sold, 0) / e.quota END AS sellthrough
FROM event_prices e
LEFT JOIN (SELECT event_price_id, sum(quantity) AS sold FROM {_SUCCESS} GROUP BY 1) s ON e.id = s.event_price_id
"""
_PAID_ITEMS = f"""
(SELECT DISTINCT c.* FROM cart_items c
 WHERE c.cart_id IN (SELECT cart_id FROM {_PAID} WHERE cart_id IS NOT NULL) AND c.quantity > 0)
"""
CATEGORY_UNIT_SHARE_SQL = f"""
WITH u AS (
  SELECT p.category_id, sum(i.quantity) AS units
  FROM {_PAID_ITEMS} i JOIN product_variants v ON i.product_variant_id = v.id JOIN products p ON v.product_id = p.id
  GROUP BY 1 HAVING sum(i.quantity) > 0)
SELECT category_id, units, units / sum(units) OVER () AS share FROM u
"""
CART_SIZE_DISTRIBUTION_SQL = f"""
SELECT coalesce(s.items, 0) AS items, count(*) AS checkouts
FROM (SELECT * FROM {_PAID} WHERE cart_id IS NOT NULL) t
LEFT JOIN (SELECT cart_id, count(DISTINCT id) AS items FROM cart_items GROUP BY 1) s ON t.cart_id = s.cart_id
GROUP BY 1
"""
TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, units FROM (
  SELECT v.product_id, sum(i.quantity) AS units
  FROM {_PAID_ITEMS} i JOIN product_variants v ON i.product_variant_id = v.id GROUP BY 1)
ORDER BY units DESC, product_id LIMIT 10
"""
TOP_EVENTS_BY_TICKETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, event_id) AS INTEGER) AS rank, event_id, tickets, revenue FROM (
  SELECT e.event_id, sum(t.quantity) AS tickets, sum(t.total_amount) AS revenue
  FROM {_SUCCESS} t JOIN event_prices e ON t.event_price_id = e.id GROUP BY 1)
ORDER BY tickets DESC, event_id LIMIT 10
"""
VENUE_TICKET_SALES_SQL = f"""
SELECT l.id AS location_id, l.name AS venue_name, l.province, sum(t.quantity) AS tickets, sum(t.total_amount) AS revenue
FROM {_SUCCESS} t JOIN event_prices e ON t.event_price_id = e.id JOIN ticketed_events ev ON e.event_id = ev.id
JOIN event_locations l ON ev.location_id = l.id GROUP BY 1, 2, 3
"""
_SALES = f"""
(SELECT 'product' AS channel, id, user_id, tracsaction_date AS sold_at, total_amount FROM {_PAID}
 UNION ALL SELECT 'ticket', id, user_id, transaction_date, total_amount FROM {_SUCCESS})
"""
CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT user_id,
       coalesce(sum(total_amount) FILTER (WHERE channel = 'product'), 0) AS product_revenue,
       coalesce(sum(total_amount) FILTER (WHERE channel = 'ticket'), 0) AS ticket_revenue,
       coalesce(sum(total_amount) FILTER (WHERE channel = 'product'), 0)
         + coalesce(sum(total_amount) FILTER (WHERE channel = 'ticket'), 0) AS total_revenue,
       count(*) AS purchases, min(sold_at) AS first_purchase_at, max(sold_at) AS last_purchase_at
FROM {_SALES} WHERE user_id IS NOT NULL GROUP BY 1
"""
MONTHLY_ACTIVE_BUYERS_SQL = f"""
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (WHERE channel = 'product') AS product_buyers,
       count(DISTINCT user_id) FILTER (WHERE channel = 'ticket') AS ticket_buyers
FROM {_SALES} WHERE user_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1
"""
FIRST_PURCHASE_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', tracsaction_date) AS DATE) AS month
           FROM {_PAID} WHERE tracsaction_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""
DUPLICATE_USER_EMAILS_SQL = """
WITH e AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, id FROM users)
SELECT email_norm, count(*) AS user_count, list_sort(list(id)) AS user_ids
FROM e WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY 1 HAVING count(*) >= 2
"""
CUSTOMER_RFM_SQL = f"""
WITH u AS (
  SELECT user_id, CAST(date_diff('day', max(CAST(tracsaction_date AS DATE)), DATE '2026-07-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(total_amount) AS monetary
  FROM {_PAID} GROUP BY 1),
n AS (SELECT count(*) AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
  CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, user_id) - 1) / n) + 1 AS INTEGER) AS r_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY frequency, user_id) - 1) / n) + 1 AS INTEGER) AS f_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY monetary, user_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM u, n
"""
CUSTOMER_RFM_BY_CHANNEL_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM {_SALES}),
u AS (
  SELECT user_id, count(*) FILTER (channel = 'product') AS product_sales, count(*) FILTER (channel = 'ticket') AS ticket_sales,
         CAST(date_diff('day', max(CAST(sold_at AS DATE)), DATE '2026-07-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(total_amount) AS monetary
  FROM s WHERE user_id IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM u)
SELECT user_id, product_sales, ticket_sales, recency_days, frequency, monetary,
  CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, user_id) - 1) / n) + 1 AS INTEGER) AS r_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY frequency, user_id) - 1) / n) + 1 AS INTEGER) AS f_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY monetary, user_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM u, n
"""
SALES_CUSTOMER_AS_OF_SQL = """
WITH v AS (
  SELECT id, coalesce(updated_at, created_at) AS valid_from, max(first_name || ' ' || last_name) AS fullname, max(phone) AS phone
  FROM users GROUP BY 1, 2),
h AS (SELECT *, lead(valid_from) OVER w AS valid_to, row_number() OVER w AS number FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from))
SELECT t.id, t.user_id, t.tracsaction_date AS transaction_date, t.total_amount,
  CASE WHEN h.id IS NULL THEN 'none' WHEN h.valid_from <= t.tracsaction_date THEN 'at_sale' ELSE 'first_known' END AS version_match,
  h.valid_from, h.fullname, h.phone
FROM product_transactions t LEFT JOIN h ON h.id = t.user_id AND t.tracsaction_date IS NOT NULL
  AND (h.valid_from <= t.tracsaction_date OR h.number = 1) AND (h.valid_to > t.tracsaction_date OR h.valid_to IS NULL
       OR (h.number = 1 AND h.valid_from > t.tracsaction_date))
"""
ABANDONED_CARTS_SQL = f"""
WITH latest AS (
  SELECT cart_id, tracsaction_date, total_amount FROM product_transactions WHERE cart_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY tracsaction_date DESC NULLS LAST, id DESC) = 1),
paid AS (SELECT DISTINCT cart_id FROM product_transactions WHERE {_NORM} IN ('paid', 'refunded') AND cart_id IS NOT NULL),
items AS (SELECT cart_id, count(DISTINCT id) AS items FROM cart_items GROUP BY 1)
SELECT CAST(l.tracsaction_date AS DATE) AS attempt_date, count(*) AS carts, sum(i.items) AS items,
       sum(l.total_amount) AS open_value
FROM latest l JOIN items i ON l.cart_id = i.cart_id
WHERE l.cart_id NOT IN (SELECT cart_id FROM paid) AND l.tracsaction_date IS NOT NULL
GROUP BY 1
"""
EVENT_CAPACITY_FILL_SQL = f"""
WITH sold AS (
  SELECT e.event_id, sum(t.quantity) AS tickets FROM {_SUCCESS} t JOIN event_prices e ON t.event_price_id = e.id GROUP BY 1)
SELECT ev.id AS event_id, ev.location_id, l.capacity, coalesce(s.tickets, 0) AS tickets_sold,
       CASE WHEN l.capacity IS NULL OR l.capacity = 0 THEN NULL ELSE coalesce(s.tickets, 0) / l.capacity END AS fill_rate
FROM ticketed_events ev LEFT JOIN sold s ON ev.id = s.event_id LEFT JOIN event_locations l ON ev.location_id = l.id
"""
CUSTOMER_360_SQL = f"""
WITH latest AS (
  SELECT id, first_name || ' ' || last_name AS fullname, email, deleted_at FROM (SELECT DISTINCT * FROM users)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC) = 1),
addr AS (
  SELECT user_id, city, province FROM user_addresses WHERE is_primary AND deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, created_at DESC, id DESC) = 1),
sales AS (
  SELECT user_id, coalesce(sum(total_amount) FILTER (WHERE channel = 'product'), 0) AS product_revenue,
         coalesce(sum(total_amount) FILTER (WHERE channel = 'ticket'), 0) AS ticket_revenue,
         count(*) AS purchases, max(sold_at) AS last_purchase_at
  FROM {_SALES} WHERE user_id IS NOT NULL GROUP BY 1)
SELECT l.id, l.fullname, l.email, l.deleted_at, a.city, a.province,
       coalesce(s.product_revenue, 0) AS product_revenue, coalesce(s.ticket_revenue, 0) AS ticket_revenue,
       coalesce(s.purchases, 0) AS purchases, s.last_purchase_at
FROM latest l LEFT JOIN addr a ON l.id = a.user_id LEFT JOIN sales s ON l.id = s.user_id
"""
