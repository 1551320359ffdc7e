"""Dimension and fact jobs of a run at the stored watermark, over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.predicates import change_filter, filter_created_since
from tidewater.functions.text import full_name
from tidewater.operators import dimensions as dims
from tidewater.operators import facts
from tidewater.plans.settings import DEFAULT_SETTINGS, RunSettings
from tidewater.sources.tables import ParquetSource


def full_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id`` and ``fullname`` for every customer row."""
    users = ParquetSource(spark, source_dir).read("users")
    return users.select("id", full_name().alias("fullname"))


def dim_users_job(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    users = ParquetSource(spark, source_dir).read("users")
    return dims.shape_users(change_filter(users, settings.watermark))


def dim_user_addresses_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    addresses = ParquetSource(spark, source_dir).read("user_addresses")
    return dims.shape_user_addresses(change_filter(addresses, settings.watermark))


def dim_products_job(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    products = ParquetSource(spark, source_dir).read("products")
    return dims.shape_products(change_filter(products, settings.watermark))


def dim_events_job(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    events = ParquetSource(spark, source_dir).read("ticketed_events")
    return dims.shape_events(change_filter(events, settings.watermark))


def dim_users_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.latest_users(ParquetSource(spark, source_dir).read("users"))


def dim_users_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.user_history(ParquetSource(spark, source_dir).read("users"))


def primary_address_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.primary_addresses(ParquetSource(spark, source_dir).read("user_addresses"))


def conform_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkouts under the warehouse's column names."""
    tx = ParquetSource(spark, source_dir).read("product_transactions")
    return facts.conform_columns(tx).select(
        "id", "cart_id", "user_id", "transaction_date", "total_amount", "transaction_status",
        "transaction_method",
    )


def join_transaction_cart_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ParquetSource(spark, source_dir)
    return facts.join_transaction_cart_items(src.read("product_transactions"), src.read("cart_items"))


def join_item_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ParquetSource(spark, source_dir)
    return facts.join_item_variants(src.read("cart_items"), src.read("product_variants"))


def join_variant_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ParquetSource(spark, source_dir)
    return facts.join_variant_products(src.read("product_variants"), src.read("products"))


def join_ticket_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ParquetSource(spark, source_dir)
    return facts.join_ticket_prices(src.read("event_transactions"), src.read("event_prices"))


def join_price_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ParquetSource(spark, source_dir)
    return facts.join_price_events(src.read("event_prices"), src.read("ticketed_events"))


def fact_product_transactions_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The run's product sales fact: changed checkouts joined to all cart items, variants and
    products (lookups are read whole, so a new sale of an unchanged variant is kept)."""
    src = ParquetSource(spark, source_dir)
    checkouts = change_filter(src.read("product_transactions"), settings.watermark)
    return facts.product_sales_fact(
        checkouts, src.read("cart_items"), src.read("product_variants"), src.read("products")
    )


def fact_product_transactions_extracted_lookups_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The product sales fact with every input, lookups too, cut to the run's extract first."""
    src = ParquetSource(spark, source_dir)
    w = settings.watermark
    return facts.product_sales_fact(
        change_filter(src.read("product_transactions"), w),
        change_filter(src.read("cart_items"), w),
        change_filter(src.read("product_variants"), w),
        change_filter(src.read("products"), w),
    )


def fact_event_transactions_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The run's ticket sales fact: purchases created since the watermark (late rows count by
    arrival), joined to all price tiers and events."""
    src = ParquetSource(spark, source_dir)
    purchases = filter_created_since(src.read("event_transactions"), settings.watermark)
    return facts.ticket_sales_fact(purchases, src.read("event_prices"), src.read("ticketed_events"))


# Reference SQL (DuckDB, over views named after the source tables) for the jobs above, at the
# default settings; the tests compare each job with it. `||` keeps NULL when a part is NULL.
_W = "TIMESTAMP '2026-03-01 00:00:00'"
_CHANGED = f"(created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL)"

FULL_NAME_SQL = "SELECT id, first_name || ' ' || last_name AS fullname FROM users"
USER_DIMENSION_SQL = f"""
SELECT id, first_name || ' ' || last_name AS fullname, email, phone, gender, date_of_birth,
       created_at, updated_at, deleted_at
FROM users WHERE {_CHANGED}
"""
ADDRESS_DIMENSION_SQL = f"""
SELECT id, user_id, label, address, city, province, postal_code, is_primary, created_at, updated_at, deleted_at
FROM user_addresses WHERE {_CHANGED}
"""
PRODUCT_DIMENSION_SQL = f"""
SELECT id, category_id, name, description, created_at, updated_at, deleted_at FROM products WHERE {_CHANGED}
"""
EVENT_DIMENSION_SQL = f"""
SELECT id, location_id, category_id, name, description, date, created_at, updated_at, deleted_at
FROM ticketed_events WHERE {_CHANGED}
"""
LATEST_USERS_SQL = """
SELECT id, first_name || ' ' || last_name AS fullname, email, phone, gender, date_of_birth,
       created_at, updated_at, deleted_at
FROM (SELECT DISTINCT * FROM users)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC) = 1
"""
USER_HISTORY_SQL = """
WITH v AS (
  SELECT *, coalesce(updated_at, created_at) AS valid_from FROM (SELECT DISTINCT * FROM users)
  QUALIFY row_number() OVER (PARTITION BY id, coalesce(updated_at, created_at)
                             ORDER BY email, phone, first_name, last_name) = 1
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current,
       first_name || ' ' || last_name AS fullname, email, phone, gender, date_of_birth, deleted_at
FROM v
"""
PRIMARY_ADDRESS_SQL = """
SELECT user_id, id AS address_id, city, province, postal_code FROM user_addresses
WHERE is_primary AND deleted_at IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, created_at DESC, id DESC) = 1
"""
CONFORMED_CHECKOUTS_SQL = """
SELECT id, cart_id, user_id, tracsaction_date AS transaction_date, total_amount, transaction_status,
       transaction_method
FROM product_transactions
"""
CHECKOUT_ITEMS_SQL = """
SELECT t.id, t.cart_id, t.user_id, t.tracsaction_date, t.total_amount, t.transaction_status,
       t.transaction_method, c.id AS cart_item_id, c.product_variant_id, c.quantity
FROM product_transactions t JOIN cart_items c ON t.cart_id = c.cart_id
"""
ITEM_VARIANTS_SQL = """
SELECT c.id AS cart_item_id, c.cart_id, c.product_variant_id, c.quantity, v.product_id
FROM cart_items c JOIN product_variants v ON c.product_variant_id = v.id
"""
VARIANT_PRODUCTS_SQL = """
SELECT v.id AS variant_id, v.product_id, p.category_id FROM product_variants v JOIN products p ON v.product_id = p.id
"""
PURCHASE_TIERS_SQL = """
SELECT t.id, t.event_price_id, e.event_id, t.user_id, t.transaction_date, t.quantity, t.total_amount,
       t.transaction_status, t.transaction_method
FROM event_transactions t JOIN event_prices e ON t.event_price_id = e.id
"""
TIER_EVENTS_SQL = """
SELECT e.id AS price_id, e.event_id, ev.category_id FROM event_prices e JOIN ticketed_events ev ON e.event_id = ev.id
"""
PRODUCT_SALES_FACT_SQL = f"""
SELECT t.id, t.user_id, v.product_id, p.category_id, t.tracsaction_date AS transaction_date, c.quantity,
       t.total_amount, t.transaction_status, t.transaction_method
FROM product_transactions t
JOIN cart_items c ON t.cart_id = c.cart_id
JOIN product_variants v ON c.product_variant_id = v.id
JOIN products p ON v.product_id = p.id
WHERE t.created_at >= {_W} OR t.updated_at >= {_W}
"""
PRODUCT_SALES_FACT_EXTRACTED_LOOKUPS_SQL = f"""
SELECT t.id, t.user_id, v.product_id, p.category_id, t.tracsaction_date AS transaction_date, c.quantity,
       t.total_amount, t.transaction_status, t.transaction_method
FROM (SELECT * FROM product_transactions WHERE created_at >= {_W} OR updated_at >= {_W}) t
JOIN cart_items c ON t.cart_id = c.cart_id
JOIN (SELECT * FROM product_variants WHERE created_at >= {_W} OR updated_at >= {_W}) v
  ON c.product_variant_id = v.id
JOIN (SELECT * FROM products WHERE {_CHANGED}) p ON v.product_id = p.id
"""
TICKET_SALES_FACT_SQL = f"""
SELECT t.id, t.user_id, e.event_id, ev.category_id, t.event_price_id, t.transaction_date, t.quantity,
       t.total_amount, t.transaction_status, t.transaction_method
FROM event_transactions t
JOIN event_prices e ON t.event_price_id = e.id
JOIN ticketed_events ev ON e.event_id = ev.id
WHERE t.created_at >= {_W}
"""
