"""Sales facts: checkouts expanded to cart items with product and category, and ticket
purchases with their event and event category.

All joins are inner equi-joins. Join sides are left to Catalyst and AQE: a side measured
below the broadcast threshold at run time is broadcast, anything larger is sort-merge joined,
and a hot key (one variant holding a tenth of all cart items) is split by AQE's skew join.
The lookup chains (variant -> product, tier -> event) are joined first, so the large side is
shuffled at most once per fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT_FACT_COLUMNS = [
    "id", "user_id", "product_id", "category_id", "transaction_date", "quantity", "total_amount",
    "transaction_status", "transaction_method",
]
TICKET_FACT_COLUMNS = [
    "id", "user_id", "event_id", "category_id", "event_price_id", "transaction_date", "quantity",
    "total_amount", "transaction_status", "transaction_method",
]
CHECKOUT_COLUMNS = [
    "id", "cart_id", "user_id", "tracsaction_date", "total_amount", "transaction_status",
    "transaction_method",
]


def _eq(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def conform_columns(transactions: DataFrame) -> DataFrame:
    """Warehouse names: the source's misspelt ``tracsaction_date`` becomes ``transaction_date``."""
    if "tracsaction_date" in transactions.columns:
        return transactions.withColumnRenamed("tracsaction_date", "transaction_date")
    return transactions


def join_transaction_cart_items(
    transactions: DataFrame, cart_items: DataFrame, null_safe: bool = False
) -> DataFrame:
    """One row per (checkout, cart item) with equal ``cart_id``; ``id`` is the checkout's.

    A null ``cart_id`` matches nothing unless ``null_safe``.
    """
    t, c = transactions.alias("t"), cart_items.alias("c")
    return t.join(c, _eq(F.col("t.cart_id"), F.col("c.cart_id"), null_safe), "inner").select(
        *[F.col(f"t.{name}") for name in CHECKOUT_COLUMNS],
        F.col("c.id").alias("cart_item_id"),
        F.col("c.product_variant_id"),
        F.col("c.quantity"),
    )


def join_item_variants(cart_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Each cart item with its variant's ``product_id``; items of unknown variants drop out."""
    c, v = cart_items.alias("c"), variants.alias("v")
    return c.join(v, F.col("c.product_variant_id") == F.col("v.id"), "inner").select(
        F.col("c.id").alias("cart_item_id"),
        F.col("c.cart_id"),
        F.col("c.product_variant_id"),
        F.col("c.quantity"),
        F.col("v.product_id"),
    )


def join_variant_products(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Each variant with its product's ``category_id``; variants of unknown products drop out."""
    v, p = variants.alias("v"), products.alias("p")
    return v.join(p, F.col("v.product_id") == F.col("p.id"), "inner").select(
        F.col("v.id").alias("variant_id"), F.col("v.product_id"), F.col("p.category_id")
    )


def join_ticket_prices(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Each ticket purchase with its tier's ``event_id``; purchases of unknown tiers drop out."""
    t, e = purchases.alias("t"), prices.alias("e")
    return t.join(e, F.col("t.event_price_id") == F.col("e.id"), "inner").select(
        F.col("t.id"), F.col("t.event_price_id"), F.col("e.event_id"), F.col("t.user_id"),
        F.col("t.transaction_date"), F.col("t.quantity"), F.col("t.total_amount"),
        F.col("t.transaction_status"), F.col("t.transaction_method"),
    )


def join_price_events(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Each price tier with its event's ``category_id``; tiers of unknown events drop out."""
    e, ev = prices.alias("e"), events.alias("ev")
    return e.join(ev, F.col("e.event_id") == F.col("ev.id"), "inner").select(
        F.col("e.id").alias("price_id"), F.col("e.event_id"), F.col("ev.category_id")
    )


def product_sales_fact(
    checkouts: DataFrame,
    cart_items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Item-level product sales: one row per (checkout, cart item) whose variant and product
    exist. ``id`` and ``total_amount`` are the checkout's and repeat on every item row, so
    neither ``id`` nor ``(id, product_id)`` is a key.
    """
    return sold_items(join_transaction_cart_items(checkouts, cart_items, null_safe), join_variant_products(variants, products))


def sold_items(lines: DataFrame, variant_products: DataFrame, *more: str) -> DataFrame:
    """The fact's columns, and ``more`` ones, from checkout lines and the product of each variant."""
    return lines.join(
        variant_products, lines["product_variant_id"] == variant_products["variant_id"], "inner"
    ).select(
        "id", "user_id", "product_id", "category_id",
        F.col("tracsaction_date").alias("transaction_date"),
        "quantity", "total_amount", "transaction_status", "transaction_method", *more,
    )


def ticket_sales_fact(purchases: DataFrame, prices: DataFrame, events: DataFrame) -> DataFrame:
    """Ticket sales: one row per purchase row whose tier and event exist; repeats kept."""
    tiers = join_price_events(prices, events)
    p = purchases.alias("p")
    return p.join(tiers, F.col("p.event_price_id") == tiers["price_id"], "inner").select(
        F.col("p.id"), F.col("p.user_id"), tiers["event_id"], tiers["category_id"],
        F.col("p.event_price_id"), F.col("p.transaction_date"), F.col("p.quantity"),
        F.col("p.total_amount"), F.col("p.transaction_status"), F.col("p.transaction_method"),
    )


def orphan_rows(
    transactions: DataFrame,
    cart_items: DataFrame,
    variants: DataFrame,
    purchases: DataFrame,
    prices: DataFrame,
) -> dict[str, DataFrame]:
    """Source rows the fact joins would drop silently, per source table, with a ``reason``.

    Every source column is kept so the rows can be set aside and inspected. Exact repeats give
    one row. Lookups are tested for existence only (soft-deleted rows count as present), with
    anti-joins whose build side is the lookup's key column.
    """
    unknown_variant = cart_items.join(
        variants.select(F.col("id").alias("_vid")),
        F.col("product_variant_id") == F.col("_vid"),
        "left_anti",
    ).withColumn("reason", F.lit("unknown_variant"))
    unknown_price = purchases.join(
        prices.select(F.col("id").alias("_pid")), F.col("event_price_id") == F.col("_pid"), "left_anti"
    ).withColumn("reason", F.lit("unknown_price"))
    carts = cart_items.select(F.col("cart_id").alias("_cart"))
    empty_cart = (
        transactions.where(F.col("cart_id").isNotNull())
        .join(carts, F.col("cart_id") == F.col("_cart"), "left_anti")
        .withColumn("reason", F.lit("empty_cart"))
    )
    missing_cart = transactions.where(F.col("cart_id").isNull()).withColumn(
        "reason", F.lit("missing_cart_id")
    )
    return {
        "cart_items": unknown_variant.distinct(),
        "event_transactions": unknown_price.distinct(),
        "product_transactions": missing_cart.unionByName(empty_cart).distinct(),
    }
