"""Market-basket affinity and approximate item statistics over carts and checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sales import paid_checkouts
from tidewater.session import work_root


def basket_products(transactions: DataFrame, cart_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct ``(basket, product_id)``: a basket is a paid checkout with a cart; its products
    come from the cart's items with a positive quantity and an existing variant."""
    baskets = paid_checkouts(transactions).where(F.col("cart_id").isNotNull()).select(
        F.col("id").alias("basket"), "cart_id"
    )
    items = cart_items.where(F.col("quantity") > 0).select("cart_id", "product_variant_id")
    v = variants.select(F.col("id").alias("_vid"), "product_id")
    lines = items.join(v, items["product_variant_id"] == v["_vid"], "inner").select("cart_id", "product_id").distinct()
    return baskets.join(lines, "cart_id", "inner").select("basket", "product_id").distinct()


def product_pair_affinity(
    transactions: DataFrame, cart_items: DataFrame, variants: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Pairs of products bought together in at least ``min_baskets`` baskets, with support,
    both confidences and lift.

    A pair can only reach ``min_baskets`` if each of its products does, so products below the
    threshold are dropped before pairs are formed (the a-priori rule). Pairs are formed per
    basket by an equi-join on the basket id and counted with a partial aggregate; a very large
    basket is split across tasks by AQE's skew join rather than expanded in one task.
    """
    work_root(transactions.sparkSession)
    bp = basket_products(transactions, cart_items, variants).checkpoint()
    total = bp.select("basket").distinct().count()
    counts = bp.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = bp.join(counts.where(F.col("n") >= min_baskets).select("product_id"), "product_id", "left_semi")
    a = frequent.select("basket", F.col("product_id").alias("product_a"))
    b = frequent.select("basket", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "basket")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    na = counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    n = F.lit(float(total))
    support = F.col("baskets").cast("double") / n
    return (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .select(
            "product_a", "product_b", "baskets",
            support.alias("support"),
            (F.col("baskets") / F.col("n_a")).cast("double").alias("confidence_a_to_b"),
            (F.col("baskets") / F.col("n_b")).cast("double").alias("confidence_b_to_a"),
            (support / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"),
        )
    )


def frequent_variants(cart_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Variants holding at least ``min_share`` of all cart item rows, with their row counts.

    The per-variant count is a partial aggregate (one row per variant per task before the
    shuffle), so it is exact and still cheap; the total row count is a footer-level count.
    """
    total = cart_items.count()
    return (
        cart_items.groupBy("product_variant_id")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
        .where(F.col("rows_estimate") >= F.lit(min_share * total))
    )
