"""Keeping the product sales fact right when its lookups change, without rebuilding it.

The fact takes a product and its category from each item's variant. What it last used is kept as a small table beside it.
Comparing that table with the present lookups gives the variants that changed; only their cart items, and the checkouts
of these, are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.facts import join_transaction_cart_items, join_variant_products, product_sales_fact, sold_items
from tidewater.sinks.loads import load_batch
from tidewater.sinks.staging import written_once
from tidewater.sinks.versioned import VersionedTable


def changed_variants(used: DataFrame, now: DataFrame) -> DataFrame:
    """``(variant_id, product_id, category_id, change)``: variants that ``used`` lacks (``added``) or has with another product or
    category (``corrected``). Both sides come from ``join_variant_products`` and have each variant once."""
    before = used.select("variant_id", F.struct("product_id", "category_id").alias("_before"))
    change = F.when(F.col("_before").isNull(), "added").when(F.struct("product_id", "category_id") != F.col("_before"), "corrected")
    return now.join(before, "variant_id", "left").withColumn("change", change).where("change is not null").drop("_before")


def keep_fact_current(
    fact: VersionedTable, used: VersionedTable, checkouts: DataFrame, cart_items: DataFrame, variants: DataFrame, products: DataFrame,
    changes_to: str,
) -> DataFrame:
    """Bring the stored ``fact`` of ``checkouts`` in line with the present lookups; the rows to write, stored in the new folder ``changes_to``.

    ``used`` holds the product and category of every variant as the fact has them. All rows of an affected checkout are
    replaced together, and ``used`` is updated last, so a run that stopped can be repeated. Soft-deleted variants and
    products stay in their tables, so no fact row loses its lookup.
    """
    now, remove_now = written_once(join_variant_products(variants, products))
    changed = changed_variants(used.read(), now)
    items = cart_items.join(changed.select(F.col("variant_id").alias("product_variant_id")), "product_variant_id", "left_semi")
    sold_items(join_transaction_cart_items(checkouts, items), changed, "change").write.parquet(changes_to)
    rows = fact.spark.read.parquet(changes_to)
    if not rows.isEmpty():
        affected = checkouts.join(rows.select("id"), "id", "left_semi")
        batch, remove_batch = written_once(product_sales_fact(affected, cart_items, variants, products))
        load_batch(fact, batch, how="replace_groups")
        remove_batch()
    load_batch(used, now, key="variant_id")
    remove_now()
    return rows
