"""Units that product categories sell per day, and how many to expect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.sales import paid_checkouts

LEVEL_DAYS, WEEKDAY_DAYS = 28, 84


def daily_category_units(transactions: DataFrame, cart_items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """``(category_id, day, units)`` of paid carts; a cart paid more than once counts on its first day."""
    carts = paid_checkouts(transactions).where(F.col("cart_id").isNotNull() & F.col("tracsaction_date").isNotNull())
    carts = carts.groupBy("cart_id").agg(F.min(F.to_date("tracsaction_date")).alias("day"))
    items = cart_items.where("quantity > 0").dropDuplicates(["id"]).join(carts, "cart_id")
    per_variant = items.groupBy("product_variant_id", "day").agg(F.sum("quantity").alias("units"))
    categories = variants.select(F.col("id").alias("product_variant_id"), "product_id").join(
        products.select(F.col("id").alias("product_id"), "category_id"), "product_id"
    )
    return per_variant.join(categories, "product_variant_id").groupBy("category_id", "day").agg(F.sum("units").cast("bigint").alias("units"))


def category_demand_forecast(daily: DataFrame, test_from: date, as_of: date, until: date) -> DataFrame:
    """Expected units per category and day from ``test_from`` up to and including ``until``.

    A forecast is the category's daily average over the last four weeks times the weight of the weekday in
    all sales of the last twelve. Days before ``as_of`` are a test: they are forecast from sales before
    ``test_from`` and carry the ``units`` really sold; later ones use all sales before ``as_of``.
    """

    def before(cut: date, days: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("day") >= F.lit(cut - timedelta(days))) & (F.col("day") < F.lit(cut)), F.col("units"))), F.lit(0))

    levels = daily.groupBy("category_id").agg(
        F.sum(F.when(F.col("day") < F.lit(test_from), F.col("units"))).alias("known"),
        (before(test_from, LEVEL_DAYS) / LEVEL_DAYS).alias("level_test"),
        (before(as_of, LEVEL_DAYS) / LEVEL_DAYS).alias("level_next"),
    ).where("known > 0")
    weekdays = daily.groupBy(F.dayofweek("day").alias("weekday")).agg(
        before(test_from, WEEKDAY_DAYS).alias("test"), before(as_of, WEEKDAY_DAYS).alias("next")
    )
    week = Window.partitionBy()  # seven rows
    weights = weekdays.select("weekday", *[(7 * F.col(c) / F.nullif(F.sum(c).over(week), F.lit(0))).alias(f"weight_{c}") for c in ("test", "next")])
    days = levels.withColumn("day", F.explode(F.sequence(F.lit(test_from), F.lit(until)))).withColumn("weekday", F.dayofweek("day"))
    sold = daily.select(F.col("category_id").alias("_category"), F.col("day").alias("_day"), "units")
    tested = F.col("day") < F.lit(as_of)
    expected = F.when(tested, F.col("level_test") * F.coalesce("weight_test", F.lit(0))).otherwise(F.col("level_next") * F.coalesce("weight_next", F.lit(0)))
    return (
        days.join(weights, "weekday", "left")
        .join(sold, F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day")), "left")
        .select("category_id", "day", F.when(tested, F.coalesce("units", F.lit(0))).cast("bigint").alias("units"), expected.cast("double").alias("forecast"))
    )
