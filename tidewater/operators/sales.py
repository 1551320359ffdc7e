"""Sales reports over checkouts (product channel) and ticket purchases (ticket channel).

Conventions shared by every report:

- a checkout is *paid* when its status, trimmed and lower-cased, is ``paid``; a purchase is
  *successful* when it is ``success``;
- checkout ids are unique in the source, while a ticket purchase may be delivered several
  times as exact copies, so purchases are reduced to one row per id (an aggregate that
  combines on the map side) before anything is summed;
- every report is an aggregate whose partial form runs before the shuffle, so a hot key
  (one very active customer, one festival tier) costs one row per task, not one task.

Reports whose output is a handful of rows (days, months, categories) finish with a window over
that small aggregate; nothing larger is ever ordered globally.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import is_blank, normalized_status, status_is

PRODUCT, TICKET = "product", "ticket"
_CUBE = ("month", "channel", "province")


def paid_checkouts(transactions: DataFrame) -> DataFrame:
    return transactions.where(status_is("paid"))


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ticket purchase id (repeated deliveries are exact copies)."""
    return purchases.dropDuplicates(["id"])


def successful_purchases(purchases: DataFrame) -> DataFrame:
    return distinct_purchases(purchases.where(status_is("success")))


def completed_sales(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Paid checkouts and successful purchases in one shape:
    ``(channel, id, user_id, sold_at, total_amount, transaction_method)``."""
    product = paid_checkouts(transactions).select(
        F.lit(PRODUCT).alias("channel"), "id", "user_id",
        F.col("tracsaction_date").alias("sold_at"), "total_amount", "transaction_method",
    )
    ticket = successful_purchases(purchases).select(
        F.lit(TICKET).alias("channel"), "id", "user_id",
        F.col("transaction_date").alias("sold_at"), "total_amount", "transaction_method",
    )
    return product.unionByName(ticket)


def daily_product_revenue(transactions: DataFrame) -> DataFrame:
    return (
        paid_checkouts(transactions)
        .where(F.col("tracsaction_date").isNotNull())
        .groupBy(F.to_date("tracsaction_date").alias("sale_date"))
        .agg(F.count("id").alias("checkouts"), F.sum("total_amount").alias("revenue"))
    )


def daily_ticket_revenue(purchases: DataFrame) -> DataFrame:
    return (
        successful_purchases(purchases)
        .groupBy(F.to_date("transaction_date").alias("sale_date"))
        .agg(
            F.count("id").alias("purchases"),
            F.sum("quantity").cast("bigint").alias("tickets"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def running_daily_revenue(transactions: DataFrame) -> DataFrame:
    daily = (
        paid_checkouts(transactions)
        .where(F.col("tracsaction_date").isNotNull())
        .groupBy(F.to_date("tracsaction_date").alias("sale_date"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    upto = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(upto))


def revenue_by_payment_method(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    return (
        completed_sales(transactions, purchases)
        .groupBy("channel", "transaction_method")
        .agg(F.count("id").alias("transactions"), F.sum("total_amount").alias("revenue"))
    )


def transaction_status_summary(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    both = transactions.select(F.lit(PRODUCT).alias("channel"), "id", "transaction_status", "total_amount").unionByName(
        distinct_purchases(purchases).select(
            F.lit(TICKET).alias("channel"), "id", "transaction_status", "total_amount"
        )
    )
    return both.groupBy("channel", normalized_status().alias("status")).agg(
        F.count("id").alias("transactions"), F.sum("total_amount").alias("amount")
    )


def late_arrival_report(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Records per whole day between the sale time and the record's creation (floored)."""
    records = transactions.select(
        F.lit(PRODUCT).alias("channel"), "id", F.col("tracsaction_date").alias("sold_at"), "created_at"
    ).unionByName(
        distinct_purchases(purchases).select(
            F.lit(TICKET).alias("channel"), "id", F.col("transaction_date").alias("sold_at"), "created_at"
        )
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("created_at"))
    lateness = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (
        records.where(F.col("sold_at").isNotNull())
        .groupBy("channel", lateness.alias("lateness_days"))
        .agg(F.count("id").alias("records"))
    )


def sales_by_province(transactions: DataFrame, primary: DataFrame) -> DataFrame:
    """Paid revenue by the buyer's current primary-address province (null is one group).

    Checkouts are first reduced to one row per buyer, so the join with the addresses moves one
    row per customer, however active the most active customer is.
    """
    per_buyer = (
        paid_checkouts(transactions)
        .groupBy("user_id")
        .agg(F.count("id").alias("_n"), F.sum("total_amount").alias("_amount"))
    )
    placed = per_buyer.join(primary.select("user_id", "province"), "user_id", "left")
    return placed.groupBy("province").agg(
        F.sum("_n").cast("bigint").alias("checkouts"),
        F.count("user_id").alias("buyers"),
        F.sum("_amount").cast("decimal(26,2)").alias("revenue"),
    )


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count("id").alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count(F.when(F.col("rating") == 5, 1)).alias("five_star"),
        F.count(F.when(is_blank("review"), 1)).alias("empty_reviews"),
    )


def ticket_tier_sellthrough(prices: DataFrame, purchases: DataFrame) -> DataFrame:
    sold = (
        successful_purchases(purchases)
        .groupBy("event_price_id")
        .agg(F.sum("quantity").cast("bigint").alias("sold"))
    )
    joined = prices.join(sold, prices["id"] == sold["event_price_id"], "left")
    tickets = F.coalesce(F.col("sold"), F.lit(0).cast("bigint"))
    return joined.select(
        prices["id"].alias("price_id"),
        "event_id",
        "quota",
        tickets.alias("tickets_sold"),
        F.when(F.col("quota").isNotNull() & (F.col("quota") != 0), tickets / F.col("quota"))
        .cast("double")
        .alias("sellthrough"),
    )


def paid_cart_items(transactions: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Distinct cart item rows of paid carts (a cart counts once, however many checkouts).

    The rows are dealt out anew between the join and the search for repeats. Otherwise one task would hold the
    join's sorted rows and both hash tables of that search at the same time.
    """
    paid_carts = paid_checkouts(transactions).where(F.col("cart_id").isNotNull()).select("cart_id")
    return cart_items.join(paid_carts, "cart_id", "left_semi").repartition("id", "product_variant_id").distinct()


def units_by_product(transactions: DataFrame, cart_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Units of paid items per product; null or non-positive quantities are ignored.

    Items are summed per variant before the variant lookup, so the join sees one row per
    variant even when one variant holds a large share of all items.
    """
    items = paid_cart_items(transactions, cart_items).where(F.col("quantity") > 0)
    per_variant = items.groupBy("product_variant_id").agg(F.sum("quantity").alias("_units"))
    v = variants.select(F.col("id").alias("variant_id"), "product_id")
    return (
        per_variant.join(v, per_variant["product_variant_id"] == v["variant_id"], "inner")
        .groupBy("product_id")
        .agg(F.sum("_units").cast("bigint").alias("units"))
    )


def category_unit_share(
    transactions: DataFrame, cart_items: DataFrame, variants: DataFrame, products: DataFrame
) -> DataFrame:
    per_product = units_by_product(transactions, cart_items, variants)
    p = products.select(F.col("id").alias("pid"), "category_id")
    per_category = (
        per_product.join(p, per_product["product_id"] == p["pid"], "inner")
        .groupBy("category_id")
        .agg(F.sum("units").cast("bigint").alias("units"))
        .where(F.col("units") > 0)
    )
    everything = Window.partitionBy()
    return per_category.withColumn(
        "share", F.col("units").cast("double") / F.sum("units").over(everything).cast("double")
    )


def cart_size_distribution(transactions: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Paid checkouts per number of distinct items in their cart (0 for an empty cart)."""
    paid = paid_checkouts(transactions).where(F.col("cart_id").isNotNull()).select("id", "cart_id")
    sizes = (
        cart_items.join(paid.select("cart_id"), "cart_id", "left_semi")
        .groupBy("cart_id")
        .agg(F.countDistinct("id").alias("items"))
    )
    return (
        paid.join(sizes, "cart_id", "left")
        .groupBy(F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"))
        .agg(F.count("id").alias("checkouts"))
    )


def top_ranked(df: DataFrame, measure: str, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the greatest ``measure`` (ties: smaller ``key``), ranked 1..n.

    ``orderBy().limit()`` runs as a per-task top-n followed by one merge of at most
    ``n`` rows per task; the rank window then sees only those ``n`` rows.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(order))


def top_products_by_units(transactions: DataFrame, cart_items: DataFrame, variants: DataFrame, n: int = 10) -> DataFrame:
    units = units_by_product(transactions, cart_items, variants)
    return top_ranked(units, "units", "product_id", n).select("rank", "product_id", "units")


def tickets_by_event(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Tickets and revenue of successful purchases per event, through their price tier.

    Purchases are summed per tier before the tier lookup, so a tier that sells a large share
    of all tickets is one row in the join.
    """
    per_tier = (
        successful_purchases(purchases)
        .groupBy("event_price_id")
        .agg(F.sum("quantity").alias("_tickets"), F.sum("total_amount").alias("_revenue"))
    )
    tiers = prices.select(F.col("id").alias("tier_id"), "event_id")
    return (
        per_tier.join(tiers, per_tier["event_price_id"] == tiers["tier_id"], "inner")
        .groupBy("event_id")
        .agg(
            F.sum("_tickets").cast("bigint").alias("tickets"),
            F.sum("_revenue").cast("decimal(26,2)").alias("revenue"),
        )
    )


def top_events_by_tickets(purchases: DataFrame, prices: DataFrame, n: int = 10) -> DataFrame:
    return top_ranked(tickets_by_event(purchases, prices), "tickets", "event_id", n).select(
        "rank", "event_id", "tickets", "revenue"
    )


def venue_ticket_sales(
    purchases: DataFrame, prices: DataFrame, events: DataFrame, locations: DataFrame
) -> DataFrame:
    per_event = tickets_by_event(purchases, prices)
    ev = events.select(F.col("id").alias("ev_id"), "location_id")
    loc = locations.select(F.col("id").alias("loc_id"), F.col("name").alias("venue_name"), "province")
    per_venue = (
        per_event.join(ev, per_event["event_id"] == ev["ev_id"], "inner")
        .groupBy("location_id")
        .agg(F.sum("tickets").cast("bigint").alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    return per_venue.join(loc, per_venue["location_id"] == loc["loc_id"], "inner").select(
        "location_id", "venue_name", "province", "tickets",
        F.col("revenue").cast("decimal(26,2)").alias("revenue"),
    )


def abandoned_carts(transactions: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Carts with items whose checkouts never got paid, per day of the cart's latest attempt.

    A refunded checkout was paid once.

    The latest attempt is the checkout with the latest ``tracsaction_date`` (then the greatest
    id), picked with a struct ``max`` so a cart with many attempts combines on the map side.
    ``open_value`` sums the latest attempt's amount of each abandoned cart.
    """
    attempts = transactions.where(F.col("cart_id").isNotNull())
    latest = F.struct(
        F.col("tracsaction_date").isNotNull().alias("_dated"), "tracsaction_date", "id", "total_amount"
    )
    per_cart = attempts.groupBy("cart_id").agg(
        F.max(status_is("paid") | status_is("refunded")).alias("_paid"), F.max(latest).alias("_last")
    )
    open_carts = per_cart.where(~F.col("_paid") & F.col("_last.tracsaction_date").isNotNull())
    items = (
        cart_items.join(open_carts.select("cart_id"), "cart_id", "left_semi")
        .groupBy("cart_id")
        .agg(F.countDistinct("id").alias("items"))
    )
    return (
        open_carts.join(items, "cart_id")
        .groupBy(F.to_date("_last.tracsaction_date").alias("attempt_date"))
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.sum("items").cast("bigint").alias("items"),
            F.sum("_last.total_amount").alias("open_value"),
        )
    )


def event_capacity_fill(
    purchases: DataFrame, prices: DataFrame, events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Per ticketed event: successful tickets sold against its venue's capacity (0 sold when
    none; the fill rate is null when the venue or its capacity is unknown or zero)."""
    sold = tickets_by_event(purchases, prices).select(F.col("event_id").alias("_eid"), "tickets")
    ev = events.select(F.col("id").alias("event_id"), "location_id")
    loc = locations.select(F.col("id").alias("_lid"), "capacity")
    joined = ev.join(sold, ev["event_id"] == sold["_eid"], "left").join(loc, ev["location_id"] == loc["_lid"], "left")
    tickets = F.coalesce(F.col("tickets"), F.lit(0).cast("bigint"))
    usable = F.col("capacity").isNotNull() & (F.col("capacity") != 0)
    return joined.select(
        "event_id", "location_id", "capacity", tickets.alias("tickets_sold"),
        F.when(usable, tickets / F.col("capacity")).cast("double").alias("fill_rate"),
    )


def checkout_status_daily(changes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Checkouts and their value in each status at the end of every day, rebuilt from a change log.

    A change holds from the day it was made until a later one (by ``change_id``) replaces it. Each state
    adds to its status on its first day and takes away on the next state's; running totals over
    the days of a status then give every day, with or without changes.
    """
    made = F.to_date(F.coalesce("updated_at", "created_at"))
    state = F.struct("change_id", F.lower(F.regexp_replace("transaction_status", r"^\s+|\s+$", "")).alias("status"), "total_amount")
    per_day = changes.where(made.isNotNull()).groupBy("id", made.alias("day")).agg(F.max(state).alias("state"))
    order = Window.partitionBy("id").orderBy("day")
    upto = per_day.withColumn("state", F.max("state").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = upto.withColumn("until", F.lead("day").over(order)).select("day", "until", "state.status", "state.total_amount")
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    begins = spans.select(F.greatest("day", first).alias("day"), "status", F.lit(1).alias("n"), F.col("total_amount").alias("amount"))
    ends = spans.where("until is not null").select(
        F.greatest("until", first).alias("day"), "status", F.lit(-1).alias("n"), (-F.col("total_amount")).alias("amount")
    )
    steps = begins.unionByName(ends).where(F.col("day") <= last).groupBy("status", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    days = steps.select("status").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    filled = days.withColumnRenamed("status", "_s").join(
        steps.withColumnRenamed("day", "_d"), F.col("_s").eqNullSafe(F.col("status")) & (F.col("day") == F.col("_d")), "left"
    )
    running = Window.partitionBy("_s").orderBy("day")
    return (
        filled.select(
            "day", F.col("_s").alias("status"), F.sum("n").over(running).cast("bigint").alias("checkouts"),
            F.sum("amount").over(running).cast("decimal(26,2)").alias("amount"),
        )
        .where("checkouts > 0")
    )


def monthly_sales_cube(
    transactions: DataFrame, primary: DataFrame, purchases: DataFrame, prices: DataFrame, events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Sales, distinct buyers and revenue by month, channel and province, with every subtotal.

    The ``..._total`` columns tell a subtotal's null from a missing month or province.
    """
    one = lambda df, key, value: df.select(F.col(key).alias("_key"), F.col(value).alias("_value")).groupBy("_key").agg(F.max("_value").alias("_value"))
    products = paid_checkouts(transactions).dropDuplicates(["id"]).join(one(primary, "user_id", "province"), F.col("user_id") == F.col("_key"), "left")
    products = products.select(F.col("tracsaction_date").alias("sold_at"), F.lit("products").alias("channel"), F.col("_value").alias("province"), "user_id", "total_amount")
    venue = one(events, "id", "location_id").select(F.col("_key").alias("event_id"), F.col("_value").alias("location_id"))
    place = one(locations, "id", "province").select(F.col("_key").alias("location_id"), F.col("_value").alias("province"))
    tier = one(prices, "id", "event_id").select(F.col("_key").alias("event_price_id"), F.col("_value").alias("event_id"))
    tickets = successful_purchases(purchases).join(
        tier.join(venue, "event_id", "left").join(place, "location_id", "left").select("event_price_id", "province"), "event_price_id", "left"
    )
    tickets = tickets.select(F.col("transaction_date").alias("sold_at"), F.lit("tickets").alias("channel"), "province", "user_id", "total_amount")
    sold = products.unionByName(tickets).withColumn("month", F.trunc(F.to_date("sold_at"), "month"))
    cells = sold.groupBy(*_CUBE, "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    return _cube_by_buyer(cells)


def _cube_by_buyer(cells: DataFrame) -> DataFrame:
    """The cube of ``cells``, which hold the sales of each buyer by month, channel and province.

    A buyer's cells are gathered first, and the buyer counts once in every subtotal over them. So only sums per
    group leave a task, not a copy of every buyer for each kind of subtotal.
    """
    types = cells.schema

    def rows(totals: tuple[bool, ...]) -> list[Column]:
        def row(cell: Column, n: Column, amount: Column, buyers: Column) -> Column:
            kept = [F.when(F.lit(not total), cell[c]).alias(c) for c, total in zip(_CUBE, totals)]
            flags = [F.lit(total).alias(f"{c}_total") for c, total in zip(_CUBE, totals)]
            return F.struct(*kept, *flags, n.alias("n"), amount.alias("amount"), buyers.alias("buyers"))

        no_n, no_amount = F.lit(None).cast("bigint"), F.lit(None).cast(types["amount"].dataType)
        sums = F.transform("cells", lambda c: row(c, c["n"], c["amount"], F.lit(0)))
        return [sums, F.array_distinct(F.transform("cells", lambda c: row(c, no_n, no_amount, F.col("user_id").isNotNull().cast("int"))))]

    own = cells.groupBy("user_id").agg(F.collect_list(F.struct(*_CUBE, "n", "amount")).alias("cells"))
    every = F.concat(*(r for totals in itertools.product((False, True), repeat=len(_CUBE)) for r in rows(totals)))
    return own.select(F.explode(every).alias("row")).select("row.*").groupBy(*_CUBE, *(f"{c}_total" for c in _CUBE)).agg(
        F.sum("n").cast("bigint").alias("sales"),
        F.sum("buyers").cast("bigint").alias("buyers"),
        F.sum("amount").cast("decimal(26,2)").alias("revenue"),
    )
