"""Customer-level views: lifetime value, RFM scores, cohorts, active buyers, a 360 view, shared
e-mail addresses and identity clusters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import email_norm, phone_norm
from tidewater.operators.components import connected_components
from tidewater.operators.dimensions import latest_users, primary_addresses
from tidewater.operators.ranking import global_positions, quantile_score
from tidewater.operators.sales import PRODUCT, TICKET, completed_sales, paid_checkouts
from tidewater.session import work_root



def _zero() -> Column:
    return F.lit(0).cast("decimal(26,2)")


def customer_lifetime_value(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    sales = completed_sales(transactions, purchases).where(F.col("user_id").isNotNull())
    product = F.sum(F.when(F.col("channel") == PRODUCT, F.col("total_amount")))
    ticket = F.sum(F.when(F.col("channel") == TICKET, F.col("total_amount")))
    return (
        sales.groupBy("user_id")
        .agg(
            F.coalesce(product, _zero()).alias("product_revenue"),
            F.coalesce(ticket, _zero()).alias("ticket_revenue"),
            F.count(F.lit(1)).alias("purchases"),
            F.min("sold_at").alias("first_purchase_at"),
            F.max("sold_at").alias("last_purchase_at"),
        )
        .withColumn("total_revenue", F.col("product_revenue") + F.col("ticket_revenue"))
        .select(
            "user_id", "product_revenue", "ticket_revenue", "total_revenue", "purchases",
            "first_purchase_at", "last_purchase_at",
        )
    )


def customer_360(
    users: DataFrame, addresses: DataFrame, transactions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """One row per customer id: latest details, current primary address, lifetime sales."""
    latest = latest_users(users).select("id", "fullname", "email", "deleted_at")
    primary = primary_addresses(addresses).select(F.col("user_id").alias("_uid"), "city", "province")
    clv = customer_lifetime_value(transactions, purchases).select(
        F.col("user_id").alias("_sid"), "product_revenue", "ticket_revenue", "purchases", "last_purchase_at"
    )
    joined = latest.join(primary, latest["id"] == primary["_uid"], "left").join(
        clv, latest["id"] == clv["_sid"], "left"
    )
    return joined.select(
        "id", "fullname", "email", "deleted_at", "city", "province",
        F.coalesce("product_revenue", _zero()).alias("product_revenue"),
        F.coalesce("ticket_revenue", _zero()).alias("ticket_revenue"),
        F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
        "last_purchase_at",
    )


def customer_rfm_segments(transactions: DataFrame, as_of: date, buckets: int = 5) -> DataFrame:
    """Recency, frequency and money of paid checkouts, each scored in quantiles 1..buckets.

    Scores come from exact positions in a total order (ties broken by user id), computed by
    :func:`global_positions` rather than one global sort in a single task.
    """
    per_user = paid_checkouts(transactions).groupBy("user_id").agg(
        F.max(F.to_date("tracsaction_date")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )
    return _rfm_scores(per_user, as_of, buckets)


def customer_rfm_segments_by_channel(transactions: DataFrame, purchases: DataFrame, as_of: date, buckets: int = 5) -> DataFrame:
    """The same scores over checkouts and ticket purchases together, with the number of sales in each channel."""
    per_user = (
        completed_sales(transactions.dropDuplicates(["id"]), purchases)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.when(F.col("channel") == PRODUCT, 1)).alias("product_sales"),
            F.count(F.when(F.col("channel") == TICKET, 1)).alias("ticket_sales"),
            F.max(F.to_date("sold_at")).alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_amount").cast("decimal(26,2)").alias("monetary"),
        )
    )
    return _rfm_scores(per_user, as_of, buckets)


def _rfm_scores(per_user: DataFrame, as_of: date, buckets: int) -> DataFrame:
    """Scores from each customer's last sale date ``_last``, ``frequency`` and ``monetary``; other columns stay in front."""
    work_root(per_user.sparkSession)
    channels = [c for c in per_user.columns if c not in ("user_id", "_last", "frequency", "monetary")]
    per_user = per_user.withColumn(
        "recency_days", F.datediff(F.lit(as_of), F.col("_last")).cast("int")
    ).drop("_last").checkpoint()
    n = per_user.count()
    uid = F.col("user_id").asc()
    scored = global_positions(per_user, [F.col("recency_days").desc_nulls_first(), uid], "_r")
    scored = global_positions(scored, [F.col("frequency").asc(), uid], "_f")
    scored = global_positions(scored, [F.col("monetary").asc(), uid], "_m")
    total = F.lit(n)
    return scored.select(
        "user_id", *channels, "recency_days", "frequency", "monetary",
        quantile_score(F.col("_r"), total, buckets).alias("r_score"),
        quantile_score(F.col("_f"), total, buckets).alias("f_score"),
        quantile_score(F.col("_m"), total, buckets).alias("m_score"),
    )


def monthly_active_buyers(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    sales = completed_sales(transactions, purchases).where(
        F.col("user_id").isNotNull() & F.col("sold_at").isNotNull()
    )
    month = F.trunc(F.to_date("sold_at"), "month").alias("month")
    per_user = sales.groupBy(month, "user_id").agg(
        F.max(F.col("channel") == PRODUCT).alias("_p"), F.max(F.col("channel") == TICKET).alias("_t")
    )
    return per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_p"), 1)).alias("product_buyers"),
        F.count(F.when(F.col("_t"), 1)).alias("ticket_buyers"),
    )


def first_purchase_cohorts(transactions: DataFrame) -> DataFrame:
    """Of the buyers whose first paid checkout fell in a month, how many buy in each later month."""
    paid = paid_checkouts(transactions).where(F.col("tracsaction_date").isNotNull())
    active = paid.select("user_id", F.trunc(F.to_date("tracsaction_date"), "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "active_users", "cohort_size")
    )


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by two or more customer ids, with the ids ascending."""
    pairs = users.select(email_norm().alias("email_norm"), "id").where(F.col("email_norm").isNotNull()).distinct()
    held_twice = pairs.groupBy("email_norm").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return (
        pairs.join(held_twice.select("email_norm"), "email_norm", "left_semi").groupBy("email_norm")
        .agg(F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("id")).alias("user_ids"))
        .where(F.col("user_count") >= 2)
    )


def identity_links(users: DataFrame) -> DataFrame:
    """``(id, contact)`` edges: each customer id to its normalised e-mail and phone."""
    email = users.select("id", F.concat(F.lit("e:"), email_norm()).alias("contact"))
    phone = users.select("id", F.concat(F.lit("p:"), phone_norm()).alias("contact"))
    return email.unionByName(phone).where(F.col("contact").isNotNull()).distinct()


def identity_clusters(users: DataFrame) -> DataFrame:
    """Connected components of customers linked by a shared e-mail address or phone number.

    Every contact links its customers to the smallest id among them, so a contact shared by a huge
    number of accounts adds one link per account; see ``connected_components`` for the rest.
    """
    contacts = identity_links(users)
    heads = contacts.groupBy("contact").agg(F.min("id").alias("head"))
    joined = connected_components(contacts.join(heads, "contact").select("id", "head"), "id", "head")
    own = users.select("id").distinct()
    labels = own.join(joined, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
