"""Dimension shaping: customers, addresses, products and ticketed events.

Each function maps a (possibly filtered) source DataFrame to the warehouse columns. Picking
one row per key (latest version, primary address) uses ``max`` over a struct whose first
fields are the ordering, which Spark aggregates partially on each task before the shuffle; a
customer with very many rows therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import full_name
from tidewater.operators.ranking import next_within_key

AUDIT = ["created_at", "updated_at", "deleted_at"]

USER_COLUMNS = ["id", "fullname", "email", "phone", "gender", "date_of_birth", *AUDIT]
ADDRESS_COLUMNS = [
    "id", "user_id", "label", "address", "city", "province", "postal_code", "is_primary", *AUDIT,
]
PRODUCT_COLUMNS = ["id", "category_id", "name", "description", *AUDIT]
EVENT_COLUMNS = ["id", "location_id", "category_id", "name", "description", "date", *AUDIT]


def shape_users(users: DataFrame) -> DataFrame:
    """Customer dimension: ``fullname`` from first and last name; other values unchanged."""
    return users.withColumn("fullname", full_name()).select(*USER_COLUMNS)


def shape_user_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.select(*ADDRESS_COLUMNS)


def shape_products(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS)


def shape_events(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS)


def _latest_first(*cols: str) -> list[Column]:
    """Struct fields that order rows so the latest compares greatest; null times rank lowest."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(f"_by_{c}")]
    return out


def pick_max_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` values compare greatest.

    The struct also carries every column, so exact repeats collapse and ties resolve the same
    way on every run. Being an ordinary aggregate, it combines on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*order, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def latest_users(users: DataFrame) -> DataFrame:
    """Latest captured version per customer id, in the customer dimension's columns.

    Latest = greatest ``updated_at`` (null ranks below any time), then greatest ``created_at``.
    Soft-deleted customers stay, with ``deleted_at`` set.
    """
    latest = pick_max_per_key(users, "id", _latest_first("updated_at", "created_at"))
    return shape_users(latest)


def user_versions(users: DataFrame) -> DataFrame:
    """One row per distinct ``(id, valid_from)``: ``valid_from`` = ``updated_at``, else ``created_at``."""
    versions = users.withColumn("valid_from", F.coalesce("updated_at", "created_at"))
    return pick_max_per_key(versions, ["id", "valid_from"], [])


def user_history(users: DataFrame) -> DataFrame:
    """Type 2 history: one dated row per distinct ``(id, valid_from)``.

    ``valid_from`` = ``updated_at``, else ``created_at``; ``valid_to`` = the next version's
    ``valid_from``; the last version is current. Versions are grouped on ``(id, valid_from)``
    and chained by global position, so a customer with a huge number of versions is spread
    over many tasks rather than held by one.
    """
    return shape_history(next_within_key(user_versions(users), "id", "valid_from", "valid_to"))


def shape_history(dated: DataFrame) -> DataFrame:
    """The history's columns from dated versions."""
    return (
        dated.withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("fullname", full_name())
        .select(
            "id", "valid_from", "valid_to", "is_current", "fullname", "email", "phone", "gender",
            "date_of_birth", "deleted_at",
        )
    )


def with_new_versions(dated: DataFrame | None, users: DataFrame) -> DataFrame:
    """The dated versions of the customers in ``users`` once its rows are added to what ``dated`` has of them.

    A version may close the current one, or come before or between those already there.
    """
    versions = user_versions(users)
    if dated is not None:
        known = dated.join(users.select("id"), dated["id"].eqNullSafe(users["id"]), "left_semi").drop("valid_to")
        versions = pick_max_per_key(users.limit(0).withColumn("valid_from", F.col("created_at")).unionByName(versions).unionByName(known), ["id", "valid_from"], [])
    return next_within_key(versions, "id", "valid_from", "valid_to")


def primary_addresses(addresses: DataFrame) -> DataFrame:
    """Each customer's current primary address.

    Candidates: ``is_primary`` true and not soft-deleted. Among them, the latest
    ``updated_at`` (null lowest), then the latest ``created_at``, then the greatest id.
    """
    candidates = addresses.where(F.col("is_primary") & F.col("deleted_at").isNull()).select(
        "user_id", F.col("id").alias("address_id"), "city", "province", "postal_code",
        "updated_at", "created_at",
    )
    order = _latest_first("updated_at", "created_at") + [F.col("address_id").alias("_by_id")]
    return pick_max_per_key(candidates, "user_id", order).select(
        "user_id", "address_id", "city", "province", "postal_code"
    )
