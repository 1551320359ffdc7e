"""Check, before a run writes anything, that source tables carry the columns the job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.tables import Source

_AUDIT = ["created_at", "updated_at", "deleted_at"]

# Columns the transforms read, per source table; any other table needs only its key "id".
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "users": ["id", "first_name", "last_name", "email", "phone", "gender", "date_of_birth", *_AUDIT],
    "user_addresses": [
        "id", "user_id", "label", "address", "city", "province", "postal_code", "is_primary", *_AUDIT,
    ],
    "products": ["id", "category_id", "name", "description", *_AUDIT],
    "ticketed_events": ["id", "location_id", "category_id", "name", "description", "date", *_AUDIT],
    "product_variants": ["id", "product_id"],
    "product_transactions": [
        "id", "cart_id", "user_id", "tracsaction_date", "total_amount", "transaction_status",
        "transaction_method",
    ],
    "cart_items": ["id", "cart_id", "product_variant_id", "quantity"],
    "event_prices": ["id", "event_id"],
    "event_transactions": [
        "id", "event_price_id", "user_id", "transaction_date", "quantity", "total_amount",
        "transaction_status", "transaction_method",
    ],
}

_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("valid", T.BooleanType(), False),
    ]
)


class SourceSchemaError(ValueError):
    """A source table lacks columns the job reads."""


def missing_columns(source: Source, tables: list[str]) -> dict[str, list[str]]:
    """Per table, the required columns its schema lacks (names compare exactly)."""
    out = {}
    for name in tables:
        have = set(source.schema(name).fieldNames())
        need = REQUIRED_COLUMNS.get(name, ["id"])
        out[name] = sorted(c for c in need if c not in have)
    return out


def validate_source_schema(spark: SparkSession, source: Source, tables: list[str]) -> DataFrame:
    """``(table_name, missing_columns, valid)`` from the tables' schemas alone; no rows are read."""
    missing = missing_columns(source, tables)
    rows = [(name.lower(), cols, not cols) for name, cols in missing.items()]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def require_valid_sources(source: Source, tables: list[str]) -> None:
    """Stop the run before any write when a table misses a column."""
    bad = {name: cols for name, cols in missing_columns(source, tables).items() if cols}
    if bad:
        raise SourceSchemaError(f"source tables miss columns: {bad}")
