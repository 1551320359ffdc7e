"""Extraction jobs over a source folder: scans, change filters and multi-table extracts.

Each job takes a session and the folder holding one Parquet file per source table, and returns
a lazy DataFrame (or a small report of per-table counts).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.predicates import (
    change_filter,
    filter_created_since,
    filter_not_deleted,
    filter_updated_since,
)
from tidewater.functions.sampling import keep_with_probability
from tidewater.functions.text import normalized_status
from tidewater.plans.parallel import run_concurrently
from tidewater.plans.settings import DEFAULT_SETTINGS, RunSettings
from tidewater.session import new_scratch_dir
from tidewater.sources.extract import count_report, extract_report, extract_table, extract_tables
from tidewater.sources.read_ranges import even_ranges, read_in_ranges
from tidewater.sources.schema_check import validate_source_schema
from tidewater.sources.tables import SOURCE_TABLES, ParquetSource, scan_table
from tidewater.sources.watermark import WatermarkStore, resolve_watermark
from tidewater.sinks.staging import StagingArea


def source_table_scan(spark: SparkSession, source_dir: str, table: str = "product_transactions") -> DataFrame:
    """Every stored row and column of a table, with the schema discovered from the source."""
    return scan_table(ParquetSource(spark, source_dir), table)


def filter_created_since_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Customers created at or after the stored watermark."""
    return filter_created_since(ParquetSource(spark, source_dir).read("users"), settings.watermark)


def filter_updated_since_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Checkouts edited at or after the stored watermark."""
    source = ParquetSource(spark, source_dir)
    return filter_updated_since(source.read("product_transactions"), settings.watermark)


def filter_not_deleted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticketed events that are not soft-deleted."""
    return filter_not_deleted(ParquetSource(spark, source_dir).read("ticketed_events"))


def change_filter_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Customers selected for an incremental run by the OR of their audit predicates."""
    return change_filter(ParquetSource(spark, source_dir).read("users"), settings.watermark)


def change_filter_changed_mode_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rows each source table yields when any audit time at or after the watermark counts."""
    source = ParquetSource(spark, source_dir)
    frames = extract_tables(source, SOURCE_TABLES, settings.watermark, mode="changed")
    return count_report(frames, "rows_selected")


def incremental_extract_job(
    spark: SparkSession,
    source_dir: str,
    store: WatermarkStore | None = None,
    table: str = "product_transactions",
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One table's rows since the stored watermark (the bootstrap look-back when none is stored).

    Without a ``store`` the job keeps its own under the work folder, holding the settings'
    watermark, so the extract always goes through a stored value.
    """
    if store is None:
        store = WatermarkStore(spark, new_scratch_dir(spark, "watermark"))
        store.write(settings.watermark)
    watermark = resolve_watermark(store, settings.clock, settings.lookback)
    return extract_table(ParquetSource(spark, source_dir), table, watermark)


def bootstrap_extract_job(
    spark: SparkSession,
    source_dir: str,
    table: str = "event_transactions",
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """First run, nothing stored: extract from ``clock - lookback`` (not a backfill)."""
    store = WatermarkStore(spark, new_scratch_dir(spark, "watermark"))
    watermark = resolve_watermark(store, settings.clock, settings.lookback)
    return extract_table(ParquetSource(spark, source_dir), table, watermark)


def full_backfill_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load: stage every row of every table, then report rows per table.

    Counts are taken from the staged copies, which is what later steps would merge.
    """
    source = ParquetSource(spark, source_dir)
    staging = StagingArea(spark, new_scratch_dir(spark, "backfill"))
    run_id = datetime.now().strftime("%Y%m%dT%H%M%S")
    frames = extract_tables(source, SOURCE_TABLES, None)
    staged = run_concurrently(
        {name: (lambda n=name: staging.stage(frames[n], n, run_id)) for name in SOURCE_TABLES}, parallelism=4
    )
    return count_report({name: staged[name].read() for name in SOURCE_TABLES}, "rows_extracted")


def multi_table_extract_job(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract all source tables at the watermark; rows per table and whether it is skipped."""
    source = ParquetSource(spark, source_dir)
    return extract_report(extract_tables(source, SOURCE_TABLES, settings.watermark))


def validate_source_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table, the columns the transforms read that it lacks."""
    return validate_source_schema(spark, ParquetSource(spark, source_dir), list(SOURCE_TABLES))


def stratified_transaction_sample(
    spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """A repeatable Bernoulli sample of checkouts, the same fraction within every status.

    Each row is kept when a seeded 64-bit hash of its id falls below the fraction, so the
    sample depends only on the seed and the row, never on partitioning or task order.
    """
    df = ParquetSource(spark, source_dir).read("product_transactions")
    return df.withColumn("status_norm", normalized_status()).where(
        keep_with_probability(F.col("id"), settings.sample_fraction, settings.sample_seed)
    )


def even_read_ranges(spark: SparkSession, source_dir: str, connections: int = 16) -> DataFrame:
    """Ranges of customers that split the checkouts evenly between connections, each with the rows that reading it gives."""
    checkouts = ParquetSource(spark, source_dir).read("product_transactions")
    parts = read_in_ranges(checkouts, "user_id", even_ranges(checkouts, "user_id", connections))
    return parts.groupBy("range_no").agg(
        F.min("user_id").alias("first_user_id"), F.max("user_id").alias("last_user_id"), F.count(F.lit(1)).alias("row_count")
    )


# Reference SQL (DuckDB, over views named after the source tables) for the jobs above, at the
# default settings; the tests compare each job with it.
_W = "TIMESTAMP '2026-03-01 00:00:00'"

SOURCE_TABLE_SCAN_SQL = "SELECT * FROM product_transactions"
USERS_CREATED_SINCE_SQL = f"SELECT * FROM users WHERE created_at >= {_W}"
CHECKOUTS_UPDATED_SINCE_SQL = f"SELECT * FROM product_transactions WHERE updated_at >= {_W}"
LIVE_EVENTS_SQL = "SELECT * FROM ticketed_events WHERE deleted_at IS NULL"
USERS_CHANGE_FILTER_SQL = (
    f"SELECT * FROM users WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL"
)
CHECKOUTS_INCREMENTAL_SQL = f"SELECT * FROM product_transactions WHERE created_at >= {_W} OR updated_at >= {_W}"
PURCHASES_BOOTSTRAP_SQL = "SELECT * FROM event_transactions WHERE created_at >= TIMESTAMP '2026-06-11 00:00:00'"
CHANGED_MODE_COUNTS_SQL = f"""
SELECT 'users' AS table_name, count(*) AS rows_selected FROM users
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at >= {_W}
UNION ALL SELECT 'user_addresses', count(*) FROM user_addresses
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at >= {_W}
UNION ALL SELECT 'products', count(*) FROM products
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at >= {_W}
UNION ALL SELECT 'product_variants', count(*) FROM product_variants
  WHERE created_at >= {_W} OR updated_at >= {_W}
UNION ALL SELECT 'product_transactions', count(*) FROM product_transactions
  WHERE created_at >= {_W} OR updated_at >= {_W}
UNION ALL SELECT 'cart_items', count(*) FROM cart_items
UNION ALL SELECT 'product_reviews', count(*) FROM product_reviews WHERE created_at >= {_W}
UNION ALL SELECT 'ticketed_events', count(*) FROM ticketed_events
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at >= {_W}
UNION ALL SELECT 'event_prices', count(*) FROM event_prices WHERE updated_at >= {_W} OR deleted_at >= {_W}
UNION ALL SELECT 'event_transactions', count(*) FROM event_transactions WHERE created_at >= {_W}
UNION ALL SELECT 'event_locations', count(*) FROM event_locations WHERE created_at >= {_W} OR deleted_at >= {_W}
"""
EXTRACT_COUNTS_SQL = f"""
SELECT table_name, row_count, row_count = 0 AS skipped FROM (
SELECT 'users' AS table_name, count(*) AS row_count FROM users
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'user_addresses', count(*) FROM user_addresses
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'products', count(*) FROM products
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'product_variants', count(*) FROM product_variants
  WHERE created_at >= {_W} OR updated_at >= {_W}
UNION ALL SELECT 'product_transactions', count(*) FROM product_transactions
  WHERE created_at >= {_W} OR updated_at >= {_W}
UNION ALL SELECT 'cart_items', count(*) FROM cart_items
UNION ALL SELECT 'product_reviews', count(*) FROM product_reviews WHERE created_at >= {_W}
UNION ALL SELECT 'ticketed_events', count(*) FROM ticketed_events
  WHERE created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'event_prices', count(*) FROM event_prices WHERE updated_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'event_transactions', count(*) FROM event_transactions WHERE created_at >= {_W}
UNION ALL SELECT 'event_locations', count(*) FROM event_locations WHERE created_at >= {_W} OR deleted_at IS NULL
)
"""
FULL_TABLE_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*) AS rows_extracted FROM users
UNION ALL SELECT 'user_addresses', count(*) FROM user_addresses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_variants', count(*) FROM product_variants
UNION ALL SELECT 'product_transactions', count(*) FROM product_transactions
UNION ALL SELECT 'cart_items', count(*) FROM cart_items
UNION ALL SELECT 'product_reviews', count(*) FROM product_reviews
UNION ALL SELECT 'ticketed_events', count(*) FROM ticketed_events
UNION ALL SELECT 'event_prices', count(*) FROM event_prices
UNION ALL SELECT 'event_transactions', count(*) FROM event_transactions
UNION ALL SELECT 'event_locations', count(*) FROM event_locations
"""
