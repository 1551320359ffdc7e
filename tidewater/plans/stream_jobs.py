"""Streaming jobs over a source folder: each runs its stream until the files present have been
processed (``availableNow``) and returns the resulting table, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_scratch_dir
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.tables import ParquetSource
from tidewater.streaming import streams


def streaming_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_scratch_dir(spark, "stream")
    target = VersionedTable(spark, f"{root}/product_transactions")
    streams.run_available(streams.start_checkout_upsert(spark, source_dir, target, f"{root}/checkpoint"))
    return target.read()


def stream_product_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_scratch_dir(spark, "stream")
    src = ParquetSource(spark, source_dir)
    lookups = {name: src.read(name) for name in ("cart_items", "product_variants", "products")}
    output = f"{root}/product_sales_fact"
    streams.run_available(streams.start_product_fact_stream(spark, source_dir, lookups, output, f"{root}/checkpoint"))
    return spark.read.parquet(output)


def stream_event_transactions_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_scratch_dir(spark, "stream")
    output = f"{root}/event_transactions"
    streams.run_available(streams.start_purchase_dedupe(spark, source_dir, output, f"{root}/checkpoint"))
    return streams.purchases_once(spark, output)


def stream_ticket_sales_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_scratch_dir(spark, "stream")
    target = VersionedTable(spark, f"{root}/ticket_sales_hourly")
    streams.run_available(
        streams.start_hourly_ticket_sales(spark, source_dir, target, f"{root}/successful_purchases", f"{root}/checkpoint")
    )
    return target.read()
