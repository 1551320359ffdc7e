"""The hourly warehouse refresh: extract every source table at the stored watermark, build
dimensions and sales facts, load the warehouse, then advance the watermark.

Order of a run:

1. check the source schemas; stop before any write when a column is missing;
2. take the watermark from the store (first run: ``clock - lookback``);
3. extract each table and stage it under the run's batch id, counting rows on the way (the
   lookup-only tables are just counted); if every extract is empty, clear the staging and stop
   without writing anything;
4. shape dimensions from the staged extracts and build the facts from the staged checkouts
   and purchases joined to the *whole* lookup tables (``lookups="full"``), so a new sale of an
   unchanged variant is not lost; ``lookups="extracted"`` joins the extracts instead;
5. merge dimensions and copied tables by id, and then replace fact rows per transaction id, so
   that no sale is loaded before the rows it refers to;
6. store the run's clock as the new watermark, only after every load has succeeded.

A run that stops early leaves the watermark where it was, so the next run redoes the same
delta. Every load is idempotent (upserts and group replacement), and each run reads only the
staged copies it wrote itself, so the rerun leaves the warehouse as one clean run would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import dimensions as dims
from tidewater.operators import facts
from tidewater.plans.parallel import run_concurrently
from tidewater.plans.settings import DEFAULT_SETTINGS, RunSettings
from tidewater.session import new_scratch_dir
from tidewater.sinks.loads import Warehouse, load_batch
from tidewater.sinks.staging import StagedBatch, StagingArea, written_once
from tidewater.sources.extract import extract_table
from tidewater.sources.schema_check import require_valid_sources
from tidewater.sources.tables import SOURCE_TABLES, ParquetSource, Source
from tidewater.sources.watermark import DEFAULT_LOOKBACK, WatermarkStore, resolve_watermark

# (warehouse table, how it is loaded, on_duplicate) in load order. Dimensions and copies are
# merged by id; a customer id extracted in several versions replaces its rows as a group, so a
# rerun of the same delta leaves the table as it was. Facts replace all rows of a transaction.
LOADS = (
    ("users", "upsert", "replace"),
    ("user_addresses", "upsert", "replace"),
    ("products", "upsert", "replace"),
    ("ticketed_events", "upsert", "replace"),
    ("product_reviews", "upsert", "replace"),
    ("event_prices", "upsert", "replace"),
    ("event_locations", "upsert", "replace"),
    ("product_transactions", "replace_groups", None),
    ("event_transactions", "replace_groups", None),
)
LOADED_TABLES = tuple(name for name, _, _ in LOADS)
LOOKUP_ONLY_TABLES = ("cart_items", "product_variants")
_VERSION_ORDER = ["updated_at", "created_at"]


@dataclass
class RefreshResult:
    ran: bool
    watermark: datetime | None
    new_watermark: datetime | None
    extracted: dict[str, int] = field(default_factory=dict)
    loaded: list[str] = field(default_factory=list)


def _batch_id(watermark: datetime | None) -> str:
    return "full" if watermark is None else watermark.strftime("%Y%m%dT%H%M%S%f")


def build_outputs(
    extracts: dict[str, DataFrame], source: Source, lookups: str = "full"
) -> dict[str, DataFrame]:
    """Warehouse batches from the (staged) extracts of the non-empty tables."""

    def lookup(name: str) -> DataFrame:
        if lookups == "full":
            return source.read(name)
        if lookups == "extracted":
            return extracts[name] if name in extracts else source.read(name).limit(0)
        raise ValueError(f"unknown lookups {lookups!r}")

    out: dict[str, DataFrame] = {}
    shapes = {
        "users": dims.shape_users,
        "user_addresses": dims.shape_user_addresses,
        "products": dims.shape_products,
        "ticketed_events": dims.shape_events,
    }
    for name, shape in shapes.items():
        if name in extracts:
            out[name] = shape(extracts[name])
    for name in ("product_reviews", "event_prices", "event_locations"):
        if name in extracts:
            out[name] = extracts[name]
    if "product_transactions" in extracts:
        out["product_transactions"] = facts.product_sales_fact(
            extracts["product_transactions"], lookup("cart_items"), lookup("product_variants"), lookup("products")
        )
    if "event_transactions" in extracts:
        out["event_transactions"] = facts.ticket_sales_fact(
            extracts["event_transactions"], lookup("event_prices"), lookup("ticketed_events")
        )
    return out


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse,
    staging: StagingArea,
    store: WatermarkStore,
    clock: datetime,
    lookback: timedelta | None = DEFAULT_LOOKBACK,
    mode: str = "reference",
    lookups: str = "full",
    on_loaded: Callable[[str], None] | None = None,
    parallelism: int = 4,
) -> RefreshResult:
    """Run the whole job once. ``clock`` is the run's start time (UTC, zone-less); it becomes
    the stored watermark when every load has succeeded. ``on_loaded`` is called with each
    table name right after its load (for progress reporting).

    Up to ``parallelism`` stagings, then loads of dimensions and copies, then loads of facts are
    submitted at once; Spark shares the cluster between them. When one fails, loads not yet
    started are cancelled, the error is raised and the watermark stays.
    """
    require_valid_sources(source, list(SOURCE_TABLES))
    watermark = resolve_watermark(store, clock, lookback)
    batch_id = _batch_id(watermark)

    # Cart items and variants are only lookups: with full lookups their extract is counted
    # (a scan of the audit columns) but never copied, which matters for the largest table.
    lookup_only = set(LOOKUP_ONLY_TABLES) if lookups == "full" else set()

    def extract(name: str):
        df = extract_table(source, name, watermark, mode)
        if name in lookup_only:
            return df.agg(F.count(F.lit(1))).first()[0]
        return staging.stage(df, name, batch_id)

    results = run_concurrently({name: (lambda n=name: extract(n)) for name in SOURCE_TABLES}, parallelism)
    staged: dict[str, StagedBatch] = {n: r for n, r in results.items() if n not in lookup_only}
    counts = {n: (int(r) if n in lookup_only else r.rows) for n, r in results.items()}
    extracts = {name: staged[name].read() for name in staged if counts[name] > 0}
    if not any(counts.values()):
        for batch in staged.values():
            batch.clear()
        return RefreshResult(False, watermark, None, counts)
    outputs = build_outputs(extracts, source, lookups)

    def load(name: str, how: str, on_duplicate: str | None) -> str:
        # Facts are joined once and stored; the other batches only pick columns of what is staged already.
        batch, remove = written_once(outputs[name]) if how == "replace_groups" else (outputs[name], None)
        load_batch(warehouse.table(name), batch, "id", how, on_duplicate or "error", _VERSION_ORDER)
        if remove:
            remove()
        if on_loaded is not None:
            on_loaded(name)
        return name

    done: dict[str, object] = {}
    for facts_turn in (False, True):
        tables = [load_of for load_of in LOADS if load_of[0] in outputs and (load_of[1] == "replace_groups") == facts_turn]
        done |= run_concurrently({name: (lambda n=name, h=how, d=dup: load(n, h, d)) for name, how, dup in tables}, parallelism)
    store.write(clock)
    for batch in staged.values():
        batch.clear()
    return RefreshResult(True, watermark, clock, counts, [n for n, _, _ in LOADS if n in done])


def warehouse_row_counts(spark: SparkSession, warehouse: Warehouse, tables=LOADED_TABLES) -> DataFrame:
    """``(table_name, rows_after)`` for the warehouse tables that exist."""
    parts = []
    for name in tables:
        df = warehouse.read(name)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after"))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows_after bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh_job(spark: SparkSession, source_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One run into an empty warehouse whose store holds the settings' watermark; rows per
    loaded table afterwards."""
    root = new_scratch_dir(spark, "warehouse")
    store = WatermarkStore(spark, f"{root}/watermark")
    store.write(settings.watermark)
    warehouse = Warehouse(spark, f"{root}/tables")
    refresh_warehouse(
        spark, ParquetSource(spark, source_dir), warehouse, StagingArea(spark, f"{root}/staging"), store,
        clock=settings.clock, lookback=settings.lookback,
    )
    return warehouse_row_counts(spark, warehouse)


# Reference SQL (DuckDB, over views named after the source tables): rows per warehouse table
# after one run into an empty warehouse at the default settings.
_W = "TIMESTAMP '2026-03-01 00:00:00'"
_LIVE_OR_CHANGED = f"(created_at >= {_W} OR updated_at >= {_W} OR deleted_at IS NULL)"
WAREHOUSE_ROW_COUNTS_SQL = f"""
SELECT 'users' AS table_name, count(*) AS rows_after FROM users WHERE {_LIVE_OR_CHANGED}
UNION ALL SELECT 'user_addresses', count(*) FROM user_addresses WHERE {_LIVE_OR_CHANGED}
UNION ALL SELECT 'products', count(*) FROM products WHERE {_LIVE_OR_CHANGED}
UNION ALL SELECT 'ticketed_events', count(*) FROM ticketed_events WHERE {_LIVE_OR_CHANGED}
UNION ALL SELECT 'product_reviews', count(*) FROM product_reviews WHERE created_at >= {_W}
UNION ALL SELECT 'event_prices', count(*) FROM event_prices WHERE updated_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'event_locations', count(*) FROM event_locations WHERE created_at >= {_W} OR deleted_at IS NULL
UNION ALL SELECT 'product_transactions', count(*) FROM product_transactions t
  JOIN cart_items c ON t.cart_id = c.cart_id JOIN product_variants v ON c.product_variant_id = v.id
  JOIN products p ON v.product_id = p.id WHERE t.created_at >= {_W} OR t.updated_at >= {_W}
UNION ALL SELECT 'event_transactions', count(*) FROM event_transactions t
  JOIN event_prices e ON t.event_price_id = e.id JOIN ticketed_events ev ON e.event_id = ev.id
  WHERE t.created_at >= {_W}
"""
