"""Source scans, change extraction, the stored watermark and schema checks."""

from tidewater.sources.extract import count_report, extract_report, extract_table, extract_tables
from tidewater.sources.schema_check import (
    REQUIRED_COLUMNS,
    SourceSchemaError,
    require_valid_sources,
    validate_source_schema,
)
from tidewater.sources.tables import SOURCE_TABLES, JdbcSource, ParquetSource, Source, scan_table
from tidewater.sources.watermark import WatermarkStore, bootstrap_watermark, resolve_watermark

__all__ = [
    "REQUIRED_COLUMNS",
    "SOURCE_TABLES",
    "JdbcSource",
    "ParquetSource",
    "Source",
    "SourceSchemaError",
    "WatermarkStore",
    "bootstrap_watermark",
    "count_report",
    "extract_report",
    "extract_table",
    "extract_tables",
    "require_valid_sources",
    "resolve_watermark",
    "scan_table",
    "validate_source_schema",
]
