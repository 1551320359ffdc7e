"""Warehouse tables, staging areas, CSV transfer and keyed loads."""
from tidewater.sinks.staging import StagedBatch, StagingArea
from tidewater.sinks.versioned import VersionedTable

__all__ = [
    "StagedBatch",
    "StagingArea",
    "VersionedTable",
]
