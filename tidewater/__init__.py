"""Incremental warehouse loading on Spark.

Extract new, changed and live rows from operational tables through a stored
watermark, shape them into a star schema (customer, address, product and event
dimensions; product and ticket sales facts), and apply them to keyed warehouse
tables with upserts that are safe to rerun, as a batch job or as a stream.

Subpackages:

- ``sources``: table scans (Parquet, JDBC), change extraction, watermark store,
  schema checks.
- ``functions``: column expressions (change predicates, names, normalisation).
- ``operators``: DataFrame-to-DataFrame steps (dimensions, fact joins, merges,
  reports, models).
- ``sinks``: versioned warehouse tables, staging areas, CSV transfer, loads.
- ``plans``: whole jobs that read a source folder and return a result.
- ``streaming``: Structured Streaming variants of the loads.
"""

__version__ = "0.1.0"
