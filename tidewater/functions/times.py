"""Zone-free conversions between zone-less timestamps and instants.

Streaming watermarks and time windows need zoned ``timestamp`` columns, while the source holds
zone-less ``timestamp_ntz`` values (taken as UTC). Casting between the two would apply the
session time zone; these conversions go through microseconds since the epoch instead, so the
result does not depend on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(c: str | Column) -> Column:
    """A zone-less timestamp read as UTC, as a zoned ``timestamp``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), col))


def instant_to_ntz(c: str | Column) -> Column:
    """A zoned ``timestamp`` as the zone-less UTC wall-clock time."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())
