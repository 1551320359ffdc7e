"""Change predicates over the audit columns ``created_at``, ``updated_at`` and ``deleted_at``.

The watermark ``W`` is a zone-less ``datetime``. It becomes a literal of the column's own
type, so the comparison is folded into a constant and reaches the Parquet or JDBC scan as a
pushed filter.
"""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CREATED, UPDATED, DELETED = "created_at", "updated_at", "deleted_at"
AUDIT_COLUMNS = (CREATED, UPDATED, DELETED)


def watermark_literal(watermark: datetime, dtype: T.DataType | None = None) -> Column:
    """``watermark`` as a literal comparable with a column of ``dtype``.

    Zone-less columns get a ``timestamp_ntz`` literal; zoned ones read the watermark as UTC,
    independent of the session time zone.
    """
    text = watermark.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(dtype, T.TimestampType):
        return F.lit(text + "+00:00").cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit(watermark.date())
    return F.lit(text).cast("timestamp_ntz")


def _since(df: DataFrame, column: str, watermark: datetime) -> Column:
    return F.col(column) >= watermark_literal(watermark, df.schema[column].dataType)


def audit_columns(df: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in AUDIT_COLUMNS if c in df.columns)


def filter_created_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Rows created at or after ``watermark``; a null ``created_at`` never qualifies."""
    return df.where(_since(df, CREATED, watermark))


def filter_updated_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Rows last edited at or after ``watermark``; a null ``updated_at`` never qualifies."""
    return df.where(_since(df, UPDATED, watermark))


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted (any non-null ``deleted_at`` drops the row)."""
    return df.where(F.col(DELETED).isNull())


def change_predicate(df: DataFrame, watermark: datetime, mode: str = "reference") -> Column | None:
    """The row selection of an incremental run, or ``None`` to keep every row.

    ``mode="reference"``: one predicate per audit column present, ``created_at >= W``,
    ``updated_at >= W``, ``deleted_at IS NULL``, joined with OR. A table with ``deleted_at``
    therefore yields all its live rows on every run, and a soft delete that moves neither
    time past ``W`` is never seen.

    ``mode="changed"``: any present audit column ``>= W``, which also catches soft deletes.
    A table with neither ``created_at`` nor ``updated_at`` keeps every row.
    """
    present = audit_columns(df)
    if mode == "reference":
        preds = [_since(df, c, watermark) for c in (CREATED, UPDATED) if c in present]
        if DELETED in present:
            preds.append(F.col(DELETED).isNull())
    elif mode == "changed":
        if CREATED not in present and UPDATED not in present:
            return None
        preds = [_since(df, c, watermark) for c in present]
    else:
        raise ValueError(f"unknown change mode {mode!r}")
    if not preds:
        return None
    return reduce(operator.or_, preds)


def change_filter(df: DataFrame, watermark: datetime, mode: str = "reference") -> DataFrame:
    """Apply :func:`change_predicate`; a comparison with null counts as false."""
    pred = change_predicate(df, watermark, mode)
    return df if pred is None else df.where(pred)
