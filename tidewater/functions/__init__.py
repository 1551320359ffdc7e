"""Column expressions shared by the operators."""

from tidewater.functions.predicates import (
    AUDIT_COLUMNS,
    change_filter,
    change_predicate,
    filter_created_since,
    filter_not_deleted,
    filter_updated_since,
    watermark_literal,
)
from tidewater.functions.text import (
    email_norm,
    full_name,
    is_blank,
    normalized_status,
    phone_norm,
    status_is,
    strip_space,
)

__all__ = [
    "AUDIT_COLUMNS",
    "change_filter",
    "change_predicate",
    "email_norm",
    "filter_created_since",
    "filter_not_deleted",
    "filter_updated_since",
    "full_name",
    "is_blank",
    "normalized_status",
    "phone_norm",
    "status_is",
    "strip_space",
    "watermark_literal",
]
