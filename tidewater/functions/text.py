"""Column expressions for names, statuses, e-mail addresses and phone numbers.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (Java's White_Space property), line breaks included.
_WS = r"\p{IsWhite_Space}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first + ' ' + last`` as stored; null when either part is null (no skipping, no trim)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def strip_space(c: str | Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def normalized_status(c: str | Column = "transaction_status") -> Column:
    """Status trimmed of surrounding white space and lower-cased: 'PAID', 'paid ' -> 'paid'."""
    return F.lower(strip_space(c))


def status_is(value: str, c: str | Column = "transaction_status") -> Column:
    return normalized_status(c) == F.lit(value.lower())


def email_norm(c: str | Column = "email") -> Column:
    """Trimmed, lower-cased e-mail address; null when null or empty after trimming."""
    norm = F.lower(strip_space(c))
    return F.when(norm != F.lit(""), norm)


def phone_norm(c: str | Column = "phone", min_digits: int = 8) -> Column:
    """Digits only; a leading '62' becomes '0'; a leading '8' gets a '0' in front.

    So '0812…', '+62812…' and '812…' agree. Null when fewer than ``min_digits`` digits remain.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    local = F.regexp_replace(F.regexp_replace(digits, r"^62", "0"), r"^8", "08")
    return F.when(F.length(local) >= min_digits, local)


def is_blank(c: str | Column) -> Column:
    """True when the text is null or consists only of white space."""
    col = _col(c)
    return col.isNull() | col.rlike(rf"\A{_WS}*\z")
