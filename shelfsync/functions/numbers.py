"""Numeric coercion of text quantities, prices and invoice figures.

Source files hold numbers as text with every kind of dirt ('1,234', ' 12 ',
'7.0', 'n/a', '1d', 'NaN'). Spark's ``try_cast`` is more lenient than the
rules wanted here (it reads '1d' as 1.0 and 'NaN' as NaN), so every value is
first checked against a strict decimal pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsync.functions.text import _col, strip_ws

# Optional minus, digits, optional fraction: the only text read as a number.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# Optional sign and digits: a whole quantity typed into a movement template.
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def qty(c: str | Column) -> Column:
    """Whole quantity from text, truncated toward zero; anything else is 0.

    ' 12 ' -> 12, '7.9' -> 7, '-7.9' -> -7, '1,234' -> 0, 'n/a' -> 0,
    null -> 0. Values beyond the bigint range are 0 as well.
    """
    s = strip_ws(_col(c))
    whole = F.regexp_extract(s, r"^(-?[0-9]+)", 1)
    return F.when(
        s.rlike(DECIMAL_TEXT), F.coalesce(whole.try_cast("bigint"), F.lit(0).cast("bigint"))
    ).otherwise(F.lit(0).cast("bigint"))


def number(c: str | Column) -> Column:
    """Decimal number from text as double; anything else is 0.0."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double")).otherwise(F.lit(0.0))


def whole_or_null(c: str | Column) -> Column:
    """Signed whole number from stripped text, null when not a whole number."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(WHOLE_TEXT), s.try_cast("bigint"))


def invoice_qty(c: str | Column) -> Column:
    """Invoice quantity: commas dropped, read as a number, truncated, at least 1.

    Unreadable or missing values give 1, so an item line always orders
    something.
    """
    s = strip_ws(F.regexp_replace(_col(c), ",", ""))
    v = F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
               s.try_cast("double"))
    t = F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(9.2e18)), v.cast("bigint"))
    return F.coalesce(F.greatest(F.lit(1).cast("bigint"), t), F.lit(1).cast("bigint"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; null when den is 0."""
    return F.when(den != 0, F.lit(100.0) * num / den)


def bround1(c: Column) -> Column:
    """Round half to even to one decimal."""
    return F.bround(c, 1)
