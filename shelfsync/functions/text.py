"""Text clean-up expressions shared by every source.

Exports from store platforms and spreadsheets carry tabs, no-break spaces
and other Unicode white space around values. Spark's ``trim`` removes plain
spaces only, so blank tests and clean-up here strip the full set of
characters that Python's ``str.strip()`` treats as white space. All helpers
return JVM-side column expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts: ASCII controls TAB..CR,
# the file/group/record/unit separators, space, NEL, NBSP and the Unicode
# space separators, line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values that exports use for "no SKU" in invoice and sheet item columns.
JUNK_SKUS = ("nan", "none", "null", "", "#", "no.", "#ref!")

# Gender letters that warehouse SKUs sometimes carry in front of the store SKU,
# in the order the fuzzy matcher tries them.
GENDER_PREFIXES = ("m", "w", "u", "k")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (as Python ``str.strip`` sees it) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True when the value is null or only white space."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def sku_norm(c: str | Column, null_as: str | None = "nan") -> Column:
    """Matching key of a SKU: lower-case, only ASCII letters and digits kept.

    'MAP-WAV080_BGRN_XS' -> 'mapwav080bgrnxs'. A null SKU becomes ``null_as``
    (the text 'nan' by default, so that null-SKU rows group together the way
    spreadsheet exports show them).
    """
    col = _col(c)
    if null_as is not None:
        col = F.coalesce(col, F.lit(null_as))
    return F.regexp_replace(F.lower(col), r"[^a-z0-9]", "")


def sku_key(c: str | Column) -> Column:
    """Upper-cased, stripped SKU used to match purchase-order and order lines."""
    return F.upper(strip_ws(c))


def first_chars(c: str | Column, n: int) -> Column:
    return F.substring(_col(c), 1, n)


def with_thousands(c: str | Column) -> Column:
    """Whole number with thousands commas: 1234 -> '1,234'."""
    return F.format_string("%,d", _col(c).cast("bigint"))


def signed_thousands(c: str | Column) -> Column:
    """Signed whole number with thousands commas: 12345 -> '+12,345'."""
    return F.format_string("%+,d", _col(c).cast("bigint"))


def dash_if_null(c: str | Column) -> Column:
    """Show missing text as an em dash; empty text stays empty."""
    return F.coalesce(_col(c), F.lit("—"))


def dash_if_empty(c: str | Column) -> Column:
    """Show missing or empty text as an em dash."""
    col = _col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit("—")).otherwise(col)
