"""Date and time parsing of export text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsync.functions.text import _col

# Order export stamps: 'yyyy-MM-dd HH:mm:ss -0500'.
OFFSET_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def offset_timestamp(c: str | Column) -> Column:
    """Instant of an export stamp with a numeric UTC offset; other forms are null."""
    col = _col(c)
    return F.when(
        col.rlike(OFFSET_TS_TEXT),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def iso_date(c: str | Column) -> Column:
    """Date of strict 'yyyy-MM-dd' text; any other text is null."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end with sub-second precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3.6e9)


def as_utc_datetime(value) -> _dt.datetime:
    """Normalise a parameter (datetime, date or ISO text) to an aware UTC datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_literal(value) -> Column:
    """Timestamp literal of a parameter, independent of the session time zone."""
    v = as_utc_datetime(value)
    return F.to_timestamp(F.lit(v.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")),
                          "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
