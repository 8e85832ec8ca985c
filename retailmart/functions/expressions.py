"""Scalar column expressions of the mart, all built from JVM-side functions.

Status values are compared exactly: only the lower-case ``refunded`` marks a
refund.  Variants such as ``Refunded`` or ``refunded `` are not refunds, as
in the order system's own mart SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status values with a meaning in the mart.
REFUNDED = "refunded"
SHIPPED = "shipped"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_refund(status: str | Column = "status") -> Column:
    """True for an exact ``refunded`` status, false otherwise (NULL stays false)."""
    return F.coalesce(_col(status) == F.lit(REFUNDED), F.lit(False))


def signed_amount(amount: str | Column = "payment_amount", status: str | Column = "status") -> Column:
    """The payment, negated for a refund; the type stays that of the amount."""
    a = _col(amount)
    return F.when(is_refund(status), -a).otherwise(a)


def normalized_status(status: str | Column = "status") -> Column:
    """``refunded`` becomes ``shipped``; any other value, NULL included, passes."""
    s = _col(status)
    return F.when(is_refund(s), F.lit(SHIPPED)).otherwise(s)


def event_date(ts: str | Column = "date_time") -> Column:
    """The calendar date of a zone-less event time."""
    return _col(ts).cast("date")


def timestamp_at(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_bounds(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    """Half-open timestamp bounds covering the whole days ``start`` to ``end``."""
    return timestamp_at(start), timestamp_at(end + dt.timedelta(days=1))


def in_day(ts: str | Column, start: dt.date, end: dt.date | None = None) -> Column:
    """Event time falls on a day in ``[start, end]``.

    Written as a timestamp range rather than a cast so that Parquet min/max
    statistics can skip row groups.
    """
    lo, hi = day_bounds(start, end or start)
    c = _col(ts)
    return (c >= lo) & (c < hi)


def date_id_of(day: str | Column) -> Column:
    """Calendar key ``yyyymmdd`` as an integer."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(day: str | Column) -> Column:
    """ISO-8601 week number (1 to 53) without its year."""
    return F.weekofyear(_col(day)).cast("int")


def iso_week_year(day: str | Column) -> Column:
    """The ISO week-numbering year, so 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day)).cast("int")
