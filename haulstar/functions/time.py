"""Time literals and calendar helpers that do not depend on the Python process's time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def instant(value: datetime | date | str) -> Column:
    """A UTC timestamp literal. Naive datetimes are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", ""))
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = (value - (value.utcoffset() or timedelta(0))).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast(T.TimestampType())


def as_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def month_bounds(year_month: str) -> tuple[Column, Column]:
    """Half-open UTC timestamp range of a ``yyyy-MM`` month, as literals a scan can push down."""
    year, month = (int(p) for p in year_month.split("-"))
    start = datetime(year, month, 1)
    end = datetime(year + (month == 12), month % 12 + 1, 1)
    return instant(start), instant(end)


def in_month(column: str | Column, year_month: str) -> Column:
    """True when the instant falls in the UTC month."""
    c = F.col(column) if isinstance(column, str) else column
    lo, hi = month_bounds(year_month)
    return (c >= lo) & (c < hi)


def day_bounds(day: date) -> tuple[Column, Column]:
    start = datetime(day.year, day.month, day.day)
    return instant(start), instant(start + timedelta(days=1))


def on_day(column: str | Column, day: date) -> Column:
    """True when the instant falls on the UTC date, written as a range so it pushes down."""
    c = F.col(column) if isinstance(column, str) else column
    lo, hi = day_bounds(day)
    return (c >= lo) & (c < hi)


def utc_date(column: str | Column) -> Column:
    """The calendar date of an instant; sessions run in UTC (see ``haulstar.session``)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.to_date(c)
