"""Date expressions: validity of versioned rows, day series and month bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def valid_on(start: Column, end: Column, day, inclusive_end: bool = False) -> Column:
    """A version valid on ``day``: start <= day and (end is NULL or end > day).

    The turnover and rate jobs treat the end date as exclusive; the balance jobs
    and the trial balance treat it as inclusive (``inclusive_end=True``).
    """
    d = as_date(day)
    after = end >= d if inclusive_end else end > d
    return (start <= d) & (end.isNull() | after)


def overlaps(start: Column, end: Column, period_start, period_end) -> Column:
    """A version overlapping [period_start, period_end], end inclusive, NULL end open."""
    return (start <= as_date(period_end)) & (end.isNull() | (end >= as_date(period_start)))


def day_series(start: Column, end: Column) -> Column:
    """An array of every day from start to end, both included; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))) \
        .otherwise(F.array().cast("array<date>"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def previous_month_bounds(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """The month before the month of ``report_date``: (first day, last day)."""
    first_this = report_date.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def to_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
