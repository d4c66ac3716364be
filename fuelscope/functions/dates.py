"""Date helpers: Sunday-to-Saturday week numbers, shifts and UTC calendar dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def _days_after_sunday(anchor: _dt.date) -> int:
    # isoweekday: Monday 1 .. Sunday 7, so Sunday maps to 0 and Saturday to 6.
    return anchor.isoweekday() % 7


def week_index(day: Column, anchor: str | _dt.date = "2018-10-27") -> Column:
    """Number of Sunday week boundaries crossed between ``anchor`` and ``day``.

    Weeks run Sunday to Saturday.  With the default Saturday anchor,
    2018-10-28 (a Sunday) starts week 1 and the anchor itself is week 0.
    """
    a = _as_date(anchor)
    days = F.datediff(day, F.lit(a))
    return F.floor((days + F.lit(_days_after_sunday(a))) / F.lit(7)).cast("long")


def week_first_day(week: Column, anchor: str | _dt.date = "2018-10-27") -> Column:
    """The Sunday that starts ``week`` as numbered by :func:`week_index`."""
    a = _as_date(anchor)
    sunday0 = a - _dt.timedelta(days=_days_after_sunday(a))
    return F.date_add(F.lit(sunday0), (week * F.lit(7)).cast("int"))


def shift_days(day: Column, days: int) -> Column:
    """``day`` moved by a whole number of days (prices are dated a few days later)."""
    return F.date_add(day, days)


def iso_weekday(day: Column) -> Column:
    """Weekday of a date, 1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
