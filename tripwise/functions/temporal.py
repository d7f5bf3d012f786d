"""Calendar functions over zone-less pickup timestamps.

Trip times are ``timestamp_ntz``: no time zone is ever applied, so the date
and hour of a pickup are what the meter recorded, whatever the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def parse_date(value: DateLike) -> dt.date:
    """Parse a ``YYYY-MM-DD`` string (or pass a date through); raises
    ``ValueError`` for anything else, before any data is touched."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.datetime.strptime(value.strip(), "%Y-%m-%d").date()
    raise ValueError(f"not a date: {value!r}")


def parse_window(start: DateLike, end: DateLike) -> tuple[dt.date, dt.date]:
    return parse_date(start), parse_date(end)


def pickup_date(col: str | Column = "pickup_datetime") -> Column:
    """Calendar date of a timestamp (or of an ISO date string)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def truncate_to_day(col: str | Column = "pickup_datetime") -> Column:
    """Midnight of the pickup day, kept zone-less."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def truncate_to_hour(col: str | Column = "pickup_datetime") -> Column:
    """The timestamp cut down to the whole hour, kept zone-less."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def pickup_hour(col: str | Column = "pickup_datetime") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.hour(c).cast("long")


# Part-of-day labels by the first hour they cover: 0-5, 6-11, 12-17, 18-23.
DAYPARTS = (("Night", 0), ("Morning", 6), ("Noon", 12), ("Evening", 18))


def daypart(col: str | Column = "pickup_datetime") -> Column:
    """Part of day of the pickup hour; NULL time gives NULL (no default)."""
    h = F.hour(F.col(col) if isinstance(col, str) else col)
    expr = None
    bounds = [start for _, start in DAYPARTS[1:]] + [24]
    for (label, _), upper in zip(DAYPARTS, bounds):
        cond = h < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``; zone-free for ``timestamp_ntz``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def duration_seconds(start: str | Column = "pickup_datetime", end: str | Column = "dropoff_datetime") -> Column:
    """Exact duration in seconds as a double (negative when reversed)."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def whole_seconds_floor(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")
