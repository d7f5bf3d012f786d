"""Pickup-date windows.

A window is two dates, both inclusive. The predicate is written as a
half-open range on the raw timestamp so Parquet can skip row groups with it
(it appears under ``PushedFilters``); a NULL pickup is never in a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.temporal import DateLike, parse_date, parse_window

DEFAULT_START = "2014-03-01"
DEFAULT_END = "2014-03-07"


def _ntz(d: dt.date) -> Column:
    # from text, so no session or process time zone is involved
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_window(start: DateLike, end: DateLike, col: str = "pickup_datetime") -> Column:
    """TRUE when the pickup's calendar date lies in [start, end]."""
    s, e = parse_window(start, end)
    ts = F.col(col)
    return (ts >= _ntz(s)) & (ts < _ntz(e + dt.timedelta(days=1)))


def extract_date_range(trips: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Trips whose pickup date lies in the inclusive window; all columns, repeats kept.
    A start after the end yields no rows with the full schema."""
    return trips.filter(in_window(start, end))


def slice_day(trips: DataFrame, day: DateLike = DEFAULT_START) -> DataFrame:
    """Trips picked up on one calendar day."""
    d = parse_date(day)
    return trips.filter(in_window(d, d))


def window_days(start: DateLike, end: DateLike) -> list[dt.date]:
    """Every calendar day of the window (empty when reversed)."""
    s, e = parse_window(start, end)
    return [s + dt.timedelta(days=n) for n in range((e - s).days + 1)]
