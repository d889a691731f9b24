"""Calendar expressions. Timestamps carry no zone (timestamp_ntz)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_label(year: Column, month: Column, pattern: str = "yyyy MMM") -> Column:
    """English month label ('2019 Mar', or 'Mar' with pattern 'MMM') from year and month numbers.

    Reports group on the numbers and format afterwards, so the formatter runs once per group
    rather than once per input row.
    """
    return F.date_format(F.make_date(year, month, F.lit(1)), pattern)


def shift_years(ts: Column, years: int) -> Column:
    """Calendar shift by whole years; 29 February maps to 28 February."""
    return F.timestamp_add("YEAR", F.lit(years), ts)


def shift_months(ts: Column, months: int) -> Column:
    """Calendar shift by whole months, clamped to the end of a shorter month."""
    return F.timestamp_add("MONTH", F.lit(months), ts)


def day_diff(start: Column, end: Column) -> Column:
    """Calendar-date boundaries crossed from ``start`` to ``end`` (time of day ignored)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal, so comparisons stay literal and push down into the scan.

    Made from text: a datetime object would become a zoned timestamp first and shift with the
    session's time zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_order_date(orders: DataFrame) -> dt.datetime | None:
    """The latest order_date of a header table (one scalar; only that column is scanned).

    Computed eagerly so that windows anchored on it become literal filters that Parquet can use
    to skip row groups.
    """
    return orders.agg(F.max("order_date")).first()[0]


def resolve_as_of(orders: DataFrame, as_of: dt.datetime | str | None) -> dt.datetime:
    """The given snapshot time, or the latest order date when none is given.

    Without any order date it is the start of 2000, so that reports over an empty header come out
    empty.
    """
    if as_of is None:
        return latest_order_date(orders) or dt.datetime(2000, 1, 1)
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of
