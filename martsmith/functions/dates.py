"""Date keys and time-zone-independent timestamp arithmetic.

All timestamps are ``timestamp_ntz`` and are never converted to a time-zone-aware type, so results
are unaffected by the session time zone or daylight saving transitions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    trunc,
    unix_date,
    year,
)

from martsmith.functions.columns import ColumnLike, column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would create a time-zone-aware one."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(date_col: ColumnLike) -> Column:
    """Convert a date column to a yyyymmdd integer key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def date_to_key(value: date) -> int:
    """Convert a Python date to a yyyymmdd integer key, matching :func:`date_key`."""
    return value.year * 10_000 + value.month * 100 + value.day


def key_to_date(key: ColumnLike) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    key = column(key)
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


def month_key(date_col: ColumnLike) -> Column:
    """Convert a date column to a yyyymm integer key."""
    return year(date_col) * 100 + month(date_col)


def epoch_day(timestamp: ColumnLike) -> Column:
    """Return the number of days from 1970-01-01 to the date of ``timestamp``."""
    return unix_date(column(timestamp).cast("date"))


def month_start(timestamp: ColumnLike) -> Column:
    """Return the first day of the month as a date."""
    return trunc(column(timestamp).cast("date"), "month")


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")
