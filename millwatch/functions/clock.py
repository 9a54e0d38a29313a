"""Arithmetic on ``timestamp_ntz`` values in UTC.

``lit``, ``date_trunc`` and casts convert through the session time zone and give incorrect results around
daylight saving transitions. These expressions avoid that by using interval arithmetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    timestamp_micros,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp(value: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_literal(value: date) -> Column:
    return expr(f"DATE '{value.isoformat()}'")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as a string accepted by windows and watermarks."""
    return f"{duration // _MICROSECOND} microseconds"


def interval(duration: timedelta) -> Column:
    return expr(f"CAST(INTERVAL {format_duration(duration)} AS INTERVAL DAY TO SECOND)")


def interval_to_units(duration: Column, unit: timedelta = _MICROSECOND) -> Column:
    """Return the number of whole units in the interval column ``duration``."""
    return call_function("div", duration, interval(unit))


def epoch_micros(utc_time_col: str) -> Column:
    return interval_to_units(col(utc_time_col) - timestamp(_EPOCH))


def to_instant(utc_time_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(utc_time_col))


def to_utc_time(timestamp_col: str) -> Column:
    return timestamp(_EPOCH) + unix_micros(timestamp_col) * interval(_MICROSECOND)
