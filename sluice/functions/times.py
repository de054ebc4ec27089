"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(ts: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return floor_div(unix_micros(ts), micros(duration))


def period_start(ts: Column, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return timestamp_micros(period_index(ts, duration) * micros(duration))


def utc_date(ts: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def shift_timestamp(ts: Column, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return timestamp_micros(unix_micros(ts) + micros(delta))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)
