"""Date and duration helpers. Days start at UTC midnight regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Sentinel bounds for open-ended intervals.
MIN_TIMESTAMP = datetime(1900, 1, 1, tzinfo=timezone.utc)
MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=timezone.utc)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    tz_aware = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((tz_aware - _EPOCH) // timedelta(microseconds=1)))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400))


def floor_time(moment: Column | str, step_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``step_micros``, aligned to the epoch (UTC midnight)."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_key(moment: Column | str) -> Column:
    """Return a timestamp's UTC month as a yyyymm integer key."""
    date_col = utc_date(moment)
    return F.year(date_col) * 100 + F.month(date_col)


def date_to_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_key(moment: Column | str) -> Column:
    """Return a timestamp's UTC date as a yyyymmdd integer key."""
    return date_to_key(utc_date(moment))


def week_key(moment: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week as a yyyymmdd integer key."""
    return date_to_key(F.trunc(utc_date(moment), "week"))


def key_to_date(column: str = "date_key") -> Column:
    """Convert a yyyymmdd integer key to a date."""
    return F.expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE
