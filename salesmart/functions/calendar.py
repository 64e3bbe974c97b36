"""Calendar attributes and time-zone independent time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(col: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = _col(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(col: Column | str) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_col(col), "MMMM")


def day_name(col: Column | str) -> Column:
    """Full English weekday name, e.g. Monday."""
    return F.date_format(_col(col), "EEEE")


def iso_week(col: Column | str) -> Column:
    """ISO-8601 week number (2023-01-01 is week 52, 2024-12-30 is week 1)."""
    return F.weekofyear(_col(col)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def lag_days(day: Column | str, ts: Column | str) -> Column:
    """Whole days from a date at 00:00 UTC to a timestamp, rounded down (may be negative)."""
    start = F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.floor((F.unix_micros(_col(ts)) - start) / F.lit(MICROS_PER_DAY)).cast("int")
