"""Date arithmetic on timezone-naive UTC timestamps. All functions are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_literal(moment: datetime) -> Column:
    """Return a naive datetime as a ``timestamp_ntz`` literal; ``lit`` would interpret it in the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same timestamp."""
    return timestamp_literal(datetime.now(timezone.utc).replace(tzinfo=None))


def coalesce_unknown_key(key: Column) -> Column:
    """Replace a null dimension key with the unknown member's key."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def date_key(moment: Column) -> Column:
    """Return the yyyyMMdd key of a date or timestamp, e.g. 20260820 for 20 August 2026."""
    return coalesce_unknown_key(
        F.year(moment) * 10_000 + F.month(moment) * 100 + F.day(moment)
    )


def date_key_to_month(key: Column) -> Column:
    """Convert a date key to a yyyyMM integer, or 0 for an unknown date."""
    return F.zeroifnull((key / 100).cast("int"))


def month_index(moment: Column) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(moment) * 12 + F.month(moment)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(moment: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), moment)


def to_instant(moment: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the timezone-aware timestamp type that watermarks require."""
    return F.timestamp_seconds(epoch_seconds(moment))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    seconds = F.unix_micros(instant).cast("decimal(18,0)") / 1_000_000
    return timestamp_literal(datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, unrounded."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the days between two timestamps truncated to seconds, rounded to two decimals (half away from zero)."""
    seconds = F.floor(epoch_seconds(end)) - F.floor(epoch_seconds(start))
    return F.round(seconds / SECONDS_PER_DAY, 2).cast("double")
