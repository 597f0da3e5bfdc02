"""UTC dates and time buckets, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return F.floor(F.unix_micros(timestamp) / to_micros(bucket_size))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def days_in_lookback(timestamp: str, lookback: timedelta) -> Column:
    """Return the one or two UTC dates in the lookback window (at most one day long) ending at the timestamp."""
    return F.array_distinct(
        F.array(utc_date(subtract_duration(timestamp, lookback)), utc_date(timestamp))
    )


def subtract_duration(timestamp: str, duration: timedelta) -> Column:
    """Subtract a duration from the timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) - to_micros(duration))
