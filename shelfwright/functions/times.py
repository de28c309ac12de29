"""Timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting ``seconds``-wide buckets from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    offset_micros = F.lit(seconds).cast("long") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (
        MICROS_PER_SECOND * SECONDS_PER_DAY
    )
