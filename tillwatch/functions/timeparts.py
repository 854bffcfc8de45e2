"""UTC calendar parts of timestamps, computed from epoch seconds.

Spark's ``to_date`` and ``hour`` follow the session time zone; monitoring days
and hours are UTC whatever the session says, so they are derived here from the
instant itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")).cast("long") / F.lit(1_000_000)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return (F.floor(_seconds(ts) / 3600) % 24).cast("int")


def utc_minute_of_day(ts: Column) -> Column:
    """UTC minute of day (0-1439) of a timestamp."""
    return (F.floor(_seconds(ts) / 60) % 1440).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(_seconds(ts) / 3600) * 3600)


def utc_minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding a timestamp."""
    return F.timestamp_seconds(F.floor(_seconds(ts) / 60) * 60)
