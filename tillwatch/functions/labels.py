"""Time labels as the terminals write them.

Status counts carry the minute of day as ``HHh MM`` (``13h 07``); checkout
reports carry the hour as ``HHh`` (``13h``).  A label is valid only in exactly
that form: nothing is trimmed, and hours run 00-23, minutes 00-59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact forms of a valid minute label (HHh MM) and hour label (HHh).
MINUTE_LABEL_PATTERN = r"^([01][0-9]|2[0-3])h [0-5][0-9]$"
HOUR_LABEL_PATTERN = r"^([01][0-9]|2[0-3])h$"


def is_valid_minute_label(label: Column) -> Column:
    """True for an exact ``HHh MM`` label, false otherwise (null included)."""
    ok = (F.length(label) == 6) & label.rlike(MINUTE_LABEL_PATTERN)
    return F.coalesce(ok, F.lit(False))


def is_valid_checkout_label(label: Column) -> Column:
    """True for an exact ``HHh`` label, false otherwise (null included)."""
    ok = (F.length(label) == 3) & label.rlike(HOUR_LABEL_PATTERN)
    return F.coalesce(ok, F.lit(False))


def hour_of_label(label: Column) -> Column:
    """Hour of a valid label (its first two digits); null for an invalid one."""
    return F.when(is_valid_minute_label(label), F.substring(label, 1, 2).cast("int"))


def minute_of_label(label: Column) -> Column:
    """Minute of day, 60 * hour + minute, of a valid label; null otherwise."""
    return F.when(
        is_valid_minute_label(label),
        F.substring(label, 1, 2).cast("int") * 60 + F.substring(label, 5, 2).cast("int"),
    )


def minute_bucket(day: Column, minute_of_day: Column) -> Column:
    """UTC timestamp of a minute of day on a date, independent of the session time zone."""
    seconds = F.unix_date(day).cast("long") * 86400 + minute_of_day.cast("long") * 60
    return F.timestamp_seconds(seconds)


def minute_label(minute_of_day: Column) -> Column:
    """The ``HHh MM`` label of a minute of day."""
    return F.format_string(
        "%02dh %02d", F.floor(minute_of_day / 60).cast("int"), (minute_of_day % 60).cast("int")
    )


def checkout_hour(label: Column) -> Column:
    """Hour number of a valid ``HHh`` checkout label; null otherwise."""
    return F.when(is_valid_checkout_label(label), F.substring(label, 1, 2).cast("int"))
