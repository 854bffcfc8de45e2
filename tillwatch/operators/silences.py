"""Stretches without payments, weighed by how busy a terminal usually is at that time of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 1440


def _next_active(active: DataFrame) -> DataFrame:
    """Each active minute with the terminal's next one, null for its last.

    Minutes are followed within their day, and the days of a terminal by their
    first and last minutes, so a busy terminal spreads over tasks.
    """
    in_day = Window.partitionBy("series_id", "day").orderBy("minute")
    within = active.select("series_id", "minute", F.lead("minute").over(in_day).alias("next")).where("next IS NOT NULL")
    days = active.groupBy("series_id", "day").agg(F.min("minute").alias("first"), F.max("minute").alias("minute"))
    following = F.lead("first").over(Window.partitionBy("series_id").orderBy("day"))
    return within.unionByName(days.select("series_id", "minute", following.alias("next")))


def _active_before(minute: Column) -> Column:
    """Active minutes that 60 times as many days would have had before ``minute``, a whole number."""
    hour = F.floor(minute % DAY / 60).cast("int")
    earlier = F.aggregate(F.slice("by_hour", 1, hour), F.lit(0).cast("long"), lambda total, n: total + n)
    of_day = F.aggregate("by_hour", F.lit(0).cast("long"), lambda total, n: total + n)
    return 60 * (F.floor(minute / DAY) * of_day + earlier) + minute % 60 * F.col("by_hour")[hour]


def silences(minutes: DataFrame, until: dt.datetime | None, least_expected: int = 8) -> DataFrame:
    """Silences of at least ``least_expected`` minutes that would usually have had payments.

    ``minutes`` holds ``series_id`` and ``minute`` (minutes since 1970, UTC) of
    every terminal minute with payments, once each.  A terminal's last silence
    lasts through ``until``, the last minute of the series.  A minute counts by
    the share of days on which the terminal was active in its hour of day; the
    shares are added as whole numbers over a common denominator, so a silence of
    exactly the least size is found.
    """
    active = minutes.withColumn("day", F.floor(F.col("minute") / DAY))
    hour = F.floor(F.col("minute") % DAY / 60)
    usual = active.groupBy("series_id").agg(
        F.array(*[F.count_if(hour == h) for h in range(24)]).alias("by_hour"),
        (F.max("day") - F.min("day") + 1).alias("days"),
    )
    end = F.floor(F.unix_seconds(F.lit(until).cast("timestamp")) / 60) + 1
    gaps = _next_active(active).select(
        "series_id", (F.col("minute") + 1).alias("start"), F.coalesce("next", end).alias("stop"), "next"
    )
    # A minute counts for at most one, so shorter silences cannot reach the least size.
    long_enough = gaps.where(F.col("stop") - F.col("start") >= least_expected).join(usual, "series_id")
    expected = _active_before(F.col("stop")) - _active_before(F.col("start"))
    found = long_enough.withColumn("expected", expected).where(F.col("expected") >= 60 * least_expected * F.col("days"))
    return found.select(
        "series_id",
        F.timestamp_seconds(F.col("start") * 60).alias("silent_from"),
        F.timestamp_seconds(F.col("next") * 60).alias("resumed_at"),
        (F.col("stop") - F.col("start")).alias("silent_minutes"),
        (F.col("expected") / (60 * F.col("days"))).alias("expected_minutes"),
    )
