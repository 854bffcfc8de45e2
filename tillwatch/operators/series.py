"""From long status counts to one row per terminal and minute.

The pivot is a single hash aggregate keyed by (series_id, bucket) with one
conditional sum per status, so map-side partial aggregation collapses repeated
rows before the shuffle and a busy terminal's rows spread over all reducers
(its buckets differ).  ``DataFrame.pivot`` with a value list would plan an
extra aggregate; the conditional sums give the same result in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.constants import OTHER_SOURCE_PRIORITY, SOURCE_PRIORITY, STATUSES
from tillwatch.functions.labels import is_valid_minute_label, minute_of_label

WIDE_COLUMNS = ["series_id", "bucket", "minute_of_day", *STATUSES]


def status_sums(statuses=STATUSES) -> list:
    """One zero-filled sum of ``n`` per status, counting only rows of exactly that status."""
    return [
        F.coalesce(F.sum(F.when(F.col("status") == s, F.col("n"))), F.lit(0)).cast("long").alias(s)
        for s in statuses
    ]


def pivot_statuses(placed: DataFrame, statuses=STATUSES) -> DataFrame:
    """One row per (series_id, bucket) that has any placed row, with one count column per status.

    ``placed`` holds rows with a valid label (series_id, bucket, minute_of_day,
    status, n).  Rows of an unknown or null status still create their bucket but
    add to no column; null counts add nothing; repeated rows each add.
    """
    return placed.groupBy("series_id", "bucket").agg(
        F.first("minute_of_day").alias("minute_of_day"), *status_sums(statuses)
    ).select("series_id", "bucket", "minute_of_day", *statuses)


def source_priority(source) -> "F.Column":
    """Priority of a feed: feed_a before feed_b before anything else."""
    expr = F.lit(OTHER_SOURCE_PRIORITY)
    for name, rank in sorted(SOURCE_PRIORITY.items(), key=lambda kv: -kv[1]):
        expr = F.when(source == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def combine_sources(placed: DataFrame, statuses=STATUSES) -> DataFrame:
    """Pivot each feed on its own and keep every feed's row, with the feed's priority."""
    return placed.groupBy("series_id", "source", "bucket").agg(
        F.first("minute_of_day").alias("minute_of_day"), *status_sums(statuses)
    ).select(
        "series_id",
        "source",
        source_priority(F.col("source")).alias("priority"),
        "bucket",
        "minute_of_day",
        *statuses,
    )


def first_source_per_minute(per_source: DataFrame, statuses=STATUSES) -> DataFrame:
    """For each terminal minute, the counts of the highest-priority feed that reported it.

    ``min_by`` over (priority) is an ordinary aggregate, so it combines
    map-side; no window has to hold a terminal's rows.
    """
    picked = per_source.groupBy("series_id", "bucket").agg(
        F.min_by(F.struct("source", *statuses), F.col("priority")).alias("kept")
    )
    return picked.select("series_id", "bucket", "kept.source", *[F.col(f"kept.{s}") for s in statuses])


def distinct_time_labels(raw: DataFrame) -> DataFrame:
    """Each valid minute label a terminal reported, with the number of days and rows carrying it."""
    valid = raw.where(is_valid_minute_label(F.col("time")))
    return valid.groupBy("series_id", "time").agg(
        F.first(minute_of_label(F.col("time"))).alias("minute_of_day"),
        F.countDistinct("day").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )


def records_at(wide: DataFrame, minute_of_day: int) -> DataFrame:
    """Every terminal's rows at one minute of day, across all days."""
    return wide.where(F.col("minute_of_day") == F.lit(minute_of_day))


def time_label_parse(raw: DataFrame) -> DataFrame:
    """Every distinct (day, time) pair with its validity and, when valid, bucket, hour and minute."""
    from tillwatch.functions.labels import minute_bucket

    pairs = raw.select("day", "time").distinct()
    valid = is_valid_minute_label(F.col("time"))
    minute = minute_of_label(F.col("time"))
    return pairs.select(
        "day",
        "time",
        valid.alias("valid"),
        F.when(valid, minute_bucket(F.col("day"), minute)).alias("bucket"),
        F.when(valid, F.substring("time", 1, 2).cast("int")).alias("hour"),
        minute.alias("minute_of_day"),
    )


def latest_per_series(df: DataFrame, n: int, order_col: str = "bucket", tie_col: str | None = None) -> DataFrame:
    """The ``n`` rows with the latest ``order_col`` per series, with ``recency`` 1 for the latest.

    A ``row_number() <= n`` filter lets Spark keep only a top-n per series in
    each task before the shuffle (window group limit), so a busy terminal never
    ships all of its rows to one task.
    """
    order = [F.col(order_col).desc()]
    if tie_col:
        order.append(F.col(tie_col).desc())
    w = Window.partitionBy("series_id").orderBy(*order)
    return df.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
