"""Trouble that single minutes do not show: silent terminals and failures that many terminals share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.constants import SIGMA_K, STATUSES
from tillwatch.functions.timeparts import utc_hour_start
from tillwatch.operators.series import status_sums
from tillwatch.operators.silences import silences
from tillwatch.plans.series import pivot_status_counts, placed_counts
from tillwatch.workspace import cut_lineage


def terminal_silences(spark: SparkSession, data_dir: str, least_expected: int = 8) -> DataFrame:
    """Stretches in which a terminal that is usually busy at that time had no payments at all."""
    payments = sum((F.col(s) for s in STATUSES[1:]), F.col(STATUSES[0]))
    wide = cut_lineage(pivot_status_counts(spark, data_dir).select("series_id", "bucket", (payments > 0).alias("active")))
    until = wide.agg(F.max("bucket")).first()[0]
    active = wide.where("active").select("series_id", F.floor(F.unix_seconds("bucket") / 60).alias("minute"))
    return silences(active, until, least_expected)


def _unusual(value: Column, among: WindowSpec, k: float = SIGMA_K) -> Column:
    """Whether ``value`` lies at least ``k`` sample deviations above the mean of a group that is not all equal."""
    high = value >= F.avg(value).over(among) + k * F.stddev_samp(value).over(among)
    return F.coalesce(high, F.lit(False)) & (F.min(value).over(among) < F.max(value).over(among))


def hourly_failures(hours: DataFrame) -> DataFrame:
    """Per hour, how many terminals failed unusually often, and whether that points to a shared cause.

    ``hours`` has ``total`` and ``failing`` transactions per terminal and hour.
    Each terminal is compared with its own hours, then the hours with each
    other; either group is as large as the calendar has hours.
    """
    rate = F.col("failing") / F.col("total")
    judged = hours.where("total > 0").withColumn("hit", _unusual(rate, Window.partitionBy("series_id")))
    per_hour = judged.groupBy("hour_start").agg(
        F.count("*").alias("terminals"),
        F.count_if("hit").alias("hit_terminals"),
        F.sum("total").alias("total"),
        F.sum("failing").alias("failing"),
    )
    share = F.col("hit_terminals") / F.col("terminals")
    return per_hour.withColumn("shared", (F.col("hit_terminals") >= 2) & _unusual(share, Window.partitionBy(F.lit(0))))


def shared_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which many terminals fail at once, which tells a provider outage from one terminal's trouble."""
    counts = placed_counts(spark, data_dir).groupBy("series_id", utc_hour_start(F.col("bucket")).alias("hour_start")).agg(*status_sums())
    total = sum((F.col(s) for s in STATUSES if s != "backend_reversed"), F.lit(0))
    hours = counts.select("series_id", "hour_start", total.alias("total"), (F.col("denied") + F.col("failed")).alias("failing"))
    return hourly_failures(hours)
