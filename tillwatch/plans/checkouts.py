"""Checkout jobs: reports against their baselines, and baselines rebuilt from single sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numeric import pct_change
from tillwatch.functions.timeparts import utc_date
from tillwatch.operators import checkouts as ops
from tillwatch.operators.series import status_sums
from tillwatch.plans.series import placed_counts
from tillwatch.sources.checkouts import read_checkout_events, read_checkout_reports, split_reports
from tillwatch.sources.sinks import replace_table
from tillwatch.workspace import cut_lineage, table_dir


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted report rows, one per terminal, day and hour."""
    return split_reports(read_checkout_reports(spark, data_dir)).accepted


def read_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the hourly reports with an explicit schema; unreadable rows go to the quarantine."""
    split = split_reports(read_checkout_reports(spark, data_dir))
    replace_table(split.rejected, table_dir(spark, data_dir, "checkouts_quarantine"))
    return split.accepted


def checkout_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per terminal, day and hour from single checkouts, zero-sale hours filled in."""
    return ops.hour_counts(read_checkout_events(spark, data_dir))


def checkout_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, day and hour: today with yesterday, last week's same day and 7/28-day means."""
    return ops.baselines(checkout_hour_counts(spark, data_dir))


def checkout_pct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of each reported hour against each supplied baseline."""
    return ops.pct_changes(reports(spark, data_dir))


def checkout_hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of each reported hour against the hour before it."""
    return ops.hour_over_hour(reports(spark, data_dir))


def checkout_baseline_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and report day, the correlations of today and the four baselines."""
    return ops.baseline_correlations(reports(spark, data_dir))


def checkout_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual sales level and spread by hour of day for each terminal."""
    return ops.hourly_profile(reports(spark, data_dir))


def checkout_anomalies(spark: SparkSession, data_dir: str, min_baseline: float = 5.0, drop_pct: float = -80.0) -> DataFrame:
    """Reported hours whose sales collapse against the monthly baseline, grouped into runs."""
    return ops.anomalies(reports(spark, data_dir), min_baseline, drop_pct)


def checkout_outage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of collapsed sales hours with the terminal's transactions in them.

    Customers who stay away leave no transactions; failing payments leave
    denied or failed ones.
    """
    placed = placed_counts(spark, data_dir)
    hour = (F.col("minute_of_day") / 60).cast("int").alias("hour")
    hourly = cut_lineage(placed.groupBy("series_id", utc_date(F.col("bucket")).alias("day"), hour).agg(*status_sums()))
    return ops.outage_causes(checkout_anomalies(spark, data_dir), hourly)


def report_table(accepted: DataFrame, min_baseline: float = 5.0, drop_pct: float = -80.0) -> DataFrame:
    """Every accepted report hour with its four changes and the anomaly mark."""
    changes = accepted.select(
        "series_id",
        "day",
        "hour",
        "today",
        "avg_last_month",
        *[pct_change(F.col("today"), F.col(b)).alias(f"pct_vs_{b}") for b in ops.BASELINES],
    )
    return changes.withColumn("is_anomaly", ops.anomaly_flag(min_baseline, drop_pct)).drop("avg_last_month")


def checkout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks reported hours that break the trend; writes the report table partitioned by day."""
    split = split_reports(read_checkout_reports(spark, data_dir))
    replace_table(split.rejected, table_dir(spark, data_dir, "checkouts_quarantine"))
    out = report_table(split.accepted)
    return replace_table(out, table_dir(spark, data_dir, "checkout_report"), ["day"]).select(*out.columns)


def checkout_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baselines rebuilt from single sales, with changes and collapse flags; written by day."""
    base = ops.baselines(ops.hour_counts(read_checkout_events(spark, data_dir)))
    out = base.select(
        "series_id",
        "day",
        "hour",
        "today",
        "avg_last_month",
        *[pct_change(F.col("today"), F.col(b)).alias(f"pct_vs_{b}") for b in ops.BASELINES],
    ).withColumn("is_anomaly", ops.anomaly_flag())
    return replace_table(out, table_dir(spark, data_dir, "checkout_event_report"), ["day"]).select(*out.columns)
