"""Checkout inputs: hourly reports and single checkout events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import checkout_hour, is_valid_checkout_label
from tillwatch.sources.schemas import CHECKOUT_EVENTS_SCHEMA, CHECKOUTS_SCHEMA
from tillwatch.workspace import read_table

REPORT_COLUMNS = [
    "series_id",
    "day",
    "hour",
    "time",
    "today",
    "yesterday",
    "same_day_last_week",
    "avg_last_week",
    "avg_last_month",
]


@dataclass
class SplitReports:
    accepted: DataFrame
    rejected: DataFrame


def read_checkout_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkouts", CHECKOUTS_SCHEMA)


def read_checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkout_events", CHECKOUT_EVENTS_SCHEMA)


def split_reports(raw: DataFrame) -> SplitReports:
    """Accepted report rows (resent reports once) and rejected rows with a reason.

    A row is rejected with 'bad_time' when its label is not exactly ``HHh``,
    else with 'bad_count' when today, yesterday or same_day_last_week is
    negative.  Copies of a (series, day, hour) row are collapsed by an
    aggregate that combines map-side, so a terminal whose reports arrive many
    times costs little shuffle.
    """
    negative = (F.col("today") < 0) | (F.col("yesterday") < 0) | (F.col("same_day_last_week") < 0)
    tagged = raw.withColumn(
        "reason",
        F.when(~is_valid_checkout_label(F.col("time")), F.lit("bad_time")).when(
            F.coalesce(negative, F.lit(False)), F.lit("bad_count")
        ),
    )
    good = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["series_id", "day", "time"])
    accepted = good.select(*[checkout_hour(F.col("time")).alias("hour") if c == "hour" else F.col(c) for c in REPORT_COLUMNS])
    return SplitReports(accepted=accepted, rejected=tagged.where(F.col("reason").isNotNull()))
