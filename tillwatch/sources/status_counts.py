"""Status counts: read, place each row at its dated minute, set aside what cannot be placed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import STATUSES
from tillwatch.functions.labels import is_valid_minute_label, minute_bucket, minute_of_label
from tillwatch.sources.schemas import STATUS_COUNTS_SCHEMA
from tillwatch.workspace import read_table

VALID_COLUMNS = ["series_id", "bucket", "minute_of_day", "status", "n", "source", "received_at"]


@dataclass
class SplitCounts:
    """Accepted rows at their dated minute, and rejected rows with a reason."""

    accepted: DataFrame
    rejected: DataFrame


def read_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw status-count table, read with its explicit schema."""
    return read_table(spark, data_dir, "status_counts", STATUS_COUNTS_SCHEMA)


def with_reason(raw: DataFrame) -> DataFrame:
    """Adds ``reason``: 'bad_time' (checked first), 'bad_status', or null for a good row."""
    good_time = is_valid_minute_label(F.col("time"))
    good_status = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    return raw.withColumn(
        "reason",
        F.when(~good_time, F.lit("bad_time")).when(~good_status, F.lit("bad_status")),
    )


def place_rows(raw: DataFrame) -> DataFrame:
    """Rows with a valid label, placed at ``bucket`` and ``minute_of_day``; status is not checked."""
    placed = raw.where(is_valid_minute_label(F.col("time")))
    minute = minute_of_label(F.col("time"))
    return placed.select(
        "series_id",
        minute_bucket(F.col("day"), minute).alias("bucket"),
        minute.alias("minute_of_day"),
        "status",
        F.col("count").alias("n"),
        "source",
        "received_at",
    )


def split_status_counts(raw: DataFrame) -> SplitCounts:
    """Splits raw rows into accepted rows and quarantined rows; together they are the input."""
    tagged = with_reason(raw)
    accepted = place_rows(tagged.where(F.col("reason").isNull()).drop("reason"))
    rejected = tagged.where(F.col("reason").isNotNull())
    return SplitCounts(accepted=accepted.select(*VALID_COLUMNS), rejected=rejected)
