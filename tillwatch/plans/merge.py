"""Merging late status counts into an already built enriched series table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import ROLL_ROWS, STATUSES
from tillwatch.functions.timeparts import utc_date
from tillwatch.operators.rolling import rolling_statistics
from tillwatch.operators.series import latest_per_series, pivot_statuses
from tillwatch.plans.series import ENRICHED_COLUMNS, enriched_series
from tillwatch.sources.sinks import record_run, replace_partitions, replace_table, table_exists
from tillwatch.sources.status_counts import place_rows, read_status_counts, split_status_counts
from tillwatch.workspace import cut_lineage, table_dir

KEY = ["series_id", "bucket"]


def merge_late_rows(table: DataFrame, raw: DataFrame, late_raw: DataFrame) -> DataFrame:
    """Recomputed enriched rows for every terminal touched by ``late_raw`` (from its first late minute on).

    The minutes from there on are counted again from all raw rows, so merging
    the same rows twice changes nothing.  The table's 14 rows before them serve
    as frame context (all of them when there are fewer, which keeps warm-up
    exact).  Other terminals and earlier minutes are untouched.
    """
    first = cut_lineage(place_rows(late_raw).groupBy("series_id").agg(F.min("bucket").alias("_from")))
    counted = pivot_statuses(place_rows(raw).join(first, "series_id").where(F.col("bucket") >= F.col("_from")).drop("_from"))
    columns = ["series_id", "bucket", "minute_of_day", *STATUSES]
    halo = latest_per_series(table.join(first, "series_id").where(F.col("bucket") < F.col("_from")).select(*columns), ROLL_ROWS - 1).drop("recency")
    recomputed = rolling_statistics(
        halo.withColumn("_halo", F.lit(True)).unionByName(counted.select(*columns).withColumn("_halo", F.lit(False)))
    )
    return recomputed.where(~F.col("_halo")).select(*ENRICHED_COLUMNS)


def late_count_merge(spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01 00:00:00") -> DataFrame:
    """Upserts status counts that the enriched series table does not hold yet.

    On the first run the table is built from rows received up to ``cutoff`` (UTC).
    The rows in the table are recorded, copies included, and every other row of
    the input is late, whenever it was received.  Each run counts the touched
    minutes again from the raw rows and rewrites only the day partitions that
    hold them.  The result is that of a full build, however often, with whatever
    cutoff, and after whatever stop it is run, also when the input has grown.
    """
    moment = _dt.datetime.fromisoformat(cutoff).replace(tzinfo=_dt.timezone.utc)
    path, merged_path = table_dir(spark, data_dir, "merged_series"), table_dir(spark, data_dir, "merged_series_rows")
    raw = read_status_counts(spark, data_dir)
    if not table_exists(spark, path):
        early = raw.where(F.col("received_at") <= F.timestamp_seconds(F.lit(int(moment.timestamp()))))
        base = enriched_series(pivot_statuses(place_rows(early)))
        replace_table(base.withColumn("day", utc_date(F.col("bucket"))), path, ["day"])
        replace_table(early, merged_path)
    merged = spark.read.schema(raw.schema).parquet(merged_path) if table_exists(spark, merged_path) else raw.limit(0)
    late = cut_lineage(raw.exceptAll(merged))
    replace_table(split_status_counts(raw).rejected, table_dir(spark, data_dir, "merged_series_quarantine"))
    table = spark.read.parquet(path)
    if late.isEmpty():
        return table.select(*ENRICHED_COLUMNS)
    recomputed = cut_lineage(merge_late_rows(table.select(*ENRICHED_COLUMNS), raw, late).withColumn("day", utc_date(F.col("bucket"))))
    days = recomputed.select("day").distinct()
    kept = table.join(days, "day", "left_semi").join(recomputed.select(*KEY), KEY, "left_anti")
    new_partitions = cut_lineage(kept.select(*ENRICHED_COLUMNS, "day").unionByName(recomputed.select(*ENRICHED_COLUMNS, "day")))
    replace_partitions(new_partitions, path, ["day"])
    late.write.mode("append").parquet(merged_path)  # after the table: rows of a stopped run are late again
    record_run(spark, data_dir, "late_count_merge", {"late_rows": late.count(), "rewritten_rows": new_partitions.count()})
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)
