"""The once-a-day entry point and the append-only request verdict history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import ROLL_ROWS
from tillwatch.functions.timeparts import utc_date
from tillwatch.operators import detect
from tillwatch.operators.rolling import rolling_statistics
from tillwatch.operators.series import latest_per_series, pivot_statuses
from tillwatch.plans.monitoring import LATEST_COLUMNS, VERDICT_COLUMNS, annotate, scored_series, status_mix, verdicts_of
from tillwatch.plans.incidents import terminal_warnings
from tillwatch.plans.requests import records, with_features
from tillwatch.plans.series import ENRICHED_COLUMNS
from tillwatch.sources.models import load_detector_model
from tillwatch.sources.sinks import append_outbox, replace_day, replace_table, table_exists
from tillwatch.sources.status_counts import place_rows, read_status_counts, split_status_counts
from tillwatch.workspace import cut_lineage, table_dir

# Latest rows per terminal in the monitoring table, and in the status mix.
LATEST_ROWS, MIX_ROWS = 120, 20


def daily_monitoring_run(spark: SparkSession, data_dir: str, day: str = "2025-03-20") -> DataFrame:
    """Builds, scores and publishes one UTC day of terminal minutes.

    Only rows of days up to ``day`` are read (the filter reaches the Parquet
    scan).  Of the earlier days just each terminal's last minutes are kept (a
    per-task top-n before any shuffle), enough for the monitoring table and its
    15-row frames; a terminal with fewer earlier rows keeps them all, so warm-up
    is decided exactly.  Minutes published for later days stay.  Day partitions of the enriched series and
    verdict tables are replaced, the monitoring tables are refreshed, and the
    day's digests are added to the alert outbox once; a rerun is idempotent.
    """
    d = _dt.date.fromisoformat(day)
    m = load_detector_model(spark, data_dir)
    raw = read_status_counts(spark, data_dir).where(F.col("day") <= F.lit(d))
    split = split_status_counts(raw.where(F.col("day") == F.lit(d)))
    replace_day(split.rejected, table_dir(spark, data_dir, "status_counts_quarantine_daily"), d)
    wide = pivot_statuses(place_rows(raw)).withColumn("_day", utc_date(F.col("bucket")))
    prior = latest_per_series(wide.where(F.col("_day") < F.lit(d)), LATEST_ROWS + ROLL_ROWS - 1).drop("recency")
    today = wide.where(F.col("_day") == F.lit(d))
    frame_rows = cut_lineage(prior.unionByName(today).drop("_day"))
    enriched = cut_lineage(rolling_statistics(frame_rows).select(*ENRICHED_COLUMNS))
    of_day = utc_date(F.col("bucket")) == F.lit(d)
    replace_day(enriched.where(of_day), table_dir(spark, data_dir, "enriched_series"), d)
    recent = cut_lineage(scored_series(enriched, m))
    scored = recent.where(of_day)
    verdicts = verdicts_of(scored, m)
    verdict_path = table_dir(spark, data_dir, "series_verdicts")
    replace_day(verdicts, verdict_path, d)

    latest_path = table_dir(spark, data_dir, "monitor_latest")
    annotated = latest_per_series(annotate(recent, m), LATEST_ROWS).drop("recency")
    if table_exists(spark, latest_path):
        previous = spark.read.parquet(latest_path).where(~of_day).drop("recency")
        others = previous.join(annotated.select("series_id", "bucket"), ["series_id", "bucket"], "left_anti")
        annotated = annotated.unionByName(others)
    latest = cut_lineage(latest_per_series(annotated, LATEST_ROWS).select(*LATEST_COLUMNS))
    replace_table(latest, latest_path)
    replace_table(status_mix(latest.drop("recency"), MIX_ROWS), table_dir(spark, data_dir, "monitor_status_mix"))

    append_outbox(spark, table_dir(spark, data_dir, "series_outbox_daily"), terminal_warnings(scored, m))
    return spark.read.schema(verdicts.schema).parquet(f"{verdict_path}/day={day}")


HISTORY_COLUMNS = ["request_id", "family", "series_id", "bucket", "anomaly", "value", "pct", "flagged"]
HISTORY_DDL = "request_id long, family string, series_id long, bucket timestamp, anomaly boolean, value double, pct double, flagged int, day date"


def not_in_history(records: DataFrame, path: str) -> DataFrame:
    """The request records that the verdict history at ``path`` does not hold yet.

    The history is partitioned by the bucket's day, and only the days of these
    records are read from it; their number is bounded by the calendar.
    """
    spark = records.sparkSession
    if not table_exists(spark, path):
        return records
    day = utc_date(F.col("bucket"))
    days = [row[0] for row in records.select(day).distinct().collect()]
    seen = spark.read.schema(HISTORY_DDL).parquet(path).where(F.col("day").isin(days))
    return records.join(seen.select("request_id").distinct(), "request_id", "left_anti")


def append_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the logged requests that are new and appends them to the day-partitioned verdict history."""
    m = load_detector_model(spark, data_dir)
    path = table_dir(spark, data_dir, "request_verdict_history")
    new = with_features(not_in_history(cut_lineage(records(spark, data_dir)), path), m)
    scored = detect.with_scores(new, m, outputs=("fam_anomaly", "fam_value", "fam_pct", "fam_flagged"))
    verdicts = scored.select(*detect.family_rows(["request_id", "series_id", "bucket"], m)).select(*HISTORY_COLUMNS)
    verdicts.withColumn("day", utc_date(F.col("bucket"))).write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(HISTORY_DDL).parquet(path).select(*HISTORY_COLUMNS)
