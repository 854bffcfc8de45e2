"""Jobs that turn raw status counts into the per-terminal minute series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import OTHER_STATUSES, ROLLING_COLUMNS, STATUSES
from tillwatch.operators import series as ops
from tillwatch.operators.rolling import rolling_statistics, rolling_sums
from tillwatch.sources.sinks import record_run, replace_table
from tillwatch.sources.status_counts import place_rows, read_status_counts, split_status_counts
from tillwatch.functions.timeparts import utc_date
from tillwatch.workspace import table_dir

KEY = ["series_id", "bucket"]
#: Lines of a compressed file, which one task has to read whole.
RECORDS_PER_FILE = 500_000
ENRICHED_COLUMNS = ["series_id", "bucket", "minute_of_day", *STATUSES, *ROLLING_COLUMNS]


def quarantine_status_counts(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Writes the rejected status-count rows with their reason; returns the quarantine table."""
    raw = raw if raw is not None else read_status_counts(spark, data_dir)
    rejected = split_status_counts(raw).rejected
    return replace_table(rejected, table_dir(spark, data_dir, "status_counts_quarantine"))


def valid_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted status-count rows at their dated minute; rejected rows go to the quarantine.

    Writes the accepted rows and the quarantine (with reason 'bad_time' or
    'bad_status') and records both row counts in the run log.
    """
    raw = read_status_counts(spark, data_dir)
    split = split_status_counts(raw)
    accepted = replace_table(split.accepted, table_dir(spark, data_dir, "status_counts_accepted"))
    rejected = replace_table(split.rejected, table_dir(spark, data_dir, "status_counts_quarantine"))
    record_run(
        spark, data_dir, "valid_status_counts", {"accepted": accepted.count(), "rejected": rejected.count()}
    )
    return accepted


def placed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid minute label, whatever their status."""
    return place_rows(read_status_counts(spark, data_dir))


def pivot_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per terminal and minute with seven zero-filled status columns."""
    return ops.pivot_statuses(placed_counts(spark, data_dir))


def time_label_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (day, time) pair parsed into bucket, hour and minute of day, or nulls."""
    return ops.time_label_parse(read_status_counts(spark, data_dir))


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed pivots stacked, one row per feed and minute, with the feed's priority."""
    return ops.combine_sources(placed_counts(spark, data_dir))


def first_source_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal minute, the counts of the highest-priority feed that reported it."""
    return ops.first_source_per_minute(combine_sources(spark, data_dir))


def distinct_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid minute labels per terminal, with the days and rows carrying each."""
    return ops.distinct_time_labels(read_status_counts(spark, data_dir))


def records_at_minute(spark: SparkSession, data_dir: str, minute_of_day: int = 900) -> DataFrame:
    """Every terminal's series rows at one minute of day (default 15h 00), across all days."""
    return ops.records_at(pivot_status_counts(spark, data_dir), minute_of_day)


def enriched_series(wide: DataFrame) -> DataFrame:
    """The pivoted series with its 30 rolling statistics, in the enriched table's column order."""
    return rolling_statistics(wide).select(*ENRICHED_COLUMNS)


def _rolling_subset(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    enriched = enriched_series(pivot_status_counts(spark, data_dir))
    cols = [c for kind in kinds for c in ROLLING_COLUMNS if c.endswith(kind)]
    return enriched.select(*KEY, *cols)


def rolling_status_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each non-approved status with approvals over each terminal's last 15 rows."""
    return _rolling_subset(spark, data_dir, ("_corr",))


def rolling_status_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving 15-row sum of each non-approved status per terminal."""
    return _rolling_subset(spark, data_dir, ("_cumsum",))


def rolling_status_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving 15-row mean of each non-approved status per terminal."""
    return _rolling_subset(spark, data_dir, ("_avg",))


def rolling_status_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving 15-row minimum and maximum of each non-approved status per terminal."""
    return _rolling_subset(spark, data_dir, ("_min", "_max"))


def denied_share_vs_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal minute, the denied share of transactions and denials against the last 15 rows."""
    from tillwatch.functions.numeric import null_safe_pct

    base = rolling_statistics(pivot_status_counts(spark, data_dir), statuses=("denied",))
    total = sum((F.col(s) for s in STATUSES if s != "backend_reversed"), F.lit(0)).cast("long")
    return base.select(
        *KEY,
        total.alias("total"),
        "denied",
        null_safe_pct(F.col("denied"), total).alias("denied_pct"),
        "denied_roll30_cumsum",
        "denied_roll30_avg",
        (F.col("denied") - F.col("denied_roll30_avg")).alias("denied_vs_avg"),
    )


def status_series_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the enriched series table (7 counts + 30 rolling statistics) partitioned by day.

    Rejected rows are written to the quarantine.  The table is replaced on each
    run, so a rerun over the same input rewrites the same rows.
    """
    raw = read_status_counts(spark, data_dir)
    split = split_status_counts(raw)
    replace_table(split.rejected, table_dir(spark, data_dir, "status_counts_quarantine"))
    enriched = enriched_series(ops.pivot_statuses(place_rows(raw)))
    path = table_dir(spark, data_dir, "enriched_series")
    written = replace_table(enriched.withColumn("day", utc_date(F.col("bucket"))), path, ["day"])
    return written.select(*ENRICHED_COLUMNS)


def encode_records(enriched: DataFrame) -> DataFrame:
    """Each enriched minute as the JSON record a scoring client sends (series, day, label, values)."""
    from tillwatch.functions.labels import minute_label

    record = F.to_json(
        F.struct(
            F.col("series_id"),
            F.date_format(utc_date(F.col("bucket")), "yyyy-MM-dd").alias("day"),
            minute_label(F.col("minute_of_day")).alias("time"),
            *[F.col(s) for s in STATUSES],
            *[F.col(c) for c in ROLLING_COLUMNS],
        )
    )
    return enriched.select(*KEY, record.alias("record"))


def encode_enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialises every enriched terminal minute as a JSON record and writes them as JSON lines.

    The lines are compressed, in files of bounded length, and are the only copy:
    the returned terminal and minute are read from each record.
    """
    from tillwatch.functions.labels import minute_bucket, minute_of_label

    path = table_dir(spark, data_dir, "enriched_records_jsonl")
    lines = encode_records(enriched_series(pivot_status_counts(spark, data_dir))).select("record")
    lines.write.mode("overwrite").options(compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)
    written = spark.read.schema("record string").text(path)
    key = F.from_json("record", "series_id long, day date, time string")
    return written.select("record", key.alias("key")).select(
        "key.series_id", minute_bucket(F.col("key.day"), minute_of_label(F.col("key.time"))).alias("bucket"), "record"
    )
