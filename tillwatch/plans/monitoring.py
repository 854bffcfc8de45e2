"""Jobs that score the terminal-minute series and publish the monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import CHART_FAMILIES, FAMILIES, MIX_STATUSES, ROLL_ROWS, STATUSES
from tillwatch.functions.labels import minute_label
from tillwatch.functions.timeparts import utc_date
from tillwatch.operators import detect
from tillwatch.operators import features as feat
from tillwatch.operators.rolling import rolling_sums
from tillwatch.operators.series import latest_per_series, pivot_statuses
from tillwatch.plans.series import enriched_series, pivot_status_counts
from tillwatch.sources.models import DetectorModel, load_detector_model
from tillwatch.sources.sinks import replace_table
from tillwatch.sources.status_counts import place_rows, read_status_counts
from tillwatch.workspace import table_dir

KEY = ["series_id", "bucket"]
VERDICT_COLUMNS = ["series_id", "bucket", "family", "anomaly", "value", "pct", "flagged"]
SCORE_OUTPUTS = ("fam_anomaly", "fam_value", "fam_pct", "fam_flagged", "fam_first")


def series_features(enriched: DataFrame, m: DetectorModel) -> DataFrame:
    """Adds ``model_version`` and the model-ordered ``features`` array to enriched rows."""
    return enriched.withColumn("model_version", F.lit(m.version).cast("long")).withColumn(
        "features", feat.feature_array(list(m.features), m.reg_slope, m.reg_intercept)
    )


def series_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's 87 features in model order for every terminal minute."""
    m = load_detector_model(spark, data_dir)
    enriched = enriched_series(pivot_status_counts(spark, data_dir))
    return series_features(enriched, m).select(*KEY, "model_version", feat.evaluated_apart(F.col("features")).alias("features"))


def denied_squared_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal minute's squared distance from the current denied-on-approved line."""
    m = load_detector_model(spark, data_dir)
    wide = pivot_status_counts(spark, data_dir)
    return wide.select(
        *KEY,
        "approved",
        "denied",
        feat.predicted_denied(m.reg_slope, m.reg_intercept).alias("predicted_denied"),
        feat.denied_sqr_distance(m.reg_slope, m.reg_intercept).alias("denied_sqr_distance"),
    )


def scored_series(enriched: DataFrame, m: DetectorModel) -> DataFrame:
    """Enriched rows with per-family score arrays (``fam_*``), one row per terminal minute."""
    return detect.with_scores(series_features(enriched, m), m, outputs=SCORE_OUTPUTS).drop("features")


def verdicts_of(scored: DataFrame, m: DetectorModel) -> DataFrame:
    """Nine family verdict rows per scored terminal minute."""
    return scored.select(*detect.family_rows(KEY, m)).select(*VERDICT_COLUMNS)


def series_verdicts(spark: SparkSession, data_dir: str, m: DetectorModel | None = None) -> DataFrame:
    """Family verdicts of every terminal minute, computed without writing anything."""
    m = m or load_detector_model(spark, data_dir)
    return verdicts_of(scored_series(enriched_series(pivot_status_counts(spark, data_dir)), m), m)


def series_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every terminal minute and writes the verdict table partitioned by day (replaced on rerun)."""
    m = load_detector_model(spark, data_dir)
    verdicts = series_verdicts(spark, data_dir, m)
    path = table_dir(spark, data_dir, "series_verdicts")
    written = replace_table(verdicts.withColumn("day", utc_date(F.col("bucket"))), path, ["day"])
    return written.select(*VERDICT_COLUMNS)


def annotate(scored: DataFrame, m: DetectorModel) -> DataFrame:
    """Main counts with the chart's five family flags (1 anomalous, 0 not) beside them."""
    fams = list(detect.model_families(m))
    flags = [
        (F.col("fam_anomaly")[fams.index(f)].cast("int") if f in fams else F.lit(0)).alias(f"anomaly_{f}")
        for f in CHART_FAMILIES
    ]
    return scored.select(
        *KEY, minute_label(F.col("minute_of_day")).alias("time"), *MIX_STATUSES, *flags
    )


def annotated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal minute's counts with its verdict flags, as the monitoring chart draws them."""
    m = load_detector_model(spark, data_dir)
    return annotate(scored_series(enriched_series(pivot_status_counts(spark, data_dir)), m), m)


LATEST_COLUMNS = [
    "series_id",
    "bucket",
    "recency",
    "time",
    *MIX_STATUSES,
    *[f"anomaly_{f}" for f in CHART_FAMILIES],
]


def latest_annotated(wide: DataFrame, m: DetectorModel, n: int) -> DataFrame:
    """Each terminal's latest ``n`` minutes with verdict flags.

    Only these minutes and the rows that their rolling frames reach back to are
    scored.  A shorter series keeps all its rows, so its warm-up is the same.
    """
    reached = latest_per_series(wide, n + ROLL_ROWS - 1).drop("recency")
    return latest_per_series(annotate(scored_series(enriched_series(reached), m), m), n).select(*LATEST_COLUMNS)


def latest_rows(spark: SparkSession, data_dir: str, n: int = 120) -> DataFrame:
    """Each terminal's latest ``n`` annotated minutes, recency 1 being the latest."""
    return latest_annotated(pivot_status_counts(spark, data_dir), load_detector_model(spark, data_dir), n)


def status_mix(wide: DataFrame, n: int = 20) -> DataFrame:
    """Per series and status, sums and shares of the four main statuses over the latest ``n`` rows."""
    latest = latest_per_series(wide, n)
    sums = latest.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows_used"), *[F.sum(s).cast("long").alias(s) for s in MIX_STATUSES]
    )
    total = sum((F.col(s) for s in MIX_STATUSES[1:]), F.col(MIX_STATUSES[0]))
    stacked = sums.select(
        "series_id",
        "rows_used",
        total.alias("_total"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("n_sum")) for s in MIX_STATUSES])),
    )
    return stacked.select(
        "series_id",
        "status",
        "rows_used",
        "n_sum",
        F.when(F.col("_total") != 0, F.col("n_sum").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def status_mix_latest(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Shares of approved, denied, reversed and failed over each terminal's latest ``n`` rows."""
    return status_mix(pivot_status_counts(spark, data_dir), n)


def rolling_status_mix(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """As of every terminal minute, sums of the four main statuses over the last ``n`` rows."""
    wide = pivot_status_counts(spark, data_dir).select(*KEY, *MIX_STATUSES)
    out = rolling_sums(wide, MIX_STATUSES, n, suffix=f"_{n}")
    return out.select(*KEY, "rows_in_frame", *[f"{s}_{n}" for s in MIX_STATUSES])


def monitoring_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the latest-minutes table (120 per terminal) and the status-mix table (latest 20)."""
    m = load_detector_model(spark, data_dir)
    wide = pivot_statuses(place_rows(read_status_counts(spark, data_dir)))
    latest = replace_table(latest_annotated(wide, m, 120), table_dir(spark, data_dir, "monitor_latest"))
    replace_table(status_mix(wide, 20), table_dir(spark, data_dir, "monitor_status_mix"))
    return latest


def daily_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, UTC day and family: scored minutes and anomalous minutes."""
    verdicts = series_verdicts(spark, data_dir)
    per_day = verdicts.groupBy("series_id", utc_date(F.col("bucket")).alias("day"), "family").agg(
        F.count(F.lit(1)).alias("minutes"), F.sum(F.col("anomaly").cast("long")).alias("flagged_minutes")
    )
    return per_day.withColumn("flagged_share", F.col("flagged_minutes") / F.col("minutes"))


def approx_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of each terminal's per-minute count, per status.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a busy terminal costs no more than a quiet one.
    """
    wide = pivot_status_counts(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for s in STATUSES:
        aggs.append(F.percentile_approx(s, [0.5, 0.99], accuracy).alias(f"q_{s}"))
    per = wide.groupBy("series_id").agg(*aggs)
    stacked = per.select(
        "series_id",
        "rows",
        F.inline(F.array(*[F.struct(F.lit(s).alias("status"), F.col(f"q_{s}").alias("q")) for s in STATUSES])),
    )
    return stacked.select(
        "series_id", "status", "rows", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p99")
    )


def approx_active_series(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct terminals with accepted rows in each UTC hour (HyperLogLog++)."""
    from tillwatch.functions.timeparts import utc_hour_start
    from tillwatch.sources.status_counts import split_status_counts

    accepted = split_status_counts(read_status_counts(spark, data_dir)).accepted
    return accepted.groupBy(utc_hour_start(F.col("bucket")).alias("hour_start")).agg(
        F.approx_count_distinct("series_id", rsd).alias("active_series")
    )
