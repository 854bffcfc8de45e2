"""Detectors compared on the same terminal minutes before one replaces the other."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import CHART_FAMILIES
from tillwatch.functions.timeparts import utc_date
from tillwatch.operators import detect
from tillwatch.operators.forest import forest_scorer
from tillwatch.plans.monitoring import series_feature_vectors, series_features
from tillwatch.plans.series import enriched_series, pivot_status_counts
from tillwatch.plans.training import fit_detector, fitted_forest, load_trained_model, next_version, store_model
from tillwatch.sources.models import DetectorModel, load_detector_model
from tillwatch.workspace import cut_lineage

COMPARED = "day date, family string, minutes long, current_flagged long, candidate_flagged long, both_flagged long"


def compare_verdicts(minutes: DataFrame, current: DetectorModel, candidate: DetectorModel) -> DataFrame:
    """Per day and family, how many minutes each of two detectors finds anomalous, and how many both do.

    Both score a minute in the same pass; a day's counts are sums over its
    minutes, so no family is spread into rows before.
    """
    for name, m in (("current", current), ("candidate", candidate)):
        minutes = detect.with_scores(series_features(minutes, m), m, outputs=("fam_anomaly",)).withColumnRenamed("fam_anomaly", name)
        minutes = minutes.drop("features", "model_version")
    families = list(detect.model_families(current))
    sums = []
    for i, family in enumerate(families):
        old, new = F.col("current")[i], F.col("candidate")[i]
        for name, met in (("current", old), ("candidate", new), ("both", old & new)):
            sums.append(F.count_if(met).alias(f"{family}_{name}"))
    days = minutes.groupBy(utc_date(F.col("bucket")).alias("day")).agg(F.count("*").alias("minutes"), *sums)
    counts = lambda f: [F.col(f"{f}_{name}").alias(f"{name}_flagged") for name in ("current", "candidate", "both")]
    return days.select("day", F.inline(F.array(*[F.struct(F.lit(f).alias("family"), "minutes", *counts(f)) for f in families])))


def train_candidate(spark: SparkSession, data_dir: str, earlier: DataFrame, current: DetectorModel, k: int) -> DetectorModel:
    """A detector fitted to the ``earlier`` minutes, stored apart from the current one and loaded from there."""
    version = next_version(spark, data_dir, current.version, "candidate")
    fitted, rows = fit_detector(earlier, current, k, version)
    store_model(spark, data_dir, fitted, rows, "candidate")
    return load_trained_model(spark, data_dir, version, "candidate")


def detector_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-31", k: int = 12) -> DataFrame:
    """Trains a candidate on the minutes before ``cutoff`` (a UTC day) and compares it with the current detector after it.

    The current detector stays in force.  Without earlier minutes there is no
    candidate, and the result is empty.
    """
    current = load_detector_model(spark, data_dir)
    enriched = cut_lineage(enriched_series(pivot_status_counts(spark, data_dir)))
    before = utc_date(F.col("bucket")) < F.lit(_dt.date.fromisoformat(cutoff))
    earlier = enriched.where(before)
    if earlier.isEmpty():
        return spark.createDataFrame([], COMPARED)
    return compare_verdicts(enriched.where(~before), current, train_candidate(spark, data_dir, earlier, current, k))


def forest_vs_pca_agreement(spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """Per day, how many terminal minutes the monitoring chart marks, how many an isolation forest does, and how many both do."""
    m = load_detector_model(spark, data_dir)
    rows = cut_lineage(series_feature_vectors(spark, data_dir).select("series_id", "bucket", "features"))
    if rows.isEmpty():
        return spark.createDataFrame([], "day date, minutes long, pca_flagged long, forest_flagged long, both_flagged long")
    isolated = forest_scorer(fitted_forest(spark, data_dir, rows).toPandas())(F.col("features"))
    charted = [i for i, family in enumerate(detect.model_families(m)) if family in CHART_FAMILIES]
    scored = detect.with_scores(rows.withColumn("isolated", isolated), m, outputs=("fam_anomaly",))
    pca, forest = F.exists(F.array(*[F.col("fam_anomaly")[i] for i in charted]), lambda a: a), F.col("isolated.score") > limit
    return scored.groupBy(utc_date(F.col("bucket")).alias("day")).agg(
        F.count("*").alias("minutes"),
        F.count_if(pca).alias("pca_flagged"),
        F.count_if(forest).alias("forest_flagged"),
        F.count_if(pca & forest).alias("both_flagged"),
    )
