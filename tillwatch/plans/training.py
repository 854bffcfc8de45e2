"""Jobs that fit the detector from the status series and store model versions."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import detect
from tillwatch.operators import fit
from tillwatch.operators.features import evaluated_apart
from tillwatch.operators.forest import fit_forest, forest_scorer
from tillwatch.plans.monitoring import series_feature_vectors, series_features
from tillwatch.plans.series import enriched_series, pivot_status_counts
from tillwatch.sources.models import DetectorModel, current_model_rows, load_detector_model, model_from_rows, read_model_tables
from tillwatch.sources.schemas import DETECTOR_FEATURES_SCHEMA, DETECTOR_MODELS_SCHEMA
from tillwatch.sources.sinks import replace_table, table_exists
from tillwatch.workspace import cut_lineage, table_dir


def fit_denied_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of denied on approved over all terminal minutes, stored as a model table."""
    line = fit.fit_regression(pivot_status_counts(spark, data_dir))
    return replace_table(line, table_dir(spark, data_dir, "model_denied_regression"))


def _series_feature_rows(spark: SparkSession, data_dir: str, m: DetectorModel) -> DataFrame:
    return series_features(enriched_series(pivot_status_counts(spark, data_dir)), m).select("features")


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: mean and population std over all terminal minutes, stored as a model table."""
    m = load_detector_model(spark, data_dir)
    rows = _series_feature_rows(spark, data_dir, m).select(evaluated_apart(F.col("features")).alias("features"))
    scaler = fit.fit_scaler(rows, list(m.features))
    return replace_table(scaler, table_dir(spark, data_dir, "model_scaler"))


def _standardised(rows: DataFrame, m: DetectorModel) -> DataFrame:
    return detect.with_scores(rows, m, outputs=("z",)).select("z")


def components_frame(spark: SparkSession, vectors: np.ndarray, values: np.ndarray, mu: np.ndarray) -> DataFrame:
    """Rows (component, position, loading, mu, variance) of fitted components."""
    rows = [
        (c + 1, j + 1, float(vectors[j, c]), float(mu[j]), float(values[c]))
        for c in range(vectors.shape[1])
        for j in range(vectors.shape[0])
    ]
    return spark.createDataFrame(rows, "component int, position int, loading double, mu double, variance double")


def fit_pca(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Leading ``k`` principal components of the standardised terminal-minute features."""
    m = load_detector_model(spark, data_dir)
    found = fit.moments(_standardised(_series_feature_rows(spark, data_dir, m), m), "z", np.zeros(len(m.features)))
    vectors, values = fit.principal_components(found.covariance, k)
    out = components_frame(spark, vectors, values, found.mean)
    return replace_table(out, table_dir(spark, data_dir, "model_components"))


def error_thresholds(rows: DataFrame, m: DetectorModel) -> DataFrame:
    """Per position: mean and sample std of the reconstruction error over ``rows``."""
    errors = detect.with_scores(rows, m, outputs=("error",)).select("error")
    moments = fit.element_moments(errors, "error", len(m.features), "stddev_samp")
    names = F.array(*[F.lit(n) for n in m.features])
    return moments.select(
        "position",
        names[F.col("position") - 1].alias("feature"),
        F.col("mean").alias("err_mean"),
        F.col("spread").alias("err_std"),
        "rows",
    )


def fit_error_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's error mean and sample std under the current model, stored as a model table."""
    m = load_detector_model(spark, data_dir)
    out = error_thresholds(_series_feature_rows(spark, data_dir, m), m)
    return replace_table(out, table_dir(spark, data_dir, "model_thresholds"))


def fit_detector(enriched: DataFrame, like: DetectorModel, k: int, version: int) -> tuple[DetectorModel, int]:
    """Fits a whole detector to the enriched minutes, with the feature layout of ``like``; also returns the row count.

    After the line of denied on approved, two passes over the minutes suffice:
    one for means, spreads and components, and one for the errors they leave.
    """
    line = fit.fit_regression(enriched).first()
    width = len(like.features)
    base = replace(
        like, version=version, mu=np.zeros(width), err_mean=np.zeros(width), err_std=np.ones(width),
        n_components=k, reg_slope=float(line["slope"]), reg_intercept=float(line["intercept"] or 0.0),
    )
    rows = series_features(enriched, base).select("features")
    found = fit.moments(rows.select(evaluated_apart(F.col("features")).alias("features")), "features", like.center)
    scale = found.scale()
    vectors, _ = fit.principal_components(found.covariance / np.outer(scale, scale), k)
    vectors[found.constant] = 0  # nothing to reconstruct, so their error is exactly 0
    fitted = replace(base, center=found.mean, scale=scale, loadings=vectors)
    thresholds = error_thresholds(rows, fitted).orderBy("position").collect()
    spread = np.array([r["err_std"] or 0.0 for r in thresholds], dtype=float)
    return replace(fitted, err_mean=np.array([r["err_mean"] for r in thresholds], dtype=float), err_std=spread), found.rows


def detector_training(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Fits regression, scaler, components and thresholds and stores them as a new model version.

    The feature layout (names and positions) is the current model's; ``k``
    defaults to its number of components.  The new version (one above the
    greatest given or stored one) is appended to the workspace copies of the model
    tables, which start as copies of the input model tables.  Returns the new
    version's feature rows.
    """
    current = load_detector_model(spark, data_dir)
    enriched = cut_lineage(enriched_series(pivot_status_counts(spark, data_dir)))
    new, rows = fit_detector(enriched, current, k or current.n_components, next_version(spark, data_dir, current.version))
    return store_model(spark, data_dir, new, rows)


def next_version(spark: SparkSession, data_dir: str, current: int, tables: str = "detector") -> int:
    """One above the greatest model version, among the given and the trained ones."""
    path = table_dir(spark, data_dir, f"{tables}_models")
    if not table_exists(spark, path):
        return current + 1
    stored = spark.read.schema(DETECTOR_MODELS_SCHEMA).parquet(path).agg(F.max("model_version")).first()[0]
    return max(current, stored or 0) + 1


def load_trained_model(spark: SparkSession, data_dir: str, version: int | None = None, tables: str = "detector") -> DetectorModel:
    """The latest (or given) stored version, validated; pass it to a scoring job to use it.

    Features that never changed in training have no spread of errors to measure
    by, so the sigma rule leaves them out.
    """
    features = spark.read.schema(DETECTOR_FEATURES_SCHEMA).parquet(table_dir(spark, data_dir, f"{tables}_features"))
    models = spark.read.schema(DETECTOR_MODELS_SCHEMA).parquet(table_dir(spark, data_dir, f"{tables}_models"))
    m = model_from_rows(current_model_rows(features, models, version))
    return replace(m, err_std=np.where(m.err_std == 0, np.inf, m.err_std))


def store_model(spark: SparkSession, data_dir: str, m: DetectorModel, training_rows: int, tables: str = "detector") -> DataFrame:
    """Appends model ``m`` to the workspace tables ``<tables>_features`` and ``<tables>_models``; returns its feature rows."""
    feat_path = table_dir(spark, data_dir, f"{tables}_features")
    model_path = table_dir(spark, data_dir, f"{tables}_models")
    if not table_exists(spark, model_path):
        features, models = read_model_tables(spark, data_dir)
        features.write.mode("overwrite").parquet(feat_path)
        models.write.mode("overwrite").parquet(model_path)
    feature_rows = [
        (m.version, i + 1, m.features[i], float(m.center[i]), float(m.scale[i]), float(m.mu[i]),
         [float(v) for v in m.loadings[i]], float(m.err_mean[i]), float(m.err_std[i]))
        for i in range(len(m.features))
    ]
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    model_row = [(m.version, now, m.n_components, m.reg_slope, m.reg_intercept, int(training_rows))]
    spark.createDataFrame(feature_rows, DETECTOR_FEATURES_SCHEMA).write.mode("append").parquet(feat_path)
    spark.createDataFrame(model_row, DETECTOR_MODELS_SCHEMA).write.mode("append").parquet(model_path)
    return spark.read.schema(DETECTOR_FEATURES_SCHEMA).parquet(feat_path).where(F.col("model_version") == m.version)


def load_detector_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current model's 87 validated feature rows; raises ``ModelError`` on an inconsistent model."""
    features, models = read_model_tables(spark, data_dir)
    return current_model_rows(features, models)


FOREST_TREES = 100
FOREST_SAMPLE = 256


def fitted_forest(spark: SparkSession, data_dir: str, rows: DataFrame, trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE) -> DataFrame:
    """The node table of an isolation forest over ``rows`` (``series_id``, ``bucket``, ``features``), stored as a model table."""
    nodes = fit_forest(rows, ["series_id", "bucket"], trees=trees, sample=sample)
    return replace_table(nodes, table_dir(spark, data_dir, "model_isolation_forest"))


def _forest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(series_feature_vectors(spark, data_dir).select("series_id", "bucket", "features"))


def fit_isolation_forest(spark: SparkSession, data_dir: str, trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE) -> DataFrame:
    """Fits an isolation forest over every terminal minute's features; stores its node table."""
    return fitted_forest(spark, data_dir, _forest_rows(spark, data_dir), trees, sample)


def isolation_forest_scores(spark: SparkSession, data_dir: str, trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE) -> DataFrame:
    """Scores every terminal minute with a forest fitted to all of them, most isolated first.

    The output is range-partitioned by descending score, so the ranking is a distributed sort.
    """
    rows = _forest_rows(spark, data_dir)
    if rows.isEmpty():
        return rows.select("series_id", "bucket", F.lit(0.0).alias("score"), F.lit(0.0).alias("path_length"))
    scorer = forest_scorer(fitted_forest(spark, data_dir, rows, trees, sample).toPandas())
    scored = rows.select("series_id", "bucket", scorer(F.col("features")).alias("s"))
    return scored.select("series_id", "bucket", "s.score", "s.path_length").orderBy(F.col("score").desc(), "series_id", "bucket")
