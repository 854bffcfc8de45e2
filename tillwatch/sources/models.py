"""Detector model tables: load and validate the current model, store new versions.

A model is two small tables: one row per model version (components, regression
line) and one row per version and feature position (scaler, PCA mean and
loadings, training error mean and spread).  The current model is the greatest
version.  It is validated with one aggregate before any row reaches the
driver, and only its 87 rows are ever collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.constants import N_FEATURES, feature_family
from tillwatch.sources.schemas import DETECTOR_FEATURES_SCHEMA, DETECTOR_MODELS_SCHEMA
from tillwatch.workspace import read_table


class ModelError(ValueError):
    """The model tables do not describe a complete, consistent detector."""


@dataclass(frozen=True)
class DetectorModel:
    """The parameters of one detector version, ordered by feature position."""

    version: int
    features: tuple[str, ...]
    center: np.ndarray
    scale: np.ndarray
    mu: np.ndarray
    loadings: np.ndarray  # shape (n_features, n_components)
    err_mean: np.ndarray
    err_std: np.ndarray
    n_components: int
    reg_slope: float
    reg_intercept: float

    def family_positions(self) -> dict[str, list[int]]:
        """1-based positions of each family's features, ascending."""
        out: dict[str, list[int]] = {}
        for i, name in enumerate(self.features, start=1):
            out.setdefault(feature_family(name), []).append(i)
        return out


def read_model_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "detector_features", DETECTOR_FEATURES_SCHEMA),
        read_table(spark, data_dir, "detector_models", DETECTOR_MODELS_SCHEMA),
    )


def current_model_rows(features: DataFrame, models: DataFrame, version: int | None = None) -> DataFrame:
    """Rows of the current (or given) version, validated; raises ``ModelError`` otherwise."""
    if version is None:
        top = models.agg(F.max("model_version").alias("v")).first()
        if top is None or top["v"] is None:
            raise ModelError("no model version in the model table")
        version = int(top["v"])
    head = models.where(F.col("model_version") == version).collect()
    if len(head) != 1:
        raise ModelError(f"model version {version} has {len(head)} rows in the model table")
    m = head[0]
    rows = features.where(F.col("model_version") == version)
    check = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("position").alias("positions"),
        F.min("position").alias("lo"),
        F.max("position").alias("hi"),
        F.countDistinct("feature").alias("names"),
        F.sum(F.when(F.coalesce(F.size("loadings"), F.lit(-1)) != m["n_components"], 1).otherwise(0)).alias("bad_loadings"),
    ).first()
    problems = []
    if check["n"] != N_FEATURES:
        problems.append(f"{check['n']} feature rows instead of {N_FEATURES}")
    if check["positions"] != check["n"] or check["lo"] != 1 or check["hi"] != N_FEATURES:
        problems.append(f"positions are not exactly 1 to {N_FEATURES}")
    if check["names"] != check["n"]:
        problems.append("feature names are not distinct")
    if check["bad_loadings"]:
        problems.append(f"{check['bad_loadings']} loadings arrays differ from n_components={m['n_components']}")
    if m["n_components"] is None or m["n_components"] < 1:
        problems.append("n_components is missing or below 1")
    if problems:
        raise ModelError(f"model version {version} is inconsistent: " + "; ".join(problems))
    return rows.select(
        "model_version",
        "position",
        "feature",
        "center",
        F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")).alias("scale"),
        "mu",
        "loadings",
        "err_mean",
        "err_std",
        F.lit(int(m["n_components"])).alias("n_components"),
        F.lit(float(m["reg_slope"])).alias("reg_slope"),
        F.lit(float(m["reg_intercept"])).alias("reg_intercept"),
    )


def load_detector_model(spark: SparkSession, data_dir: str, version: int | None = None) -> DetectorModel:
    """The current (greatest) or given model version as arrays, after validation."""
    features, models = read_model_tables(spark, data_dir)
    return model_from_rows(current_model_rows(features, models, version))


def model_from_rows(rows: DataFrame) -> DetectorModel:
    """Collects a validated version's rows (exactly 87) into a ``DetectorModel``."""
    got = sorted(rows.collect(), key=lambda r: r["position"])
    if len(got) != N_FEATURES:
        raise ModelError(f"expected {N_FEATURES} feature rows, got {len(got)}")
    first = got[0]
    return DetectorModel(
        version=int(first["model_version"]),
        features=tuple(r["feature"] for r in got),
        center=np.array([r["center"] for r in got], dtype=float),
        scale=np.array([r["scale"] for r in got], dtype=float),
        mu=np.array([r["mu"] for r in got], dtype=float),
        loadings=np.array([r["loadings"] for r in got], dtype=float).reshape(N_FEATURES, int(first["n_components"])),
        err_mean=np.array([r["err_mean"] for r in got], dtype=float),
        err_std=np.array([r["err_std"] for r in got], dtype=float),
        n_components=int(first["n_components"]),
        reg_slope=float(first["reg_slope"]),
        reg_intercept=float(first["reg_intercept"]),
    )
