"""Fitting the detector: regression line, scaler, principal components, error thresholds.

All fits are distributed aggregates.  Means and spreads of the 87 array
elements come from one pass, as a row per task and element.  The
scaler and the covariance for PCA come from one pass: per-task matrices of
products, summed by Spark.  Only the final 88 x 88 matrix reaches the driver,
where a symmetric eigendecomposition gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_regression(wide: DataFrame, y: str = "denied", x: str = "approved") -> DataFrame:
    """One row: least-squares slope and intercept of ``y`` on ``x``, and the row count.

    When ``x`` is constant the slope is 0 and the intercept is the mean of ``y``.
    """
    agg = wide.agg(
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("_slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("_intercept"),
        F.avg(F.col(y).cast("double")).alias("_mean_y"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        F.coalesce("_slope", F.lit(0.0)).alias("slope"),
        F.when(F.col("_slope").isNull(), F.col("_mean_y")).otherwise(F.col("_intercept")).alias("intercept"),
        F.col("rows").cast("long").alias("rows"),
    )


def _element_matrix(values: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(values), -1)


def _partial_spreads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's mean, sum of squared distances from it, and extremes of every element of the only column."""
    rows, mean, squares, low, high = 0, 0.0, 0.0, np.inf, -np.inf
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _element_matrix(batch[0])
        n, low, high = len(x), np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        center = x[0] + (x - x[0]).mean(axis=0)
        moved = center - mean
        squares = squares + ((x - center) ** 2).sum(axis=0) + moved**2 * (rows * n / (rows + n))
        mean, rows = mean + moved * (n / (rows + n)), rows + n
    if rows:
        columns = [np.arange(1, len(mean) + 1, dtype=np.int32), np.full(len(mean), rows), mean, squares, low, high]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["position", "rows", "mean", "squares", "low", "high"])


def element_moments(df: DataFrame, col: str, width: int, spread: str = "stddev_pop") -> DataFrame:
    """One row per 1-based position: mean and spread of element ``position`` of array ``col``.

    ``spread`` is ``stddev_pop`` or ``stddev_samp``.  Tasks take whole matrices of
    rows, and Spark joins their means and squares, a row per task and position.
    """
    fewer = {"stddev_pop": 0, "stddev_samp": 1}[spread]
    parts = df.select(col).mapInArrow(_partial_spreads, "position int, rows long, mean double, squares double, low double, high double")
    of_position = Window.partitionBy("position")
    overall = F.sum(F.col("mean") * F.col("rows")).over(of_position) / F.sum("rows").over(of_position)
    joined = parts.withColumn("overall", overall).groupBy("position").agg(
        F.sum("rows").alias("rows"),
        F.first("overall").alias("overall"),
        F.sum(F.col("squares") + F.col("rows") * F.pow(F.col("mean") - F.col("overall"), F.lit(2.0))).alias("squares"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    constant = F.col("low") == F.col("high")
    deviation = F.sqrt(F.when(constant, 0.0).otherwise(F.col("squares")) / (F.col("rows") - fewer))
    positions = df.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("position"))
    return positions.join(joined, "position", "left").select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "position",
        F.when(constant, F.col("low")).otherwise(F.col("overall")).alias("mean"),
        F.when(F.col("rows") > fewer, deviation).alias("spread"),
    )


def fit_scaler(features: DataFrame, names: list[str], col: str = "features") -> DataFrame:
    """Per position: feature, center (mean) and scale (population std, 1 when 0), rows."""
    moments = element_moments(features, col, len(names), "stddev_pop")
    name_of = F.array(*[F.lit(n) for n in names])
    return moments.select(
        "position",
        name_of[F.col("position") - 1].alias("feature"),
        F.col("mean").alias("center"),
        F.when(F.coalesce(F.col("spread"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("spread")).alias("scale"),
        "rows",
    )


@dataclass
class Moments:
    """Of the elements of an array column: their means, population covariance, and which never change."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray
    constant: np.ndarray

    def scale(self) -> np.ndarray:
        """Population standard deviations, 1 for constant elements."""
        return np.where(self.constant, 1.0, np.sqrt(np.diag(self.covariance)))


def _partial_moments(around: np.ndarray):
    """Each task's sums of products of the elements, less ``around``, and of a 1 beside them; and their extremes."""
    width = len(around)

    def partials(batches):
        total, low, high = np.zeros((width + 1, width + 1)), np.full(width, np.inf), np.full(width, -np.inf)
        for batch in batches:
            if batch.num_rows:
                x = _element_matrix(batch[0])
                low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
                x = np.column_stack([x - around, np.ones(len(x))])
                total += x.T @ x
        if total[-1, -1]:
            i, j = np.triu_indices(width + 1)
            extremes = np.arange(width)
            columns = [np.concatenate([i, extremes, extremes]), np.concatenate([j, extremes * 0 - 1, extremes * 0 - 2])]
            columns = [c.astype(np.int32) for c in columns] + [np.concatenate([total[i, j], low, high])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "v"])

    return partials


def moments(df: DataFrame, col: str, around: np.ndarray) -> Moments:
    """The moments of array column ``col`` in one pass, summed across tasks by Spark.

    ``around`` is a guess of the means; the nearer it is, the less is lost to rounding.
    """
    parts = df.select(col).mapInArrow(_partial_moments(around), "i int, j int, v double")
    summed = parts.groupBy("i", "j").agg(F.sum("v").alias("sum"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
    width = len(around)
    if not summed:
        raise ValueError("cannot fit on no rows")
    gram, extremes = np.zeros((width + 1, width + 1)), np.zeros((2, width))
    for r in summed:
        if r["j"] < 0:
            extremes[r["j"]][r["i"]] = r["low"] if r["j"] == -1 else r["high"]
        else:
            gram[r["i"], r["j"]] = gram[r["j"], r["i"]] = r["sum"]
    rows = int(gram[-1, -1])
    offset = gram[-1, :-1] / rows
    constant = extremes[0] == extremes[1]
    covariance = gram[:-1, :-1] / rows - np.outer(offset, offset)
    covariance[constant], covariance[:, constant] = 0, 0
    return Moments(rows, np.where(constant, extremes[0], around + offset), covariance, constant)


def principal_components(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` leading unit eigenvectors (columns) and eigenvalues, in decreasing order.

    Each component's sign makes its largest-magnitude loading positive, the
    lowest position winning a tie.
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    values, vectors = values[order], vectors[:, order]
    for c in range(vectors.shape[1]):
        top = int(np.argmax(np.abs(vectors[:, c])))
        if vectors[top, c] < 0:
            vectors[:, c] = -vectors[:, c]
    return vectors, values
