"""Isolation forest over feature vectors (Liu, Ting and Zhou, ICDM 2008).

Fitting: every row draws, for each tree, a uniform number from a hash of its
key, the tree id and the seed; a row joins a tree's candidate set when the
number is below ``2 * sample / rows``, and each tree keeps the ``sample``
candidates with the smallest numbers.  Candidates are grouped by tree, so a
group holds about ``2 * sample`` rows whatever the table size, and every tree
is grown in its own task with numpy.  The forest has at most
``trees * (2 * sample - 1)`` nodes, so it is collected once and travels to
the scoring tasks inside the UDF's closure.

Scoring: the anomaly score is ``2 ** (-E[h(x)] / c(n))`` where ``h`` is
the path length to a leaf, extended by ``c(size)`` for the rows a leaf held, and
``n`` the rows a tree was grown from.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

NODE_SCHEMA = StructType(
    [
        StructField("tree", IntegerType()),
        StructField("node", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("threshold", DoubleType()),
        StructField("left", IntegerType()),
        StructField("right", IntegerType()),
        StructField("size", LongType()),
    ]
)

EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _uniform(keys: list[str], tree, seed: int):
    h = F.xxhash64(*[F.col(k) for k in keys], tree, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def _grow_function(sample: int, seed: int, width: int):
    max_depth = int(math.ceil(math.log2(max(sample, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("u", kind="mergesort").head(sample)
        x = np.stack(pdf["features"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, width))
        rng = np.random.default_rng([seed, tree])
        nodes = []

        def node(idx, depth):
            me = len(nodes)
            nodes.append([me, -1, 0.0, -1, -1, len(idx)])
            if depth >= max_depth or len(idx) <= 1:
                return me
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if len(usable) == 0:
                return me
            q = int(rng.choice(usable))
            p = float(rng.uniform(lo[q], hi[q]))
            goes_left = sub[:, q] < p
            nodes[me][1], nodes[me][2] = q, p
            nodes[me][3] = node(idx[goes_left], depth + 1)
            nodes[me][4] = node(idx[~goes_left], depth + 1)
            return me

        node(np.arange(len(x)), 0)
        arr = np.array(nodes, dtype=object)
        return pd.DataFrame(
            {
                "tree": np.full(len(nodes), tree, dtype=np.int32),
                "node": arr[:, 0].astype(np.int32),
                "feature": arr[:, 1].astype(np.int32),
                "threshold": arr[:, 2].astype(float),
                "left": arr[:, 3].astype(np.int32),
                "right": arr[:, 4].astype(np.int32),
                "size": arr[:, 5].astype(np.int64),
            }
        )

    return grow


def fit_forest(rows: DataFrame, keys: list[str], trees: int = 100, sample: int = 256, seed: int = 7, features_col: str = "features") -> DataFrame:
    """Node table of an isolation forest over ``rows`` (one array column of features)."""
    total = rows.count()
    if total == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    width = len(rows.select(features_col).first()[0])
    rate = min(1.0, 2.0 * sample / total)
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    drawn = rows.select(*keys, F.col(features_col).alias("features"), tree_ids).withColumn("u", _uniform(keys, F.col("tree"), seed))
    return drawn.where(F.col("u") < rate).select("tree", "u", "features").groupBy("tree").applyInPandas(
        _grow_function(sample, seed, width), NODE_SCHEMA
    )


def forest_scorer(nodes: pd.DataFrame):
    """An Arrow UDF from a features array to (score, mean path length) under the given forest.

    Paths are measured against those of as many rows as the trees were grown
    from; with a single row nothing is isolated, and all scores are 0.5.
    A leaf is its own child, so all rows go down a tree together.
    """
    trees = []
    for _, t in nodes.sort_values(["tree", "node"]).groupby("tree"):
        feature, own = t["feature"].to_numpy(), np.arange(len(t))
        leaf = feature < 0
        children = np.where(leaf, own, [t["right"], t["left"]])
        depth = np.zeros(len(t))
        for node in own[~leaf]:  # parents come before their children
            depth[children[:, node]] = depth[node] + 1
        path = depth + np.array([average_path(float(s)) for s in t["size"]])
        trees.append((np.where(leaf, 0, feature), t["threshold"].to_numpy(), children.T.ravel(), path, int(depth.max())))
    norm = average_path(float(nodes.loc[nodes["node"] == 0, "size"].max()))
    schema = StructType([StructField("score", DoubleType()), StructField("path_length", DoubleType())])

    @F.arrow_udf(schema)
    def score(features: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy(zero_copy_only=False).astype(float)
        first = np.arange(len(features)) * (len(x) // max(len(features), 1))
        total = np.zeros(len(features))
        for feature, threshold, children, path, levels in trees:
            at = np.zeros(len(features), dtype=np.int64)
            for _ in range(levels):
                goes_left = x.take(first + feature.take(at)) < threshold.take(at)
                at = children.take(2 * at + goes_left)
            total += path.take(at)
        mean = total / len(trees)
        scores = np.power(2.0, -mean / norm) if norm else np.full(len(features), 0.5)
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(mean)], names=["score", "path_length"])

    return score
