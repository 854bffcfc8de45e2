"""Exact k-means over integer vectors, with bounds that spare most distances.

For every vector and centroid the last distance computed between them is kept,
with the round of that computation.  By the triangle inequality the distance
can have changed since by no more than the centroid's whole displacement, which
the history of centroids gives exactly; that is less than the sum of its moves
round by round.  Only vectors whose bounds leave the nearest centroid open are
compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.scratch import Scratch

#: Room for the rounding of square roots, as a share of a distance.
ROUNDING = 1e-9

#: Components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 26

STATE = "id long, vector binary, distances binary, rounds binary, cluster int, rows long, sums array<long>"


@dataclass
class Clusters:
    """``assigned`` (``id``, ``cluster``, ``distance``) and the final centroids, numbered from 0."""

    assigned: DataFrame
    centroids: np.ndarray


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def assign(vectors: np.ndarray, history: np.ndarray, distances: np.ndarray, rounds: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Each vector's nearest centroid in the last round of ``history``; of several the first.

    ``distances`` (rows x centroids) were computed in ``rounds`` and are brought
    up to date where that was needed; ``cluster`` is the assignment before.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    numbers = np.arange(history.shape[1])
    drift = np.sqrt(((history - history[now]).astype(np.float64) ** 2).sum(axis=2))  # by round and centroid
    least = (distances - drift[rounds, numbers]) * (1 - ROUNDING) - ROUNDING
    least[rows, cluster] = np.inf
    nearest_other = least.min(axis=1)
    most = (distances[rows, cluster] + drift[rounds[rows, cluster], cluster]) * (1 + ROUNDING)
    unsure = np.flatnonzero(~(most < nearest_other))
    # first the distance to the own centroid alone, then those to all that may be as near
    for number in numbers:
        own = unsure[cluster[unsure] == number]
        distances[own, number] = np.sqrt(squared_distances(vectors[own], history[now, number]))
        rounds[own, number] = now
    unsure = unsure[~(distances[unsure, cluster[unsure]] * (1 + ROUNDING) < nearest_other[unsure])]
    exact = np.full((len(unsure), len(numbers)), np.iinfo(np.int64).max)
    limit = distances[unsure, cluster[unsure]] * (1 + ROUNDING)
    for number in numbers:
        near = np.flatnonzero((least[unsure, number] <= limit) | (cluster[unsure] == number))
        exact[near, number] = squared_distances(vectors[unsure[near]], history[now, number])
        distances[unsure[near], number] = np.sqrt(exact[near, number])
        rounds[unsure[near], number] = now
    cluster = cluster.copy()
    cluster[unsure] = exact.argmin(axis=1)
    return cluster


def _stacked(column: pd.Series, kind: type, width: int) -> np.ndarray:
    values = np.frombuffer(b"".join(column), kind).reshape(-1, width)
    return values.astype(np.int64) if values.dtype == np.int32 else values.copy()


def _next_round(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """Every vector with its new cluster and bounds; each task adds a row for each cluster with the sums of its vectors."""
    count, size = history.shape[1:]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sums = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            points = _stacked(batch["vector"], np.int32, size)
            if len(history) == 1:  # nothing is known yet
                distances = np.sqrt(np.stack([squared_distances(points, c) for c in history[0]], axis=1))
                rounds, cluster = np.zeros(distances.shape, np.int32), distances.argmin(axis=1)
            else:
                distances, rounds = _stacked(batch["distances"], np.float64, count), _stacked(batch["rounds"], np.int32, count)
                cluster = batch["cluster"].to_numpy(np.int64)
            cluster = assign(points, history, distances, rounds, cluster)
            for number in range(count):
                own = points[cluster == number]
                rows[number] += len(own)
                sums[number] += own.sum(axis=0)
            yield batch[["id", "vector"]].assign(
                distances=[r.tobytes() for r in distances], rounds=[r.tobytes() for r in rounds.astype(np.int32)], cluster=cluster, rows=None, sums=None
            )
        yield pd.DataFrame({"id": None, "vector": None, "distances": None, "rounds": None, "cluster": range(count), "rows": rows, "sums": list(sums)})

    return vectors.mapInPandas(read, STATE)


def _distances(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The squared distance of every vector to the centroid of its cluster."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, own = _stacked(batch["vector"], np.int32, centroids.shape[1]), centroids[batch["cluster"].to_numpy(np.int64)]
            yield batch[["id", "cluster"]].assign(distance=squared_distances(points, own))

    return vectors.select("id", "cluster", "vector").mapInPandas(read, "id long, cluster int, distance long")


def whole_vectors(df: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x) in 32 bits, of the complete vectors with ``size`` components."""
    chosen = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    chosen = chosen.where((F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled = np.floor(np.stack(batch["vector"]) * scale) if len(batch) else np.empty((0, size))
            if np.abs(scaled).max(initial=0) >= LARGEST:
                raise ValueError(f"components must lie within {LARGEST / scale} of zero")
            yield batch.assign(vector=[r.tobytes() for r in scaled.astype(np.int32)])

    return chosen.mapInPandas(read, "id long, vector binary")


def cluster_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> Clusters:
    """Clusters all complete vectors of ``size`` components by squared Euclidean distance, in whole numbers.

    The first centroids are the vectors whose ids, with the seed, have the
    smallest hashes (of rows that repeat an id, the first by value).  Each round
    assigns every vector to the nearest centroid, the first of several as near,
    and moves each centroid to the floor of its vectors' mean; one without
    vectors stays.  A last assignment follows.  Vectors that are null, of
    another size or not finite are left out; without any vector the result is
    empty.  Other columns are ignored.

    Each round writes the vectors with their bounds as a table that the next one
    reads, so a lost executor costs one task; the table before is removed then.
    """
    scratch = Scratch(df.sparkSession)
    state = scratch.replace(whole_vectors(df, key, vector, size, scale), "vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = state.orderBy(place, F.col("vector")).limit(clusters).collect()
    if not first:
        return Clusters(state.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, size), np.int64))
    history = np.stack([np.frombuffer(r["vector"], np.int32).astype(np.int64) for r in first])[None]
    for number in range(rounds + 1):
        table = scratch.replace(_next_round(state, history), "vectors")
        state = table.where("rows is null").drop("rows", "sums")
        if number < rounds:
            parts = table.where("rows > 0").select("cluster", "rows", F.posexplode("sums").alias("place", "sum"))
            sums = parts.groupBy("cluster", "place").agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum")).collect()  # clusters x size rows
            moved = history[-1].copy()
            for r in sums:
                moved[r["cluster"], r["place"]] = r["sum"] // r["rows"]
            history = np.concatenate([history, moved[None]])
    return Clusters(_distances(state, history[-1]), history[-1])
