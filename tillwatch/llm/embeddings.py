"""Near-duplicate embeddings by iterative quantisation.

A rotation is learned that turns vectors into balanced binary codes with little
loss.  The codes are cut into bytes and every vector is filed under each of
them; vectors that share a byte in its place are compared by the cosine of the
originals.  With eight bytes, all pairs up to seven bits apart meet for sure,
and most that are further apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components
from tillwatch.llm.scratch import Scratch, copied_if_small

#: Bits of a code; each byte is a table of its own.
BITS = 64

#: Vectors of one bucket that are compared in one block; larger buckets are cut into pairs of blocks.
BLOCK = 1500


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 50, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and the projection from centred unit vectors to code values whose signs are the bits.

    The projection is onto the leading principal axes, rotated in turns: round
    the values to signs, then turn them as close to those signs as they can be.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    values, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, np.argsort(-values)[:bits]]
    projected = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def binary_codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The codes of unit vectors, as rows of bytes."""
    return np.packbits((vectors - mean) @ projection > 0, axis=1)


def unit_vectors(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """``id`` and ``unit``, in double precision, of the vectors that can be compared; of several with one id, the least."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    sound = vectors.select(F.col(key).cast("long").alias("id"), values.alias("v")).where(
        "id is not null and v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))  # scaled by it first, so that no square overflows or vanishes
    scaled = sound.groupBy("id").agg(F.min("v").alias("v")).withColumn("most", largest).where("most > 0").select("id", F.transform("v", lambda x: x / F.col("most")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("norm", norm).select("id", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it is connected with."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] < 0:
            reached = np.zeros(len(linked), bool)
            reached[start] = True
            edge = np.array([start])
            while len(edge):
                near = linked[edge].any(axis=0) & ~reached
                reached |= near
                edge = np.flatnonzero(near)
            group[reached] = start
    return group


def similar_vectors(
    vectors: DataFrame, least: float = 0.9, key: str = "vec_id", embedding: str = "embedding", sample_rows: int = 20_000
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` (the smallest id reachable) for every distinct id of ``vectors``.

    Vectors link when their cosine is at least ``least``.  The rotation is
    learned from about ``sample_rows`` vectors, chosen by a hash; all vectors
    are filed and compared.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing.  Vectors are compared with those of
    their own length, each length with a rotation of its own.  Rows that repeat an
    id count as one vector.  An empty table gives an empty one; other columns are
    ignored.
    """
    scratch = Scratch(vectors.sparkSession)
    units = scratch.keep(unit_vectors(vectors, key, embedding), "units")
    ids = vectors.select(F.col(key).cast("long").alias("id")).distinct()
    total = units.count()
    place = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = units.where(place < sample_rows / max(total, 1)).orderBy("id").select("unit").toArrow().to_pandas()["unit"]
    rotations = {n: learn_rotation(np.array(known.tolist())) for n, known in sample.groupby(sample.str.len())}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["unit"].str.len()):
                if length not in rotations:  # too rare for the sample
                    rotations[length] = learn_rotation(np.eye(length))
                codes = binary_codes(np.array(rows["unit"].tolist()), *rotations[length])
                yield rows.assign(length=length, code=[c.tobytes() for c in codes])

    coded = scratch.keep(units.mapInPandas(encode, "id long, unit array<double>, length int, code binary"), "coded")
    byte = lambda t: F.conv(F.hex(F.substring("code", t + 1, 1)), 16, 10).cast("int")
    filed_under = F.array(*[F.when(F.octet_length("code") > t, F.lit(256 * t) + byte(t)).cast("int") for t in range(BITS // 8)])
    keys = F.explode(F.array_compact(filed_under)).alias("bucket")
    sizes = coded.select("length", keys).groupBy("length", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    sizes = scratch.keep(sizes, "sizes")  # at most 256 buckets for each length and table
    filed = coded.select("id", "unit", "code", "length", keys).join(copied_if_small(sizes), ["length", "bucket"])
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    spread = filed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    blocks = spread.select("id", "unit", "code", "length", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        unit = np.array(rows["unit"].tolist())
        code = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:  # pairs within a slice belong to its own block
            own = rows["own"].to_numpy()
            linked &= own[:, None] != own[None, :]
        for table in range(int(rows["bucket"].iloc[0]) // 256):  # and pairs that met in an earlier table are known
            if not linked.any():
                break
            linked &= code[:, None, table] != code[None, :, table]
        count = linked.sum(axis=1)
        some = np.flatnonzero(count)
        first = some[_groups(linked[np.ix_(some, some)])] if len(some) else some
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[some], "links": count[some], "root": ids[first]})

    found = scratch.keep(blocks.groupBy("length", "bucket", "low", "high").applyInPandas(compare, "id long, links long, root long"), "found")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    return (
        ids.join(counts, "id", "left")
        .join(components, F.col("id") == components["node"], "left")
        .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
