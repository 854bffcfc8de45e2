"""Mixing of sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), then normalised.  The exponent is
bisected until the mixture has the wanted entropy or the smallest source is
repeated no more than wanted.  The weights are then realised: each source's
documents are dealt into blocks, and every pass over a source takes its blocks
in a new order, until the source's budget of tokens is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.scratch import Scratch

#: Blocks that a source is dealt into; a budget is met to half a block.
BLOCKS = 256

#: Exponents tried in one pass over the sources: four steps of bisection at once.
_TRIED = 15

#: Rows of the block table up to which every task gets a copy of it (a few MB).
_BROADCAST_ROWS = 100_000


def word_count(text: str = "text") -> Column:
    """Words of a text, at least 1, as a measure of its tokens."""
    return F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def find_exponent(shares: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The largest exponent of at most 1 with at least ``entropy`` nats, or the smallest of at least 0 that keeps within ``repeats``.

    ``shares`` has one row for each source, its part of the tokens in ``share``.
    Repeats count passes over the smallest source while the largest is read once.
    A target out of reach gives the nearest exponent.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / (_TRIED + 1) for k in range(_TRIED + 2)]
        sums = []
        for a in tried:
            power = F.pow("share", F.lit(a))
            sums += [F.sum(power), F.sum(power * F.log("share"))]
        *found, least, most = shares.agg(*sums, F.min("share"), F.max("share")).first()
        if entropy is not None:  # entropy falls as the exponent grows
            fits = [math.log(z) - a * s / z >= entropy for a, z, s in zip(tried, found[::2], found[1::2])]
            at = max((k for k, ok in enumerate(fits) if ok), default=0)
            low, high = tried[at], tried[min(at + 1, _TRIED + 1)]
        else:  # and so do the repeats
            fits = [(most / least) ** (1 - a) <= repeats for a in tried]
            at = min((k for k, ok in enumerate(fits) if ok), default=_TRIED + 1)
            low, high = tried[max(at - 1, 0)], tried[at]
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    repeats: float | None = None,
    source: str = "source",
    text: str = "text",
    parts: int = 64,
    seed: int = 1,
) -> DataFrame:
    """The documents of the mixture, each as often as it is read, with ``epoch`` (from 0) and ``part``.

    The budget is the smallest that reads every source whole at least once, so
    no document is lost.  Every one of the ``parts`` holds the sources at their
    weights; read parts in order, and the rows of one in any order.  A null
    source is one of its own, documents without words count as one token,
    repeated rows stay together, and an empty table gives an empty one.
    Columns already named ``epoch`` or ``part`` are replaced.
    """
    docs = docs.drop("epoch", "part")
    scratch = Scratch(docs.sparkSession)
    block = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns]), F.lit(BLOCKS)).cast("int")
    blocks = scratch.keep(
        docs.select(F.col(source).alias("of"), block.alias("block"), word_count(text).alias("tokens"))
        .groupBy("of", "block")
        .agg(F.sum("tokens").alias("tokens")),
        "blocks",
    )
    totals = blocks.groupBy("of").agg(F.sum("tokens").alias("total"))
    count, whole, largest = totals.agg(F.count("*"), F.sum("total"), F.max("total")).first()
    if not count:
        return docs.withColumns({"epoch": F.lit(0), "part": F.lit(0)})
    exponent = find_exponent(totals.select((F.col("total") / whole).alias("share")), entropy, repeats)
    passes = F.pow(F.lit(float(largest)) / F.col("total"), F.lit(1 - exponent))
    read = blocks.join(totals.select(F.col("of").alias("source_of"), "total", passes.alias("passes")), F.col("of").eqNullSafe(F.col("source_of")))
    visits = read.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-6).cast("int") - 1)))
    order = Window.partitionBy("of").orderBy("epoch", F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = F.col("passes") * F.col("total")
    taken = visits.withColumn("before", before).where((F.col("epoch") == 0) | (F.col("before") + F.col("tokens") / 2 <= budget))
    part = F.least(F.floor(F.col("before") / budget * parts), F.lit(parts - 1)).cast("int")
    plan = scratch.keep(
        taken.groupBy(F.col("of").alias("plan_of"), F.col("block").alias("plan_block")).agg(F.collect_list(F.struct("epoch", part.alias("part"))).alias("visits")),
        "plan",
    )
    if plan.count() <= _BROADCAST_ROWS:
        plan = F.broadcast(plan)
    inner = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).alias("of"), block.alias("block"))
    placed = inner.join(plan, F.col("of").eqNullSafe(F.col("plan_of")) & (F.col("block") == F.col("plan_block")))
    return placed.select("doc", F.explode("visits").alias("visit")).select("doc.*", "visit.epoch", "visit.part")
