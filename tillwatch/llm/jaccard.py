"""Similarity join of documents on word shingles, with a token-group matrix.

Documents link when the Jaccard similarity of their shingle sets is at least
``SIMILAR``.  Two such sets always share one of their rarest shingles, so only
those are compared at first.  Sets are gathered into groups of similar ones;
the union of each group's shingles bounds how many any member can share with a
given set, and only groups that could reach the similarity are opened and
compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components
from tillwatch.llm.scratch import Scratch, copied_if_small
from tillwatch.llm.words import mix, shingle_hashes

#: Words of a shingle, and the least similarity as a fraction.
SHINGLE, SIMILAR = 5, (3, 4)

#: Cells in which the frequency of shingles is estimated, and the count from which one is spread over tasks.
CELLS, FREQUENT = 1 << 18, 1 << 14

#: Sets that a shingle proposes as heads of groups, and heads that a set is compared with; and how often that is done.
HEADS, ROUNDS = 8, 2

#: Members of a group that are opened together.
OPENED = 64


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, as sorted hashes."""
    return np.unique(shingle_hashes(text, SHINGLE))


def _signature(shingles: np.ndarray) -> int:
    """A hash of the set; equal sets have equal signatures."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _first_pass(docs: DataFrame, key: str, text: str) -> DataFrame:
    """What one reading of all texts tells, in two kinds of rows.

    Each document gives its ``id``, the text's hash, the size of its set and the
    set's signature (null without shingles).  Each task adds how many of its
    texts have a shingle in each ``cell``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            sets = [shingle_set(t) for t in batch.pop("text")]
            for shingles in sets:
                np.add.at(cells, (shingles % np.uint64(CELLS)).astype(np.int64), 1)
            signatures = pd.array([_signature(s) if len(s) else None for s in sets], "Int64")
            yield batch.assign(size=[len(s) for s in sets], signature=signatures, cell=None, texts=None)
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"id": None, "text_hash": None, "size": None, "signature": None, "cell": used, "texts": cells[used]})

    source = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return source.mapInPandas(read, "id long, text_hash long, size long, signature long, cell long, texts long")


def _frequencies(first_pass: DataFrame) -> np.ndarray:
    """How many texts have a shingle in each cell: never less than those that have a given shingle of it."""
    total = first_pass.where("cell is not null").groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()  # one row for each cell at most
    counts = np.zeros(CELLS, np.int64)
    counts[total["cell"].to_numpy()] = total["texts"]
    return np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def _rare_shingles(docs: DataFrame, text: str, frequencies: np.ndarray) -> DataFrame:
    """The shingles (``token``) of each set of which two similar sets share one at least, if another set has them too.

    With all sets in one order of rising frequency, these are the first ones up
    to the part of a set that may be missing from a similar one.
    """
    num, den = SIMILAR

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            tokens, signatures, sizes, spread = [], [], [], []
            for value in batch["text"]:
                shingles = shingle_set(value)
                signature = _signature(shingles) if len(shingles) else None
                if signature is None or signature in seen:
                    continue
                seen.add(signature)
                n = len(shingles)
                often = frequencies[(shingles % np.uint64(CELLS)).astype(np.int64)]
                first = np.lexsort((shingles, often))[: n - -(-n * num // den) + 1]
                tokens.append(shingles[first].view(np.int64))
                signatures.append(np.full(len(first), signature))
                sizes.append(np.full(len(first), n))
                spread.append(np.where(often[first] >= FREQUENT, signature % 64, -1))
            if tokens:
                parts = {"token": tokens, "signature": signatures, "size": sizes, "spread": spread}
                yield pd.DataFrame({name: np.concatenate(p) for name, p in parts.items()})

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of rows sorted by token and signature, each distinct one whose token has several signatures, or is frequent."""
        last, follows = pd.DataFrame(), False  # the last row waits for its successor; whether it follows one of its token
        for batch in batches:
            rows = pd.concat([last, batch], ignore_index=True)
            rows = rows[(rows[["token", "signature"]] != rows[["token", "signature"]].shift()).any(axis=1)]
            same = (rows["token"] == rows["token"].shift()).to_numpy()
            same[0] = follows
            keep = same | np.append(same[1:], False) | (rows["spread"] >= 0).to_numpy()
            last, follows = rows.iloc[-1:], bool(same[-1])
            yield rows.iloc[:-1][keep[:-1]].drop(columns="spread")
        if follows or (len(last) and last["spread"].iloc[0] >= 0):
            yield last.drop(columns="spread")

    picked = docs.select(F.col(text).alias("text")).mapInPandas(pick, "token long, signature long, size long, spread long")
    return picked.repartition("token", "spread").sortWithinPartitions("token", "signature").mapInPandas(shared, "token long, signature long, size long")


def _sets_of(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """The shingles of each wanted signature (``id`` and ``text_hash`` name a document that has it)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"signature": batch["signature"], "tokens": [s.view(np.int64) for s in sets]})

    source = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    chosen = source.join(wanted, (F.col("hash") == F.col("text_hash")) & F.col("key").eqNullSafe(F.col("id")))
    return chosen.select("signature", "text").mapInPandas(read, "signature long, tokens array<long>")


def _overlap(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b)).cast("long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of signatures whose sets are similar."""
    num, den = SIMILAR
    first = sets.select(F.col("signature").alias("a"), F.col("tokens").alias("a_tokens"))
    second = sets.select(F.col("signature").alias("b"), F.col("tokens").alias("b_tokens"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", F.size("a_tokens").alias("m"), F.size("b_tokens").alias("n"), _overlap("a_tokens", "b_tokens").alias("common"))
    return both.where(den * F.col("common") >= num * (F.col("m") + F.col("n") - F.col("common"))).select("a", "b").distinct()


def _least_shared(m: Column, n: Column) -> Column:
    """How many rare shingles two similar sets of these sizes share at least.

    Of all that they must share, only so many can lie beyond the rare ones of
    the set whose rare ones end first.
    """
    num, den = SIMILAR
    beyond = F.ceil(num * F.greatest(m, n) / den) - 1
    return F.greatest(F.ceil(num * (m + n) / (num + den)) - beyond, F.lit(1))


def _could_reach(query: Column, least: Column, most: Column, shared: Column) -> Column:
    """Whether a group with members from ``least`` to ``most`` in size could hold a set similar to the query's.

    The number to share grows up to the query's own size and falls beyond, so
    its lowest value lies at one of the ends (less one for rounding).
    """
    num, den = SIMILAR
    low, high = F.greatest(least, F.ceil(num * query / den)), F.least(most, F.floor(den * query / num))
    needed = F.least(_least_shared(query, low), _least_shared(query, high)) - 1
    return (low <= high) & (shared >= needed)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component``, the smallest id reachable over links, for every row of ``docs``.

    Documents with equal sets are one node, so copies cost no comparison.  A
    text with fewer words than a shingle is one shingle; null and empty texts
    have none and link with nothing.  Rows that repeat an id give a row each; a
    component of null ids only is null.  An empty table gives an empty one, and
    columns other than the key and the text are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    first_pass = scratch.keep(_first_pass(docs, key, text), "first-pass")
    rows = first_pass.where("cell is null").select("id", "text_hash", "size", "signature")
    shared = scratch.keep(_rare_shingles(docs, text, _frequencies(first_pass)), "shared")
    named = rows.where("signature is not null").groupBy("signature").agg(F.min(F.struct("id", "text_hash")).alias("one"))
    named = scratch.keep(named.select("signature", "one.*"), "named")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (``a``, ``b``) whose whole sets are similar."""
        pairs = scratch.replace(pairs, "pairs")
        nodes = pairs.select(F.col("a").alias("signature")).unionByName(pairs.select(F.col("b").alias("signature"))).distinct()
        wanted = scratch.replace(named.join(nodes, "signature"), "wanted")
        return scratch.keep(_linked(pairs, scratch.replace(_sets_of(docs, copied_if_small(wanted), key, text), "sets")), "links")

    def beside_heads(grouped: DataFrame, again: int) -> DataFrame:
        """Pairs of each set and the likeliest of a few heads in other groups.

        Heads are drawn by hash from the sets that have a rare shingle, anew each
        time, so a shingle costs only ``HEADS`` rows for each set that has it.
        """
        drawn = [F.min(F.struct(F.xxhash64(F.lit(again * HEADS + k), "signature"), "signature", "size", "group")) for k in range(HEADS)]
        heads = grouped.groupBy("token").agg(F.array_distinct(F.transform(F.array(*drawn), lambda x: F.struct(x["signature"], x["size"], x["group"]))).alias("heads"))
        heads = scratch.replace(heads, "heads").select("token", F.explode("heads").alias("h"))
        heads = heads.select("token", F.col("h.signature").alias("head"), F.col("h.size").alias("head_size"), F.col("h.group").alias("head_group"))
        votes = grouped.join(heads, "token").where("head_group <> group").groupBy("signature", "size", "head", "head_size").agg(F.count("*").alias("votes"))
        able = votes.where(_could_reach(F.col("size"), F.col("head_size"), F.col("head_size"), F.col("votes")))
        best = able.groupBy("signature").agg(F.slice(F.sort_array(F.collect_list(F.struct("votes", "head")), asc=False), 1, HEADS).alias("best"))
        chosen = best.select("signature", F.explode("best.head").alias("head"))
        return chosen.select(F.least("signature", "head").alias("a"), F.greatest("signature", "head").alias("b")).distinct()

    # groups: sets are compared with heads, and what stays apart with others; single sets are groups of their own
    matrix, within = shared.withColumn("group", F.col("signature")), None
    for again in range(ROUNDS):
        found = linked(beside_heads(matrix, again))
        within = found if within is None else within.unionByName(found)
        groups = scratch.replace(connected_components(within, scratch), "groups")
        # the matrix: which groups have which rare shingles, for shingles of several groups
        grouped = shared.join(groups, shared["signature"] == groups["node"], "left").select("token", "signature", "size", F.coalesce("component", "signature").alias("group"))
        grouped = scratch.replace(grouped, "grouped")
        between = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
        matrix = scratch.replace(grouped.join(between, "token"), "matrix")
    members = matrix.select("signature", "size", "group").distinct()
    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    piece = F.pmod(F.xxhash64("signature"), F.ceil(F.col("members") / OPENED)).cast("long").alias("piece")
    members = scratch.keep(members.join(sizes, "group").select("signature", "size", "group", "members", piece), "members")
    unions = scratch.keep(matrix.join(members.select("signature", "members", "piece"), "signature"), "pieces")
    spans = scratch.keep(members.groupBy("group", "piece").agg(F.min("size").alias("least"), F.max("size").alias("most")), "spans")
    asked = unions.select("token", F.col("signature").alias("query"), F.col("size").alias("query_size"), F.struct("members", "group").alias("own"))
    unions = scratch.keep(unions.select("token", "group", "members", "piece").distinct().join(spans, ["group", "piece"]), "unions")

    num, den = SIMILAR
    # the bound: no member can share more rare shingles with a set than the union of its group does;
    # the sets of the smaller of two groups ask the larger one
    alike = (num * F.col("least") <= den * F.col("query_size")) & (num * F.col("query_size") <= den * F.col("most"))
    overlap = asked.join(unions, "token").where((F.col("own") < F.struct("members", "group")) & alike).groupBy("query", "query_size", "group", "piece", "least", "most")
    reached = overlap.agg(F.count("*").alias("common")).where(_could_reach(F.col("query_size"), F.col("least"), F.col("most"), F.col("common")))
    opened = scratch.keep(reached.select("query", "group", "piece"), "opened").join(members.drop("members"), ["group", "piece"])
    across = linked(opened.select(F.col("query").alias("a"), F.col("signature").alias("b")))
    whole = within.unionByName(across)

    labels = scratch.keep(connected_components(whole, scratch), "labels")
    placed = rows.join(labels, rows["signature"] == labels["node"], "left").select("id", "size", F.coalesce("component", "signature").alias("label"))
    placed = scratch.keep(placed, "placed")
    smallest = scratch.keep(placed.where("label is not null").groupBy("label").agg(F.min("id").alias("component")), "smallest")
    linked = placed.join(smallest, "label", "left")
    return linked.select("id", F.col("size").alias("n_shingles"), F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))
