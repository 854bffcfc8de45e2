"""Quality scores of documents by gradient-boosted trees over statistics of the text.

Each text becomes a row of ``STATISTICS``.  Trees are grown on histograms of
binned statistics and stored as flat arrays, so a whole batch of texts walks
down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: What is measured of a text: shares of its bytes, its words and its lines.
STATISTICS = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "stops",
    "marks",
    "symbols",
    "beyond_ascii",
    "words",
    "word_length",
    "longest_word",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
    "words_without_letters",
    "lines",
    "line_length",
    "distinct_lines",
)

#: Bytes of A-Z, a-z, digits, white space, and the signs that end or part sentences.
_CAPITALS, _SMALL, _DIGITS, _SPACES = slice(65, 91), slice(97, 123), slice(48, 58), [9, 10, 11, 12, 13, 32]
_STOPS, _MARKS = [ord(c) for c in ".,;:"], [ord(c) for c in "!?"]


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; zeros for a null or empty one."""
    data = text.encode() if isinstance(text, str) else b""
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    if not words:
        return [0.0] * len(STATISTICS)
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small, digits, spaces = (int(of[part].sum()) for part in (_CAPITALS, _SMALL, _DIGITS, _SPACES))
    stops, marks, beyond = int(of[_STOPS].sum()), int(of[_MARKS].sum()), int(of[128:].sum())
    symbols = len(data) - capitals - small - digits - spaces - stops - marks - beyond
    counts = Counter(words)
    bare = sum(n for w, n in counts.items() if w.isascii() and w.upper() == w.lower())
    size, n = len(data), len(words)
    return [
        (capitals + small) / size,
        capitals / max(capitals + small, 1),
        digits / size,
        spaces / size,
        stops / size,
        marks / size,
        symbols / size,
        beyond / size,
        np.log1p(n),
        (size - spaces) / n,
        np.log1p(max(map(len, counts))),
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        bare / n,
        np.log1p(len(lines)),
        np.log1p(size / len(lines)),
        len(set(lines)) / len(lines),
    ]


@dataclass
class Trees:
    """Complete binary trees of equal depth; node k leads to 2k + 1 (up to the limit) and 2k + 2 (above it).

    ``feature`` and ``limit`` are trees x inner nodes, ``value`` is trees x leaves.
    """

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        inner = self.feature.shape[1]
        while len(trees) and len(rows) and node[0, 0] < inner:
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.limit[trees, node])
        score = self.start + self.value[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least_rows: int = 10, damping: float = 1.0
) -> Trees:
    """Boosts trees for labels 0 and 1 by second-order steps on the logistic loss.

    A node is split at the border between bins that lowers the loss most, with
    ``least_rows`` rows on both sides.  Without rows or with one kind of label
    there are no trees, and all rows get the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return Trees(start, feature[:0], limit[:0], value[:0])
    borders = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(borders[f], rows[:, f]) for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    score = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        pull, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (width * bins) + cell).ravel()

            def histogram(x: np.ndarray | None) -> np.ndarray:
                """Sums up to and including each bin, by node and statistic."""
                repeated = None if x is None else np.repeat(x, width)
                return np.bincount(place, repeated, nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)

            pulls, weights, counts = histogram(pull), histogram(weight), histogram(None)

            def worth(p: np.ndarray, w: np.ndarray) -> np.ndarray:
                return p**2 / (w + damping)

            gain = worth(pulls, weights) + worth(pulls[..., -1:] - pulls, weights[..., -1:] - weights) - worth(pulls[..., -1:], weights[..., -1:])
            gain[(counts < least_rows) | (counts[..., -1:] - counts < least_rows)] = 0
            best = gain[..., :-1].reshape(nodes, -1).argmax(axis=1)
            split = gain[..., :-1].reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            number, at = best // (bins - 1), best % (bins - 1)
            feature[tree, first : first + nodes] = number
            limit[tree, first : first + nodes] = np.where(split, borders[number, at], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > limit[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + damping)
        score += value[tree, leaf]
    return Trees(start, feature, limit, value)


def _with_statistics(batch: pd.DataFrame, text: str) -> np.ndarray:
    return np.array([text_statistics(t) for t in batch.pop(text)]).reshape(len(batch), len(STATISTICS))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", rows: int = 20_000) -> Trees:
    """Learns from labelled documents what sets label 1 apart from label 0.

    The trees are fitted on a hashed sample of about ``rows`` labelled texts, of
    which only the statistics reach the driver.  Null labels and labels of no
    document are left out; of several labels of one document the highest counts.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("label"))
    place = F.pmod(F.xxhash64(F.lit(29), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = rows / max(known.count(), 1)
    sampled = docs.select(key, F.col(text).alias("text")).join(F.broadcast(known.where(place < share)), key)  # some ``rows`` labels

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "row": list(_with_statistics(batch, "text"))})

    sample = sampled.select("label", "text").mapInPandas(read, "label double, row array<double>").toArrow()
    table = np.array(sample["row"].to_pylist()).reshape(-1, len(STATISTICS))
    labels_of = np.array(sample["label"].to_pylist(), np.float64)
    order = np.lexsort((*table.T, labels_of))  # whatever order the tasks end in
    return fit_trees(table[order], labels_of[order])


def score_quality(docs: DataFrame, trees: Trees, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a document is good, to the columns ``keep`` (default: all).

    Every row is scored by its whole text alone, null texts like empty ones; a
    column already named ``score`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    source = docs.select(*keep, F.col(text).alias("__text"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _with_statistics(batch, "__text")
            yield batch.assign(score=trees.chances(rows))

    return source.mapInPandas(read, StructType([*(source.schema[c] for c in keep), StructField("score", DoubleType())]))
