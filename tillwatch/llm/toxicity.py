"""Toxicity grading by cumulative-link ordinal regression.

One weight per word is shared by all severity grades; ordered thresholds on the
same score separate them.  The features are the words a text contains and the
stems they begin with, each counted once, and an L1 penalty leaves weight only
on those that matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

_WORD = re.compile(r"[^\W\d_]+")

#: Word beginnings of these lengths count as stems.
STEMS = range(3, 9)

#: Texts in which a feature must occur to tell anything.
REPEATED = 3

#: Words whose weighted features a task remembers.
REMEMBERED = 500_000


def word_features(word: str) -> list[str]:
    """The word itself, and its longer and shorter beginnings as ``stem*``."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n < len(word))]


@dataclass
class SeverityModel:
    """P(grade <= j) is the logistic function of ``thresholds[j]`` less the sum of a text's word weights."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def matches(self, word: str) -> list[str]:
        """The features of ``word`` that have a weight."""
        return [f for f in word_features(word) if f in self.weights]

    def chances(self, text: str, known: dict[str, list[str]]) -> np.ndarray:
        """P(grade > j) for each threshold j.  ``known`` remembers the matches of words seen before."""
        found: set[str] = set()
        for word in set(_WORD.findall(text.lower())):
            hits = known.get(word)
            if hits is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                hits = known[word] = self.matches(word)
            if hits:
                found.update(hits)
        score = sum(self.weights[f] for f in sorted(found))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def labelled_words(docs: DataFrame, labels: DataFrame, label: str, text: str, key: str, rows: int) -> pd.DataFrame:
    """The distinct words of about ``rows`` labelled texts, chosen by a hash of the key."""
    labels = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("__label"))
    share = rows / max(labels.count(), 1)
    place = F.pmod(F.xxhash64(F.lit(23), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = docs.select(key, F.col(text).alias("text")).where(place < share).join(labels.where(place < share), key)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [" ".join(sorted(set(_WORD.findall(t.lower())))) if isinstance(t, str) else "" for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"].astype("int64"), "words": found})

    sample = chosen.select(F.col("__label").alias("label"), "text").mapInPandas(words, "label long, words string").toArrow().to_pandas()
    return sample.sort_values(["label", "words"], ignore_index=True)


@dataclass
class Texts:
    """Which features each text has: ``feature[i]`` occurs in text ``text[i]``, once; features are numbered in ``names``."""

    text: np.ndarray
    feature: np.ndarray
    names: list[str]

    def among(self, chosen: np.ndarray) -> np.ndarray:
        """For each feature, the number of texts with it among those for which ``chosen`` is true."""
        return np.bincount(self.feature[chosen[self.text]], minlength=len(self.names))


def numbered_features(words: Sequence[str]) -> Texts:
    """The features of texts given as their words, joined by spaces; most of those in fewer than ``REPEATED`` texts are left out.

    Most features occur once or twice.  So texts are counted by hash first, and
    only features whose hash occurs often enough are ever held as strings.
    """
    cells, numbers = np.zeros(1 << 22, np.int32), {}

    def features(text: str) -> tuple[list[str], np.ndarray]:
        found = list({f for word in text.split() for f in word_features(word)})
        return found, np.array([hash(f) for f in found], np.int64) % len(cells)

    for text in words:
        cells[np.unique(features(text)[1])] += 1
    kept = []
    for text in words:
        found, cell = features(text)
        kept.append(np.array([numbers.setdefault(f, len(numbers)) for f in compress(found, cells[cell] >= REPEATED)], np.int32))
    text = np.repeat(np.arange(len(kept), dtype=np.int32), [len(k) for k in kept])
    return Texts(text, np.concatenate([*kept, np.empty(0, np.int32)]), list(numbers))


def severity_from_flags(flags: np.ndarray, texts: Texts) -> np.ndarray:
    """Three grades from yes-or-no labels: 0 for clean texts, 1 and 2 for toxic ones.

    Words at least eight times as frequent among toxic texts as among clean
    ones are evidence; toxic texts with more kinds of it than most are grade 2.
    """
    clean, toxic = texts.among(flags == 0), texts.among(flags == 1)
    sizes = [max(int((flags == side).sum()), 1) for side in (0, 1)]
    evidence = (toxic >= REPEATED) & (toxic / sizes[1] >= 8 * (clean + 0.5) / sizes[0])
    kinds = np.bincount(texts.text[evidence[texts.feature]], minlength=len(flags))
    middle = np.median(kinds[flags == 1]) if (flags == 1).any() else 0
    return np.where(flags == 1, 1 + (kinds > middle), 0)


def fit_severity(grades: np.ndarray, texts: Texts, least_texts: int = 4, l1: float = 1e-4, steps: int = 500) -> SeverityModel:
    """Fits the ordinal regression to grades 0, 1, ... by proximal gradient steps with momentum.

    Weights are never negative, so that harmless words cannot excuse others;
    features in fewer than ``least_texts`` texts (``REPEATED`` or more), or not at least twice as
    frequent above grade 0, are left out.  With a single grade there is nothing
    to tell apart, and no text is toxic.
    """
    top = int(grades.max(initial=0))
    if len(grades) == 0 or top == 0:
        return SeverityModel({}, np.array([20.0]))
    counts, severe = texts.among(grades >= 0), texts.among(grades > 0)
    telling = (severe > 0) & (counts >= least_texts) & (severe >= 2 * np.mean(grades > 0) * counts)
    kept = np.flatnonzero(telling[texts.feature])
    kept = kept[np.lexsort((texts.text[kept], texts.feature[kept]))]
    numbers, first = np.unique(texts.feature[kept], return_index=True)
    texts_of = {texts.names[f]: part.tobytes() for f, part in zip(numbers, np.split(texts.text[kept], first[1:]))}
    distinct = {texts_of[w]: w for w in sorted(texts_of, key=lambda w: (-len(w), w))}  # of features that always go together, the shortest
    vocabulary = {w: i for i, w in enumerate(sorted(distinct.values()))}
    place = np.array([vocabulary.get(texts.names[f], -1) if telling[f] else -1 for f in range(len(texts.names))], np.int64)
    used = place[texts.feature] >= 0
    pairs = np.column_stack([texts.text[used], place[texts.feature[used]]]).astype(np.int64)
    row, column, size, n = pairs[:, 0], pairs[:, 1], len(vocabulary), len(grades)
    # grade k lies between cuts k and k + 1; the outer two are infinite
    share = np.array([(np.sum(grades <= j) + 0.5) / (n + 1) for j in range(top)])
    cuts = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    w, ahead, momentum = np.zeros(size), np.zeros(size), 1.0
    scale = 1 / np.sqrt(np.maximum(np.bincount(column, minlength=size), 1) / n)  # rare words take larger steps
    curve = probe = np.ones(size)
    for _ in range(30):  # the largest curvature along any direction bounds the step
        probe = curve / max(np.linalg.norm(curve), 1e-12)
        curve = np.sqrt(scale) * np.bincount(column, np.bincount(row, (np.sqrt(scale) * probe)[column], minlength=n)[row], minlength=size) / n
    cuts_sum, rate = np.full(top, 1e-8), 1.5 / max(np.linalg.norm(curve), 1e-12)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -35, 35)))
    for _ in range(steps):
        score = np.bincount(row, ahead[column], minlength=n)
        upper = np.append(cuts, np.inf)[grades] - score
        lower = np.append(-np.inf, cuts)[grades] - score
        above, below = np.where(np.isinf(upper), 1.0, sigmoid(upper)), np.where(np.isinf(lower), 0.0, sigmoid(lower))
        inside = np.maximum(above - below, 1e-9)
        up, low = above * (1 - above) / inside, below * (1 - below) / inside
        pull = (up - low) / n  # derivative of the mean loss by each text's score
        step = np.bincount(column, pull[row], minlength=size)
        new = ahead - rate * scale * step
        new = np.maximum(new - rate * scale * l1, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
        slope = np.array([-(up[grades == j].sum() - low[grades == j + 1].sum()) / n for j in range(top)])
        cuts_sum += slope**2
        cuts = np.maximum.accumulate(cuts - 0.2 * slope / np.sqrt(cuts_sum) + 1e-6 * np.arange(top))
    return SeverityModel({word: float(w[i]) for word, i in vocabulary.items() if w[i]}, cuts)


def learn_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", rows: int = 10_000) -> SeverityModel:
    """Learns severity from labelled documents: graded labels as they are, yes-or-no labels by their evidence.

    The model is fitted on a hashed sample of about ``rows`` labelled texts,
    which bounds what the driver holds.  Null labels and labels of no document
    are left out; of several labels of one document the highest counts.
    """
    sample = labelled_words(docs, labels, label, text, key, rows)
    texts, grades = numbered_features(sample["words"]), sample["label"].to_numpy(np.int64)
    return fit_severity(severity_from_flags(grades, texts) if grades.max(initial=0) <= 1 else grades, texts)


def grade_toxicity(docs: DataFrame, model: SeverityModel, text: str = "text", keep: list[str] | None = None, limit: float = 0.25) -> DataFrame:
    """Adds ``severity`` (the expected grade), ``grade`` and ``toxic`` to the columns ``keep`` (default: all).

    ``toxic`` says that any grade above 0 is likelier than ``limit``; ``grade``
    is the highest one as likely.  Null and empty texts are not toxic.  Every
    row is graded by its whole text alone; columns of these names are replaced.
    """
    added = [StructField("severity", DoubleType()), StructField("grade", IntegerType()), StructField("toxic", BooleanType())]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in added}]
    source = docs.select(*keep, F.col(text).alias("__text"))

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            chances = np.array([model.chances(t, known) if t else 0 * model.thresholds for t in batch.pop("__text")]).reshape(len(batch), -1)
            grades = (chances > limit).sum(axis=1)
            yield batch.assign(severity=chances.sum(axis=1), grade=grades.astype("int32"), toxic=grades > 0)

    return source.mapInPandas(grade, StructType([source.schema[c] for c in keep] + added))
