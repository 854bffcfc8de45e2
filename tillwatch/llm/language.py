"""Language identification by sparse multinomial logistic regression.

Texts are described by the TF-IDF weights of their character n-grams.  The
model is trained with follow-the-regularised-leader under elastic-net
penalties, which leaves most weights at zero, and its probabilities are then
calibrated with a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: N-grams of one to this many characters are hashed to this many features.
LONGEST, FEATURES = 3, 1 << 16

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class LanguageModel:
    """``weights`` already hold the IDF factor: features x languages."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngrams(text: str | None) -> np.ndarray:
    """Hashed character n-grams of a text, lower-cased, with all but letters as one space; none without letters."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip() if isinstance(text, str) else ""
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), "<u4")
    rolled, grams = codes * np.uint32(2654435761), []
    for n in range(1, LONGEST + 1):
        if n > 1:
            rolled = (rolled[:-1] ^ codes[n - 1 :]) * np.uint32(2246822519) + np.uint32(n)
        grams.append(rolled >> np.uint32(16))
    return np.concatenate(grams).astype(np.int64) % FEATURES


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """The number of texts with letters, and in how many of them each feature occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, last = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for value in batch["text"]:
                grams = ngrams(value)
                if len(grams):
                    places = np.arange(len(grams))
                    last[grams] = places
                    seen[grams[last[grams] == places]] += 1
                    seen[FEATURES] += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": used, "texts": seen[used]})

    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "feature long, texts long")
    total = parts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()  # one row for each feature at most
    counts = np.zeros(FEATURES + 1, np.int64)
    counts[total["feature"].to_numpy()] = total["texts"]
    return int(counts[FEATURES]), counts[:FEATURES]


def training_sample(docs: DataFrame, text: str, lang: str, key: str, per_language: int) -> pd.DataFrame:
    """About ``per_language`` labelled texts of each language, chosen by a hash, as (lang, packed n-grams)."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = labelled.groupBy(lang).agg(F.count("*").alias("__n"))  # a row for each language, as many as the model has columns
    place = F.pmod(F.xxhash64(F.lit(17), F.col(key), F.col(text)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labelled.join(F.broadcast(counts), lang).where(place * F.col("__n") < per_language)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [np.unique(ngrams(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "lang": batch["lang"],
                    "features": [g.astype("<u4").tobytes() for g, _ in grams],
                    "counts": [c.astype("<u4").tobytes() for _, c in grams],
                }
            )

    rows = chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sample = rows.mapInPandas(pack, "lang string, features binary, counts binary").toArrow().to_pandas()
    return sample.sort_values(["lang", "features", "counts"], ignore_index=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    per_language: int = 1500,
    epochs: int = 3,
    rate: float = 0.3,
    l1: float = 0.02,
    l2: float = 0.5,
    seed: int = 1,
) -> LanguageModel:
    """Learns from the rows of ``docs`` that have both text and language.

    Document frequencies cover all these rows.  The regression is fitted on a
    hashed sample of about ``per_language`` rows of each language, which bounds
    what the driver holds; a tenth of it is kept apart to set the temperature.
    Without any labelled text there is no language, and every prediction is ``und``.
    """
    total, frequencies = document_frequencies(docs.where(F.col(lang).isNotNull()), text)
    sample = training_sample(docs, text, lang, key, per_language)
    sample = sample[sample["features"].str.len() > 0].reset_index(drop=True)
    languages = sorted(sample["lang"].unique())
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    k = len(languages)
    if not k:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    target = np.searchsorted(languages, sample["lang"])
    rows = []
    for features, counts in zip(sample["features"], sample["counts"]):
        f, c = np.frombuffer(features, "<u4").astype(np.int64), np.frombuffer(counts, "<u4")
        rows.append((np.append(f, FEATURES), np.append(100 * c / c.sum() * idf[f], 1.0)))
    order = np.random.default_rng(seed).permutation(len(rows))
    apart, learn = order[: len(rows) // 10], order[len(rows) // 10 :]
    z, n = np.zeros((FEATURES + 1, k)), np.zeros((FEATURES + 1, k))

    def weights(f):
        """The minimiser of all losses so far plus both penalties, for the features ``f``."""
        return -np.sign(z[f]) * np.maximum(np.abs(z[f]) - l1, 0) / ((1 + np.sqrt(n[f])) / rate + l2)

    for _ in range(epochs):
        for i in learn:
            f, x = rows[i]
            w = weights(f)
            error = _softmax(x @ w)
            error[target[i]] -= 1
            gradient = x[:, None] * error
            grown = n[f] + gradient**2
            z[f] += gradient - (np.sqrt(grown) - np.sqrt(n[f])) / rate * w
            n[f] = grown
    w = weights(np.arange(FEATURES + 1))
    temperature = 1.0
    if len(apart):
        logits, truth = np.array([rows[i][1] @ w[rows[i][0]] for i in apart]), target[apart]
        scales = np.geomspace(0.05, 20, 200)
        losses = [-np.log(_softmax(logits / s)[np.arange(len(apart)), truth] + 1e-12).mean() for s in scales]
        temperature = float(scales[int(np.argmin(losses))])
    return LanguageModel(languages, (w[:FEATURES] * idf[:, None]).astype(np.float32), w[FEATURES], temperature)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, its calibrated probability, to the columns ``keep`` (default: all).

    Only the text is looked at, and all of it.  Null texts and texts without a
    letter get ``und`` with score 0.  Columns already named ``lang_pred`` or
    ``score`` are replaced; an empty table gives an empty one.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = StructType([source.schema[c] for c in keep] + [StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def one(value: str | None) -> tuple[str, float]:
        grams = ngrams(value)
        if not len(grams) or not model.languages:
            return "und", 0.0
        if len(grams) <= FEATURES:
            mean = model.weights[grams].mean(axis=0, dtype=np.float64)
        else:  # a very long text holds the same ones again and again
            mean = np.bincount(grams, minlength=FEATURES) @ model.weights.astype(np.float64) / len(grams)
        logits = model.bias + 100 * mean
        chances = _softmax(logits / model.temperature)
        best = int(chances.argmax())
        return model.languages[best], float(chances[best])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [one(t) for t in batch.pop("__text")]
            yield batch.assign(lang_pred=[x[0] for x in found], score=[x[1] for x in found])

    return source.mapInPandas(predict, schema)
