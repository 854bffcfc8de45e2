"""Stretches of a text that repeat themselves, found by recompression.

The words of a batch of texts are compressed in levels: one level turns every
block of equal symbols into one symbol, the next turns pairs of neighbours into
one.  Equal passages are compressed alike but for their ends, so how far two
passages agree is told in a few steps from level to level.

A run of words with period q that is at least four periods long covers one of
every 2q positions twice.  So positions on that grid are compared with those q
further on, for each q, and those that agree are extended exactly both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillwatch.llm.words import mix

#: The least length of a run in words, and in periods.
LEAST_WORDS, LEAST_TIMES = 6, 4

#: Words compressed together (a longer text alone), and candidates extended together.
GROUP, CANDIDATES = 1 << 18, 1 << 20

#: Symbols of a text at which compression stops.
SHORT = 8


class Grammar:
    """Texts compressed level by level; negative symbols part the texts and are never compressed.

    ``symbols[t]`` is level t.  ``above[t]`` gives each of its symbols the one of
    level t + 1 that holds it, and ``heads[t]`` where each of those begins.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.above, self.heads, self.of_blocks = [symbols], [], [], []
        seed, fresh = 0, int(symbols.max(initial=0)) + 1
        while np.diff(np.flatnonzero(self.symbols[-1] < 0)).max(initial=0) > SHORT:
            fresh = self._compress_blocks(fresh)
            fresh = self._compress_pairs(fresh, seed)
            seed += 1

    def _add_level(self, heads: np.ndarray, changed: np.ndarray, keys: np.ndarray, fresh: int, of_blocks: bool) -> int:
        """Adds a level whose symbols begin at ``heads``; those ``changed`` get a new symbol for each key."""
        below = self.symbols[-1]
        held = np.zeros(len(below), np.int64)
        held[heads] = 1
        distinct, number = np.unique(keys, return_inverse=True)
        new = below[heads]
        new[changed] = fresh + number
        self.symbols.append(new)
        self.above.append(np.cumsum(held) - 1)
        self.heads.append(np.append(heads, len(below)))
        self.of_blocks.append(of_blocks)
        return fresh + len(distinct)

    def _compress_blocks(self, fresh: int) -> int:
        s = self.symbols[-1]
        heads = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
        if len(heads) == len(s):
            return fresh
        lengths = np.diff(np.append(heads, len(s)))
        changed = np.flatnonzero(lengths > 1)
        return self._add_level(heads, changed, s[heads[changed]] * (len(s) + 1) + lengths[changed], fresh, True)

    def _compress_pairs(self, fresh: int, seed: int) -> int:
        """Joins neighbours of which the first falls to the left and the second to the right half of all symbols."""
        s = self.symbols[-1]
        right = (mix(s.astype(np.uint64) + np.uint64(seed << 40)) & np.uint64(1)).astype(bool)
        joined = np.append(~right[:-1] & right[1:] & (s[:-1] >= 0) & (s[1:] >= 0), False)
        firsts = np.flatnonzero(joined)
        if not len(firsts):
            return fresh
        heads = np.flatnonzero(np.append(True, ~joined[:-1]))
        return self._add_level(heads, np.flatnonzero(joined[heads]), s[firsts] * fresh + s[firsts + 1], fresh, False)

    def agreement(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from positions ``a`` on equal those from ``b`` on (``back``: towards the beginning).

        ``a`` lies before ``b``.  Each pair climbs while its symbols are equal, and
        then goes down again to the words at which it differs.
        """
        way = -1 if back else 1
        x, y, top = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        rest = np.arange(len(a))

        def step(t: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
            """How many symbols of level t are sure to agree where two equal ones meet."""
            if not self.of_blocks[t]:
                return np.ones(len(p), np.int64)
            above, heads = self.above[t], self.heads[t]
            if back:
                return np.minimum(p - heads[above[p]], q - heads[above[q]]) + 1
            return np.minimum(heads[above[p] + 1] - p, heads[above[q] + 1] - q)

        for t, (s, above, heads) in enumerate(zip(self.symbols, self.above, self.heads)):
            p, q = x[rest], y[rest]
            far = (heads[above[p] + 1] - 1, heads[above[q] + 1] - 1) if back else (heads[above[p]], heads[above[q]])
            move = np.flatnonzero((s[p] == s[q]) & ((far[0] != p) | (far[1] != q)))
            moved = way * step(t, p[move], q[move])
            p[move] += moved
            q[move] += moved  # whatever is equal now lies at the edge of what holds it
            equal = s[p] == s[q]
            x[rest], y[rest] = np.where(equal, above[p], p), np.where(equal, above[q], q)
            rest = rest[equal]
            top[rest] = t + 1
            if not len(rest):
                break
        while len(rest):
            rest = rest[self.symbols[-1][x[rest]] == self.symbols[-1][y[rest]]]
            x[rest] += way
            y[rest] += way
        for t in range(int(top.max(initial=0)) - 1, -1, -1):
            rest = np.flatnonzero(top > t)
            heads, s = self.heads[t], self.symbols[t]
            p, q = (heads[x[rest] + 1] - 1, heads[y[rest] + 1] - 1) if back else (heads[x[rest]], heads[y[rest]])
            move = np.flatnonzero(s[p] == s[q])
            moved = way * step(t, p[move], q[move])
            p[move] += moved
            q[move] += moved
            x[rest], y[rest] = p, q
        return way * (x - a)


def find_runs(texts: list[list[bytes]], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[np.ndarray]:
    """For each text, given as words, its runs as rows of start, length and period, by start and then period.

    A run has its smallest period, cannot be extended on either side, and is at
    least ``least_words`` words and ``least_times`` (three or more) periods long.
    """
    numbers: dict[bytes, int] = {}
    parts = [np.array([-1])]
    for k, words in enumerate(texts):
        parts += [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), np.array([-k - 2])]
    symbols = np.concatenate(parts)
    bounds = np.flatnonzero(symbols < 0)
    longest = int(np.diff(bounds).max(initial=1)) - 1
    if longest < least_words:
        return [np.empty((0, 3), np.int64) for _ in texts]
    grammar = Grammar(symbols)
    grid = least_times - 2
    found, waiting, held = [np.empty((0, 3), np.int64)], [], 0

    def extend() -> None:
        """Runs through the waiting candidates, each found once with its smallest period."""
        at, period = np.concatenate([w[0] for w in waiting]), np.concatenate([np.full(len(w[0]), w[1]) for w in waiting])
        ahead = grammar.agreement(at, at + period)
        far = ahead > period * (least_times - 1 - grid)
        at, period, ahead = at[far], period[far], ahead[far]
        start = at - grammar.agreement(at - 1, at + period - 1, back=True)
        length = at + period + ahead - start
        runs = np.column_stack([start, length, period])[length >= np.maximum(least_words, least_times * period)]
        runs = np.concatenate([found.pop(), runs])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        found.append(runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]])

    for period in range(1, longest // least_times + 1):
        same = np.flatnonzero(symbols[: -period : grid * period] == symbols[period :: grid * period]) * (grid * period)
        if len(same):
            waiting.append((same, period))
            held += len(same)
        if held >= CANDIDATES:
            extend()
            waiting, held = [], 0
    if waiting:
        extend()
    runs = found[0][np.lexsort((found[0][:, 2], found[0][:, 0]))]
    text = np.searchsorted(bounds, runs[:, 0]) - 1
    runs[:, 0] -= bounds[text] + 1
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to the columns ``keep`` (default: all).

    ``runs`` lists where the whole text repeats itself four times or more, as
    ``start`` (number of the word), ``length`` and ``period`` in words.
    ``collapsed`` is the text with each such passage said once and words joined
    by single spaces.  Words are parted by spaces, tabs and line breaks, and
    are equal only with equal case.  Null and empty texts have no runs and
    collapse to an empty text.  Rows are independent; columns already named
    like the new ones are replaced.
    """
    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    added = [StructField("runs", ArrayType(run)), StructField("collapsed", StringType())]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in added}]
    source = docs.select(*keep, F.col(text).alias("__text"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("__text").tolist()
            first, words, size = 0, [], 0
            for k, value in enumerate(texts, start=1):
                words.append(value.encode().split() if isinstance(value, str) else [])
                size += len(words[-1])
                if size >= GROUP or k == len(texts):
                    runs = find_runs(words)
                    yield batch.iloc[first:k].assign(
                        runs=[[dict(zip(run.names, r)) for r in rows.tolist()] for rows in runs],
                        collapsed=[collapse(ws, rows).decode() for ws, rows in zip(words, runs)],
                    )
                    first, words, size = k, [], 0

    return source.mapInPandas(read, StructType([source.schema[c] for c in keep] + added))
