"""Repeated stretches of words against a search of all periods, on made-up words."""

from __future__ import annotations

import random

from tillwatch.llm import runs


def all_runs(words):
    """Every maximal stretch with its smallest period, found by comparing all words a period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rnd):
    words = rnd.choices("abcdefgh"[: rnd.choice([1, 2, 3, 8])], k=rnd.choice([0, 1, 5, 8, 30, 90]))
    if words and rnd.random() < 0.5:
        start = rnd.randrange(len(words))
        period = rnd.randint(1, max(1, (len(words) - start) // 4))
        words = words[:start] + [words[start + i % period] for i in range(len(words) - start)] + rnd.choices("abc", k=rnd.choice([0, 9]))
    return words


def test_runs_equal_a_search_of_all_periods():
    rnd = random.Random(1)
    for _ in range(400):
        texts = [made_up_words(rnd) for _ in range(rnd.randint(1, 5))]
        found = runs.find_runs([[w.encode() for w in ws] for ws in texts])
        assert [[tuple(r) for r in rows.tolist()] for rows in found] == [all_runs(ws) for ws in texts]


def test_repetition_is_said_once(spark):
    rows = [
        (1, "say it again, say it again, say it again, say it again, done", 5),
        (2, "ha " * 100_000, 5),
        (3, "Ha ha\tHa ha\nHa ha  Ha ha", 5),
        (3, "no no no no no", 5),
        (4, None, 5),
        (None, "", 5),
        (5, " \n", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {(r["doc_id"], r["text"]): ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in runs.collapse_repetition(docs).collect()}
    assert got == {
        rows[0][:2]: ([(0, 12, 3)], "say it again, done"),
        rows[1][:2]: ([(0, 100_000, 1)], "ha"),
        rows[2][:2]: ([(0, 8, 2)], "Ha ha"),
        rows[3][:2]: ([], "no no no no no"),
        rows[4][:2]: ([], ""),
        rows[5][:2]: ([], ""),
        rows[6][:2]: ([], ""),
    }
    assert runs.collapse_repetition(docs.limit(0)).count() == 0
