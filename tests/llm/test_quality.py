"""Quality scores on made-up texts, and the trees against a walk node by node."""

from __future__ import annotations

import random

import numpy as np

from tillwatch.llm import quality


def test_trees_walk_like_single_rows():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(600, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = quality.fit_trees(rows, labels, trees=30, depth=3)
    for row, chance in zip(rows[:50], trees.chances(rows[:50])):
        score = trees.start
        for feature, limit, value in zip(trees.feature, trees.limit, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            score += value[node - len(feature)]
        assert np.isclose(chance, 1 / (1 + np.exp(-score)))
    fresh = rng.normal(size=(600, 5))
    right = (trees.chances(fresh) > 0.5) == ((fresh[:, 0] > 0) ^ (fresh[:, 3] > 0.5))
    assert right.mean() > 0.93


def test_scores_tell_held_out_junk_from_prose(spark):
    rnd = random.Random(5)  # made-up prose, and the same words with signs, in capitals or repeated

    def text(good):
        words = ["".join(rnd.choices("abdefnorst", k=rnd.randint(2, 9))) for _ in range(rnd.randint(30, 200))]
        if good:
            return " ".join(words) + "."
        return rnd.choice([" ".join(w + "%%" for w in words), " ".join(words).upper() + "!!", f"{words[0]} " * 90])

    rows = [(k, text(k % 4 > 0), int(k % 4 > 0), 0.5) for k in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    trees = quality.learn_quality(table.where("doc_id < 600").drop("quality"), table.select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, 1, 0.5), (901, "", 1, 0.5), (None, "x " * 300_000, None, None)], table.schema)
    scored = {r["doc_id"]: r for r in quality.score_quality(table.unionByName(odd), trees).collect()}
    right = [(scored[k]["score"] >= 0.5) == (k % 4 > 0) for k in range(600, 800)]
    assert np.mean(right) > 0.97
    assert scored[900]["score"] == scored[901]["score"] and 0 <= scored[None]["score"] <= 1
    assert list(scored[900].asDict()) == ["doc_id", "text", "quality", "score"]


def test_one_kind_of_label_or_none_gives_one_score(spark):
    table = spark.createDataFrame([(1, "some words", 1), (2, "more words", None)], "doc_id long, text string, quality int")
    for labels in (table, table.limit(0)):
        trees = quality.learn_quality(table.drop("quality"), labels)
        assert len({r["score"] for r in quality.score_quality(table, trees).collect()}) == 1
    assert quality.score_quality(table.limit(0), trees).count() == 0
