"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tillwatch.llm import bpe, chat, embeddings, jaccard, language, mixing, pages, sharding, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, part int"


def made_up_documents():
    """Random word soup with copies, near copies, nulls, empty and very long texts, repeated rows and a clashing column."""
    rnd = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(60)]
    texts += [t + " end" for t in texts[:20]] + texts[:10] + [None, "", " \n", "One two", "one TWO", "x " * 50_000]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 3}", 5) for k, t in enumerate(texts)]
    return rows + rows[:2] + [(None, texts[0], "en", "s0", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_the_tokenizer_library_and_decodes_back(spark, docs, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    odd = ["naïve 日本語 ありがとうございました", "a\n\n b  ", "it's 'll 1,000 ½", " " * 300 + "x", "aaaa" * 50, "😀\x1c\x85\xa0!"]
    table = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    for row in bpe.decode_ids(bpe.encode_texts(table.withColumn("again", table["text"]), ranks), ranks).collect():
        text = row["again"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"].decode() == text


def test_remembered_pieces_are_forgotten_before_they_fill_the_memory(ranks):
    codec = bpe.Codec(ranks)
    codec.memory = dict.fromkeys(map(str, range(500_000)), (0,))
    assert codec.encode(" unheard of") == codec.encode_piece(b" unheard") + codec.encode_piece(b" of")
    assert len(codec.memory) == 2


def test_edits_and_appended_bytes_encode_as_the_whole(ranks):
    codec, rnd = bpe.Codec(ranks), random.Random(1)
    for _ in range(300):
        text = "".join(rnd.choices("abé日 \n'ls12.-", k=40))
        start = rnd.randint(0, 40)
        end, new = rnd.randint(start, 40), rnd.choice(["", " ", "'ll", "日 x"])
        assert codec.encode_edit(text, codec.encode(text), start, end, new) == codec.encode(text[:start] + new + text[end:])
    table = [-1]
    codec.encode_piece(b"unbeliev", table)
    assert codec.encode_piece(b"unbelievablyxq", table) == codec.encode_piece(b"unbelievablyxq")


def test_similar_documents_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = (r["text"] or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, r in enumerate(rows):
        ids = [q["doc_id"] for q, g in zip(rows, group) if g == group[i] and q["doc_id"] is not None]
        want.append((r["doc_id"], len(sets[i]), min(ids, default=None)))
    got = [tuple(r) for r in jaccard.similar_documents(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_shards_hold_every_row_once_in_gapless_slots(docs):
    placed = sharding.shuffle_into_shards(docs, shards=3, bucket_bytes=20_000)
    assert sorted(map(str, placed.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    slots = {s: sorted(r["slot"] for r in placed.collect() if r["shard"] == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_block_tables_find_every_fingerprint_within_the_radius(docs):
    prints = simhash.add_fingerprint(docs)
    values = sorted({r["fingerprint"] for r in prints.collect()})
    want = {(a, b) for a in values for b in values if (int(a, 16) ^ int(b, 16)).bit_count() <= 20}
    got = simhash.within_radius(prints, prints, 20).select("query", "fingerprint").collect()
    assert len(got) == len(want) > len(values) and {tuple(r) for r in got} == want


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(200, 64))
    near = np.repeat(base[:10], 30, axis=0) + 0.1 * rng.normal(size=(300, 64))
    vectors = np.concatenate([base, near])
    odd = [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate(vectors.tolist() + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in embeddings.similar_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert len(got) == len(rows)
    found = np.array([got[k][0] for k in range(len(vectors))])
    assert found.sum() >= 0.9 * (links.sum() - len(vectors)) and (found <= links.sum(axis=1) - 1).all()
    assert all(got[k] == (0, k) for k in range(len(vectors), len(rows)))
    assert embeddings.similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(8)
    rows = [(k, rng.normal(size=64).tolist()) for k in range(300)] + [(300 + k, [1.0, 2.0, 3.0]) for k in range(10)] + [(400, [1.0]), (401, [2.0]), (402, [-1.0])]
    got = {r["id"]: (r["n_links"], r["component"]) for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), sample_rows=100).collect()}
    assert all(got[300 + k] == (9, 300) for k in range(10))
    assert (got[400], got[401], got[402]) == ((1, 400), (1, 400), (0, 402))


def test_main_text_leaves_out_what_surrounds_an_article():
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a>Menu</a></nav>'
        '<div class="cookie-notice">We use cookies, of course.</div><article><h1>Head</h1><p>First &amp; best,\n line one.<p><b>Second</b> par.'
        '<div class="comments"><p>Nice one, thanks for it all!</p></div></article><aside>More</aside><form>Name <input></form><footer>End.</footer>'
    )
    assert pages.main_text(page) == "Head\n\nFirst & best, line one.\n\nSecond par."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("<div>" * 5000 + "deep, indeed.") == "deep, indeed."


def test_main_text_keeps_articles_and_headings_whose_class_or_id_names_a_surrounding():
    long = "A long paragraph, with commas, that says a lot about the matter at hand."
    assert pages.main_text(f'<div class="page has-sidebar"><div class="ad">Buy, now.</div><article><p>{long}</article></div>') == long
    assert pages.main_text(f'<div class="site has-header"><p>{long}</div><div class="ad">Buy.</div>') == long
    article = f'<article><h2 id="related-work">Related work</h2><p>{long}<section id="comments-on-method"><p class="notice">{long}</section></article>'
    assert pages.main_text(article) == f"Related work\n\n{long}\n\n{long}"


def test_main_text_keeps_short_lists_and_tables_of_pages_without_an_article():
    long = "A long paragraph, with commas, that says a lot about the matter at hand."
    page = f"<nav>Menu</nav><div><p>{long}</p><ul><li><p>short item</p></li></ul><table><tbody><tr><td>7</td><td>kg</td></tr></tbody></table></div><footer>End</footer>"
    assert pages.main_text(page) == f"{long}\n\nshort item\n\n7\n\nkg"
    apart = f"<div><div><blockquote><p>{long}</p></blockquote></div><div><div><table><tr><td>7</td></tr></table></div></div></div>"
    assert pages.main_text(apart) == f"{long}\n\n7"


def test_main_text_of_pages_that_close_little_or_stand_in_a_form():
    long = "A long paragraph, with commas, that says a lot about the matter at hand."
    article = f"<article><h1>Head</h1><p>{long}</article>"
    want = f"Head\n\n{long}"
    assert pages.main_text(f"<html><head><title>T</title><meta charset=utf-8><body>{article}") == want
    assert pages.main_text(f"<head><title>T</title>{article}") == want
    assert pages.main_text(f'<body><form action="/"><input name="q">{article}</form>') == want
    assert pages.main_text(f'<body><form><p>{long}</p><p>{long}</p></form><form>Your name, please: <input></form>') == f"{long}\n\n{long}"
    assert pages.main_text(f"<article><p>Before <svg/>after, and <svg><path/><text>x</text></svg>{long}</article>") == f"Before after, and {long}"
    assert pages.main_text(f'<article><p>{long}<section id="comments"><p>{long}</section></article>') == long
    teasers = "<article><p>Read this, too.</article>" * 2
    assert pages.main_text(f'<main><article><p>{long}</article><section class="related-posts">{teasers}</section></main>') == long


def test_tag_paths_decide_between_unnamed_boxes(monkeypatch):
    long = "A long paragraph, with commas, that says a lot about the matter at hand."
    links = "".join(f"<li>Topic {k}</li>" for k in range(20))
    page = f"<body><table><tr><td><ul>{links}</ul></td></tr></table><div><p>{long}</p><h2>Why</h2><p>{long}</p></div><table><tr><td>Imprint</td></tr></table>"
    assert pages.main_text(page) == f"{long}\n\nWhy\n\n{long}"
    monkeypatch.setattr(pages, "_ratios", lambda blocks: {path: 1.0 for path, _ in blocks})
    assert "Topic 3" in pages.main_text(page)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rnd = random.Random(2)  # two made-up languages of different syllables
    speak = lambda parts, n: " ".join("".join(rnd.choices(parts, k=2)) for _ in range(n))
    tongues = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ber", "ung", "ein"]}
    rows = [(k, speak(tongues[lang], 30), lang) for k in range(150) for lang in tongues]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(table.where("doc_id < 100"))
    told = language.predict_language(table.where("doc_id >= 100"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in told]) > 0.97 and all(0 <= r["score"] <= 1 for r in told)
    odd = spark.createDataFrame([(1, None, "aa"), (2, "12 !?", "aa")], table.schema)
    assert [tuple(r)[-2:] for r in language.predict_language(odd, model).collect()] == [("und", 0.0)] * 2
    nothing = language.fit_language_model(table.limit(0))
    assert {r["lang_pred"] for r in language.predict_language(table, nothing).collect()} == {"und"}


def test_toxic_texts_are_found_and_graded(spark):
    rnd = random.Random(4)  # the insults are stand-ins
    rows, labels = [], []
    for k in range(400):
        words, bad = rnd.choices([f"word{i}" for i in range(60)], k=40), k % 5 == 0
        rows.append((k, " ".join(words + rnd.sample(["grobble", "snarf", "blech", "yuck"], k=rnd.randint(1, 4)) * bad)))
        labels.append((k, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.learn_severity(docs.where("doc_id < 300"), labels)
    graded = toxicity.grade_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([r["toxic"] == (r["doc_id"] % 5 == 0) for r in graded]) > 0.97
    assert {r["grade"] for r in graded} == {0, 1, 2}
    empty = spark.createDataFrame([(1, None), (2, "")], docs.schema)
    assert not any(r["toxic"] for r in toxicity.grade_toxicity(empty, model).collect())


def test_mixture_keeps_every_document_and_its_repeat_limit(docs):
    mixed = mixing.mix_sources(docs, repeats=2.0, parts=4)
    assert mixed.columns == [c for c in docs.columns if c != "part"] + ["epoch", "part"]
    assert {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in docs.collect()}
    assert max(r["epoch"] for r in mixed.collect()) <= 1
    assert mixing.mix_sources(docs.limit(0), repeats=2.0).count() == 0


def test_exponent_meets_the_target_entropy(spark):
    shares = np.array([0.7, 0.2, 0.1])
    exponent = mixing.find_exponent(spark.createDataFrame([(float(s),) for s in shares], "share double"), entropy=1.0)
    weights = shares**exponent / (shares**exponent).sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4


def test_each_speaker_gets_the_dialogue_with_own_words_marked(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"), (None, None, None, "?")]
    turns += [(2, k, "ann" if k % 2 else "bob", str(k)) for k in range(150)]  # made-up chat turns
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    ann = next(r for r in rows if r["conversation"] == 1 and r["speaker"] == "ann")
    assert [ann["text"][a:b] for a, b in zip(ann["mask_starts"], ann["mask_ends"])] == ["Hi <\\|im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "user name=bob" in ann["text"] and ann["n_turns"] == 4
    assert sum(r["n_turns"] for r in rows if r["conversation"] == 2) == 300
    assert all(r["n_turns"] == 150 for r in rows if r["conversation"] == 2)


def test_parts_of_a_long_dialogue_open_with_its_system_turn_and_the_turns_before(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 3000)
    monkeypatch.setattr(chat, "CONTEXT_CHARS", 300)
    turns = [(1, 0, "system", "Be kind.")] + [(1, 1000 * k, "ann" if k % 2 else "bob", f"turn {k}.") for k in range(1, 200)]  # made-up chat turns
    turns += [(2, 1000 * k, "ann" if k % 2 else "bob", f"turn {k}.") for k in range(6)] + [(3, 0, "ann", "x" * 10_000), (3, 1, "bob", "y")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("part").collect()
    assert [r["n_turns"] for r in rows if r["conversation"] == 2] == [6, 6]
    assert [(r["n_turns"], "x" * 10_000 in r["text"]) for r in rows if r["conversation"] == 3] == [(1, True)] * 4
    ann = [r for r in rows if r["conversation"] == 1 and r["speaker"] == "ann"]
    learned = [r["text"][a:b] for r in ann for a, b in zip(r["mask_starts"], r["mask_ends"])]
    assert learned == [f"turn {k}.<|im_end|>" for k in range(1, 200, 2)] and sum(r["n_turns"] for r in ann) == 200
    for before, part in zip(ann, ann[1:]):
        assert part["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n")
        assert before["text"].split("\n")[-2] in part["text"] and part["text"].count("Be kind.") == 1


def test_pipeline_stages_keep_the_columns(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tiny_dir).columns == docs.columns
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.unionByName(docs), tiny_dir)
    assert kept.groupBy("doc_id").count().where("count > 1").isEmpty()
