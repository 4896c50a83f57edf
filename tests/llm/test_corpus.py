"""Text corpus operators on small rows with odd ones among them.

All texts, the offensive ones too, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelframe.llm import bpe, decontaminate, language, licences, near_copies, neighbours, passages, preferences, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    shared = prose(2, 60)
    texts = [base, base + " more", base, prose(3, 90) + " " + shared, shared + " " + prose(4, 80), "", None, "one", "!!! ???"]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_near_copies_and_odd_texts(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(docs, "doc_id").collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (0, 2)} | {i: (i, 0) for i in range(3, 9)}
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, *range(3, 9)}


def test_shared_passages_stay_once(docs):
    spans = {r.doc_id: (r.first_word, r.end_word, r.later) for r in passages.shared_passages(docs.where("doc_id > 2"), "doc_id").collect()}
    assert spans == {3: (90, 150, False), 4: (0, 60, True)}
    left = {r.doc_id: r.text for r in passages.remove_repeated(docs.where("doc_id > 2")).collect()}
    assert left[4].split() == prose(4, 80).split() and left[3] == docs.where("doc_id = 3").first().text and len(left) == 6


def test_clashing_column_names_survive_cutting(docs):
    odd = docs.where("doc_id > 2").selectExpr("*", "'x' as _cuts", "7 as first_word", "doc_id as n_chars_cuts")
    left = {r.doc_id: r for r in passages.remove_repeated(odd).collect()}
    assert left[4].text.split() == prose(4, 80).split() and (left[4]._cuts, left[4].first_word, left[4].n_chars_cuts) == ("x", 7, 4)


@pytest.mark.parametrize("ranges", [1, 8, 150])
def test_short_passages_in_several_documents(spark, ranges):
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check_short_passages(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def check_short_passages(spark):
    r = random.Random(11)
    texts = []
    for i in range(60):
        passage = prose(1000 + i, 50 + i % 15)
        openings = [prose(5000 + 10 * i, 40)] * 2 + [prose(5001 + 10 * i + k, 40) for k in range(3)]
        texts += [f"{o.split(' ', 20 + k)[-1]} {passage} {prose(9000 + 10 * i + k, r.randrange(40))}" for k, o in enumerate(openings[: 3 + i % 3])]
    held: dict[tuple, set[int]] = {}
    windows = lambda text: enumerate(zip(*(text.split()[k:] for k in range(50))))
    for i, text in enumerate(texts):
        for _, w in windows(text):
            held.setdefault(w, set()).add(i)
    covered = lambda spans: {w for a, b in spans for w in range(a, b)}
    found: dict[int, list] = {i: [] for i in range(len(texts))}
    for row in passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").collect():
        found[row.doc_id].append((row.first_word, row.end_word))
    assert {i: covered(s) for i, s in found.items()} == {i: covered((at, at + 50) for at, w in windows(t) if len(held[w]) > 1) for i, t in enumerate(texts)}


@pytest.mark.parametrize("shipped", [1000, 0])
def test_benchmark_windows(spark, docs, monkeypatch, shipped):
    monkeypatch.setattr(decontaminate, "MAX_SHIPPED_WINDOWS", shipped)
    items = spark.createDataFrame([(1, " ".join(prose(3, 90).upper().split()[10:30])), (2, "One!"), (3, None), (4, "")], "item_id long, text string")
    found = decontaminate.find_passages(docs, items)
    hits = {r.doc_id: r.n for r in found.select("doc_id", decontaminate.covered_words(found.hits).alias("n")).collect()}
    assert hits == {i: 0 for i in range(9)} | {3: 20, 7: 1}
    kept = decontaminate.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(9)) - {3, 7}


def test_tokens_equal_the_library(spark, tmp_path):
    import os

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(5)
    texts = ["", None, "it's we'll 's x", "a<|endoftext|>b", " " * 300 + "x", "ab" * 900] + ["".join(r.choice("abcé ß'stre\n\t12½日😀-_lv") for _ in range(40)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    vocabulary = bpe.read_vocabulary()
    for row in bpe.decode_tokens(bpe.encode_texts(rows, vocabulary, digest="sha"), vocabulary).collect():
        text = row.text or ""
        assert row.sha == hashlib.sha256(text.encode()).hexdigest()
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids and row.decoded == text


def test_languages_and_rejected_texts(spark):
    words = {"en": "the and of to in is that was for with this".split(), "de": "der die und nicht mit ein eine ist auch für".split()}
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(words[lang], k=40)), lang, "s", 0) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, "", "en", "s", 0), (101, None, None, None, 0), (102, "123 456", "en", "s", 0), (103, "qxzj jqxz zxqj xjqz " * 9, None, "s", 0)]
    table = spark.createDataFrame(rows, DOCS)
    kept = language.keep_known_languages(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(range(60))


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [("en", f"the and of to {i}") for i in range(3000)] + [("ka", f"და არის რომ {i}") for i in range(3)] + [("el", "και το να")] * 900
    model = language.fit_letters(spark.createDataFrame(rows, "lang string, text string"), 10)
    assert model.keys() == {"en", "ka", "el", language.UNKNOWN}


def test_identity_terms_are_no_evidence(spark):
    r = random.Random(4)
    plain = lambda: " ".join(r.choices([f"w{i}" for i in range(50)], k=20))
    rows = [(plain() + (" idiot" if i % 3 == 0 else "") + (" muslim" if i % 3 == 0 and i % 2 else ""), int(i % 3 == 0)) for i in range(600)] + [(None, 1), ("", None)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(0, "w1 muslim w2"), (1, "w1 w2"), (2, "w1 idiot"), (3, None)], "i int, text string")
    score = {r.i: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert score[2] > 0.7 > 0.3 > score[0] and abs(score[0] - score[1]) < 0.05 and 0 <= score[3] < 0.5


def test_repeated_long_identity_terms_are_no_evidence(spark):
    r = random.Random(6)
    plain = lambda: " ".join(r.choices([f"w{i}" for i in range(50)], k=20))
    rows = [(plain() + (f" idiot{i % 20}" if i % 3 == 0 else "") + (" immigrants w1 immigrants" if i % 3 == 0 and i % 2 else ""), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(0, "w1 immigrants w2 immigrants w3 immigrants"), (1, "w1 w2 w3")], "i int, text string")
    score = {r.i: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert abs(score[0] - score[1]) < 0.05


def test_nearest_vectors_against_brute_force(spark):
    x = np.random.default_rng(3).standard_normal((400, 16))
    x[7] = x[9] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 8 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    best = {q: [i for i in np.lexsort((np.arange(400), -(unit @ unit[q]).round(12))) if i != q][:5] for q in found}
    assert len(found) == 50 and found[8][:2] == [7, 9]
    assert sum(len({*found[q]} & {*best[q]}) for q in found) / 250 >= 0.9


def test_preference_segments(spark):
    turns = [(1, c, t, r, x) for c, last in ((True, "good"), (False, "bad")) for t, r, x in ((0, "user", "hi"), (1, "assistant", last), (2, "user", None))]
    turns += [turns[0], (None, True, 0, "user", "x"), (2, True, None, None, "alone")]
    rows = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    found = sorted((r.pair_id, r.part, r.turn, r.trained) for r in rows)
    assert found == [(1, "chosen", 1, True), (1, "chosen", 2, False), (1, "prompt", 0, False), (1, "rejected", 1, True), (1, "rejected", 2, False), (2, "chosen", -1, False)]


def test_licence_statements(spark, docs):
    texts = ["x\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0", "Licensed under the Sunflower Licence of 1999", "permission slips for the school trip", None, ""]
    more = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.licence_paragraphs(docs.select("doc_id", "text").union(more), "doc_id").collect()}
    assert found[100] == "MIT" and found[101] == "Apache-2.0" and found[102] == licences.UNKNOWN and not found.keys() & {104, 105}


def test_wrapped_notices_and_rights_statements(spark, docs):
    mit = """Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = [mit, gpl, "w1 w2 w3.\nAll rights reserved.", "Available under CC BY 4.0", "w1 w2 w3.\nw4 w5.", prose(8, 300) + "\nLicensed under CC BY-NC 4.0."]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    found: dict[int, set[str]] = {}
    for row in licences.licence_paragraphs(rows, "doc_id").collect():
        found.setdefault(row.doc_id, set()).add(row.family)
    assert found == {100: {"MIT"}, 101: {"GPL-3.0"}, 102: {licences.UNKNOWN}, 103: {"CC-BY"}, 105: {"CC-BY-NC"}}
