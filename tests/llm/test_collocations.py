"""Collocations against plain counting of every phrase.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from reelframe.llm.collocations import ENDS_PIECE, collocations
from reelframe.llm.words import text_blocks


def plain(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(own)
            count.update((lang, tuple(own[i : i + k])) for k in range(1, 5) for i in range(len(own) - k + 1))
    phrases = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    covered = {(g, w[i : i + m]) for (g, w), a in phrases.items() for m in range(2, len(w)) for i in range(len(w) - m + 1) if 100 * a >= 80 * count[g, w[i : i + m]]}
    best = defaultdict(list)
    for (g, w), a in phrases.items():
        if (g, w) not in covered:
            score, _, left, right = min((2000000 * a // (count[g, w[:k]] + count[g, w[k:]]), k, count[g, w[:k]], count[g, w[k:]]) for k in range(1, len(w)))
            best[g].append((-score, -a, " ".join(w).encode(), left, right))
    return {(g, i, p.decode(), -a, left, right, total[g], -s) for g, found in best.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words_of = lambda n, v: "".join(f"{'W' if r.random() < 0.1 else 'w'}{int(r.random() ** 3 * v)}{r.choice([' ', ' ', '  ', chr(9), ', ', '. ', chr(11), chr(0xA0)])}" for _ in range(n))
    line = "the same old line stands here again and again in very many of these texts"
    texts = [words_of(r.randrange(200), 40) + r.choice(["", line]) for _ in range(300)] + ["a " * 900, "", None, "...", "\U0001f600 b c \U0001f600 b c", words_of(300_000, 60), "no end " * 3000]
    return [(r.choice(["en", "fr", None, "und"]), t) for t in texts]


def test_long_texts_come_in_several_blocks():
    texts = ["a b, " * 50, None, "", "no end " * 40, "x. y", ",", "c d; " * 31 + "tail"]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    got = Counter()
    for part, data, offsets in text_blocks([batch], size=60, cut_after=ENDS_PIECE):
        whole = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
        assert len(whole) == len(part) and (len(data) <= 64 or "no end" in whole[0])
        for i, text in zip(part.column("id").to_pylist(), whole):
            got[i] = (got[i] or "") + text
    assert got == {i: t or "" for i, t in enumerate(texts)}


def test_equals_plain_counting(spark, rows):
    docs = spark.createDataFrame([(t, g, "clash", i) for i, (g, t) in enumerate(rows)], "text string, lang string, chunk string, n int").repartition(5)
    for least, top in ((30, 2000), (3, 40)):
        assert {tuple(r) for r in collocations(docs, least, top).collect()} == plain(rows, least, top)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations(spark.createDataFrame([(None, "en")], "text string, lang string")).collect() == []
