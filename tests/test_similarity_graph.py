"""Exact set-similarity join, connected groups and PageRank against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from reelframe.operators import similarity
from reelframe.sources import tables


def _brute_pairs(cat_pdf, threshold=0.5, min_shared=2):
    sets = {}
    for rec in cat_pdf.itertuples():
        names = {p.strip() for p in (rec.cast or "").split("|") if p.strip()}
        if names:
            sets[rec.id] = names
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b])
        j = s / len(sets[a] | sets[b])
        if s >= min_shared and j >= threshold:
            out[(a, b)] = (s, j)
    return out


def _same(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_films_equals_all_pairs(spark, data_root, folder):
    cat = tables.catalogue(spark, f"{data_root}/{folder}")
    got = {(r.id_a, r.id_b): (r.shared, r.jaccard) for r in similarity.similar_films(cat).collect()}
    _same(got, _brute_pairs(cat.toPandas()))


def test_similar_films_with_a_hot_actor(spark):
    # made-up casts: one actor in every film, plus pairs that overlap strongly
    rows = [(i, "|".join(["Hot"] + [f"p{i}", f"q{i // 2}"])) for i in range(40)]
    rows += [(100, "Hot|a|b|c"), (101, "a|b|c"), (102, " a |b"), (103, None), (104, "")]
    cat = spark.createDataFrame(rows, "id bigint, cast string")
    got = {(r.id_a, r.id_b): (r.shared, r.jaccard) for r in similarity.similar_films(cat).collect()}
    _same(got, _brute_pairs(cat.toPandas()))
    assert (100, 101) in got and (101, 102) in got


def _cast_sets(raw_pdf):
    sets = []
    for cast in raw_pdf["cast_raw"]:
        if cast is None:
            continue
        ids = {int(c["id"]) for c in cast if c is not None and c["id"] is not None}
        if ids:
            sets.append(ids)
    return sets
