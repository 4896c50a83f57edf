"""Checks for queries whose answer is approximate or defined through Python."""

from __future__ import annotations

import json
import unicodedata

import pytest

from reelframe.operators import similarity, summaries
from reelframe.plans import jobs
from reelframe.plans import queries as q
from reelframe.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_actor_estimate_within_five_percent(spark, data_root, folder):
    cat = tables.catalogue(spark, f"{data_root}/{folder}")
    pdf = cat.toPandas()
    exact, films = {}, {}
    for r in pdf.itertuples():
        if r.release_date is None:
            continue
        y = r.release_date.year
        films[y] = films.get(y, 0) + 1
        names = {p.strip() for p in (r.cast or "").split("|") if p.strip()}
        exact.setdefault(y, set()).update(names)
    got = {r.release_year: r for r in summaries.approx_distinct_cast_by_year(cat).collect()}
    assert set(got) == set(films)
    for y, r in got.items():
        assert r.films == films[y]
        n = len(exact[y])
        assert abs(r.distinct_actors - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_titles_against_python(spark, data_root, folder):
    cat = tables.catalogue(spark, f"{data_root}/{folder}")
    groups = {}
    for r in cat.toPandas().itertuples():
        if r.release_date is None or r.title is None:
            continue
        norm = " ".join(unicodedata.normalize("NFC", r.title).casefold().split())
        if norm:
            groups.setdefault((norm, r.release_date.year), []).append(r.id)
    want = {i: (k[0], k[1], len(v)) for k, v in groups.items() if len(v) >= 2 for i in v}
    got = {r.id: (r.norm_title, r.release_year, r.group_size) for r in similarity.duplicate_titles(cat).collect()}
    assert got == want


def test_duplicate_titles_fold_accents_and_case(spark):
    # made-up titles: composed and decomposed accents, case and spacing
    rows = [(1, "Café Noir"), (2, "café  noir"), (3, "CAFÉ NOIR "), (4, "Strasse"), (5, "STRAßE")]
    cat = spark.createDataFrame([(i, t, "2020-01-01") for i, t in rows], "id bigint, title string, d string").selectExpr(
        "id", "title", "cast(d as date) as release_date"
    )
    got = {r.id: r.group_size for r in similarity.duplicate_titles(cat).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 4: 2, 5: 2}


def test_stage_tables_hold_their_members(spark, sf001):
    cat = tables.catalogue(spark, sf001)
    long = jobs.as_long_table(jobs.chart_stage(cat)).toPandas()
    for name, df in jobs.chart_stage(cat).items():
        assert (long["dataset"] == name).sum() == df.count()
    rows = [json.loads(x) for x in long[long["dataset"] == "franchise_zero_filled"]["row"]]
    assert sorted(r["type"] for r in rows) == ["Franchise", "Standalone"]
    adv = q.advanced_queries(spark, sf001).toPandas()
    assert set(adv["dataset"]) <= set(jobs.analysis_stage(cat))
    assert (adv["dataset"] == "director_leaderboard").sum() == summaries.director_leaderboard(cat).count()
