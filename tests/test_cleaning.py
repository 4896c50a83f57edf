"""Cleaning rules on hand-built raw rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Row

from reelframe.operators import cleaning
from reelframe.schemas import RAW_SCHEMA


def _raw_row(**kw):
    base = {f.name: None for f in RAW_SCHEMA.fields}
    base.update(
        id=1,
        title="T",
        status="Released",
        release_date="2020-01-02",
        budget=10_000_000,
        revenue=20_000_000,
        runtime=100,
        vote_count=10,
        vote_average=7.0,
        popularity=1.5,
        original_language="en",
        poster_path="/p.jpg",
        backdrop_path="/b.jpg",
        overview="Story",
        tagline="Tag",
        genres=[Row(id=1, name="Drama")],
        cast_raw=[],
        crew_raw=[],
    )
    base.update(kw)
    return base


def _person(name, job=None, pid=1):
    return {
        "adult": False, "gender": 1, "id": pid, "known_for_department": "Acting", "name": name,
        "original_name": name, "popularity": 1.0, "profile_path": None,
        **({"cast_id": 1, "character": "c", "credit_id": "x", "order": 0} if job is None else {"credit_id": "x", "department": "Directing", "job": job}),
    }


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _flat(spark, rows):
    return cleaning.flatten_record(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("id").collect()


def test_name_arrays(spark, ansi):
    rows = [
        _raw_row(id=1, genres=None, cast_raw=None),
        _raw_row(id=2, genres=[], cast_raw=[]),
        _raw_row(id=3, genres=[None], cast_raw=[_person(None)]),
        _raw_row(id=4, genres=[Row(id=1, name="a"), Row(id=2, name=None), Row(id=3, name="b")],
                 cast_raw=[_person("a"), _person(None), _person("b")]),
    ]
    out = _flat(spark, rows)
    assert [r.genres for r in out] == [None, "", "", "a|b"]
    assert [r.cast for r in out] == [None, "", "", "a|b"]
    assert [r.cast_size for r in out] == [None, 0, 1, 3]


def test_directors(spark, ansi):
    rows = [
        _raw_row(id=1, crew_raw=[_person("A", "Director"), _person("B", "Producer"), _person("C", "Director")]),
        _raw_row(id=2, crew_raw=[_person("D", "Co-Director")]),
        _raw_row(id=3, crew_raw=None),
    ]
    out = _flat(spark, rows)
    assert [r.director for r in out] == ["A|C", "", None]
    assert [r.crew_size for r in out] == [3, 1, None]


def test_dates(spark, ansi):
    texts = ["", "2019-02-30", "2019", "2019-2", "2019-2-3", "08/07/2015", None, "2019-02-03T10:00"]
    out = _flat(spark, [_raw_row(id=i, release_date=t) for i, t in enumerate(texts)])
    got = [r.release_date for r in out]
    assert got == [None, None, datetime.date(2019, 1, 1), datetime.date(2019, 2, 1), datetime.date(2019, 2, 3), None, None, None]


def test_money_and_ratings(spark, ansi):
    rows = [
        _raw_row(id=1, budget=0, revenue=0, runtime=0),
        _raw_row(id=2, budget=4_999, revenue=-5_000),
        _raw_row(id=3, budget=1_005_000, revenue=2_995_000),
        _raw_row(id=4, vote_count=0, vote_average=7.0),
        _raw_row(id=5, vote_count=None, vote_average=7.0),
    ]
    out = _flat(spark, rows)
    assert (out[0].budget_musd, out[0].revenue_musd, out[0].runtime) == (None, None, None)
    assert (out[1].budget_musd, out[1].revenue_musd) == (0.0, -0.01)
    assert (out[2].budget_musd, out[2].revenue_musd) == (1.01, 3.0)
    assert out[3].vote_average is None
    assert out[4].vote_average == 7.0


def test_placeholders(spark, ansi):
    texts = [" N/A ", "NONE", "\tN/A", "No Data", "", "n/a", " kept "]
    out = _flat(spark, [_raw_row(id=i, overview=t, tagline=t) for i, t in enumerate(texts)])
    assert [r.overview for r in out] == [None, "NONE", "\tN/A", None, None, None, " kept "]
    assert [r.tagline for r in out] == [None, "NONE", "\tN/A", None, None, None, " kept "]


def test_one_row_per_id_is_order_independent(spark, ansi):
    a = _raw_row(id=7, vote_count=5, popularity=1.0)
    b = _raw_row(id=7, vote_count=50, popularity=2.0)
    one = cleaning.clean_records(spark.createDataFrame([a, b], RAW_SCHEMA)).collect()
    two = cleaning.clean_records(spark.createDataFrame([b, a], RAW_SCHEMA).repartition(3)).collect()
    assert one == two and len(one) == 1 and one[0].vote_count == 50


def test_filters(spark, ansi):
    sparse = {f.name: None for f in RAW_SCHEMA.fields}
    nine = dict(sparse, id=1, title="x", status="Released", runtime=90, vote_count=3, vote_average=5.0,
                popularity=1.0, original_language="en", poster_path="/p")
    ten = dict(nine, id=2, overview="o")
    rows = [nine, ten, _raw_row(id=3, status=None), _raw_row(id=4, status="Rumored"), _raw_row(id=None),
            _raw_row(id=5, title=None), _raw_row(id=6, title="")]
    out = cleaning.clean_records(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("id").collect()
    assert [r.id for r in out] == [2, 6]


def test_clean_table_on_real_rows(spark, sf001):
    from reelframe.schemas import CLEAN_SCHEMA
    from reelframe.sources import tables

    clean = cleaning.clean_records(tables.movies_raw(spark, sf001))
    assert clean.schema == CLEAN_SCHEMA
    n = clean.count()
    assert n == clean.select("id").distinct().count() > 0
    assert clean.filter("title is null or id is null").count() == 0
