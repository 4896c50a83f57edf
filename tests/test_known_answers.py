"""Searches and outliers on a few films, made up for the tests, whose right answers are known."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelframe.operators import search, summaries
from reelframe.schemas import CLEAN_SCHEMA, REQUEST_SCHEMA
from reelframe.sources import fetch


def films(spark, *rows: dict):
    """A catalogue of these rows; columns that a row does not name are null."""
    typed = spark.createDataFrame([tuple(r.get(c) for c in ROW_FIELDS) for r in rows], ROW_SCHEMA)
    return typed.select(*[(F.col(f.name) if f.name in ROW_FIELDS else F.lit(None)).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


ROW_SCHEMA = "id long, title string, release_date date, genres string, cast string, director string, runtime double, vote_average double, budget_musd double, revenue_musd double"
ROW_FIELDS = [f.split()[0] for f in ROW_SCHEMA.split(", ")]


def test_search_by_genres_and_actor(spark):
    both = {"genres": "Action|Science Fiction", "cast": "Ann Other|Bruce Willis"}
    found = search.search_genres_actor(
        films(
            spark,
            {"id": 1, "vote_average": 6.0, **both},
            {"id": 2, "vote_average": 8.0, **both},
            {"id": 3, **both},
            {"id": 4, "vote_average": 8.0, **both},
            {"id": 5, "genres": "Action", "cast": "Bruce Willis"},
            {"id": 6, "genres": "Action|Science Fiction", "cast": "Ann Other"},
            {"id": 7, "genres": "Action|Science Fiction"},
        )
    )
    assert [r.id for r in found.collect()] == [2, 4, 1, 3]


def test_search_by_actor_and_director(spark):
    both = {"cast": "Uma Thurman|Ann Other", "director": "Quentin Tarantino"}
    found = search.search_actor_director(
        films(spark, {"id": 1, "runtime": 154.0, **both}, {"id": 2, "runtime": 111.0, **both}, {"id": 3, "cast": "Uma Thurman"}, {"id": 4, "director": "Quentin Tarantino"})
    )
    assert [r.id for r in found.collect()] == [2, 1]


def test_outlier_film_and_its_score(spark):
    usual = [{"id": i, "release_date": date(2000, 1, 1), "budget_musd": 20.0, "revenue_musd": 40.0} for i in range(24)]
    odd = {"id": 99, "title": "odd one", "release_date": date(2000, 6, 1), "budget_musd": 20.0, "revenue_musd": 2000.0}
    rows = summaries.outlier_films(films(spark, *usual, odd)).collect()
    # One value that differs from n - 1 equal ones lies sqrt(n - 1) deviations from their mean.
    assert [(r.id, r.release_year) for r in rows] == [(99, 2000)] and rows[0].z == pytest.approx(24**0.5)


def test_a_run_fetches_each_film_once(spark):
    requests = spark.createDataFrame([(7, 1, 5, None, "manual"), (3, 1, 5, None, "manual"), (4, 2, 5, None, "manual"), (9, 1, None, None, "manual")], REQUEST_SCHEMA)
    log = fetch.fetch_attempts(requests, lambda row, timeout: (200, "{}", None), sleep=lambda s: None)
    assert sorted((r.run_id, r.request_id) for r in log.collect()) == [(1, 3), (2, 4)]
