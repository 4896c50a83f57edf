"""Fates of films, the streamed catalogue and alerts on a response log made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from reelframe.schemas import RESPONSE_SCHEMA
from reelframe.streaming import jobs

START = datetime(2024, 5, 1, 12)
FILM = {"title": "A", "status": "Released", "overview": "o", "poster_path": "/p", "popularity": 2.0, "vote_count": 5, "vote_average": 6.0, "runtime": 90, "budget": 10**7, "revenue": 10**7}


def log(spark, *answers):
    """Responses (film, status, changes to FILM or None for no body), one a minute."""
    rows = []
    for i, (film, status, changes) in enumerate(answers, 1):
        body = None if changes is None else json.dumps({"id": film, **FILM, **changes})
        rows.append((i, i, 1, film, 1, status, START + timedelta(minutes=i), 100, body, None))
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


@pytest.fixture(scope="module")
def answers(spark):
    return log(spark, (1, 200, {}), (1, 200, {"title": "B"}), (1, 200, {"status": "Planned"}), (2, 404, None), (3, 200, {"id": 9}), (4, 200, {"title": None}), (5, 200, {}))


def test_streamed_catalogue_keeps_the_latest_clean_record(spark, answers, tmp_path):
    answers.unionByName(answers).repartition(3).write.parquet(str(tmp_path / "api_responses.parquet"))
    for _ in range(2):  # the second run goes on from saved progress
        films = jobs.stream_catalogue(spark, str(tmp_path), str(tmp_path / "work"))
        assert {r.id: r.title for r in films.collect()} == {1: "B", 5: "A"}


def test_alert_names_the_most_limited_film(spark, tmp_path):
    log(spark, *[(7 if i % 3 else 8, 429 if i % 2 else 200, None) for i in range(30)]).write.parquet(str(tmp_path / "api_responses.parquet"))
    alert = jobs.stream_rate_limit_alerts(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert [(a.attempts, a.rate_limited, a.hot_movie_id) for a in alert] == [(30, 15, 7)]
