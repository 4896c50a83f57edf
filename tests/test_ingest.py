"""Typed ingestion of response bodies against Python's JSON parser."""

from __future__ import annotations

import json

import pytest

from reelframe.operators import ingest
from reelframe.sources import tables


def _expected(log_pdf):
    best = {}
    for r in log_pdf.itertuples():
        if r.http_status != 200 or not isinstance(r.body, str):
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        body_id = doc.get("id")
        if type(body_id) is not int or body_id != r.movie_id:
            continue
        key = (r.fetched_at, r.response_id)
        if r.movie_id not in best or key > best[r.movie_id][0]:
            best[r.movie_id] = (key, doc)
    return {m: d for m, (_, d) in best.items()}


def _as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_json(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    log = tables.api_responses(spark, base)
    want = _expected(log.toPandas())
    got = {r.id: r for r in ingest.ingest_movies(log).collect()}
    assert set(got) == set(want)
    for m, doc in want.items():
        row = got[m]
        title = doc.get("title")
        assert row.title == (title if isinstance(title, str) else None), m
        assert row.budget == _as_int(doc.get("budget")), m
        genres = doc.get("genres")
        names = [g.get("name") for g in genres if isinstance(g, dict)] if isinstance(genres, list) else None
        assert (None if row.genres is None else [g.name if g is not None else None for g in row.genres if g is not None]) == names, m
        credits = doc.get("credits") if isinstance(doc.get("credits"), dict) else {}
        cast = credits.get("cast") if isinstance(credits.get("cast"), list) else []
        assert len(row.cast_raw) == len(cast), m
