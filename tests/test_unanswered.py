"""Alerts for unanswered requests, against reference SQL and over a restart with late rows."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from conftest import assert_same_rows, duckdb_for

from reelframe.plans import queries
from reelframe.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA
from reelframe.streaming import unanswered


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_alerts_equal_reference(spark, data_root, tables):
    got = queries.stream_unanswered_requests(spark, f"{data_root}/{tables}").toPandas()
    want = duckdb_for(f"{data_root}/{tables}").execute(unanswered.STREAM_UNANSWERED_REQUESTS_SQL).df()
    assert len(got)
    assert_same_rows(got, want, ["request_id"], cols=["request_id", "run_id", "movie_id"])
    assert list(got.answered_at.isna().groupby(got.request_id).first()) == list(want.answered_at.isna().groupby(want.request_id).first())


def test_late_answer_takes_alert_back_after_restart(spark):
    logs, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    start = datetime(2024, 5, 1, 12)
    at = lambda seconds: start + timedelta(seconds=seconds)

    def arrive(batch: int, asked: list[tuple], answered: list[tuple]) -> None:
        row = lambda i, seconds: tuple({"request_id": i, "fetched_at": at(seconds)}.get(name) for name in RESPONSE_SCHEMA.fieldNames())
        spark.createDataFrame([(i, 1, 10 + i, at(s), None) for i, s in asked], REQUEST_SCHEMA).coalesce(1).write.parquet(f"{logs}/fetch_requests-{batch}")
        spark.createDataFrame([row(i, s) for i, s in answered], RESPONSE_SCHEMA).coalesce(1).write.parquet(f"{logs}/api_responses-{batch}")
        unanswered.follow_requests(spark, logs, work)

    alerts = lambda **k: {r.request_id: r.answered_at for r in unanswered.open_alerts(spark, work, **k).collect()}
    arrive(1, [(1, 0), (2, 0), (3, 0), (4, 300)], [(1, 60), (2, 61), (9, 5)])
    assert alerts() == {2: at(61), 3: None, 4: None}
    assert alerts(at=at(120)) == {2: at(61), 3: None}
    arrive(2, [(3, 0), (9, 0)], [(3, 59), (2, 90)])
    assert alerts() == {2: at(61), 4: None}
