"""Checkpoints, fetching, response triage, ingestion, publishing and the full run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelframe.operators import cleaning, ingest, publish, responses
from reelframe.plans import jobs
from reelframe.schemas import CLEAN_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA
from reelframe.sources import checkpoints, fetch, tables


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_checkpoint_round_trip_and_failed_write(spark, sf001):
    path = _fresh() + "/raw"
    raw = tables.movies_raw(spark, sf001)
    checkpoints.write_checkpoint(raw, path)
    back = checkpoints.read_checkpoint(spark, path, RAW_SCHEMA)
    assert back.schema == raw.schema and back.count() == raw.count()
    assert back.exceptAll(raw).count() == 0
    broken = raw.withColumn("title", F.when(F.col("id") > 0, F.raise_error(F.lit("write fails part-way"))).otherwise(F.col("title")))
    with pytest.raises(Exception):
        checkpoints.write_checkpoint(broken, path)
    assert checkpoints.read_checkpoint(spark, path, RAW_SCHEMA).count() == raw.count()


def test_all_null_columns_keep_types(spark):
    path = _fresh() + "/clean"
    empty_types = spark.createDataFrame([(1, None)], "id bigint, x array<struct<a:int>>")
    checkpoints.write_checkpoint(empty_types, path)
    assert checkpoints.read_checkpoint(spark, path).schema == empty_types.schema


# Scripted service answers, made up for the test: status sequence per film id.
SCRIPT = {
    999: [(404, '{"status_code": 34}')],
    998: [(401, '{"status_code": 7}')],
    1: [(429, ""), (200, '{"id": 1, "title": "A"}')],
    2: [(500, ""), (502, ""), (503, "")],
    3: [(None, None), (200, '{"id": 3, "title": "C", "credits": null}')],
    4: [(200, '{"id": 4, "title": "cut')],
    5: [(200, '{"id": 50, "title": "wrong id"}')],
}


def _scripted():
    calls = {}

    def send(row, timeout):
        n = calls.get(row["request_id"], 0)
        calls[row["request_id"]] = n + 1
        status, body = SCRIPT[row["movie_id"]][n]
        return status, body, (None if status is not None else "ConnectTimeout")

    return send


def test_fetch_and_triage(spark):
    reqs = spark.createDataFrame(
        [(i + 1, 1, m, None, "manual") for i, m in enumerate(sorted(SCRIPT))], REQUEST_SCHEMA
    ).withColumn("requested_at", F.current_timestamp())
    sleeps = []
    log = fetch.fetch_attempts(reqs, _scripted(), sleep=sleeps.append, concurrency=4, threads_per_task=2).cache()
    attempts = {r.movie_id: r.n for r in log.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert attempts == {999: 1, 998: 1, 1: 2, 2: 3, 3: 2, 4: 1, 5: 1}
    assert log.filter(F.col("error").contains("key")).count() == 0
    tri = {r.movie_id: (r.outcome, r.attempts, r.final_status) for r in responses.triage_responses(log).collect()}
    assert tri == {
        999: ("skipped", 1, 404),
        998: ("skipped", 1, 401),
        1: ("accepted", 2, 200),
        2: ("failed", 3, 503),
        3: ("accepted", 2, 200),
        4: ("rejected", 1, 200),
        5: ("accepted", 1, 200),
    }
    quarantine = {r.movie_id: r.reason for r in responses.quarantine_bad_payloads(log).collect()}
    assert quarantine == {4: "invalid_json", 5: "id_mismatch"}
    raw = {r.id: r for r in ingest.ingest_movies(log).collect()}
    assert set(raw) == {1, 3} and raw[3].cast_raw == [] and raw[3].crew_raw == []
    log.unpersist()


def test_upsert_is_idempotent_and_changes(spark, sf001):
    cat = tables.catalogue(spark, sf001)
    fresh = cleaning.clean_records(tables.movies_raw(spark, sf001))
    once = publish.upsert_catalogue(cat, fresh).checkpoint()
    twice = publish.upsert_catalogue(once, fresh)
    assert once.schema == cat.schema
    assert once.count() == twice.count() == once.select("id").distinct().count()
    assert once.exceptAll(twice).count() == 0
    ch = publish.catalogue_changes(cat, fresh)
    counts = dict(ch.groupBy("change").count().collect())
    n_cat, n_fresh = cat.count(), fresh.count()
    both = cat.join(fresh, "id", "left_semi").count()
    assert counts.get("insert", 0) == n_fresh - both and counts.get("only_published", 0) == n_cat - both
    assert ch.filter("change = 'update' and size(changed_columns) = 0").count() == 0
    assert ch.filter("change != 'update' and size(changed_columns) > 0").count() == 0


def test_full_run_resumes_and_matches_stages(spark, data_root):
    base = f"{data_root}/sf0.001"
    req, log = tables.fetch_requests(spark, base), tables.api_responses(spark, base)
    out = _fresh()
    first = jobs.full_run(spark, req, log, out).orderBy("id").collect()
    direct = cleaning.clean_records(ingest.ingest_movies(log)).orderBy("id").collect()
    assert first == direct
    again = jobs.full_run(spark, req, log.limit(0), out).orderBy("id").collect()
    assert again == first
    assert checkpoints.read_checkpoint_member(spark, out + "/results", "kpi_board").count() > 0
    empty_out = _fresh()
    empty = jobs.full_run(spark, req, log.limit(0), empty_out)
    assert empty.schema == CLEAN_SCHEMA and empty.count() == 0
    assert not checkpoints.exists(spark, empty_out + "/raw") and not checkpoints.exists(spark, empty_out + "/clean")
    import os

    assert os.listdir(empty_out) == []


def test_stage_writes(spark, sf001):
    out = _fresh()
    raw = tables.movies_raw(spark, sf001)
    clean, profile = jobs.clean_stage(raw, out + "/clean")
    assert clean.count() == cleaning.clean_records(raw).count() and profile.count() > 0
    cat_path = out + "/catalogue"
    checkpoints.write_checkpoint(tables.catalogue(spark, sf001), cat_path)
    once = jobs.publish_stage(spark, cat_path, clean).count()
    assert jobs.publish_stage(spark, cat_path, clean).count() == once
    log = tables.api_responses(spark, sf001)
    assert jobs.triage_stage(log, out + "/triage").count() > 0
    distinct_200 = log.filter("http_status = 200").dropDuplicates(["response_id"]).count()
    accepted = checkpoints.read_checkpoint(spark, out + "/triage/accepted").count()
    rejected = checkpoints.read_checkpoint(spark, out + "/triage/rejected").count()
    assert accepted + rejected == distinct_200 and rejected > 0
    failing = jobs.validation_stage(raw, out + "/invalid")
    stored = checkpoints.read_checkpoint(spark, out + "/invalid")
    rules_per_row = stored.select(F.sum(F.size("failed_rules"))).first()[0]
    assert rules_per_row == failing.agg(F.sum("failing_rows")).first()[0]


def test_resume_fetch_appends_only_pending(spark, sf001):
    out = _fresh()
    log = tables.api_responses(spark, sf001)
    req = tables.fetch_requests(spark, sf001)
    log.write.parquet(out + "/log")
    pending = responses.resume_pending_ids(req, log).count()

    def answer(row, timeout):
        # made-up service answer for the test
        return 200, '{"id": %d, "title": "x"}' % row["movie_id"], None

    after = jobs.resume_fetch(req, log, answer, out + "/log", sleep=lambda s: None)
    assert after.count() == log.count() + pending
    assert responses.resume_pending_ids(req, after).count() == 0


def test_failed_set_write_keeps_previous_set(spark):
    path = _fresh() + "/results"
    good = {"a": spark.range(3), "b": spark.range(5)}
    first = checkpoints.write_checkpoint_set(good, path)
    bad = {"a": spark.range(7), "b": spark.range(4).withColumn("x", F.raise_error(F.lit("fails part-way")))}
    with pytest.raises(Exception):
        checkpoints.write_checkpoint_set(bad, path)
    assert checkpoints.latest_version(spark, path) == first
    assert checkpoints.read_checkpoint_member(spark, path, "a").count() == 3


def test_fetched_films_are_spread_over_all_allowed_requests(spark):
    requests = spark.range(3000).selectExpr("id request_id", "1L run_id", "id movie_id")
    log = fetch.fetch_attempts(requests, lambda row, timeout: (200, "{}", None))
    shares = [r["count"] for r in log.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 3000 and len(shares) == 15 and max(shares) <= 250
