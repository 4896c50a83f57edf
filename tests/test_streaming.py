"""Streaming jobs equal their batch definitions and survive a restart."""

from __future__ import annotations

import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from reelframe.operators import responses
from reelframe.sources import tables
from reelframe.streaming import jobs


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _batch_windows(log):
    d = log.dropDuplicates(["response_id"])
    return (
        d.groupBy(F.window("fetched_at", "10 minutes").start.alias("window_start"), responses.status_class().alias("status_class"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("movie_id").alias("movies"))
        .toPandas()
        .sort_values(["window_start", "status_class"])
        .reset_index(drop=True)
    )


def _copy_parts(src: str, dst: str, prefix: str) -> None:
    import glob
    import os

    for i, f in enumerate(sorted(glob.glob(f"{src}/*.parquet"))):
        shutil.copy(f, os.path.join(dst, f"{prefix}-{i}.parquet"))


def test_status_windows_equal_batch_and_restart(spark, data_root):
    log = tables.api_responses(spark, f"{data_root}/odd")
    want = _batch_windows(log)
    ids = [r.response_id for r in log.select("response_id").distinct().orderBy("response_id").collect()]
    cut = ids[len(ids) // 2]
    first, second = _fresh(), _fresh()
    log.filter(F.col("response_id") < cut).write.mode("overwrite").parquet(first + "/t")
    # the second file repeats a few rows of the first (copies of responses)
    log.filter(F.col("response_id") >= cut).unionByName(log.filter(F.col("response_id") < cut).limit(5)).write.mode(
        "overwrite"
    ).parquet(second + "/t")
    stream_dir, work = _fresh(), _fresh()
    _copy_parts(first + "/t", stream_dir, "log1")
    jobs.stream_status_windows(spark, stream_dir, work, files="*.parquet")
    _copy_parts(second + "/t", stream_dir, "log2")
    got = jobs.stream_status_windows(spark, stream_dir, work, files="*.parquet").toPandas()
    got = got.sort_values(["window_start", "status_class"]).reset_index(drop=True)
    got["window_start"] = pd.to_datetime(got["window_start"]).dt.tz_localize(None)
    want["window_start"] = pd.to_datetime(want["window_start"]).dt.tz_localize(None)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_latest_payloads_and_alerts_equal_batch(spark, sf001):
    log = tables.api_responses(spark, sf001)
    latest = jobs.stream_latest_payloads(spark, sf001, _fresh()).toPandas().set_index("movie_id").sort_index()
    flagged = responses.with_body_flags(log).filter("body_ok")
    want = (
        flagged.groupBy("movie_id")
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("m"))
        .select("movie_id", "m.response_id")
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    assert list(latest.index) == list(want.index)
    assert list(latest["response_id"]) == list(want["response_id"])
    alerts = jobs.stream_rate_limit_alerts(spark, sf001, _fresh(), min_attempts=1, min_share=0.0).toPandas()
    d = log.dropDuplicates(["response_id"])
    hours = (
        d.groupBy(F.window("fetched_at", "1 hour").start.alias("w"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("http_status") == 429).alias("rl"))
        .filter("rl > 0")
        .toPandas()
    )
    assert sorted(alerts["attempts"]) == sorted(hours["attempts"])
    assert sorted(alerts["rate_limited"]) == sorted(hours["rl"])
