"""Alerts for fetch requests that got no response in time, while both logs stream in.

The state holds one small row a request: when it was made and when its
earliest response came.  Both are minima, so neither the order of arrival nor
repeated rows matter, and a late response takes its alert back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.schemas import REQUEST_SCHEMA
from reelframe.streaming.changelog import current_values, response_stream, run_to_changelog

REQUEST = "struct<requested_at: timestamp, run_id: bigint, movie_id: bigint>"


def follow_requests(
    spark: SparkSession, folder: str, work_dir: str, requests: str = "fetch_requests*", responses: str = "api_responses*", available_now: bool = True
):
    """Keep the answer times of all requests current below work_dir; a call with the same work_dir goes on where the last one stopped.

    With ``available_now`` it works off what is there and returns; else it runs on and
    open_alerts() can be asked at any time.
    """
    asked = spark.readStream.schema(REQUEST_SCHEMA).parquet(f"{folder}/{requests}")
    asked = asked.select("request_id", F.struct("requested_at", "run_id", "movie_id").cast(REQUEST).alias("request"), F.lit(None).cast("timestamp").alias("fetched_at"))
    answers = response_stream(spark, folder, responses).select("request_id", F.lit(None).cast(REQUEST).alias("request"), "fetched_at")
    both = asked.union(answers).where("request_id is not null").groupBy("request_id").agg(F.min("request").alias("request"), F.min("fetched_at").alias("answered_at"))
    return run_to_changelog(both, f"{work_dir}/changelog", f"{work_dir}/checkpoint", available_now)


def open_alerts(spark: SparkSession, work_dir: str, minutes: int = 1, at: datetime | None = None) -> DataFrame:
    """Requests without a response within so many minutes; answered_at is that of a later one.

    Only deadlines before ``at`` (in the rows' time) have passed; without it, all have.
    """
    known = current_values(spark, f"{work_dir}/changelog", ["request_id"]).where("request is not null")
    deadline = F.col("request.requested_at") + F.make_dt_interval(mins=F.lit(minutes))
    late = known.where(~F.coalesce(F.col("answered_at") <= deadline, F.lit(False)))
    if at is not None:
        late = late.where(deadline < F.lit(at))
    return late.select("request_id", "request.run_id", "request.movie_id", "request.requested_at", "answered_at")


STREAM_UNANSWERED_REQUESTS_SQL = """
SELECT r.request_id, r.run_id, r.movie_id, r.requested_at, min(a.fetched_at) AS answered_at
FROM (SELECT DISTINCT request_id, run_id, movie_id, requested_at FROM fetch_requests WHERE request_id IS NOT NULL) r
LEFT JOIN api_responses a USING (request_id)
GROUP BY ALL HAVING NOT coalesce(min(a.fetched_at) <= r.requested_at + INTERVAL 1 MINUTE, false)
"""
