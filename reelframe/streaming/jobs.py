"""Streaming views of the response log.

Each job reads the log folder as a file stream, keeps its state in Spark's
state store, writes changed groups to a changelog, and returns the final
table derived from the changelog.

By default nothing is dropped as late: copies of a response (same
response_id) are removed with a de-duplication state over all response ids,
and window counts keep their state, so a row that arrives any time later
still lands in its window.  When the lateness of the log is bounded, pass
`delay` (for example "2 days"): a watermark on fetched_at then bounds both
states, and rows later than the delay are dropped by Spark.  Large states
belong in the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.payload import integer_field, is_object, number_field, parse_body, string_field
from reelframe.operators.cleaning import flatten_record, passes_row_filters
from reelframe.operators.ingest import parse_records
from reelframe.operators.publish import upsert_catalogue
from reelframe.operators.responses import status_class
from reelframe.schemas import CLEAN_SCHEMA
from reelframe.streaming.changelog import current_values, response_stream, run_to_changelog

DEFAULT_DELAY: str | None = None
LOG_FILES = "api_responses*"


def _deduped(stream: DataFrame, delay: str | None) -> DataFrame:
    if delay is None:
        return stream.dropDuplicates(["response_id"])
    return stream.withWatermark("fetched_at", delay).dropDuplicatesWithinWatermark(["response_id"])


def stream_status_windows(
    spark: SparkSession, folder: str, work_dir: str, delay: str | None = DEFAULT_DELAY, minutes: int = 10, files: str = LOG_FILES
) -> DataFrame:
    """Attempts and distinct films per ten-minute window and status class."""
    stream = _deduped(response_stream(spark, folder, files), delay)
    per_movie = stream.groupBy(
        F.window("fetched_at", f"{minutes} minutes").start.alias("window_start"),
        status_class().alias("status_class"),
        "movie_id",
    ).agg(F.count(F.lit(1)).alias("n"))
    run_to_changelog(per_movie, f"{work_dir}/changelog", f"{work_dir}/checkpoint")
    current = current_values(spark, f"{work_dir}/changelog", ["window_start", "status_class", "movie_id"])
    return current.groupBy("window_start", "status_class").agg(
        F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("movies")
    )


def stream_rate_limit_alerts(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    delay: str | None = DEFAULT_DELAY,
    min_attempts: int = 20,
    min_share: float = 0.25,
    files: str = LOG_FILES,
) -> DataFrame:
    """Hours in which more than min_share of at least min_attempts attempts were 429s."""
    stream = _deduped(response_stream(spark, folder, files), delay)
    per_movie = stream.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "movie_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.coalesce(F.col("http_status") == 429, F.lit(False))).alias("rate_limited"),
    )
    run_to_changelog(per_movie, f"{work_dir}/changelog", f"{work_dir}/checkpoint")
    current = current_values(spark, f"{work_dir}/changelog", ["window_start", "movie_id"])
    hot = F.max(F.when(F.col("rate_limited") > 0, F.struct(F.col("rate_limited"), (-F.col("movie_id")).alias("neg"))))
    return (
        current.groupBy("window_start")
        .agg(F.sum("attempts").alias("attempts"), F.sum("rate_limited").alias("rate_limited"), hot.alias("_hot"))
        .withColumn("share", F.col("rate_limited") / F.col("attempts"))
        .filter((F.col("attempts") >= min_attempts) & (F.col("share") > min_share))
        .select("window_start", "attempts", "rate_limited", "share", (-F.col("_hot.neg")).alias("hot_movie_id"))
    )


def stream_latest_payloads(spark: SparkSession, folder: str, work_dir: str, files: str = LOG_FILES) -> DataFrame:
    """The latest accepted record of every film, kept as a continuously upserted table.

    The latest row is chosen by max((fetched_at, response_id)), which does
    not depend on arrival order, and copies of a response change nothing.
    """
    accepted = (
        response_stream(spark, folder, files)
        .filter(F.col("http_status") == 200)
        .select("movie_id", "response_id", "fetched_at", parse_body("body").alias("v"))
        .filter(is_object("v"))
    )
    rows = accepted.select(
        "movie_id",
        F.struct(
            "fetched_at",
            "response_id",
            string_field("v", "$.title").alias("title"),
            integer_field("v", "$.vote_count").alias("vote_count"),
            number_field("v", "$.popularity").alias("popularity"),
        ).alias("rec"),
    )
    latest = rows.groupBy("movie_id").agg(F.max("rec").alias("rec"))
    run_to_changelog(latest, f"{work_dir}/changelog", f"{work_dir}/checkpoint")
    log = spark.read.parquet(f"{work_dir}/changelog")
    return log.groupBy("movie_id").agg(F.max("rec").alias("rec")).select(
        "movie_id", "rec.response_id", "rec.fetched_at", "rec.title", "rec.vote_count", "rec.popularity"
    )


def stream_catalogue(spark: SparkSession, folder: str, work_dir: str, start: DataFrame | None = None, files: str = LOG_FILES) -> DataFrame:
    """The clean catalogue, kept current from the log: every film record is cleaned and upserted as it arrives.

    Of a film's records that pass the cleaning, the latest replaces its row of
    ``start`` (an empty catalogue if None); a record that fails changes nothing.
    """
    records = flatten_record(parse_records(response_stream(spark, folder, files)), keep=("fetched_at", "response_id"))
    columns = CLEAN_SCHEMA.fieldNames()
    record = F.struct("fetched_at", "response_id", *[c for c in columns if c != "id"])
    latest = records.groupBy("id").agg(F.max(F.when(passes_row_filters(), record)).alias("rec"))
    run_to_changelog(latest, f"{work_dir}/changelog", f"{work_dir}/checkpoint")
    fresh = spark.read.parquet(f"{work_dir}/changelog").where("rec is not null").groupBy("id").agg(F.max("rec").alias("rec")).select("id", "rec.*")
    return upsert_catalogue(spark.createDataFrame([], CLEAN_SCHEMA) if start is None else start, fresh.select(*columns))


# ------------------------------------------------- DuckDB reference queries
# The final tables the streams converge to, stated over the whole log.

_CLASS = """CASE WHEN http_status IS NULL THEN 'network_error' WHEN http_status = 200 THEN 'ok'
  WHEN http_status = 429 THEN 'rate_limited' WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
  WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END"""

STREAM_STATUS_WINDOWS_SQL = f"""
SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', fetched_at))) AS window_start, {_CLASS} AS status_class,
       count(*) AS attempts, count(DISTINCT movie_id) AS movies
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY 1, 2
"""

STREAM_RATE_LIMIT_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_responses),
     m AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start, movie_id, count(*) AS attempts,
                  count(*) FILTER (WHERE http_status = 429) AS rl FROM d GROUP BY 1, 2),
     w AS (SELECT window_start, sum(attempts) AS attempts, sum(rl) AS rate_limited,
                  (list(movie_id ORDER BY rl DESC, movie_id) FILTER (WHERE rl > 0))[1] AS hot_movie_id FROM m GROUP BY 1)
SELECT window_start, CAST(attempts AS BIGINT) AS attempts, CAST(rate_limited AS BIGINT) AS rate_limited,
       rate_limited / attempts AS share, hot_movie_id
FROM w WHERE attempts >= 20 AND rate_limited / attempts > 0.25
"""

STREAM_LATEST_PAYLOADS_SQL = """
WITH a AS (SELECT DISTINCT movie_id, response_id, fetched_at, body FROM api_responses
           WHERE http_status = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false)),
     l AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) AS pos FROM a)
SELECT movie_id, response_id, fetched_at,
       CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
       CASE WHEN json_type(body, '$.vote_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.vote_count') AS BIGINT) END AS vote_count,
       CASE WHEN json_type(body, '$.popularity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.popularity') AS DOUBLE) END AS popularity
FROM l WHERE pos = 1
"""
