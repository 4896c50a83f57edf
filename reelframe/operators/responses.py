"""The fetch log: outcomes of requests, run summaries, quarantine and drift checks.

The response log has one row per HTTP attempt and may hold exact copies of
a row (same response_id).  Operators that are insensitive to copies (any,
min, max, distinct counts) aggregate directly; the others de-duplicate on
response_id first.  Bodies are large (up to tens of KB), so reports compute
what they need from the body in the scan stage and drop it before the first
shuffle; only tables that store bodies move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.payload import (
    KNOWN_KINDS,
    integer_field,
    is_object,
    json_kind,
    parse_body,
    top_level,
)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
FAILED = "failed"
UNANSWERED = "unanswered"
OUTCOMES = [ACCEPTED, SKIPPED, FAILED, REJECTED, UNANSWERED]


def status_class(status: str | Column = "http_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull(), "network_error")
        .when(s == 200, "ok")
        .when(s == 429, "rate_limited")
        .when((s >= 400) & (s <= 499), "client_error")
        .when((s >= 500) & (s <= 599), "server_error")
        .otherwise("other")
    )


def with_body_flags(responses: DataFrame) -> DataFrame:
    """Add body_ok (status 200 and the body is one JSON object) and drop nothing."""
    return responses.withColumn(
        "body_ok", (F.coalesce(F.col("http_status") == 200, F.lit(False))) & is_object(parse_body("body"))
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per answered request with its final outcome.

    outcome: accepted (some 200 with a JSON-object body), rejected (some 200
    otherwise), skipped (last attempt 4xx other than 429), failed (retryable
    errors until attempts ran out).  Also carries per-request latency and
    wait figures over distinct response rows.

    Copies of a response collapse before the first shuffle, and the responses
    of a request before the second, so a request with very many rows is
    never gathered in one task.
    """
    slim = with_body_flags(responses).select(
        "request_id", "response_id", "run_id", "movie_id", "attempt", "http_status", "fetched_at", "latency_ms", "body_ok"
    )
    distinct_rows = slim.groupBy("request_id", "response_id").agg(
        *[F.first(c).alias(c) for c in ["run_id", "movie_id", "attempt", "http_status", "fetched_at", "latency_ms", "body_ok"]]
    )
    per_req = distinct_rows.groupBy("request_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("movie_id").alias("movie_id"),
        F.bool_or("body_ok").alias("_ok"),
        F.bool_or(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("_200"),
        F.array_size(F.collect_set("attempt")).alias("attempts"),
        F.max_by("http_status", "attempt").alias("final_status"),
        F.sum("latency_ms").alias("latency_sum"),
        F.count(F.lit(1)).alias("response_rows"),
        F.min_by("fetched_at", "attempt").alias("first_at"),
        F.max_by("fetched_at", "attempt").alias("last_at"),
    )
    fs = F.col("final_status")
    outcome = (
        F.when(F.col("_ok"), ACCEPTED)
        .when(F.col("_200"), REJECTED)
        .when(fs.isNotNull() & (fs >= 400) & (fs <= 499) & (fs != 429), SKIPPED)
        .otherwise(FAILED)
    )
    return per_req.withColumn("outcome", outcome).drop("_ok", "_200")


def triage_responses(responses: DataFrame) -> DataFrame:
    """Final outcome, attempt count and final status of every answered request."""
    return request_outcomes(responses).select(
        "request_id", "run_id", "movie_id", "outcome", F.col("attempts").cast("int").alias("attempts"), "final_status"
    )


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful responses split into (accepted, rejected) response rows.

    Accepted rows have a body that is one JSON object; rejected rows have
    status 200 and any other body.  Copies of a response row appear once.
    """
    flagged = with_body_flags(responses).filter(F.col("http_status") == 200)
    accepted = flagged.filter("body_ok").drop("body_ok").dropDuplicates(["response_id"])
    rejected = flagged.filter(~F.col("body_ok")).drop("body_ok").dropDuplicates(["response_id"])
    return accepted, rejected


def fetch_summary(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per fetch run: distinct film ids requested and per outcome, requests and responses.

    One pipeline over one scan of each table: requests are full-outer-joined
    to the per-request outcomes (so responses of requests missing from the
    request table still count for their run), aggregated per (run, film),
    then per run.
    """
    answered = request_outcomes(responses).select(
        "request_id", F.col("run_id").alias("a_run"), F.col("movie_id").alias("a_movie"), "outcome", "response_rows"
    )
    asked = requests.select("request_id", F.col("run_id").alias("q_run"), F.col("movie_id").alias("q_movie"), F.lit(True).alias("is_req"))
    both = asked.join(answered, "request_id", "full_outer")
    is_req = F.coalesce(F.col("is_req"), F.lit(False))
    outcome = F.when(is_req, F.coalesce(F.col("outcome"), F.lit(UNANSWERED)))
    keyed = both.select(
        F.when(is_req, F.col("q_run")).otherwise(F.col("a_run")).alias("run_id"),
        F.when(is_req, F.col("q_movie")).otherwise(F.col("a_movie")).alias("movie_id"),
        is_req.alias("is_req"),
        outcome.alias("outcome"),
        F.coalesce(F.col("response_rows"), F.lit(0)).alias("response_rows"),
    )
    ids = keyed.groupBy("run_id", "movie_id").agg(
        F.bool_or("is_req").alias("_requested"),
        *[F.coalesce(F.bool_or(F.col("outcome") == o), F.lit(False)).alias(o) for o in OUTCOMES],
        F.count_if("is_req").alias("_requests"),
        F.sum("response_rows").alias("_responses"),
    )
    per_run = ids.groupBy("run_id").agg(
        F.count_if("_requested").alias("requested_ids"),
        *[F.count_if(o).alias(f"{o}_ids") for o in OUTCOMES],
        F.sum("_requests").alias("requests"),
        F.sum("_responses").alias("responses"),
    )
    return per_run.filter(F.col("requested_ids") > 0).select(
        "run_id",
        "requested_ids",
        "accepted_ids",
        "skipped_ids",
        "failed_ids",
        "rejected_ids",
        "unanswered_ids",
        "requests",
        "responses",
    )


def quarantine_reasons(responses: DataFrame) -> DataFrame:
    """Successful responses that cannot be used as a film record, with the reason.

    invalid_json: null, empty or not one JSON object; id_mismatch: the
    top-level id is missing, not an integer or differs from movie_id.
    Bodies are kept so the rows can be stored in a rejected table.
    """
    v = parse_body("body")
    body_id = integer_field(v, "$.id")
    reason = (
        F.when(~is_object(v), "invalid_json")
        .when(body_id.isNull() | (body_id != F.col("movie_id")), "id_mismatch")
    )
    return (
        responses.filter(F.col("http_status") == 200)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["response_id"])
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Every distinct status-200 response with its verdict, from one parse of the body.

    verdict: 'accepted' (a film record for the requested id), 'invalid_json'
    or 'id_mismatch'.  The accepted responses table is the rows whose body is
    one JSON object (accepted and id_mismatch); the rejected table is
    invalid_json; the quarantine is everything not accepted.
    """
    v = parse_body("body")
    body_id = integer_field(v, "$.id")
    verdict = (
        F.when(~is_object(v), "invalid_json")
        .when(body_id.isNull() | (body_id != F.col("movie_id")), "id_mismatch")
        .otherwise("accepted")
    )
    return responses.filter(F.col("http_status") == 200).withColumn("verdict", verdict).dropDuplicates(["response_id"])


def quarantine_bad_payloads(responses: DataFrame) -> DataFrame:
    """The quarantined responses with the length of their bodies instead of the bodies."""
    return quarantine_report(quarantine_reasons(responses))


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    return quarantined.select(
        "response_id",
        "request_id",
        "movie_id",
        "fetched_at",
        F.coalesce(F.length("body"), F.lit(0)).cast("int").alias("body_chars"),
        "reason",
    )


def unknown_payload_keys(responses: DataFrame) -> DataFrame:
    """Top-level keys the raw schema does not know, and known keys of the wrong kind.

    Counts are distinct response and film ids, so copies of a row add nothing
    and no separate de-duplication shuffle is needed.
    """
    known = F.create_map(*[x for k, kind in KNOWN_KINDS.items() for x in (F.lit(k), F.lit(kind))])
    members = (
        responses.filter(F.col("http_status") == 200)
        .select("response_id", "movie_id", "fetched_at", F.explode(top_level(parse_body("body"))).alias("key", "value"))
    )
    expected = F.element_at(known, F.col("key"))
    kind = json_kind("value")
    flagged = members.select(
        "response_id",
        "movie_id",
        "fetched_at",
        F.when(expected.isNull(), F.col("key"))
        .when((kind != "null") & (kind != expected), F.concat(F.lit("type:"), F.col("key")))
        .alias("k"),
    ).filter(F.col("k").isNotNull())
    return flagged.groupBy(F.col("k").alias("key")).agg(
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def retry_profile(responses: DataFrame) -> DataFrame:
    """Requests per (run, outcome, attempts) with latency and total retry wait."""
    per_req = request_outcomes(responses)
    wait_s = (F.unix_micros("last_at") - F.unix_micros("first_at")) / 1e6
    return per_req.groupBy("run_id", "outcome", F.col("attempts").cast("int").alias("attempts")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("movie_id").alias("movies"),
        (F.sum("latency_sum") / F.sum("response_rows")).alias("mean_latency_ms"),
        F.sum(wait_s).alias("total_wait_s"),
    )


def fetch_latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 attempt latency per run and status class."""
    distinct_rows = responses.select("response_id", "run_id", "http_status", "latency_ms").dropDuplicates(["response_id"])
    return (
        distinct_rows.groupBy("run_id", status_class().alias("status_class"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .select(
            "run_id",
            "status_class",
            "attempts",
            F.col("q")[0].cast("int").alias("p50_ms"),
            F.col("q")[1].cast("int").alias("p95_ms"),
            F.col("q")[2].cast("int").alias("p99_ms"),
        )
    )


def resume_pending_ids(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """(run, film) pairs requested in a run whose requests never got any response."""
    answered = responses.select("request_id").distinct().withColumn("_answered", F.lit(True))
    return (
        requests.join(answered, "request_id", "left")
        .groupBy("run_id", "movie_id")
        .agg(
            F.bool_or(F.coalesce("_answered", F.lit(False))).alias("_any"),
            F.min("requested_at").alias("first_requested_at"),
            F.count(F.lit(1)).alias("requests"),
        )
        .filter(~F.col("_any"))
        .drop("_any")
    )


def source_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run and request source (scheduled, backfill, manual): requests, the
    share answered, the share accepted, and mean attempts of answered requests."""
    outcomes = request_outcomes(responses).select("request_id", "outcome", "attempts")
    per_request = requests.select("request_id", "run_id", "source").join(outcomes, "request_id", "left")
    answered = F.col("outcome").isNotNull()
    return per_request.groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(answered) / F.count(F.lit(1))).alias("answered_share"),
        (F.count_if(F.col("outcome") == ACCEPTED) / F.count(F.lit(1))).alias("accepted_share"),
        F.avg("attempts").alias("mean_attempts"),
    )


def request_hotspots(requests: DataFrame, responses: DataFrame, top: int = 20) -> DataFrame:
    """The film ids that take the most request slots, with their share of all
    slots and of all HTTP attempts, to spot ids that dominate a run."""
    slots = requests.groupBy("movie_id").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("run_id").alias("runs"))
    attempts = responses.select("movie_id", "response_id").dropDuplicates(["response_id"]).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    total_slots = requests.select(F.count(F.lit(1))).scalar()
    total_attempts = responses.select(F.count_distinct("response_id")).scalar()
    top_ids = slots.orderBy(F.col("requests").desc(), "movie_id").limit(top)
    return top_ids.join(attempts, "movie_id", "left").select(
        "movie_id",
        "requests",
        "runs",
        (F.col("requests") / total_slots).alias("request_share"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        (F.coalesce("attempts", F.lit(0)) / total_attempts).alias("attempt_share"),
    )


# ------------------------------------------------- DuckDB reference queries

_OK_BODY = "(http_status = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false))"

_PER_REQUEST_SQL = f"""
  SELECT request_id, any_value(run_id) AS run_id, any_value(movie_id) AS movie_id,
         CASE WHEN bool_or({_OK_BODY}) THEN 'accepted'
              WHEN bool_or(coalesce(http_status = 200, false)) THEN 'rejected'
              WHEN arg_max(http_status, attempt) BETWEEN 400 AND 499 AND arg_max(http_status, attempt) <> 429 THEN 'skipped'
              ELSE 'failed' END AS outcome,
         CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         (list(http_status ORDER BY attempt DESC))[1] AS final_status,
         sum(latency_ms) AS latency_sum, count(*) AS response_rows,
         epoch_us((list(fetched_at ORDER BY attempt DESC))[1]) - epoch_us((list(fetched_at ORDER BY attempt))[1]) AS wait_us
  FROM (SELECT DISTINCT * FROM api_responses) GROUP BY request_id
"""

TRIAGE_RESPONSES_SQL = f"SELECT request_id, run_id, movie_id, outcome, attempts, final_status FROM ({_PER_REQUEST_SQL})"

FETCH_SUMMARY_SQL = f"""
WITH o AS ({_PER_REQUEST_SQL}),
     r AS (SELECT q.run_id, q.movie_id, coalesce(o.outcome, 'unanswered') AS outcome FROM fetch_requests q LEFT JOIN o USING (request_id)),
     resp AS (SELECT run_id, count(DISTINCT response_id) AS responses FROM api_responses GROUP BY 1),
     s AS (SELECT run_id, count(DISTINCT movie_id) AS requested_ids,
                  count(DISTINCT movie_id) FILTER (WHERE outcome = 'accepted') AS accepted_ids,
                  count(DISTINCT movie_id) FILTER (WHERE outcome = 'skipped') AS skipped_ids,
                  count(DISTINCT movie_id) FILTER (WHERE outcome = 'failed') AS failed_ids,
                  count(DISTINCT movie_id) FILTER (WHERE outcome = 'rejected') AS rejected_ids,
                  count(DISTINCT movie_id) FILTER (WHERE outcome = 'unanswered') AS unanswered_ids,
                  count(*) AS requests FROM r GROUP BY 1)
SELECT s.*, coalesce(resp.responses, 0) AS responses FROM s LEFT JOIN resp USING (run_id)
"""

RETRY_PROFILE_SQL = f"""
SELECT run_id, outcome, attempts, count(*) AS requests, count(DISTINCT movie_id) AS movies,
       sum(latency_sum) / sum(response_rows) AS mean_latency_ms, sum(wait_us) / 1e6 AS total_wait_s
FROM ({_PER_REQUEST_SQL}) GROUP BY 1, 2, 3
"""

QUARANTINE_BAD_PAYLOADS_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_responses WHERE http_status = 200),
     r AS (SELECT *, CASE
             WHEN NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) THEN 'invalid_json'
             WHEN coalesce(json_type(body, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true)
                  OR try_cast(json_extract_string(body, '$.id') AS BIGINT) IS DISTINCT FROM movie_id THEN 'id_mismatch' END AS reason
           FROM d)
SELECT response_id, request_id, movie_id, fetched_at, CAST(coalesce(length(body), 0) AS INTEGER) AS body_chars, reason
FROM r WHERE reason IS NOT NULL
"""

RESUME_PENDING_IDS_SQL = """
SELECT run_id, movie_id, min(requested_at) AS first_requested_at, count(*) AS requests
FROM fetch_requests q GROUP BY run_id, movie_id
HAVING NOT bool_or(request_id IN (SELECT request_id FROM api_responses))
"""

_CLASS_SQL = """CASE WHEN http_status IS NULL THEN 'network_error' WHEN http_status = 200 THEN 'ok'
  WHEN http_status = 429 THEN 'rate_limited' WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
  WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END"""

FETCH_LATENCY_QUANTILES_SQL = f"""
WITH d AS (SELECT DISTINCT response_id, run_id, http_status, latency_ms FROM api_responses),
     g AS (SELECT run_id, {_CLASS_SQL} AS status_class, count(*) AS attempts, list_sort(list(latency_ms)) AS v FROM d GROUP BY 1, 2)
SELECT run_id, status_class, attempts,
       v[CAST(ceil(0.5::DOUBLE * attempts) AS BIGINT)] AS p50_ms,
       v[CAST(ceil(0.95::DOUBLE * attempts) AS BIGINT)] AS p95_ms,
       v[CAST(ceil(0.99::DOUBLE * attempts) AS BIGINT)] AS p99_ms
FROM g
"""

_KIND_SQL = {
    "boolean": "'BOOLEAN'",
    "string": "'VARCHAR'",
    "object": "'OBJECT'",
    "array": "'ARRAY'",
    "number": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}

UNKNOWN_PAYLOAD_KEYS_SQL = f"""
WITH d AS (SELECT DISTINCT response_id, movie_id, fetched_at, body FROM api_responses
           WHERE http_status = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false)),
     k AS (SELECT response_id, movie_id, fetched_at, body, unnest(json_keys(body)) AS key FROM d),
     t AS (SELECT *, json_type(body, '$."' || key || '"') AS kind FROM k),
     f AS (SELECT response_id, movie_id, fetched_at,
                  CASE {' '.join(f"WHEN key = '{key}' THEN CASE WHEN kind = 'NULL' OR kind IN ({_KIND_SQL[kind]}) THEN NULL ELSE 'type:{key}' END" for key, kind in KNOWN_KINDS.items())}
                       ELSE key END AS key
           FROM t)
SELECT key, count(DISTINCT response_id) AS responses, count(DISTINCT movie_id) AS movies,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM f WHERE key IS NOT NULL GROUP BY key
"""

SOURCE_OUTCOMES_SQL = f"""
WITH o AS ({_PER_REQUEST_SQL})
SELECT q.run_id, q.source, count(*) AS requests, count(o.outcome) / count(*) AS answered_share,
       count(*) FILTER (WHERE o.outcome = 'accepted') / count(*) AS accepted_share, avg(o.attempts) AS mean_attempts
FROM fetch_requests q LEFT JOIN o USING (request_id) GROUP BY 1, 2
"""

REQUEST_HOTSPOTS_SQL = """
WITH s AS (SELECT movie_id, count(*) AS requests, count(DISTINCT run_id) AS runs FROM fetch_requests GROUP BY 1),
     a AS (SELECT movie_id, count(DISTINCT response_id) AS attempts FROM api_responses GROUP BY 1),
     t AS (SELECT * FROM s ORDER BY requests DESC, movie_id LIMIT 20)
SELECT movie_id, requests, runs, requests / (SELECT count(*) FROM fetch_requests) AS request_share,
       coalesce(attempts, 0) AS attempts, coalesce(attempts, 0) / (SELECT count(DISTINCT response_id) FROM api_responses) AS attempt_share
FROM t LEFT JOIN a USING (movie_id)
"""
