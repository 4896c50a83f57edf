"""Fetch film records from a movie-details web service on the executors.

Requests are spread over a fixed number of partitions; each task runs
threads_per_task threads, so at most partitions x threads requests are in
flight across the cluster.  By default each task sends one request at a time,
which spreads requests and answers over the most tasks; with fewer cores than
the wanted concurrency, more threads keep more requests in flight.  Every HTTP attempt becomes one row of the response log
(the api_responses schema): 429, 5xx and network errors are retried up to
max_attempts with jittered exponential waits, other statuses end the
request, and one failed id never fails the batch.

The transport is a parameter: a callable (request_row, timeout) ->
(http_status or None, body or None, error or None).  The default sends a
GET with urllib to `{base_url}/{movie_id}` with `append_to_response=credits`
and `language=en-US`, passing the API key as a bearer token so that it never
appears in a URL, a row or an error text.

Fetching has side effects, so write the returned log to a table once before
using it: a recomputed partition would send its requests again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.schemas import RESPONSE_SCHEMA

Transport = Callable[[dict, float], tuple]

#: Ids of attempts logged here start above any that a log counted from 1 has.
FETCHED_IDS = 1 << 62


def http_transport(base_url: str, api_key: str | None = None, language: str = "en-US") -> Transport:
    """A urllib transport for `{base_url}/{movie_id}?append_to_response=credits`."""

    def send(row: dict, timeout: float):
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"append_to_response": "credits", "language": language})
        req = urllib.request.Request(f"{base_url.rstrip('/')}/{int(row['movie_id'])}?{query}")
        if api_key:
            req.add_header("Authorization", f"Bearer {api_key}")
        req.add_header("Accept", "application/json")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else ""
            return exc.code, body, f"HTTP {exc.code}"
        except Exception as exc:
            return None, None, type(exc).__name__

    return send


RETRYABLE = "retryable"


def fetch_attempts(
    requests: DataFrame,
    transport: Transport,
    max_attempts: int = 3,
    timeout_s: float = 10.0,
    concurrency: int = 15,
    threads_per_task: int = 1,
    min_wait_s: float = 1.0,
    max_wait_s: float = 10.0,
    sleep: Callable[[float], None] | None = None,
    clock: Callable[[], float] | None = None,
) -> DataFrame:
    """One response-log row per HTTP attempt; a run fetches each film once, for its first request.

    requests needs request_id, run_id and movie_id; other columns are passed
    to the transport unchanged, and requests without a movie_id are left out.
    response_id follows from request_id and attempt, so a re-run of the same
    request writes the same ids.
    """
    partitions = max(1, concurrency // max(1, threads_per_task))
    threads = max(1, min(threads_per_task, concurrency))

    def run_partition(batches):
        import random
        import time as _time
        from concurrent.futures import ThreadPoolExecutor
        from datetime import datetime, timezone

        import pandas as pd

        wait = sleep or _time.sleep
        now = clock or _time.time

        def one(row):
            out = []
            for attempt in range(1, max_attempts + 1):
                t0 = now()
                status, body, error = transport(row, timeout_s)
                t1 = now()
                if status == 200:
                    error = None
                elif error is None:
                    error = f"HTTP {status}" if status is not None else "network error"
                out.append(
                    {
                        "response_id": FETCHED_IDS + int(row["request_id"]) * 1000 + attempt,
                        "request_id": int(row["request_id"]),
                        "run_id": int(row["run_id"]),
                        "movie_id": int(row["movie_id"]),
                        "attempt": attempt,
                        "http_status": status,
                        "fetched_at": datetime.fromtimestamp(t1, tz=timezone.utc),
                        "latency_ms": int(round((t1 - t0) * 1000)),
                        "body": body,
                        "error": error,
                    }
                )
                retry = status is None or status == 429 or 500 <= status <= 599
                if not retry or attempt == max_attempts:
                    break
                backoff = min(max_wait_s, min_wait_s * (2 ** (attempt - 1)))
                wait(random.uniform(min_wait_s, max(min_wait_s, backoff)))
            return out

        for pdf in batches:
            rows = pdf.to_dict("records")
            with ThreadPoolExecutor(max_workers=threads) as pool:
                results = list(pool.map(one, rows))
            flat = [r for rs in results for r in rs]
            frame = pd.DataFrame(flat, columns=RESPONSE_SCHEMA.fieldNames())
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    return one_per_film(requests).repartition(partitions).mapInPandas(run_partition, RESPONSE_SCHEMA)


def one_per_film(requests: DataFrame) -> DataFrame:
    """The first request of each film in each run, with all its columns."""
    known = requests.where("movie_id is not null")
    first = known.groupBy("run_id", "movie_id").agg(F.min_by(F.struct(*known.columns), "request_id").alias("request"))
    return first.select("request.*")


def pending_requests(requests: DataFrame, pending: DataFrame) -> DataFrame:
    """Requests of the (run_id, movie_id) pairs that never got a response."""
    return requests.join(pending.select("run_id", "movie_id"), ["run_id", "movie_id"], "left_semi")
