"""Composed jobs: ingestion, cleaning, the analysis and chart stages, and the
resumable end-to-end run that writes every published result.

Stage outputs are written as versioned checkpoints (see
reelframe.sources.checkpoints), so a failed write keeps the previous
version readable and a restarted run resumes from the newest completed
stage instead of re-reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import charts, cleaning, enrich, ingest, profiling, publish, rankings, relational, responses, search, summaries
from reelframe.schemas import CLEAN_SCHEMA, RAW_SCHEMA
from reelframe.sources import checkpoints, fetch


def analysis_stage(catalogue: DataFrame) -> dict[str, DataFrame]:
    """The two preset searches and the franchise, collection and director summaries."""
    films = enrich.enrich(catalogue)
    return {
        "search_genres_actor": search.search_genres_actor(films),
        "search_actor_director": search.search_actor_director(films),
        "franchise_vs_standalone": summaries.franchise_vs_standalone(films),
        "franchise_leaderboard": summaries.franchise_leaderboard(films),
        "director_leaderboard": summaries.director_leaderboard(films),
    }


def chart_stage(catalogue: DataFrame) -> dict[str, DataFrame]:
    """The numbers behind the six charts."""
    return {
        "revenue_budget_points": charts.revenue_budget_points(catalogue),
        "revenue_budget_trend": charts.revenue_budget_trend(catalogue),
        "roi_by_genre": charts.roi_by_genre(catalogue),
        "popularity_rating_points": charts.popularity_rating_points(catalogue),
        "yearly_trends": charts.yearly_trends(catalogue),
        "franchise_zero_filled": charts.franchise_zero_filled(catalogue),
    }


def as_long_table(outputs: dict[str, DataFrame]) -> DataFrame:
    """Several result tables as one (dataset, row) table, each row as JSON text."""
    frames = [df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in outputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stage(path: str) -> dict[str, str]:
    base = path.rstrip("/")
    return {
        "verdicts": f"{base}/response_verdicts",
        "raw": f"{base}/raw",
        "clean": f"{base}/clean",
        "results": f"{base}/results",
    }


def published_results(clean: DataFrame) -> dict[str, DataFrame]:
    """Rankings, searches, summaries and chart tables computed from the clean catalogue."""
    results = {"kpi_board": rankings.kpi_board(clean)}
    results.update(analysis_stage(clean))
    results.update(chart_stage(clean))
    return results


def full_run(spark: SparkSession, requests: DataFrame, responses_log: DataFrame, out_dir: str) -> DataFrame:
    """Response log -> raw checkpoint -> clean catalogue -> every published result.

    Stages and what they write under out_dir:

    - response_verdicts: the distinct successful responses with their verdict
      (accepted / invalid_json / id_mismatch), partitioned by verdict, so the
      accepted, rejected and quarantined tables are its partitions.  Bodies
      are parsed once here.
    - raw: one typed raw record per film from the accepted responses.
    - clean: the clean catalogue.
    - results: the KPI board, both searches, three summaries and six chart
      tables, committed together as one version.

    Resumes from the newest committed checkpoint: with a clean checkpoint
    the earlier stages are not read at all; with only a raw one, the log is
    not read.  A log without successful responses, or without usable ones,
    writes nothing and returns an empty typed catalogue; a cleaning that
    keeps no film commits nothing.  Returns the clean catalogue as read back
    from its checkpoint.
    """
    del requests  # ingestion reads only the response log; requests drive the fetcher
    paths = _stage(out_dir)
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    if not checkpoints.exists(spark, paths["clean"]):
        if not checkpoints.exists(spark, paths["raw"]):
            if responses_log.filter(F.col("http_status") == 200).isEmpty():
                return empty
            checkpoints.write_checkpoint(responses.response_verdicts(responses_log), paths["verdicts"], partition_by=["verdict"])
            verdicts = checkpoints.read_checkpoint(spark, paths["verdicts"])
            accepted = verdicts.filter(F.col("verdict") == "accepted")
            if accepted.isEmpty():
                return empty
            checkpoints.write_checkpoint(ingest.ingest_accepted(accepted), paths["raw"])
        raw = checkpoints.read_checkpoint(spark, paths["raw"], RAW_SCHEMA)
        if checkpoints.write_checkpoint(cleaning.clean_records(raw), paths["clean"], skip_if_empty=True) is None:
            return empty
    clean = checkpoints.read_checkpoint(spark, paths["clean"], CLEAN_SCHEMA)
    if not checkpoints.exists(spark, paths["results"]):
        checkpoints.write_checkpoint_set(published_results(clean), paths["results"])
    return clean


# ------------------------------------------------------------- single stages


def clean_stage(raw: DataFrame, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Profile the raw list columns, clean, and optionally write the clean table.

    Returns (clean, profile).  With out_path the clean table becomes a new
    checkpoint version only when the write succeeds.
    """
    profile = profiling.raw_value_counts(raw)
    clean = cleaning.clean_records(raw)
    if out_path:
        checkpoints.write_checkpoint(clean, out_path)
        clean = checkpoints.read_checkpoint(raw.sparkSession, out_path, CLEAN_SCHEMA)
    return clean, profile


def triage_stage(responses_log: DataFrame, out_dir: str) -> DataFrame:
    """Outcomes of every request, writing accepted and rejected responses to two tables."""
    accepted, rejected = responses.split_responses(responses_log)
    checkpoints.write_checkpoint(accepted, f"{out_dir.rstrip('/')}/accepted")
    checkpoints.write_checkpoint(rejected, f"{out_dir.rstrip('/')}/rejected")
    return responses.triage_responses(responses_log)


def quarantine_stage(responses_log: DataFrame, out_path: str) -> DataFrame:
    """Write unusable successful responses, bodies included, to a rejected table."""
    checkpoints.write_checkpoint(responses.quarantine_reasons(responses_log), out_path)
    return responses.quarantine_report(checkpoints.read_checkpoint(responses_log.sparkSession, out_path))


def validation_stage(raw: DataFrame, out_path: str) -> DataFrame:
    """Rule-check raw records, writing failing rows with their rules to a quarantine table."""
    checkpoints.write_checkpoint(profiling.rule_failures(raw), out_path)
    return profiling.failures_by_rule(checkpoints.read_checkpoint(raw.sparkSession, out_path))


def publish_stage(spark: SparkSession, catalogue_path: str, fresh: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Upsert fresh clean films into the catalogue checkpoint as its next version, or its first.

    A first version builds on ``start``, if given.  The previous version stays readable if the write fails; running it twice
    with the same fresh rows gives the same table.
    """
    if checkpoints.exists(spark, catalogue_path):
        current = checkpoints.read_checkpoint(spark, catalogue_path, CLEAN_SCHEMA)
    else:
        current = spark.createDataFrame([], CLEAN_SCHEMA) if start is None else start
    checkpoints.write_checkpoint(publish.upsert_catalogue(current, fresh), catalogue_path)
    return checkpoints.read_checkpoint(spark, catalogue_path, CLEAN_SCHEMA)


def export_stage(raw: DataFrame, out_path: str) -> DataFrame:
    """Write the nested records as relational tables, committed together; returns the links table."""
    checkpoints.write_checkpoint_set(relational.relational_tables(raw), out_path)
    return checkpoints.read_checkpoint_member(raw.sparkSession, out_path, "links")


def resume_fetch(requests: DataFrame, responses_log: DataFrame, transport, log_path: str, **fetch_options) -> DataFrame:
    """Fetch only the (run, film) pairs that never got a response and append
    their attempts to the response log table at log_path (Parquet, append)."""
    pending = responses.resume_pending_ids(requests, responses_log)
    todo = fetch.pending_requests(requests, pending)
    attempts = fetch.fetch_attempts(todo, transport, **fetch_options)
    attempts.write.mode("append").parquet(log_path)
    return attempts.sparkSession.read.schema(attempts.schema).parquet(log_path)


# DuckDB reference query of full_run's returned rows: the clean catalogue over
# the raw table ingested from the api_responses view.
FULL_RUN_SQL = "WITH ingested AS (" + ingest.INGEST_MOVIES_CTE + ") " + cleaning.CLEAN_MOVIES_SQL.replace(
    "FROM movies_raw WHERE id IS NOT NULL", "FROM ingested WHERE id IS NOT NULL"
).replace("WITH f AS (", ", f AS (", 1)
