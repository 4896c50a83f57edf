"""Ready-to-run jobs over a folder of the project's Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(`movies_raw`, `catalogue`, `api_responses`, `fetch_requests`) and returns a
lazy DataFrame; nothing is collected or cached here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import (
    as_of,
    charts,
    cleaning,
    cube,
    drift,
    enrich,
    genres,
    ingest,
    models,
    name_matches,
    paths,
    people,
    profiling,
    publish,
    rankings,
    responses,
    search,
    similarity,
    summaries,
    text_search,
)
from reelframe.plans import jobs
from reelframe.streaming import jobs as streams
from reelframe.streaming import unanswered
from reelframe.session import work_dir
from reelframe.sources import tables


def _cat(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.catalogue(spark, base_dir)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.movies_raw(spark, base_dir)


def _resp(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.api_responses(spark, base_dir)


def _req(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.fetch_requests(spark, base_dir)


# ------------------------------------------------------------- raw records


def clean_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records to the 22-column clean catalogue of released films."""
    return cleaning.clean_records(_raw(spark, base_dir))


def raw_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top most frequent values (null included) of each flattened list column."""
    return profiling.raw_value_counts(_raw(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share of every top-level raw column, in one pass."""
    return profiling.null_profile(_raw(spark, base_dir))


def validate_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film id and rule, the number of raw rows failing it; the failing rows are stored with their rules."""
    return jobs.validation_stage(_raw(spark, base_dir), work_dir(spark, "invalid-records"))


def people_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: films acted in, crewed on and directed, and the usual spelling."""
    return people.people_directory(_raw(spark, base_dir))


def person_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose credits spell their name in two or more ways."""
    return people.person_name_variants(_raw(spark, base_dir))


def crew_department_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits, people and films per crew department and job."""
    return people.crew_department_breakdown(_raw(spark, base_dir))


def cast_gender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of cast credits by gender code, per release decade (null decade included)."""
    return people.cast_gender_share(_raw(spark, base_dir))


def approx_top_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons with at least `support` of all cast credits, with their credit counts."""
    return people.approx_top_actors(_raw(spark, base_dir))


# ------------------------------------------------------------ response log


def triage_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final outcome of every answered request; accepted and rejected responses are stored as two tables."""
    return jobs.triage_stage(_resp(spark, base_dir), work_dir(spark, "triage"))


def fetch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch run: distinct film ids requested and per outcome, requests and responses."""
    return responses.fetch_summary(_req(spark, base_dir), _resp(spark, base_dir))


def quarantine_bad_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful responses that cannot be used as a film record, with the reason; they are stored with their bodies."""
    return jobs.quarantine_stage(_resp(spark, base_dir), work_dir(spark, "quarantine"))


def unknown_payload_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level keys the raw schema does not know, and known keys of the wrong kind."""
    return responses.unknown_payload_keys(_resp(spark, base_dir))


def retry_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per (run, outcome, attempts) with latency and total retry wait."""
    return responses.retry_profile(_resp(spark, base_dir))


def fetch_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 attempt latency per run and status class."""
    return responses.fetch_latency_quantiles(_resp(spark, base_dir))


def source_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and request source: requests, answered and accepted shares, mean attempts."""
    return responses.source_outcomes(_req(spark, base_dir), _resp(spark, base_dir))


def request_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The film ids that take the most request slots and attempts, with their shares."""
    return responses.request_hotspots(_req(spark, base_dir), _resp(spark, base_dir))


def resume_pending_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """(run, film) pairs requested in a run whose requests never got any response."""
    return responses.resume_pending_ids(_req(spark, base_dir), _resp(spark, base_dir))


def ingest_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response log to the raw film table, one row per film id."""
    return ingest.ingest_movies(_resp(spark, base_dir))


# --------------------------------------------------------------- catalogue


def enrich_profit_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add profit_musd (2 places) and roi (4 places) to every catalogue row."""
    return enrich.enrich(_cat(spark, base_dir))


def kpi_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten top-five film rankings (money, return, votes, rating, popularity) in one pass."""
    return rankings.kpi_board(_cat(spark, base_dir))


def rank_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default ranking: the five films with the highest revenue."""
    return rankings.rank_top_n(enrich.enrich(_cat(spark, base_dir)), "revenue_musd")


def top_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five films with the best return among those with a budget of at least 10 M."""
    return rankings.rank_top_n(enrich.enrich(_cat(spark, base_dir)), "roi", min_budget=10)


def top_rated_min_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-rated films with at least 100 votes, with their vote counts."""
    r = rankings.rank_top_n(_cat(spark, base_dir), "vote_average", min_votes=100, extra=["vote_count"])
    return r.select("rank", "id", "title", "release_date", r["value"].alias("vote_average"), "vote_count")


def search_genres_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films in both genres featuring the actor, best rated first."""
    return search.search_genres_actor(_cat(spark, base_dir))


def search_actor_director(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with the actor directed by the director, shortest first."""
    return search.search_actor_director(_cat(spark, base_dir))


def genre_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (film id, genre)."""
    return genres.genre_membership(_cat(spark, base_dir))


def franchise_vs_standalone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Franchise against standalone films: count, means and median return."""
    return summaries.franchise_vs_standalone(_cat(spark, base_dir))


def franchise_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collections ranked by total revenue, keyed by the stored name."""
    return summaries.franchise_leaderboard(_cat(spark, base_dir))


def franchise_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of films that belong to a franchise."""
    return summaries.franchise_share(_cat(spark, base_dir))


def franchise_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last release year, span, and first and latest film per collection."""
    return summaries.franchise_timeline(_cat(spark, base_dir))


def director_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors by total revenue; each co-director gets the film's full revenue."""
    return summaries.director_leaderboard(_cat(spark, base_dir))


def director_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top directing teams by revenue; co-directors of a film form one team."""
    return summaries.director_teams(_cat(spark, base_dir))


def director_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each director, films and mean rating per genre and the genre's share."""
    return summaries.director_genre_profile(_cat(spark, base_dir))


def director_actor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director and actor pairs that worked together on at least min_films films."""
    return summaries.director_actor_pairs(_cat(spark, base_dir))


def actor_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actors by total revenue of their films, with film count and mean rating."""
    return summaries.actor_leaderboard(_cat(spark, base_dir))


def company_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production companies by films, total budget and revenue, and mean return."""
    return summaries.company_leaderboard(_cat(spark, base_dir))


def language_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, revenue and rating per original language, with multilingual films."""
    return summaries.language_summary(_cat(spark, base_dir))


def country_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, co-productions and revenue per production country."""
    return summaries.country_summary(_cat(spark, base_dir))


def genre_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per genre and their share of all catalogue films."""
    return summaries.genre_frequency(_cat(spark, base_dir))


def genre_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct genres in use, films with genres, and mean genres per film."""
    return summaries.genre_breadth(_cat(spark, base_dir))


def genre_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films shared by each unordered pair of genres (genre_a < genre_b)."""
    return summaries.genre_overlap(_cat(spark, base_dir))


def genre_year_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre and release year: films, total revenue, mean return and rating."""
    return summaries.genre_year_trends(_cat(spark, base_dir))


def top_cast_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre, the actors in the most films of that genre (ties all kept)."""
    return summaries.top_cast_per_genre(_cat(spark, base_dir))


def revenue_budget_fit_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: least-squares line of revenue on budget and Pearson r."""
    return summaries.revenue_budget_fit_by_genre(_cat(spark, base_dir))


def approx_revenue_deciles_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate revenue deciles per genre from a mergeable quantile sketch."""
    return summaries.approx_revenue_deciles_by_genre(_cat(spark, base_dir))


def approx_distinct_cast_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films and an HyperLogLog estimate of distinct actors per release year."""
    return summaries.approx_distinct_cast_by_year(_cat(spark, base_dir))


def busiest_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per release year with a gap rank (most films first)."""
    return summaries.busiest_years(_cat(spark, base_dir))


def running_yearly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per release year and its running total over the years."""
    return summaries.running_yearly_revenue(_cat(spark, base_dir))


def release_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, mean revenue and mean rating per calendar month of release."""
    return summaries.release_calendar(_cat(spark, base_dir))


def runtime_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runtime histogram in width-minute bins with mean rating per bin."""
    return summaries.runtime_distribution(_cat(spark, base_dir))


def popularity_rating_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film counts on a grid of rating bands and popularity orders of magnitude."""
    return summaries.popularity_rating_heatmap(_cat(spark, base_dir))


def catalogue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline statistics; every statistic skips nulls."""
    return summaries.catalogue_summary(_cat(spark, base_dir))


def correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of popularity with rating and of budget with revenue."""
    return summaries.correlations(_cat(spark, base_dir))


def outlier_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films whose return is more than z_limit deviations from their year's mean."""
    return summaries.outlier_films(_cat(spark, base_dir))


def film_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every film with year, budget, revenue and rating, by revenue descending."""
    return summaries.film_listing(_cat(spark, base_dir))


def revenue_budget_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with both amounts, year colour scale, top-5 labels, break-even extent."""
    return charts.revenue_budget_points(_cat(spark, base_dir))


def revenue_budget_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of revenue on budget sampled at even budget steps."""
    return charts.revenue_budget_trend(_cat(spark, base_dir))


def roi_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 4-place return and film count per genre (a repeated genre counts twice)."""
    return charts.roi_by_genre(_cat(spark, base_dir))


def popularity_rating_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bubble chart points: size from votes, colour from budget, top-6 labels."""
    return charts.popularity_rating_points(_cat(spark, base_dir))


def yearly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean budget, revenue and profit per release year over films with both amounts."""
    return charts.yearly_trends(_cat(spark, base_dir))


def franchise_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Franchise and standalone bars with nulls counted as 0; both rows always present."""
    return charts.franchise_zero_filled(_cat(spark, base_dir))


# --------------------------------------------------------------- streaming


def stream_status_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and distinct films per ten-minute window and status class."""
    return streams.stream_status_windows(spark, base_dir, work_dir(spark, "status-windows"))


def stream_rate_limit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which more than min_share of at least min_attempts attempts were 429s."""
    return streams.stream_rate_limit_alerts(spark, base_dir, work_dir(spark, "rate-limit-alerts"))


def stream_latest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest accepted record of every film, kept as a continuously upserted table."""
    return streams.stream_latest_payloads(spark, base_dir, work_dir(spark, "latest-payloads"))


def stream_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue kept current from the response log: each usable record is cleaned and upserted as it arrives."""
    return streams.stream_catalogue(spark, base_dir, work_dir(spark, "stream-catalogue"), start=_cat(spark, base_dir))


def stream_unanswered_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests without a response within a minute, after both logs have streamed through."""
    path = work_dir(spark, "unanswered-requests")
    unanswered.follow_requests(spark, base_dir, path)
    return unanswered.open_alerts(spark, path)


# ---------------------------------------------------- planning of fetches


# ------------------------------------------------------- composed stages


def publish_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published catalogue versions that changed a film, when, and in which columns."""
    return publish.publish_history(tables.read_table(spark, base_dir, "catalogue_versions"))


def relational_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between films and the people, companies and other things they mention; all tables are stored."""
    return jobs.export_stage(_raw(spark, base_dir), work_dir(spark, "relational"))


def publish_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue with freshly cleaned films merged in, stored as a new version and read back."""
    fresh = cleaning.clean_records(_raw(spark, base_dir))
    return jobs.publish_stage(spark, work_dir(spark, "catalogue"), fresh, start=_cat(spark, base_dir))


def catalogue_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """insert / update / same / only_published per id, with the differing columns."""
    return publish.catalogue_changes(_cat(spark, base_dir), cleaning.clean_records(_raw(spark, base_dir)))


def duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films sharing a normalised title and release year with another film."""
    return similarity.duplicate_titles(_cat(spark, base_dir))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs (id_a < id_b) sharing at least min_shared names with Jaccard >= threshold."""
    return similarity.similar_films(_cat(spark, base_dir))


def advanced_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis stage (two preset searches and three summaries) as one (dataset, row) table."""
    return jobs.as_long_table(jobs.analysis_stage(_cat(spark, base_dir)))


def chart_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numbers behind the six charts as one (dataset, row) table."""
    return jobs.as_long_table(jobs.chart_stage(_cat(spark, base_dir)))


def full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response log -> raw checkpoint -> clean catalogue -> every published result."""
    return jobs.full_run(spark, _req(spark, base_dir), _resp(spark, base_dir), work_dir(spark, "full-run"))


# ------------------------------------------------------------------ models


def movie_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film clusters that are a fixed point of Lloyd's k-means iteration."""
    return models.movie_clusters(_cat(spark, base_dir))


def revenue_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted revenue of held-out films from a log-log regression on budget, popularity and votes."""
    return models.revenue_model(_cat(spark, base_dir))


def hit_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each held-out film earns back its budget."""
    return models.hit_classifier(_cat(spark, base_dir))


# ------------------------------------------------------------------- graph


def overview_search(spark: SparkSession, base_dir: str, words: str = "retired detective island", n: int = 10) -> DataFrame:
    """The films whose overviews fit a few words best, from a word index that is stored first."""
    path = work_dir(spark, "word-index")
    text_search.write_word_index(_cat(spark, base_dir), path)
    return text_search.search_overviews(spark, path, words, n)


def costar_path(spark: SparkSession, base_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """The shortest chain of shared films for each pair of people; by default, all pairs of the ten highest ids."""
    raw = _raw(spark, base_dir)
    return paths.costar_path(raw, paths.highest_pairs(raw) if pairs is None else pairs)


def response_catalogue_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every logged response, the catalogue row of its film that was in force when it came in."""
    return as_of.response_catalogue_version(_resp(spark, base_dir), tables.read_table(spark, base_dir, "catalogue_versions"))


def person_merge_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different person ids with nearly the same name, and how many films credit both."""
    return name_matches.person_merge_candidates(_raw(spark, base_dir))


def catalogue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, revenue and distinct people by genre, country and decade, with all subtotals."""
    return cube.catalogue_cube(_cat(spark, base_dir))


def version_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each figure's distribution moved between successive published versions."""
    return drift.version_drift(tables.read_table(spark, base_dir, "catalogue_versions"))
