"""Data-quality profiles of the raw film records: value counts, nulls, rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.names import join_field, strip_ws
from reelframe.schemas import RAW_COLUMNS


def profiled_columns() -> dict[str, Column]:
    """The five flattened list columns as they read before any repair."""
    return {
        "collection_name": F.col("belongs_to_collection.name"),
        "genres": join_field("genres"),
        "spoken_languages": join_field("spoken_languages", "english_name"),
        "production_countries": join_field("production_countries"),
        "production_companies": join_field("production_companies"),
    }


# Release statuses the movie-details service uses.
KNOWN_STATUSES = ["Released", "Post Production", "In Production", "Planned", "Rumored", "Canceled"]


def raw_value_counts(raw: DataFrame, top: int = 20) -> DataFrame:
    """The top most frequent values (null included) of each flattened list column.

    The five columns are unpivoted into one (column, value) stream and
    counted in a single scan; a window group limit keeps `top` rows per
    column before the final shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("column_name"), v.alias("value")) for k, v in profiled_columns().items()])
    counts = raw.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    return counts.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= top).drop("_pos")


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count and share of every top-level raw column, in one pass."""
    cols = raw.columns
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.select(
        "_rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols]))
    )
    return long.select(
        "column_name",
        "null_count",
        F.col("_rows").alias("row_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("_rows")).alias("null_share"),
    )


def rule_checks(raw: DataFrame) -> dict[str, Column]:
    rd = F.col("release_date")
    va = F.col("vote_average")
    return {
        "null_id": F.col("id").isNull(),
        "bad_title": F.col("title").isNull() | (strip_ws("title") == ""),
        "bad_date": rd.isNotNull() & (rd != "") & ~F.coalesce(rd.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & rd.try_cast("date").isNotNull(), F.lit(False)),
        "negative_money": F.coalesce(F.col("budget") < 0, F.lit(False)) | F.coalesce(F.col("revenue") < 0, F.lit(False)),
        "rating_range": F.coalesce((va < 0) | (va > 10), F.lit(False)),
        "votes_without_count": F.coalesce((F.col("vote_count") == 0) & va.isNotNull() & (va != 0), F.lit(False)),
        "bad_status": F.col("status").isNull() | ~F.col("status").isin(KNOWN_STATUSES),
        "bad_imdb_id": F.coalesce(~F.col("imdb_id").rlike(r"^tt[0-9]{7,8}\z"), F.lit(False)),
    }


def rule_failures(raw: DataFrame) -> DataFrame:
    """Raw rows that fail at least one rule, with the array of failed rule names."""
    checks = rule_checks(raw)
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return raw.withColumn("failed_rules", failed).filter(F.array_size("failed_rules") > 0)


def validate_raw_records(raw: DataFrame) -> DataFrame:
    """Per film id and rule, the number of raw rows failing it (null ids together)."""
    return failures_by_rule(rule_failures(raw))


def failures_by_rule(failing: DataFrame) -> DataFrame:
    """Rows per film id and rule of a table with failed_rules."""
    return failing.select("id", F.explode("failed_rules").alias("rule")).groupBy("id", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))


# ------------------------------------------------- DuckDB reference queries

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE \"{c}\" IS NULL))::DOUBLE / count(*) END AS null_share FROM movies_raw"
    for c in RAW_COLUMNS
)

VALIDATE_RAW_RECORDS_SQL = """
WITH r AS (
  SELECT id, list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN title IS NULL OR regexp_replace(title, '^\\s+|\\s+$', '', 'g') = '' THEN 'bad_title' END,
    CASE WHEN release_date IS NOT NULL AND release_date <> '' AND NOT coalesce(
         regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(release_date AS DATE) IS NOT NULL, false)
         THEN 'bad_date' END,
    CASE WHEN coalesce(budget < 0, false) OR coalesce(revenue < 0, false) THEN 'negative_money' END,
    CASE WHEN coalesce(vote_average < 0 OR vote_average > 10, false) THEN 'rating_range' END,
    CASE WHEN coalesce(vote_count = 0 AND vote_average IS NOT NULL AND vote_average <> 0, false) THEN 'votes_without_count' END,
    CASE WHEN status IS NULL OR status NOT IN ('Released', 'Post Production', 'In Production', 'Planned', 'Rumored', 'Canceled')
         THEN 'bad_status' END,
    CASE WHEN imdb_id IS NOT NULL AND NOT regexp_full_match(imdb_id, 'tt[0-9]{7,8}') THEN 'bad_imdb_id' END
  ], lambda x: x IS NOT NULL) AS rules FROM movies_raw)
SELECT id, rule, count(*) AS failing_rows FROM (SELECT id, unnest(rules) AS rule FROM r) GROUP BY id, rule
"""

RAW_VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'collection_name' AS column_name, belongs_to_collection.name AS value FROM movies_raw
  UNION ALL SELECT 'genres', CASE WHEN genres IS NOT NULL THEN array_to_string(list_filter(list_transform(genres, lambda g: g.name), lambda x: x IS NOT NULL), '|') END FROM movies_raw
  UNION ALL SELECT 'spoken_languages', CASE WHEN spoken_languages IS NOT NULL THEN array_to_string(list_filter(list_transform(spoken_languages, lambda g: g.english_name), lambda x: x IS NOT NULL), '|') END FROM movies_raw
  UNION ALL SELECT 'production_countries', CASE WHEN production_countries IS NOT NULL THEN array_to_string(list_filter(list_transform(production_countries, lambda g: g.name), lambda x: x IS NOT NULL), '|') END FROM movies_raw
  UNION ALL SELECT 'production_companies', CASE WHEN production_companies IS NOT NULL THEN array_to_string(list_filter(list_transform(production_companies, lambda g: g.name), lambda x: x IS NOT NULL), '|') END FROM movies_raw),
     c AS (SELECT column_name, value, count(*) AS count FROM v GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST) AS pos FROM c)
SELECT column_name, value, count FROM r WHERE pos <= 20
"""
