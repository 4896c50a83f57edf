"""Flatten, repair, de-duplicate and filter raw film records into the clean catalogue.

The raw table has one nested record per fetched film version.  Cleaning runs
in three phases:

1. Row-local projection (flatten nested fields, parse dates, convert money,
   mask placeholders).  It is narrow, so it runs inside the scan stage and
   the shuffle that follows carries flat rows instead of the raw cast and
   crew arrays.
2. One row per id.  An aggregation keeps the row with the greatest
   (passes-filters, non-null count, vote count, popularity, whole row) key;
   partial aggregation collapses a hot id on the map side, so a film that
   holds a large share of the raw rows does not land whole in one task.
3. Row filters on the survivor: title present, at least 10 non-null values
   among 25 columns, status 'Released' (carried from step 2 as one flag).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.dates import parse_release_date
from reelframe.functions.money import dollars_to_musd
from reelframe.functions.names import join_field
from reelframe.functions.text import TEXT_PLACEHOLDERS, mask_placeholder
from reelframe.schemas import CLEAN_COLUMNS

# Columns present after the unused ones are dropped, counted by the
# minimum-non-null rule: the 22 published columns plus three that are
# never published.
NON_NULL_COLUMNS = CLEAN_COLUMNS + ["status", "backdrop_path", "origin_country"]

MIN_NON_NULL = 10
RELEASED = "Released"


def flatten_record(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-local flattening and repair of raw records (no shuffle).

    Gives the 22 published columns plus status, backdrop_path and
    origin_country, after the columns to keep as they are.
    """

    def nz(c: str) -> Column:
        return F.when(F.col(c) != 0, F.col(c))

    vote_count = F.col("vote_count")
    return raw.select(
        *keep,
        F.col("id"),
        F.col("title"),
        mask_placeholder("tagline").alias("tagline"),
        parse_release_date("release_date").alias("release_date"),
        join_field("genres").alias("genres"),
        F.col("belongs_to_collection.name").alias("belongs_to_collection"),
        F.col("original_language"),
        dollars_to_musd(nz("budget")).alias("budget_musd"),
        dollars_to_musd(nz("revenue")).alias("revenue_musd"),
        join_field("production_companies").alias("production_companies"),
        join_field("production_countries").alias("production_countries"),
        vote_count.alias("vote_count"),
        F.when(~(vote_count == 0) | vote_count.isNull(), F.col("vote_average")).alias("vote_average"),
        F.col("popularity").cast("double").alias("popularity"),
        nz("runtime").alias("runtime"),
        mask_placeholder("overview").alias("overview"),
        join_field("spoken_languages", "english_name").alias("spoken_languages"),
        F.col("poster_path"),
        join_field("cast_raw").alias("cast"),
        F.array_size("cast_raw").alias("cast_size"),
        join_field(F.filter("crew_raw", lambda x: x["job"] == "Director")).alias("director"),
        F.array_size("crew_raw").alias("crew_size"),
        F.col("status"),
        F.col("backdrop_path"),
        F.col("origin_country"),
    )


def non_null_count(columns: list[str] = NON_NULL_COLUMNS) -> Column:
    """How many of the columns hold a value."""
    filled = F.array(*(F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns))
    return F.array_size(F.array_compact(filled))


def passes_row_filters(min_non_null: int = MIN_NON_NULL) -> Column:
    return (
        F.col("title").isNotNull()
        & (non_null_count() >= min_non_null)
        & (F.col("status") == RELEASED)
    )


def one_row_per_id(flat: DataFrame, min_non_null: int = MIN_NON_NULL) -> DataFrame:
    """Drop null ids and keep one row per id, with its filter verdict in a
    boolean column named by PASSES.

    Which duplicate survives is a free choice; this one is deterministic and
    independent of partitioning: a row that passes the later filters wins,
    then the row with more non-null values, then more votes, then higher
    popularity, then the greatest row in Spark's ordering.
    """
    cols = flat.columns
    key = F.struct(
        F.coalesce(passes_row_filters(min_non_null), F.lit(False)).alias("_ok"),
        non_null_count().alias("_nn"),
        F.coalesce(F.col("vote_count"), F.lit(-1)).alias("_vc"),
        F.col("popularity").alias("_pop"),
        F.struct(*[F.col(c) for c in cols if c != "id"]).alias("_row"),
    )
    best = (
        flat.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(key).alias("_best"))
    )
    return best.select(
        "id", *[F.col(f"_best._row.{c}").alias(c) for c in cols if c != "id"], F.col("_best._ok").alias(PASSES)
    )


PASSES = "_passes_filters"


def clean_records(raw: DataFrame, min_non_null: int = MIN_NON_NULL) -> DataFrame:
    """Raw records to the 22-column clean catalogue of released films.

    The survivor of each id carries its filter verdict from the
    de-duplication key, so the final filter tests one boolean column.
    """
    flat = flatten_record(raw)
    survivors = one_row_per_id(flat, min_non_null)
    return survivors.filter(F.col(PASSES)).select(*CLEAN_COLUMNS)


# ------------------------------------------------- DuckDB reference query
# The clean catalogue over the movies_raw view, with the same survivor rule:
# the four keys, then the row's columns in struct order (greater wins, a
# null is the smallest value), as Spark orders the struct.


def _joined(col: str, field: str = "name") -> str:
    return f"array_to_string(list_filter(list_transform({col}, lambda e: e.{field}), lambda x: x IS NOT NULL), '|')"


def _placeholder(col: str) -> str:
    values = ", ".join("'" + v + "'" for v in TEXT_PLACEHOLDERS)
    return f"CASE WHEN trim({col}) IN ({values}) THEN NULL ELSE {col} END"


_FLAT_SQL = f"""
SELECT id, title, {_placeholder('tagline')} AS tagline,
  CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?')
       THEN CAST(try_strptime(split_part(release_date, '-', 1) || '-' || coalesce(nullif(split_part(release_date, '-', 2), ''), '1')
                 || '-' || coalesce(nullif(split_part(release_date, '-', 3), ''), '1'), '%Y-%m-%d') AS DATE) END AS release_date,
  {_joined('genres')} AS genres, belongs_to_collection.name AS belongs_to_collection, original_language,
  CASE WHEN budget <> 0 THEN sign(budget) * ((2 * abs(budget::HUGEINT) + 10000) // 20000) / 100.0 END AS budget_musd,
  CASE WHEN revenue <> 0 THEN sign(revenue) * ((2 * abs(revenue::HUGEINT) + 10000) // 20000) / 100.0 END AS revenue_musd,
  {_joined('production_companies')} AS production_companies, {_joined('production_countries')} AS production_countries,
  vote_count, CASE WHEN vote_count = 0 THEN NULL ELSE vote_average END AS vote_average, popularity,
  CASE WHEN runtime <> 0 THEN runtime END AS runtime, {_placeholder('overview')} AS overview,
  {_joined('spoken_languages', 'english_name')} AS spoken_languages, poster_path,
  {_joined('cast_raw')} AS "cast", CAST(len(cast_raw) AS INTEGER) AS cast_size,
  {_joined("list_filter(crew_raw, lambda c: c.job = 'Director')")} AS director, CAST(len(crew_raw) AS INTEGER) AS crew_size,
  status, backdrop_path, origin_country
FROM movies_raw WHERE id IS NOT NULL
"""

_ROW_ORDER_SQL = ", ".join(f'"{c}" DESC NULLS LAST' for c in NON_NULL_COLUMNS if c not in ("id", "origin_country"))

_NN_SQL = " + ".join(f'CAST("{c}" IS NOT NULL AS INTEGER)' for c in NON_NULL_COLUMNS)

CLEAN_MOVIES_SQL = f"""
WITH f AS ({_FLAT_SQL}),
     k AS (SELECT *, coalesce(title IS NOT NULL AND ({_NN_SQL}) >= {MIN_NON_NULL} AND status = '{RELEASED}', false) AS ok,
                  ({_NN_SQL}) AS nn FROM f),
     r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ok DESC, nn DESC, coalesce(vote_count, -1) DESC,
                                        popularity DESC NULLS LAST, {_ROW_ORDER_SQL}) AS pos FROM k)
SELECT {", ".join(chr(34) + c + chr(34) for c in CLEAN_COLUMNS)} FROM r WHERE pos = 1 AND ok
"""
