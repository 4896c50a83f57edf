"""The nested film records as relational tables keyed by the service's ids.

People or companies that share a name stay apart, and a person whose name is
spelled in several ways stays one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of named things, and the kinds of link that lead to each.
ENTITY_KINDS = {
    "people": ["cast", "crew"],
    "collections": ["collection"],
    "genres": ["genre"],
    "companies": ["company"],
    "countries": ["country"],
    "languages": ["language"],
}

_ENTRY = "array<struct<kind:string,entity_key:string,role:string,name:string>>"


def _entries(kind: str, of: Column, key: str, role: str | None = None, name: str = "name") -> Column:
    entry = lambda e: F.struct(
        F.lit(kind).alias("kind"), e[key].cast("string").alias("entity_key"), (e[role] if role else F.lit(None)).cast("string").alias("role"), e[name].alias("name")
    )
    return F.coalesce(F.transform(of, entry).cast(_ENTRY), F.array().cast(_ENTRY))


def film_entries(raw: DataFrame) -> DataFrame:
    """(film_id, kind, entity_key, role, name) of everything that the raw records mention by key."""
    mentioned = F.concat(
        _entries("collection", F.array("belongs_to_collection"), "id"),
        _entries("genre", F.col("genres"), "id"),
        _entries("company", F.col("production_companies"), "id"),
        _entries("country", F.col("production_countries"), "iso_3166_1"),
        _entries("language", F.col("spoken_languages"), "iso_639_1", name="english_name"),
        _entries("cast", F.col("cast_raw"), "id", "character"),
        _entries("crew", F.col("crew_raw"), "id", "job"),
    )
    rows = raw.where("id is not null").select(F.col("id").alias("film_id"), F.explode(mentioned).alias("e"))
    return rows.select("film_id", "e.*").where("entity_key is not null")


def relational_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """The links table, the films, and one table of (entity_key, name) for each kind of thing.

    A name is the most frequent spelling, the first in order on a tie.
    """
    entries = film_entries(raw)
    tables = {
        "links": entries.select("film_id", "kind", "entity_key", "role").distinct(),
        "films": raw.where("id is not null").groupBy(F.col("id").alias("film_id")).agg(F.mode("title", True).alias("title")),
    }
    for name, kinds in ENTITY_KINDS.items():
        tables[name] = entries.where(F.col("kind").isin(kinds)).groupBy("entity_key").agg(F.mode("name", True).alias("name"))
    return tables


# DuckDB reference query of the links table over the movies_raw view.
RELATIONAL_LINKS_SQL = """
WITH e AS (
  SELECT id, 'collection' AS kind, CAST(belongs_to_collection.id AS VARCHAR) AS entity_key, NULL AS role FROM movies_raw
  UNION SELECT id, 'genre', CAST(g.id AS VARCHAR), NULL FROM (SELECT id, unnest(genres) AS g FROM movies_raw)
  UNION SELECT id, 'company', CAST(g.id AS VARCHAR), NULL FROM (SELECT id, unnest(production_companies) AS g FROM movies_raw)
  UNION SELECT id, 'country', g.iso_3166_1, NULL FROM (SELECT id, unnest(production_countries) AS g FROM movies_raw)
  UNION SELECT id, 'language', g.iso_639_1, NULL FROM (SELECT id, unnest(spoken_languages) AS g FROM movies_raw)
  UNION SELECT id, 'cast', CAST(g.id AS VARCHAR), g."character" FROM (SELECT id, unnest(cast_raw) AS g FROM movies_raw)
  UNION SELECT id, 'crew', CAST(g.id AS VARCHAR), g.job FROM (SELECT id, unnest(crew_raw) AS g FROM movies_raw))
SELECT id AS film_id, kind, entity_key, role FROM e WHERE id IS NOT NULL AND entity_key IS NOT NULL
"""
