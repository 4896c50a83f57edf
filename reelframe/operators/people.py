"""People in the raw credits: directory, name variants, crew structure, gender
share and the most credited actors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cast_entries(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id").alias("film_id"), "release_date", F.explode("cast_raw").alias("c")).select(
        "film_id", "release_date", F.col("c.id").alias("person_id"), F.col("c.name").alias("name"), F.col("c.gender").alias("gender")
    )


def crew_entries(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id").alias("film_id"), F.explode("crew_raw").alias("c")).select(
        "film_id",
        F.col("c.id").alias("person_id"),
        F.col("c.name").alias("name"),
        F.col("c.department").alias("department"),
        F.col("c.job").alias("job"),
    )


def credit_entries(raw: DataFrame) -> DataFrame:
    """Cast and crew entries as (film_id, person_id, name, is_cast, is_crew, is_director)."""
    cast = cast_entries(raw).select(
        "film_id", "person_id", "name", F.lit(True).alias("is_cast"), F.lit(False).alias("is_crew"), F.lit(False).alias("is_director")
    )
    crew = crew_entries(raw).select(
        "film_id",
        "person_id",
        "name",
        F.lit(False).alias("is_cast"),
        F.lit(True).alias("is_crew"),
        F.coalesce(F.col("job") == "Director", F.lit(False)).alias("is_director"),
    )
    return cast.unionByName(crew)


def people_directory(raw: DataFrame) -> DataFrame:
    """Per person: films acted in, crewed on and directed, and the usual spelling."""
    entries = credit_entries(raw).filter(F.col("film_id").isNotNull() & F.col("person_id").isNotNull())
    roles = (
        entries.groupBy("person_id", "film_id")
        .agg(F.bool_or("is_cast").alias("c"), F.bool_or("is_crew").alias("w"), F.bool_or("is_director").alias("d"))
        .groupBy("person_id")
        .agg(F.count_if("c").alias("cast_films"), F.count_if("w").alias("crew_films"), F.count_if("d").alias("directed_films"))
    )
    names = (
        entries.filter(F.col("name").isNotNull())
        .groupBy("person_id", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("person_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("best"))
    )
    return roles.join(names, "person_id", "left").select(
        "person_id", F.col("best.name").alias("name"), "cast_films", "crew_films", "directed_films"
    )


def person_name_variants(raw: DataFrame) -> DataFrame:
    """People whose credits spell their name in two or more ways."""
    entries = credit_entries(raw).filter(F.col("person_id").isNotNull() & F.col("name").isNotNull())
    spellings = (
        entries.groupBy("person_id", "name")
        .agg(F.lit(1).alias("_"))
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
        .filter(F.array_size("names") >= 2)
    )
    films = (
        entries.filter(F.col("film_id").isNotNull())
        .groupBy("person_id", "film_id")
        .agg(F.lit(1).alias("_"))
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    return spellings.join(films, "person_id", "left").select(
        "person_id", "names", F.array_size("names").alias("variants"), F.coalesce("films", F.lit(0)).alias("films")
    )


def crew_department_breakdown(raw: DataFrame) -> DataFrame:
    """Credits, people and films per crew department and job."""
    distinct = (
        crew_entries(raw)
        .filter(F.col("film_id").isNotNull())
        .groupBy("department", "job", "film_id", "person_id")
        .agg(F.lit(1).alias("_"))
    )
    return distinct.groupBy("department", "job").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("person_id").alias("people"),
        F.count_distinct("film_id").alias("films"),
    )


def cast_gender_share(raw: DataFrame) -> DataFrame:
    """Share of cast credits by gender code, per release decade (null decade included)."""
    films = raw.filter(F.col("id").isNotNull())
    y = F.substring("release_date", 1, 4)
    decade = F.when(y.rlike(r"^[0-9]{4}$"), (F.floor(y.cast("int") / 10) * 10).cast("int"))
    decades = films.groupBy(F.col("id").alias("film_id"), decade.alias("decade")).agg(F.lit(1).alias("_")).drop("_")
    credits = (
        cast_entries(films)
        .filter(F.col("person_id").isNotNull())
        .groupBy("film_id", "person_id", "gender")
        .agg(F.lit(1).alias("_"))
        .drop("_")
    )
    counts = credits.join(decades, "film_id").groupBy("decade", "gender").agg(F.count(F.lit(1)).alias("credits"))
    w = Window.partitionBy("decade")
    return counts.withColumn("share", F.col("credits") / F.sum("credits").over(w))


def approx_top_actors(raw: DataFrame, support: float = 0.001) -> DataFrame:
    """Persons with at least `support` of all cast credits, with their credit counts.

    Counts come from one hash aggregation with map-side combining, so a
    person credited everywhere is reduced to one partial count per task.
    """
    credits = cast_entries(raw).filter(F.col("person_id").isNotNull())
    total = credits.select(F.count(F.lit(1))).scalar()
    return (
        credits.groupBy("person_id")
        .agg(F.max("name").alias("name"), F.count(F.lit(1)).alias("credits"))
        .filter(F.col("credits") >= total * support)
    )


# ------------------------------------------------- DuckDB reference queries

_CREDITS_SQL = """
  SELECT id AS film_id, c.id AS person_id, c.name AS name, true AS is_cast, false AS is_crew, false AS is_director
  FROM (SELECT id, unnest(cast_raw) AS c FROM movies_raw)
  UNION ALL
  SELECT id, c.id, c.name, false, true, coalesce(c.job = 'Director', false)
  FROM (SELECT id, unnest(crew_raw) AS c FROM movies_raw)
"""

PEOPLE_DIRECTORY_SQL = f"""
WITH e AS (SELECT * FROM ({_CREDITS_SQL}) WHERE film_id IS NOT NULL AND person_id IS NOT NULL),
     roles AS (SELECT person_id, count(DISTINCT film_id) FILTER (WHERE is_cast) AS cast_films,
                      count(DISTINCT film_id) FILTER (WHERE is_crew) AS crew_films,
                      count(DISTINCT film_id) FILTER (WHERE is_director) AS directed_films FROM e GROUP BY 1),
     nc AS (SELECT person_id, name, count(*) AS n FROM e WHERE name IS NOT NULL GROUP BY 1, 2),
     best AS (SELECT person_id, (list(name ORDER BY n DESC, name))[1] AS name FROM nc GROUP BY 1)
SELECT person_id, best.name, cast_films, crew_films, directed_films FROM roles LEFT JOIN best USING (person_id)
"""

PERSON_NAME_VARIANTS_SQL = f"""
WITH e AS (SELECT * FROM ({_CREDITS_SQL}) WHERE person_id IS NOT NULL AND name IS NOT NULL)
SELECT person_id, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS variants,
       count(DISTINCT film_id) AS films
FROM e GROUP BY person_id HAVING count(DISTINCT name) >= 2
"""

CREW_DEPARTMENT_BREAKDOWN_SQL = """
WITH d AS (SELECT DISTINCT c.department AS department, c.job AS job, id AS film_id, c.id AS person_id
           FROM (SELECT id, unnest(crew_raw) AS c FROM movies_raw) WHERE id IS NOT NULL)
SELECT department, job, count(*) AS credits, count(DISTINCT person_id) AS people, count(DISTINCT film_id) AS films
FROM d GROUP BY department, job
"""

CAST_GENDER_SHARE_SQL = """
WITH f AS (SELECT DISTINCT id AS film_id,
                  CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
                       THEN CAST(floor(CAST(substr(release_date, 1, 4) AS INTEGER) / 10) * 10 AS INTEGER) END AS decade
           FROM movies_raw WHERE id IS NOT NULL),
     c AS (SELECT DISTINCT id AS film_id, c.id AS person_id, c.gender AS gender
           FROM (SELECT id, unnest(cast_raw) AS c FROM movies_raw) WHERE id IS NOT NULL AND c.id IS NOT NULL),
     g AS (SELECT decade, gender, count(*) AS credits FROM c JOIN f USING (film_id) GROUP BY decade, gender)
SELECT decade, gender, credits, credits / sum(credits) OVER (PARTITION BY decade) AS share FROM g
"""

APPROX_TOP_ACTORS_SQL = """
WITH c AS (SELECT c.id AS person_id, c.name AS name FROM (SELECT unnest(cast_raw) AS c FROM movies_raw) WHERE c.id IS NOT NULL)
SELECT person_id, max(name) AS name, count(*) AS credits FROM c GROUP BY person_id
HAVING count(*) >= (SELECT count(*) FROM c) * 0.001
"""
