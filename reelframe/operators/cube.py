"""Films, revenue and distinct people by genre, country and decade, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.money import exact_sum
from reelframe.functions.names import split_names
from reelframe.functions.sqltext import exact_sum as exact_sum_sql
from reelframe.functions.sqltext import names as names_sql

#: Size of the sketches of distinct people, as a power of two; counts are off by about 1%.
SKETCH = 14


def catalogue_cube(catalogue: DataFrame) -> DataFrame:
    """One row per genre, country and decade that has films, and per subtotal; null stands for all.

    A film enters each row once, by its distinct names.  Films and revenue
    are exact, people are counted by mergeable sketches.
    """
    all_or = lambda found: F.concat(F.array(F.lit(None)), found)
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    films = catalogue.select(
        "revenue_musd",
        split_names("genres").alias("genres"),
        split_names("production_countries").alias("countries"),
        F.array_compact(F.array(decade)).alias("decades"),
        F.array_union(split_names("cast"), split_names("director")).alias("names"),
    )
    rows = films.withColumn("genre", F.explode(all_or(F.col("genres")))).withColumn("country", F.explode(all_or(F.col("countries"))))
    rows = rows.withColumn("decade", F.explode(all_or(F.col("decades")))).select("genre", "country", "decade", "revenue_musd", "names")
    keys = ["genre", "country", "decade"]
    totals = rows.groupBy(*keys).agg(F.count("*").alias("films"), exact_sum("revenue_musd").alias("total_revenue_musd"))
    people = rows.select(*keys, F.explode("names").alias("name")).groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg("name", SKETCH)).alias("people"))
    same = [F.col(f"t.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    return totals.alias("t").join(people.alias("p"), same, "left").select("t.*", F.coalesce("people", F.lit(0).cast("long")).alias("people"))


CATALOGUE_CUBE_SQL = f"""
WITH films AS (
  SELECT revenue_musd, {names_sql('genres')} AS genres, {names_sql('production_countries')} AS countries,
    year(release_date) // 10 * 10 AS decade, list_distinct(list_concat({names_sql('"cast"')}, {names_sql('director')})) AS names
  FROM catalogue),
rows AS (
  SELECT row_number() OVER () AS film, revenue_musd, names, g.genre, c.country, CASE WHEN d.n = 1 THEN decade END AS decade
  FROM films, unnest(list_concat([NULL], genres)) AS g(genre), unnest(list_concat([NULL], countries)) AS c(country), (VALUES (0), (1)) AS d(n)
  WHERE d.n = 0 OR decade IS NOT NULL)
SELECT genre, country, CAST(decade AS INTEGER) AS decade, count(*) AS films, {exact_sum_sql('revenue_musd')} AS total_revenue_musd,
  len(list_distinct(flatten(list(names)))) AS people
FROM rows GROUP BY genre, country, decade
"""
