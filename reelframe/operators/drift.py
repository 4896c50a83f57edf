"""How far the figures of a published catalogue moved from the version before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["budget_musd", "revenue_musd", "vote_count", "vote_average", "popularity", "runtime"]

#: Quantiles of each version at which two distributions are compared.
STEPS = 400

#: Size of the quantile sketches; a rank is off by less than 0.002.
SKETCH = 4000


def version_drift(versions: DataFrame) -> DataFrame:
    """Null shares and the largest gap between the cumulative shares of successive versions, by column.

    Each version's values go into one mergeable sketch a column, so no values
    are sorted or joined.  The gap is read at the quantiles of both
    versions and is off by less than 0.01.  Of several rows of a film in one
    version, that with the highest record_id counts.
    """
    films = versions.groupBy("version", "id").agg(F.max_by(F.struct(*(F.col(m).cast("double").alias(m) for m in MEASURES)), "record_id").alias("film"))
    values = films.select("version", F.explode(F.array(*(F.struct(F.lit(m).alias("column"), F.col(f"film.{m}").alias("x")) for m in MEASURES))).alias("m"))
    sketches = values.groupBy("version", "m.column").agg(
        F.count("*").alias("films"), F.count("m.x").alias("filled"), F.expr(f"kll_sketch_agg_double(m.x, {SKETCH})").alias("sketch")
    )
    before = F.lag(F.struct("version", "films", "filled", "sketch")).over(Window.partitionBy("column").orderBy("version"))
    pairs = sketches.withColumn("before", before).where("before is not null")
    steps = f"array({', '.join(f'{i / STEPS}D' for i in range(1, STEPS + 1))})"
    own, old = (F.when((F.col("filled") > 0) & (F.col("before.filled") > 0), F.expr(f"kll_sketch_get_quantile_double({s}, {steps})")) for s in ("sketch", "before.sketch"))
    pairs = pairs.withColumn("own", own).withColumn("old", old)
    # The share of values up to x is the share of quantiles up to x, rounded down to a step.
    up_to = lambda quantiles, x: F.size(F.filter(quantiles, lambda q: q <= x))
    gap = F.array_max(F.transform(F.array_union("own", "old"), lambda x: F.abs(up_to("own", x) - up_to("old", x)))) / STEPS
    return pairs.select(
        "version",
        "column",
        F.col("before.version").alias("previous_version"),
        "films",
        ((F.col("films") - F.col("filled")) / F.col("films")).alias("null_share"),
        ((F.col("before.films") - F.col("before.filled")) / F.col("before.films")).alias("previous_null_share"),
        gap.alias("distance"),
    )


VERSION_DRIFT_SQL = """
WITH films AS (SELECT * FROM catalogue_versions QUALIFY row_number() OVER (PARTITION BY version, id ORDER BY record_id DESC) = 1),
long AS (""" + " UNION ALL ".join(f"SELECT version, '{m}' AS \"column\", CAST({m} AS DOUBLE) AS x FROM films" for m in MEASURES) + """),
sizes AS (SELECT version, "column", count(*) AS films, count(x) AS filled FROM long GROUP BY ALL),
pairs AS (SELECT *, lag(version) OVER w AS previous_version, lag(films) OVER w AS old_films, lag(filled) OVER w AS old_filled
  FROM sizes WINDOW w AS (PARTITION BY "column" ORDER BY version)),
steps AS (
  SELECT p.version, p."column", l.x, sum(CASE WHEN l.version = p.version THEN 1.0 / p.filled ELSE -1.0 / p.old_filled END) AS step
  FROM pairs p JOIN long l ON l."column" = p."column" AND l.version IN (p.version, p.previous_version)
  WHERE l.x IS NOT NULL AND p.filled > 0 AND p.old_filled > 0 GROUP BY ALL),
gaps AS (SELECT version, "column", abs(sum(step) OVER (PARTITION BY version, "column" ORDER BY x)) AS gap FROM steps)
SELECT version, "column", previous_version, films, 1 - filled / films AS null_share, 1 - old_filled / old_films AS previous_null_share,
  (SELECT max(gap) FROM gaps g WHERE g.version = p.version AND g."column" = p."column") AS distance
FROM pairs p WHERE previous_version IS NOT NULL
"""
