"""The numbers behind the catalogue charts, computed on the cluster.

Chart bounds (year range, largest amount, largest vote count) are one-row
aggregates used as scalar subqueries; Catalyst merges the subqueries over
one input into a single pass.  Label flags come from a take-ordered top-k
of bounded size joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.enrich import FRANCHISE, STANDALONE, franchise_type, roi_col
from reelframe.functions import sqltext as S
from reelframe.functions.names import split_names


def _flag_top(films: DataFrame, metric: str, k: int, flag: str) -> DataFrame:
    """films with a boolean column flagging the k rows with the highest metric."""
    top = (
        films.filter(F.col(metric).isNotNull())
        .orderBy(F.col(metric).desc(), F.col("id"))
        .limit(k)
        .select("id", F.lit(True).alias(flag))
    )
    return films.join(F.broadcast(top), "id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _scaled(c: Column, lo: Column, hi: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("double")).when(hi > lo, (c - lo) / (hi - lo)).otherwise(F.lit(0.0))


def revenue_budget_points(catalogue: DataFrame) -> DataFrame:
    """Films with both amounts, year colour scale, top-5 labels, break-even extent."""
    films = catalogue.filter(F.col("budget_musd").isNotNull() & F.col("revenue_musd").isNotNull()).select(
        "id", "title", "budget_musd", "revenue_musd", F.year("release_date").alias("release_year")
    )
    lo = films.select(F.min("release_year")).scalar()
    hi = films.select(F.max("release_year")).scalar()
    extent = films.select(F.max(F.greatest("budget_musd", "revenue_musd")) * 1.05).scalar()
    flagged = _flag_top(films, "revenue_musd", 5, "is_top5")
    return flagged.select(
        "id",
        "title",
        "budget_musd",
        "revenue_musd",
        "release_year",
        _scaled(F.col("release_year"), lo, hi).alias("year_scaled"),
        "is_top5",
        extent.alias("break_even_extent"),
    )


def revenue_budget_trend(catalogue: DataFrame, steps: int = 200) -> DataFrame:
    """Least-squares line of revenue on budget sampled at even budget steps."""
    fit = (
        catalogue.filter(F.col("budget_musd").isNotNull() & F.col("revenue_musd").isNotNull())
        .agg(
            F.var_pop("budget_musd").alias("vx"),
            F.covar_pop("budget_musd", "revenue_musd").alias("cxy"),
            F.avg("budget_musd").alias("mx"),
            F.avg("revenue_musd").alias("my"),
            F.min("budget_musd").alias("lo"),
            F.max("budget_musd").alias("hi"),
        )
        .filter(F.col("vx") > 0)
        .withColumn("slope", F.col("cxy") / F.col("vx"))
        .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    )
    x = F.col("lo") + F.col("step") * (F.col("hi") - F.col("lo")) / (steps - 1)
    return (
        fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
        .withColumn("budget_musd", x)
        .select(
            F.col("step").cast("int").alias("step"),
            "budget_musd",
            (F.col("intercept") + F.col("slope") * F.col("budget_musd")).alias("revenue_musd_fit"),
            "slope",
            "intercept",
        )
    )


def roi_by_genre(catalogue: DataFrame) -> DataFrame:
    """Mean 4-place return and film count per genre (a repeated genre counts twice)."""
    films = catalogue.filter((F.col("budget_musd") > 0) & F.col("revenue_musd").isNotNull())
    return (
        films.select(roi_col().alias("roi"), F.explode(split_names("genres", trim="ws", distinct=False)).alias("genre"))
        .groupBy("genre")
        .agg(F.avg("roi").alias("mean_roi"), F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.col("mean_roi").desc(), "genre")
    )


def popularity_rating_points(catalogue: DataFrame) -> DataFrame:
    """Bubble chart points: size from votes, colour from budget, top-6 labels."""
    films = catalogue.filter(F.col("vote_average").isNotNull() & F.col("popularity").isNotNull()).select(
        "id", "title", "vote_average", "popularity", "vote_count", "budget_musd"
    )
    max_votes = films.select(F.max("vote_count")).scalar()
    b_lo = films.select(F.min("budget_musd")).scalar()
    b_hi = films.select(F.max("budget_musd")).scalar()
    bubble = (
        F.when(F.col("vote_count").isNull(), F.lit(None).cast("double"))
        .when(max_votes > 0, F.col("vote_count") / max_votes * 400 + 40)
        .otherwise(F.lit(40.0))
    )
    flagged = _flag_top(films, "popularity", 6, "is_top6")
    return flagged.select(
        "id",
        "title",
        "vote_average",
        "popularity",
        bubble.alias("bubble_size"),
        _scaled(F.col("budget_musd"), b_lo, b_hi).alias("budget_scaled"),
        "is_top6",
    )


def yearly_trends(catalogue: DataFrame) -> DataFrame:
    """Mean budget, revenue and profit per release year over films with both amounts."""
    films = catalogue.filter(
        F.col("budget_musd").isNotNull() & F.col("revenue_musd").isNotNull() & F.col("release_date").isNotNull()
    )
    return (
        films.groupBy(F.year("release_date").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("budget_musd").alias("mean_budget_musd"),
            F.avg("revenue_musd").alias("mean_revenue_musd"),
        )
        .withColumn("mean_profit_musd", F.col("mean_revenue_musd") - F.col("mean_budget_musd"))
        .orderBy("release_year")
    )


def franchise_zero_filled(catalogue: DataFrame) -> DataFrame:
    """Franchise and standalone bars with nulls counted as 0; both rows always present.

    One global aggregation computes both groups side by side, then the row
    is unpivoted, so an empty group still yields its row of zeros.
    """
    t = franchise_type(any_white_space=True)
    metrics = {
        "mean_revenue_musd": "revenue_musd",
        "mean_budget_musd": "budget_musd",
        "mean_popularity": "popularity",
        "mean_rating": "vote_average",
    }
    aggs = []
    for label, key in ((FRANCHISE, "f"), (STANDALONE, "s")):
        is_g = t == label
        aggs.append(F.count_if(is_g).alias(f"{key}_movie_count"))
        for out, src in metrics.items():
            aggs.append(F.sum(F.when(is_g, F.coalesce(F.col(src), F.lit(0.0)))).alias(f"{key}_{out}"))
    wide = catalogue.agg(*aggs)

    def group(label: str, key: str) -> Column:
        n = F.col(f"{key}_movie_count")
        fields = [F.lit(label).alias("type"), n.alias("movie_count")]
        for out in metrics:
            fields.append(F.coalesce(F.try_divide(F.col(f"{key}_{out}"), n), F.lit(0.0)).alias(out))
        return F.struct(*fields)

    return wide.select(F.inline(F.array(group(FRANCHISE, "f"), group(STANDALONE, "s"))))


# ------------------------------------------------- DuckDB reference queries
# Label ties are broken by the lower id, as in the operators.

REVENUE_BUDGET_POINTS_SQL = """
WITH f AS (SELECT id, title, budget_musd, revenue_musd, CAST(year(release_date) AS INTEGER) AS release_year
           FROM catalogue WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL),
     b AS (SELECT min(release_year) AS lo, max(release_year) AS hi, 1.05 * max(greatest(budget_musd, revenue_musd)) AS ext FROM f),
     t AS (SELECT id FROM f ORDER BY revenue_musd DESC, id LIMIT 5)
SELECT f.id, title, budget_musd, revenue_musd, release_year,
       CASE WHEN release_year IS NULL THEN NULL WHEN hi > lo THEN (release_year - lo)::DOUBLE / (hi - lo) ELSE 0.0 END AS year_scaled,
       f.id IN (SELECT id FROM t) AS is_top5, ext AS break_even_extent
FROM f, b
"""

REVENUE_BUDGET_TREND_SQL = """
WITH f AS (SELECT budget_musd AS x, revenue_musd AS y FROM catalogue WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL),
     s AS (SELECT covar_pop(x, y) / var_pop(x) AS slope, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
                  min(x) AS lo, max(x) AS hi FROM f HAVING var_pop(x) > 0)
SELECT CAST(step AS INTEGER) AS step, lo + step * (hi - lo) / 199 AS budget_musd,
       intercept + slope * (lo + step * (hi - lo) / 199) AS revenue_musd_fit, slope, intercept
FROM s, range(0, 200) r(step)
"""

ROI_BY_GENRE_SQL = f"""
SELECT genre, avg(roi) AS mean_roi, count(*) AS movie_count
FROM (SELECT unnest({S.names('genres', distinct=False)}) AS genre, {S.roi()} AS roi FROM catalogue
      WHERE budget_musd > 0 AND revenue_musd IS NOT NULL)
GROUP BY genre
"""

POPULARITY_RATING_POINTS_SQL = """
WITH f AS (SELECT id, title, vote_average, popularity, vote_count, budget_musd FROM catalogue
           WHERE vote_average IS NOT NULL AND popularity IS NOT NULL),
     b AS (SELECT max(vote_count) AS mv, min(budget_musd) AS lo, max(budget_musd) AS hi FROM f),
     t AS (SELECT id FROM f ORDER BY popularity DESC, id LIMIT 6)
SELECT id, title, vote_average, popularity,
       CASE WHEN vote_count IS NULL THEN NULL WHEN mv > 0 THEN vote_count::DOUBLE / mv * 400 + 40 ELSE 40.0 END AS bubble_size,
       CASE WHEN budget_musd IS NULL THEN NULL WHEN hi > lo THEN (budget_musd - lo) / (hi - lo) ELSE 0.0 END AS budget_scaled,
       id IN (SELECT id FROM t) AS is_top6
FROM f, b
"""

YEARLY_TRENDS_SQL = """
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movie_count, avg(budget_musd) AS mean_budget_musd,
       avg(revenue_musd) AS mean_revenue_musd, avg(revenue_musd) - avg(budget_musd) AS mean_profit_musd
FROM catalogue WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL AND release_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

FRANCHISE_ZERO_FILLED_SQL = """
WITH f AS (SELECT CASE WHEN belongs_to_collection IS NULL
                         OR regexp_replace(belongs_to_collection, '^\\s+|\\s+$', '', 'g') = '' THEN 'Standalone' ELSE 'Franchise' END AS type,
                  coalesce(revenue_musd, 0) AS r, coalesce(budget_musd, 0) AS b, coalesce(popularity, 0) AS p,
                  coalesce(vote_average, 0) AS v FROM catalogue),
     g AS (SELECT type, count(*) AS n, avg(r) AS r, avg(b) AS b, avg(p) AS p, avg(v) AS v FROM f GROUP BY type)
SELECT l.type, coalesce(n, 0) AS movie_count, coalesce(r, 0.0) AS mean_revenue_musd, coalesce(b, 0.0) AS mean_budget_musd,
       coalesce(p, 0.0) AS mean_popularity, coalesce(v, 0.0) AS mean_rating
FROM (VALUES ('Franchise'), ('Standalone')) l(type) LEFT JOIN g USING (type)
"""
