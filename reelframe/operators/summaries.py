"""Grouped summaries of the catalogue: franchises, directors, actors, genres,
companies, languages, countries, years and headline statistics.

All of them are single-pass hash aggregations with partial (map-side)
aggregation, so a hot key (a genre or actor that appears in a third of all
films) is collapsed on the map side before the shuffle.  Exact money sums
and rounded means use integer arithmetic from reelframe.functions.money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions import sqltext as S
from reelframe.functions.money import exact_mean, exact_sum, round_units, units
from reelframe.functions.names import is_blank_spaces, split_names
from reelframe.operators.enrich import FRANCHISE, enrich, franchise_type, roi_col
from reelframe.operators.genres import genre_list, pairs_in_sorted


def _year() -> Column:
    return F.year("release_date")


# ---------------------------------------------------------------- franchises


def franchise_vs_standalone(catalogue: DataFrame, exact_median: bool = False, accuracy: int = 100000) -> DataFrame:
    """Franchise against standalone films: count, means and median return.

    median_roi is the observed roi at position ceil(n/2); by default from
    Spark's mergeable quantile sketch (rank error below 1/accuracy), with
    exact_median=True from an exact percentile_disc.
    """
    films = catalogue.select(
        franchise_type().alias("type"), "revenue_musd", "budget_musd", "popularity", "vote_average", roi_col().alias("roi")
    )
    median = (
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY roi)")
        if exact_median
        else F.percentile_approx("roi", 0.5, accuracy)
    )
    return (
        films.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            exact_mean("revenue_musd", 2, 2).alias("mean_revenue_musd"),
            F.round(median, 4).alias("median_roi"),
            exact_mean("budget_musd", 2, 2).alias("mean_budget_musd"),
            exact_mean("popularity", 4).alias("mean_popularity"),
            exact_mean("vote_average", 3).alias("mean_rating"),
        )
        .orderBy("type")
    )


def franchise_leaderboard(catalogue: DataFrame) -> DataFrame:
    """Collections ranked by total revenue, keyed by the stored name."""
    return (
        catalogue.filter(~is_blank_spaces("belongs_to_collection"))
        .groupBy("belongs_to_collection")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            exact_sum("budget_musd").alias("total_budget_musd"),
            exact_mean("budget_musd", 2, 2).alias("mean_budget_musd"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            exact_mean("revenue_musd", 2, 2).alias("mean_revenue_musd"),
            exact_mean("vote_average", 3).alias("mean_rating"),
        )
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), "belongs_to_collection")
    )


def franchise_share(catalogue: DataFrame) -> DataFrame:
    """Share of films that belong to a franchise."""
    return catalogue.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(franchise_type() == FRANCHISE).alias("franchise_films"),
    ).withColumn("share", F.try_divide(F.col("franchise_films").cast("double"), F.col("films")))


def franchise_timeline(catalogue: DataFrame) -> DataFrame:
    """First and last release year, span, and first and latest film per collection."""
    dated = F.when(F.col("release_date").isNotNull(), F.struct("release_date", "id"))
    latest = F.when(F.col("release_date").isNotNull(), F.struct(F.col("release_date"), (-F.col("id")).alias("neg_id")))
    return (
        catalogue.filter(~is_blank_spaces("belongs_to_collection"))
        .groupBy("belongs_to_collection")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.count("release_date").alias("dated_films"),
            F.min(_year()).alias("first_year"),
            F.max(_year()).alias("last_year"),
            F.min(dated).alias("_first"),
            F.max(latest).alias("_latest"),
        )
        .select(
            "belongs_to_collection",
            "films",
            "dated_films",
            "first_year",
            "last_year",
            (F.col("last_year") - F.col("first_year")).alias("span_years"),
            F.col("_first.id").alias("first_film_id"),
            (-F.col("_latest.neg_id")).alias("latest_film_id"),
        )
    )


# ----------------------------------------------------------------- directors


def director_leaderboard(catalogue: DataFrame) -> DataFrame:
    """Directors by total revenue; each co-director gets the film's full revenue."""
    return (
        catalogue.select(
            F.explode(split_names("director", trim="none", distinct=False)).alias("director_name"),
            "revenue_musd",
            "vote_average",
        )
        .groupBy("director_name")
        .agg(
            F.count(F.lit(1)).alias("total_movies"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            exact_mean("vote_average", 3).alias("mean_rating"),
        )
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), "director_name")
    )


def director_teams(catalogue: DataFrame, n: int = 10) -> DataFrame:
    """Top directing teams by revenue; co-directors of a film form one team."""
    members = F.array_sort(split_names("director", trim="spaces", distinct=True))
    return (
        catalogue.select(members.alias("m"), "revenue_musd")
        .filter(F.array_size("m") > 0)
        .groupBy(F.array_join("m", "|").alias("team"))
        .agg(F.count(F.lit(1)).alias("films"), exact_sum("revenue_musd").alias("total_revenue_musd"))
        .withColumn("revenue_per_film", F.col("total_revenue_musd") / F.col("films"))
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), "team")
        .limit(n)
    )


def director_genre_profile(catalogue: DataFrame) -> DataFrame:
    """For each director, films and mean rating per genre and the genre's share."""
    films = catalogue.select(
        "id", "vote_average", split_names("director", trim="ws").alias("dirs"), genre_list().alias("gs")
    ).select("id", "vote_average", "gs", F.explode("dirs").alias("director_name"))
    per_director = films.groupBy("director_name").agg(F.count(F.lit(1)).alias("_all"))
    per_pair = (
        films.select("id", "vote_average", "director_name", F.explode("gs").alias("genre"))
        .groupBy("director_name", "genre")
        .agg(F.count(F.lit(1)).alias("films"), F.avg("vote_average").alias("mean_rating"))
    )
    return per_pair.join(per_director, "director_name").select(
        "director_name", "genre", "films", "mean_rating", (F.col("films") / F.col("_all")).alias("share")
    )


def director_actor_pairs(catalogue: DataFrame, min_films: int = 3) -> DataFrame:
    """Director and actor pairs that worked together on at least min_films films."""
    films = catalogue.select(
        "revenue_musd",
        _year().alias("y"),
        F.explode(split_names("director", trim="ws")).alias("director_name"),
        split_names("cast", trim="ws").alias("actors"),
    ).select("revenue_musd", "y", "director_name", F.explode("actors").alias("actor_name"))
    return (
        films.groupBy("director_name", "actor_name")
        .agg(
            F.count(F.lit(1)).alias("films"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            F.min("y").alias("first_year"),
            F.max("y").alias("last_year"),
        )
        .filter(F.col("films") >= min_films)
    )


# ------------------------------------------------------------ people & names


def actor_leaderboard(catalogue: DataFrame) -> DataFrame:
    """Actors by total revenue of their films, with film count and mean rating."""
    return (
        catalogue.select(F.explode(split_names("cast", trim="ws")).alias("name"), "revenue_musd", "vote_average")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("films"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            exact_mean("vote_average", 3).alias("mean_rating"),
        )
        .orderBy(F.col("total_revenue_musd").desc_nulls_last(), "name")
    )


def company_leaderboard(catalogue: DataFrame) -> DataFrame:
    """Production companies by films, total budget and revenue, and mean return."""
    return (
        catalogue.select(
            F.explode(split_names("production_companies", trim="ws")).alias("company"),
            "budget_musd",
            "revenue_musd",
            roi_col().alias("roi"),
        )
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("films"),
            exact_sum("budget_musd").alias("total_budget_musd"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            F.avg("roi").alias("mean_roi"),
        )
    )


def language_summary(catalogue: DataFrame) -> DataFrame:
    """Films, revenue and rating per original language, with multilingual films."""
    spoken = F.filter(F.split(F.coalesce("spoken_languages", F.lit("")), r"\|"), lambda x: x != "")
    return (
        catalogue.filter(F.col("original_language").isNotNull())
        .groupBy("original_language")
        .agg(
            F.count(F.lit(1)).alias("films"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            F.avg("vote_average").alias("mean_rating"),
            F.count_if(F.array_size(spoken) >= 2).alias("multilingual_films"),
        )
    )


def country_summary(catalogue: DataFrame) -> DataFrame:
    """Films, co-productions and revenue per production country."""
    films = catalogue.select(split_names("production_countries", trim="ws").alias("cs"), "revenue_musd")
    return (
        films.select(
            F.explode("cs").alias("country"), (F.array_size("cs") >= 2).alias("co"), "revenue_musd"
        )
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.count_if("co").alias("co_productions"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
        )
    )


# -------------------------------------------------------------------- genres


def genre_frequency(catalogue: DataFrame) -> DataFrame:
    """Films per genre and their share of all catalogue films."""
    total = catalogue.select(F.count(F.lit(1))).scalar()
    return (
        catalogue.select(F.explode(genre_list()).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("films"))
        .withColumn("share", F.col("films") / total)
        .orderBy(F.col("films").desc(), "genre")
    )


def genre_breadth(catalogue: DataFrame) -> DataFrame:
    """Distinct genres in use, films with genres, and mean genres per film."""
    films = catalogue.select(genre_list().alias("gs"), F.col("genres").isNotNull().alias("known"))
    rows = films.select("gs", "known", F.posexplode_outer("gs").alias("pos", "genre"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.agg(
        F.count_distinct("genre").alias("distinct_genres"),
        F.count_if(first & (F.array_size("gs") > 0)).alias("films_with_genres"),
        F.avg(F.when(first & F.col("known"), F.array_size("gs"))).alias("mean_genres_per_film"),
    )


def genre_overlap(catalogue: DataFrame) -> DataFrame:
    """Films shared by each unordered pair of genres (genre_a < genre_b)."""
    return (
        catalogue.select(F.explode(pairs_in_sorted(F.array_sort(genre_list()))).alias("p"))
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("films"))
    )


def genre_year_trends(catalogue: DataFrame) -> DataFrame:
    """Per genre and release year: films, total revenue, mean return and rating."""
    return (
        catalogue.filter(F.col("release_date").isNotNull())
        .select(
            F.explode(genre_list()).alias("genre"),
            _year().alias("release_year"),
            "revenue_musd",
            roi_col().alias("roi"),
            "vote_average",
        )
        .groupBy("genre", "release_year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            exact_sum("revenue_musd").alias("total_revenue_musd"),
            F.avg("roi").alias("mean_roi"),
            F.avg("vote_average").alias("mean_rating"),
        )
    )


def top_cast_per_genre(catalogue: DataFrame, top: int = 3) -> DataFrame:
    """Per genre, the actors in the most films of that genre (ties all kept)."""
    pairs = (
        catalogue.select(genre_list().alias("gs"), split_names("cast", trim="ws").alias("names"))
        .select(F.explode("gs").alias("genre"), "names")
        .select("genre", F.explode("names").alias("name"))
        .groupBy("genre", "name")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    w = Window.partitionBy("genre").orderBy(F.col("films").desc())
    return (
        pairs.withColumn("rank", F.rank().over(w))
        .filter(F.col("rank") <= top)
        .select("genre", "name", "films", F.col("rank").cast("int").alias("rank"))
    )


def revenue_budget_fit_by_genre(catalogue: DataFrame) -> DataFrame:
    """Per genre: least-squares line of revenue on budget and Pearson r."""
    rows = catalogue.filter(F.col("budget_musd").isNotNull() & F.col("revenue_musd").isNotNull()).select(
        F.explode(genre_list()).alias("genre"), F.col("budget_musd").alias("x"), F.col("revenue_musd").alias("y")
    )
    vx, vy = F.var_pop("x"), F.var_pop("y")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(vx > 0, F.covar_pop("x", "y") / vx).alias("slope"),
        F.when(vx > 0, F.avg("y") - F.covar_pop("x", "y") / vx * F.avg("x")).alias("intercept"),
        F.when((vx > 0) & (vy > 0), F.covar_pop("x", "y") / F.sqrt(vx * vy)).alias("r"),
    )


def approx_revenue_deciles_by_genre(catalogue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate revenue deciles per genre from a mergeable quantile sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return (
        catalogue.filter(F.col("revenue_musd").isNotNull())
        .select(F.explode(genre_list()).alias("genre"), "revenue_musd")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("revenue_musd", qs, accuracy).alias("vals"),
        )
        .select(
            "genre",
            "n",
            F.posexplode("vals").alias("i", "revenue_musd"),
        )
        .select("genre", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "n", "revenue_musd")
    )


# --------------------------------------------------------------------- years


def busiest_years(catalogue: DataFrame) -> DataFrame:
    """Films per release year with a gap rank (most films first).

    The ranking window runs over one row per year, a set bounded by the
    calendar, so its single partition stays small.
    """
    per_year = (
        catalogue.filter(F.col("release_date").isNotNull())
        .groupBy(_year().alias("release_year"))
        .agg(F.count(F.lit(1)).alias("films"))
    )
    return per_year.withColumn("rank", F.rank().over(Window.orderBy(F.col("films").desc())).cast("int"))


def running_yearly_revenue(catalogue: DataFrame) -> DataFrame:
    """Revenue per release year and its running total over the years."""

    per_year = (
        catalogue.filter(F.col("release_date").isNotNull())
        .groupBy(_year().alias("release_year"))
        .agg(F.count(F.lit(1)).alias("films"), F.coalesce(F.sum(units("revenue_musd", 2)), F.lit(0).cast("decimal(38,0)")).alias("_c"))
    )
    w = Window.orderBy("release_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "release_year",
        "films",
        round_units(F.col("_c"), F.lit(1), 2, 2).alias("revenue_musd"),
        round_units(F.sum("_c").over(w), F.lit(1), 2, 2).alias("cumulative_revenue_musd"),
    )


def release_calendar(catalogue: DataFrame) -> DataFrame:
    """Films, mean revenue and mean rating per calendar month of release."""
    return (
        catalogue.filter(F.col("release_date").isNotNull())
        .groupBy(F.month("release_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("films"), F.avg("revenue_musd").alias("mean_revenue_musd"), F.avg("vote_average").alias("mean_rating"))
    )


def runtime_distribution(catalogue: DataFrame, width: int = 10) -> DataFrame:
    """Runtime histogram in width-minute bins with mean rating per bin."""
    r = F.col("runtime")
    return (
        catalogue.filter(r.isNotNull())
        .groupBy((r - F.pmod(r, F.lit(width))).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("films"), F.avg("vote_average").alias("mean_rating"))
    )


def popularity_rating_heatmap(catalogue: DataFrame) -> DataFrame:
    """Film counts on a grid of rating bands and popularity orders of magnitude."""
    va = F.col("vote_average")
    rating_bin = F.when(va == 10, F.lit(9)).otherwise(F.floor(va)).cast("int")
    return (
        catalogue.filter(va.isNotNull() & (F.col("popularity") > 0))
        .groupBy(rating_bin.alias("rating_bin"), F.floor(F.log10("popularity")).cast("int").alias("pop_bin"))
        .agg(F.count(F.lit(1)).alias("films"), F.avg("vote_count").alias("mean_vote_count"))
    )


def approx_distinct_cast_by_year(catalogue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Films and an HyperLogLog estimate of distinct actors per release year."""
    rows = catalogue.filter(F.col("release_date").isNotNull()).select(
        _year().alias("release_year"), F.posexplode_outer(split_names("cast", trim="ws")).alias("pos", "name")
    )
    return rows.groupBy("release_year").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("films"),
        F.approx_count_distinct("name", rsd).alias("distinct_actors"),
    )


# --------------------------------------------------------------- statistics


def catalogue_summary(catalogue: DataFrame) -> DataFrame:
    """One row of headline statistics; every statistic skips nulls."""

    films = enrich(catalogue)
    return films.agg(
        F.count(F.lit(1)).alias("film_count"),
        round_units(F.sum(units("revenue_musd", 2)), F.lit(1), 2, 2).alias("total_revenue_musd"),
        round_units(F.sum(units("budget_musd", 2)), F.lit(1), 2, 2).alias("total_budget_musd"),
        F.avg("revenue_musd").alias("mean_revenue_musd"),
        F.avg("budget_musd").alias("mean_budget_musd"),
        F.avg("profit_musd").alias("mean_profit_musd"),
        F.avg("roi").alias("mean_roi"),
        F.avg("vote_average").alias("mean_rating"),
        F.avg("runtime").alias("mean_runtime"),
        F.avg("popularity").alias("mean_popularity"),
        F.median("vote_average").alias("median_rating"),
        F.min(_year()).alias("first_year"),
        F.max(_year()).alias("last_year"),
        F.min("vote_count").alias("min_vote_count"),
        F.count_if(F.col("roi") > 1).alias("above_break_even"),
    )


def correlations(catalogue: DataFrame) -> DataFrame:
    """Pearson correlation of popularity with rating and of budget with revenue.

    Computed as covariance over the product of deviations, guarded so that a
    constant column gives null instead of a division error under ANSI mode.
    """

    def pair(x: str, y: str):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        px, py = F.when(both, F.col(x)), F.when(both, F.col(y))
        n = F.count_if(both)
        vx, vy = F.var_pop(px), F.var_pop(py)
        ok = (n >= 2) & (vx > 0) & (vy > 0)
        return F.when(ok, F.covar_pop(px, py) / F.sqrt(vx * vy)), n

    c1, n1 = pair("popularity", "vote_average")
    c2, n2 = pair("budget_musd", "revenue_musd")
    return catalogue.agg(
        c1.alias("corr_popularity_rating"),
        n1.alias("n_popularity_rating"),
        c2.alias("corr_budget_revenue"),
        n2.alias("n_budget_revenue"),
    )


def outlier_films(catalogue: DataFrame, z_limit: float = 3.0, min_films: int = 5) -> DataFrame:
    """Films whose return is more than z_limit deviations from their year's mean.

    The per-year statistics table has at most one row per calendar year, a
    size bound independent of the data, so it is broadcast to the films.
    """
    films = catalogue.select("id", "title", _year().alias("release_year"), roi_col().alias("roi")).filter(
        F.col("roi").isNotNull() & F.col("release_year").isNotNull()
    )
    stats = (
        films.groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("roi").alias("_mean"), F.stddev_pop("roi").alias("_sd"))
        .filter((F.col("_n") >= min_films) & (F.col("_sd") > 0))
    )
    z = (F.col("roi") - F.col("_mean")) / F.col("_sd")
    return (
        films.join(F.broadcast(stats), "release_year")
        .select("release_year", "id", "title", "roi", z.alias("z"))
        .filter(F.abs("z") > z_limit)
    )


def film_listing(catalogue: DataFrame) -> DataFrame:
    """Every film with year, budget, revenue and rating, by revenue descending."""
    return catalogue.select(
        "id", "title", _year().alias("release_year"), "budget_musd", "revenue_musd", "vote_average"
    ).orderBy(F.col("revenue_musd").desc_nulls_last(), "id")


# ------------------------------------------------- DuckDB reference queries
# Each states the result of the operator of the same name over the
# catalogue view, with the same exact rounding; tests compare the two.

_ROI = S.roi()
_FRANCHISE = "(belongs_to_collection IS NOT NULL AND trim(belongs_to_collection) <> '')"

FRANCHISE_VS_STANDALONE_SQL = f"""
SELECT CASE WHEN {_FRANCHISE} THEN 'Franchise' ELSE 'Standalone' END AS type,
       count(*) AS movie_count,
       {S.exact_mean('revenue_musd', 2, 2)} AS mean_revenue_musd,
       round(quantile_disc(roi, 0.5), 4) AS median_roi,
       {S.exact_mean('budget_musd', 2, 2)} AS mean_budget_musd,
       {S.exact_mean('popularity', 4)} AS mean_popularity,
       {S.exact_mean('vote_average', 3)} AS mean_rating
FROM (SELECT *, {_ROI} AS roi FROM catalogue) GROUP BY 1 ORDER BY 1
"""

FRANCHISE_LEADERBOARD_SQL = f"""
SELECT belongs_to_collection, count(*) AS movie_count,
       {S.exact_sum('budget_musd')} AS total_budget_musd, {S.exact_mean('budget_musd', 2, 2)} AS mean_budget_musd,
       {S.exact_sum('revenue_musd')} AS total_revenue_musd, {S.exact_mean('revenue_musd', 2, 2)} AS mean_revenue_musd,
       {S.exact_mean('vote_average', 3)} AS mean_rating
FROM catalogue WHERE {_FRANCHISE} GROUP BY belongs_to_collection
"""

FRANCHISE_SHARE_SQL = f"""
SELECT count(*) AS films, count(*) FILTER (WHERE {_FRANCHISE}) AS franchise_films,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {_FRANCHISE}))::DOUBLE / count(*) END AS share
FROM catalogue
"""

FRANCHISE_TIMELINE_SQL = f"""
SELECT belongs_to_collection, count(*) AS films, count(release_date) AS dated_films,
       CAST(min(year(release_date)) AS INTEGER) AS first_year, CAST(max(year(release_date)) AS INTEGER) AS last_year,
       CAST(max(year(release_date)) - min(year(release_date)) AS INTEGER) AS span_years,
       (list(id ORDER BY release_date, id) FILTER (WHERE release_date IS NOT NULL))[1] AS first_film_id,
       (list(id ORDER BY release_date DESC, id) FILTER (WHERE release_date IS NOT NULL))[1] AS latest_film_id
FROM catalogue WHERE {_FRANCHISE} GROUP BY belongs_to_collection
"""

DIRECTOR_LEADERBOARD_SQL = f"""
SELECT director_name, count(*) AS total_movies, {S.exact_sum('revenue_musd')} AS total_revenue_musd,
       {S.exact_mean('vote_average', 3)} AS mean_rating
FROM (SELECT unnest({S.names('director', trim='none', distinct=False)}) AS director_name, revenue_musd, vote_average FROM catalogue)
GROUP BY director_name
"""

DIRECTOR_GENRE_PROFILE_SQL = f"""
WITH fd AS (SELECT id, vote_average, {S.names('genres')} AS gs, unnest({S.names('director')}) AS director_name FROM catalogue),
     tot AS (SELECT director_name, count(*) AS n FROM fd GROUP BY 1),
     pg AS (SELECT director_name, unnest(gs) AS genre, id, vote_average FROM fd)
SELECT pg.director_name, genre, count(*) AS films, avg(vote_average) AS mean_rating, count(*) / any_value(tot.n) AS share
FROM pg JOIN tot USING (director_name) GROUP BY pg.director_name, genre
"""

DIRECTOR_ACTOR_PAIRS_SQL = f"""
WITH f AS (SELECT revenue_musd, year(release_date) AS y, unnest({S.names('director')}) AS director_name,
                  {S.names('"cast"')} AS actors FROM catalogue),
     p AS (SELECT director_name, unnest(actors) AS actor_name, revenue_musd, y FROM f)
SELECT director_name, actor_name, count(*) AS films, {S.exact_sum('revenue_musd')} AS total_revenue_musd,
       CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year
FROM p GROUP BY 1, 2 HAVING count(*) >= 3
"""

ACTOR_LEADERBOARD_SQL = f"""
SELECT name, count(*) AS films, {S.exact_sum('revenue_musd')} AS total_revenue_musd, {S.exact_mean('vote_average', 3)} AS mean_rating
FROM (SELECT unnest({S.names('"cast"')}) AS name, revenue_musd, vote_average FROM catalogue) GROUP BY name
"""

COMPANY_LEADERBOARD_SQL = f"""
SELECT company, count(*) AS films, {S.exact_sum('budget_musd')} AS total_budget_musd,
       {S.exact_sum('revenue_musd')} AS total_revenue_musd, avg(roi) AS mean_roi
FROM (SELECT unnest({S.names('production_companies')}) AS company, budget_musd, revenue_musd, {_ROI} AS roi FROM catalogue)
GROUP BY company
"""

LANGUAGE_SUMMARY_SQL = f"""
SELECT original_language, count(*) AS films, {S.exact_sum('revenue_musd')} AS total_revenue_musd,
       avg(vote_average) AS mean_rating,
       count(*) FILTER (WHERE len(list_filter(string_split(coalesce(spoken_languages, ''), '|'), lambda x: x <> '')) >= 2) AS multilingual_films
FROM catalogue WHERE original_language IS NOT NULL GROUP BY original_language
"""

COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(*) AS films, count(*) FILTER (WHERE n >= 2) AS co_productions, {S.exact_sum('revenue_musd')} AS total_revenue_musd
FROM (SELECT unnest(cs) AS country, len(cs) AS n, revenue_musd FROM (SELECT {S.names('production_countries')} AS cs, revenue_musd FROM catalogue))
GROUP BY country
"""

GENRE_FREQUENCY_SQL = f"""
SELECT genre, count(*) AS films, count(*) / (SELECT count(*) FROM catalogue) AS share
FROM (SELECT unnest({S.names('genres')}) AS genre FROM catalogue) GROUP BY genre
"""

GENRE_BREADTH_SQL = f"""
SELECT (SELECT count(DISTINCT g) FROM (SELECT unnest({S.names('genres')}) AS g FROM catalogue)) AS distinct_genres,
       count(*) FILTER (WHERE len({S.names('genres')}) > 0) AS films_with_genres,
       avg(CASE WHEN genres IS NOT NULL THEN len({S.names('genres')}) END) AS mean_genres_per_film
FROM catalogue
"""

GENRE_OVERLAP_SQL = f"""
WITH m AS (SELECT id, unnest({S.names('genres')}) AS g FROM catalogue)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS films FROM m a JOIN m b ON a.id = b.id AND a.g < b.g GROUP BY 1, 2
"""

GENRE_YEAR_TRENDS_SQL = f"""
SELECT genre, CAST(y AS INTEGER) AS release_year, count(*) AS films, {S.exact_sum('revenue_musd')} AS total_revenue_musd,
       avg(roi) AS mean_roi, avg(vote_average) AS mean_rating
FROM (SELECT unnest({S.names('genres')}) AS genre, year(release_date) AS y, revenue_musd, {_ROI} AS roi, vote_average
      FROM catalogue WHERE release_date IS NOT NULL)
GROUP BY 1, 2
"""

TOP_CAST_PER_GENRE_SQL = f"""
WITH f AS (SELECT {S.names('genres')} AS gs, {S.names('"cast"')} AS names FROM catalogue),
     g AS (SELECT unnest(gs) AS genre, names FROM f),
     p AS (SELECT genre, unnest(names) AS name FROM g),
     c AS (SELECT genre, name, count(*) AS films FROM p GROUP BY 1, 2),
     r AS (SELECT *, CAST(rank() OVER (PARTITION BY genre ORDER BY films DESC) AS INTEGER) AS rank FROM c)
SELECT genre, name, films, rank FROM r WHERE rank <= 3
"""

REVENUE_BUDGET_FIT_BY_GENRE_SQL = f"""
SELECT genre, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r
FROM (SELECT unnest({S.names('genres')}) AS genre, budget_musd AS x, revenue_musd AS y FROM catalogue
      WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL)
GROUP BY genre
"""

BUSIEST_YEARS_SQL = """
SELECT CAST(y AS INTEGER) AS release_year, count(*) AS films, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM (SELECT year(release_date) AS y FROM catalogue WHERE release_date IS NOT NULL) GROUP BY y
"""

RUNNING_YEARLY_REVENUE_SQL = f"""
WITH y AS (SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS films,
                  coalesce(sum({S.units('revenue_musd', 2)}), 0) AS c
           FROM catalogue WHERE release_date IS NOT NULL GROUP BY 1)
SELECT release_year, films, c / 100.0 AS revenue_musd, (sum(c) OVER (ORDER BY release_year)) / 100.0 AS cumulative_revenue_musd FROM y
"""

RELEASE_CALENDAR_SQL = """
SELECT CAST(month(release_date) AS INTEGER) AS month, count(*) AS films, avg(revenue_musd) AS mean_revenue_musd, avg(vote_average) AS mean_rating
FROM catalogue WHERE release_date IS NOT NULL GROUP BY 1
"""

RUNTIME_DISTRIBUTION_SQL = """
SELECT runtime - (((runtime % 10) + 10) % 10) AS bin_start, count(*) AS films, avg(vote_average) AS mean_rating
FROM catalogue WHERE runtime IS NOT NULL GROUP BY 1
"""

POPULARITY_RATING_HEATMAP_SQL = """
SELECT CAST(CASE WHEN vote_average = 10 THEN 9 ELSE floor(vote_average) END AS INTEGER) AS rating_bin,
       CAST(floor(log10(popularity)) AS INTEGER) AS pop_bin, count(*) AS films, avg(vote_count) AS mean_vote_count
FROM catalogue WHERE vote_average IS NOT NULL AND popularity > 0 GROUP BY 1, 2
"""

CATALOGUE_SUMMARY_SQL = f"""
SELECT count(*) AS film_count, {S.exact_sum('revenue_musd')} AS total_revenue_musd, {S.exact_sum('budget_musd')} AS total_budget_musd,
       avg(revenue_musd) AS mean_revenue_musd, avg(budget_musd) AS mean_budget_musd, avg(profit) AS mean_profit_musd,
       avg(roi) AS mean_roi, avg(vote_average) AS mean_rating, avg(runtime) AS mean_runtime, avg(popularity) AS mean_popularity,
       median(vote_average) AS median_rating, CAST(min(year(release_date)) AS INTEGER) AS first_year,
       CAST(max(year(release_date)) AS INTEGER) AS last_year, min(vote_count) AS min_vote_count,
       count(*) FILTER (WHERE roi > 1) AS above_break_even
FROM (SELECT *, {S.profit()} AS profit, {_ROI} AS roi FROM catalogue)
"""

CORRELATIONS_SQL = """
SELECT CASE WHEN count(*) FILTER (WHERE popularity IS NOT NULL AND vote_average IS NOT NULL) >= 2
             AND var_pop(CASE WHEN vote_average IS NOT NULL THEN popularity END) > 0
             AND var_pop(CASE WHEN popularity IS NOT NULL THEN vote_average END) > 0
            THEN corr(popularity, vote_average) END AS corr_popularity_rating,
       count(*) FILTER (WHERE popularity IS NOT NULL AND vote_average IS NOT NULL) AS n_popularity_rating,
       CASE WHEN count(*) FILTER (WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL) >= 2
             AND var_pop(CASE WHEN revenue_musd IS NOT NULL THEN budget_musd END) > 0
             AND var_pop(CASE WHEN budget_musd IS NOT NULL THEN revenue_musd END) > 0
            THEN corr(budget_musd, revenue_musd) END AS corr_budget_revenue,
       count(*) FILTER (WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL) AS n_budget_revenue
FROM catalogue
"""

OUTLIER_FILMS_SQL = f"""
WITH f AS (SELECT id, title, CAST(year(release_date) AS INTEGER) AS release_year, {_ROI} AS roi FROM catalogue),
     g AS (SELECT *, count(*) OVER w AS n, avg(roi) OVER w AS m, stddev_pop(roi) OVER w AS sd
           FROM f WHERE roi IS NOT NULL AND release_year IS NOT NULL WINDOW w AS (PARTITION BY release_year))
SELECT release_year, id, title, roi, (roi - m) / sd AS z FROM g WHERE n >= 5 AND sd > 0 AND abs((roi - m) / sd) > 3
"""

FILM_LISTING_SQL = """
SELECT id, title, CAST(year(release_date) AS INTEGER) AS release_year, budget_musd, revenue_musd, vote_average
FROM catalogue ORDER BY revenue_musd DESC NULLS LAST, id
"""

DIRECTOR_TEAMS_SQL = f"""
WITH t AS (SELECT array_to_string(list_sort({S.names('director', trim='spaces')}), '|') AS team, revenue_musd FROM catalogue
           WHERE len({S.names('director', trim='spaces')}) > 0)
SELECT team, count(*) AS films, {S.exact_sum('revenue_musd')} AS total_revenue_musd,
       {S.exact_sum('revenue_musd')} / count(*) AS revenue_per_film
FROM t GROUP BY team ORDER BY total_revenue_musd DESC NULLS LAST, team LIMIT 10
"""

APPROX_REVENUE_DECILES_BY_GENRE_SQL = f"""
WITH g AS (SELECT unnest({S.names('genres')}) AS genre, revenue_musd FROM catalogue WHERE revenue_musd IS NOT NULL),
     l AS (SELECT genre, count(*) AS n, list_sort(list(revenue_musd)) AS v FROM g GROUP BY genre),
     q AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q)
SELECT genre, q::DOUBLE AS q, n, v[CAST(ceil(q::DOUBLE * n) AS BIGINT)] AS revenue_musd FROM l, q
"""
