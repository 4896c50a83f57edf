"""Exact money arithmetic, gap ranks, the KPI board and the searches."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.functions import money
from reelframe.operators import enrich, rankings, search, summaries


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0, 32.0), (0.0, 0.0), (-2.5, 1.0), (1.13, 0.0)], "r double, b double")
    out = df.select(money.roi("r", "b").alias("roi"), money.profit_musd("r", "b").alias("p")).collect()
    assert [o.roi for o in out] == [0.0313, None, -2.5, None]
    assert [o.p for o in out] == [-31.0, 0.0, -3.5, 1.13]
    dollars = spark.createDataFrame([(5_000,), (-5_000,), (4_999,), (1_234_567_895_000,)], "d bigint")
    assert [r[0] for r in dollars.select(money.dollars_to_musd("d")).collect()] == [0.01, -0.01, 0.0, 1234567.9]
    means = spark.createDataFrame([("a", 0.125), ("a", 0.125), ("b", 1.0), ("b", 2.0), ("b", 2.0), ("c", None)], "k string, x double")
    got = dict(means.groupBy("k").agg(money.exact_mean("x", 2)).collect())
    assert got == {"a": 0.13, "b": 1.67, "c": None}


def _films(spark, values):
    rows = [(i + 1, f"t{i}", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, title string, release_date date, m double")


def test_gap_ranks_and_cut(spark):
    films = _films(spark, [9.0, 8.0, 8.0, 7.0, 7.0, 7.0, None])
    out = rankings.rank_top_n(films, "m", n=5).orderBy("rank", "id").collect()
    assert [r["rank"] for r in out] == [1, 2, 2, 4, 4]
    assert [r.id for r in out] == [1, 2, 3, 4, 5]
    asc = rankings.rank_top_n(films, "m", descending=False, n=2).collect()
    assert sorted(r["rank"] for r in asc) == [1, 1]


def test_kpi_board_matches_single_rankings(spark, sf001):
    from reelframe.sources import tables

    cat = tables.catalogue(spark, sf001)
    board = rankings.kpi_board(cat).toPandas()
    films = enrich.enrich(cat)
    for r in rankings.KPI_RANKINGS:
        single = rankings.rank_top_n(films, r.metric, r.descending, where=F.expr(r.where) if r.where else None).toPandas()
        part = board[board.kpi == r.name].sort_values(["rank", "id"])
        assert list(part["rank"]) == list(single.sort_values(["rank", "id"])["rank"])
        assert list(part["value"]) == list(single.sort_values(["rank", "id"])["value"])


def test_substring_and_exact_search(spark):
    cat = spark.createDataFrame(
        [(1, "Live Action|Science Fiction", "Bruce Willis", "X"), (2, "Action|Science Fiction", "Bruce Willis|Y", "X"), (3, None, None, None)],
        "id bigint, genres string, cast string, director string",
    )
    loose = {r.id for r in search.search(cat, genres=["Action", "Science Fiction"], cast=["Bruce Willis"]).collect()}
    exact = {r.id for r in search.search(cat, genres=["Action", "Science Fiction"], cast=["Bruce Willis"], exact=True).collect()}
    assert loose == {1, 2} and exact == {2}


def _cat(spark, rows):
    schema = (
        "id bigint, title string, release_date date, genres string, belongs_to_collection string, budget_musd double, "
        "revenue_musd double, vote_count bigint, vote_average double, popularity double, director string, cast string, runtime bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_median_and_zero_filled(spark):
    rows = [
        (1, "a", None, "Drama", "C", 1.0, 1.0, 10, 5.0, 1.0, "D1|D2", "A", 90),
        (2, "b", None, "Drama", "C", 1.0, 2.0, 10, 5.0, 1.0, "D1", "A", 90),
        (3, "c", None, "Drama", "C", 1.0, 3.0, 10, 5.0, 1.0, "", "A", 90),
        (4, "d", None, "Drama", "C", 1.0, 4.0, 10, 5.0, 1.0, None, "A", 90),
        (5, "e", None, "Drama", " ", None, 100.0, 10, None, None, None, None, None),
        (6, "f", None, "Drama", None, None, None, 10, None, None, None, None, None),
    ]
    cat = _cat(spark, rows)
    fs = {r.type: r for r in summaries.franchise_vs_standalone(cat).collect()}
    assert fs["Franchise"].median_roi == 2.0 and fs["Franchise"].movie_count == 4
    assert fs["Standalone"].mean_revenue_musd == 100.0
    from reelframe.operators import charts

    zf = {r.type: r for r in charts.franchise_zero_filled(cat).collect()}
    assert zf["Standalone"].mean_revenue_musd == 50.0 and zf["Franchise"].movie_count == 4
    empty = charts.franchise_zero_filled(cat.limit(0)).collect()
    assert sorted((r.type, r.movie_count, r.mean_rating) for r in empty) == [("Franchise", 0, 0.0), ("Standalone", 0, 0.0)]
    lead = {r.director_name: r for r in summaries.director_leaderboard(cat).collect()}
    assert lead["D1"].total_revenue_musd == 3.0 and lead["D2"].total_revenue_musd == 1.0
    teams = {r.team: r.films for r in summaries.director_teams(cat).collect()}
    assert teams == {"D1|D2": 1, "D1": 1}


def test_charts_on_degenerate_input(spark):
    from reelframe.operators import charts

    rows = [(i, "t", None, "Drama", None, 5.0, float(i), 0, 5.0, 1.0, None, None, 90) for i in range(1, 4)]
    cat = _cat(spark, rows)
    assert charts.revenue_budget_trend(cat).count() == 0
    pts = charts.revenue_budget_points(cat).collect()
    assert all(p.year_scaled is None and p.release_year is None for p in pts)
    bub = charts.popularity_rating_points(cat).collect()
    assert all(b.bubble_size == 40.0 and b.budget_scaled == 0.0 for b in bub)
    assert summaries.correlations(cat).first().corr_budget_revenue is None
    for fn in (charts.revenue_budget_points, charts.roi_by_genre, charts.popularity_rating_points, charts.yearly_trends):
        assert fn(cat.limit(0)).count() == 0
    assert summaries.catalogue_summary(cat.limit(0)).first().film_count == 0
