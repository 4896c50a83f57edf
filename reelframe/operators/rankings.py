"""Top-n rankings of films, alone or many at once in one pass.

A ranking keeps films with a non-null metric, takes the best n and gives
each rank = 1 + the number of qualifying films strictly better, so ties
share a rank and leave gaps.  Only n rows per ranking ever leave a map
task: the single ranking uses Spark's take-ordered plan, and the board of
many rankings uses a window group limit applied before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions import sqltext as S
from reelframe.operators.enrich import enrich

RANK_OUTPUT = ["rank", "id", "title", "release_date", "value"]


@dataclass(frozen=True)
class Ranking:
    """One ranking: a metric column, its direction and an optional filter."""

    name: str
    metric: str
    descending: bool = True
    where: str | None = None


# The ten rankings of the KPI board.
KPI_RANKINGS = [
    Ranking("top_revenue", "revenue_musd"),
    Ranking("top_budget", "budget_musd"),
    Ranking("top_profit", "profit_musd"),
    Ranking("bottom_profit", "profit_musd", descending=False),
    Ranking("top_roi", "roi", where="budget_musd >= 10"),
    Ranking("bottom_roi", "roi", descending=False, where="budget_musd >= 10"),
    Ranking("most_voted", "vote_count"),
    Ranking("top_rated", "vote_average", where="vote_count >= 10"),
    Ranking("bottom_rated", "vote_average", descending=False, where="vote_count >= 10"),
    Ranking("most_popular", "popularity"),
]

METRICS = ["budget_musd", "revenue_musd", "profit_musd", "roi", "vote_count", "vote_average", "popularity", "runtime"]


def rank_top_n(
    films: DataFrame,
    metric: str,
    descending: bool = True,
    n: int = 5,
    min_votes: int | None = None,
    min_budget: float | None = None,
    where: Column | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """The best n films by one metric with gap ranks; ties at the cut go to lower ids.

    films must carry the metric column (use enrich() for profit and roi).
    """
    value = F.col(metric).cast("double")
    cond = value.isNotNull()
    if min_votes is not None:
        cond = cond & (F.col("vote_count") >= min_votes)
    if min_budget is not None:
        cond = cond & (F.col("budget_musd") >= min_budget)
    if where is not None:
        cond = cond & where
    order_value = value.desc() if descending else value.asc()
    extra = extra or []
    top = (
        films.filter(cond)
        .select("id", "title", "release_date", value.alias("value"), *extra)
        .orderBy(order_value, F.col("id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("value").desc() if descending else F.col("value").asc())
    return top.select(F.rank().over(w).alias("rank"), "id", "title", "release_date", "value", *extra)


def kpi_board(catalogue: DataFrame, rankings: list[Ranking] = KPI_RANKINGS, n: int = 5) -> DataFrame:
    """Many rankings over one scan: each film row fans out to one row per
    ranking it qualifies for, then a per-ranking window keeps the best n."""
    films = enrich(catalogue).select(
        "id", "title", "release_date", *sorted({r.metric for r in rankings}), "budget_musd", "vote_count"
    )
    entries = []
    for r in rankings:
        value = F.col(r.metric).cast("double")
        cond = value.isNotNull()
        if r.where:
            cond = cond & F.expr(r.where)
        key = -value if r.descending else value
        entries.append(
            F.when(cond, F.struct(F.lit(r.name).alias("kpi"), value.alias("value"), key.alias("sort_key")))
        )
    fanned = films.select(
        "id", "title", "release_date", F.explode(F.array_compact(F.array(*entries))).alias("e")
    ).select("e.kpi", "id", "title", "release_date", "e.value", "e.sort_key")
    w_cut = Window.partitionBy("kpi").orderBy("sort_key", "id")
    w_rank = Window.partitionBy("kpi").orderBy("sort_key")
    return (
        fanned.withColumn("_pos", F.row_number().over(w_cut))
        .filter(F.col("_pos") <= n)
        .withColumn("rank", F.rank().over(w_rank))
        .select("kpi", F.col("rank").cast("int").alias("rank"), "id", "title", "release_date", "value")
    )


# ------------------------------------------------- DuckDB reference queries
# Ties at the cut go to the lower id, as in the operators.


def _ranking_sql(metric: str, descending: bool = True, where: str | None = None, n: int = 5, label: str | None = None) -> str:
    direction = "DESC" if descending else "ASC"
    cond = f"{metric} IS NOT NULL" + (f" AND {where}" if where else "")
    kpi = f"'{label}' AS kpi, " if label else ""
    return (
        f"SELECT {kpi}CAST(rank() OVER (ORDER BY value {direction}) AS INTEGER) AS rank, id, title, release_date, value FROM ("
        f"SELECT id, title, release_date, CAST({metric} AS DOUBLE) AS value FROM films WHERE {cond} "
        f"ORDER BY value {direction}, id LIMIT {n})"
    )


_FILMS = f"WITH films AS (SELECT *, {S.profit()} AS profit_musd, {S.roi()} AS roi FROM catalogue) "

KPI_BOARD_SQL = _FILMS + " UNION ALL ".join(
    f"({_ranking_sql(r.metric, r.descending, r.where, label=r.name)})" for r in KPI_RANKINGS
)

RANK_TOP_N_SQL = _FILMS + _ranking_sql("revenue_musd")

TOP_ROI_SQL = _FILMS + _ranking_sql("roi", where="budget_musd >= 10")

TOP_RATED_MIN_VOTES_SQL = (
    "SELECT CAST(rank() OVER (ORDER BY vote_average DESC) AS INTEGER) AS rank, id, title, release_date, vote_average, vote_count "
    "FROM (SELECT * FROM catalogue WHERE vote_count >= 100 AND vote_average IS NOT NULL ORDER BY vote_average DESC, id LIMIT 5)"
)
