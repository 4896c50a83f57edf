"""Results stay whole and exact when one key holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.operators import cleaning, summaries
from reelframe.schemas import RAW_SCHEMA
from test_cleaning import _raw_row


def test_hot_film_id_in_raw_rows(spark):
    # made-up raw rows: film 1 is fetched 300 times with growing vote counts
    hot = [_raw_row(id=1, vote_count=v, popularity=float(v)) for v in range(300)]
    others = [_raw_row(id=i, vote_count=5) for i in range(2, 602)]
    raw = spark.createDataFrame(hot + others, RAW_SCHEMA).repartition(8)
    clean = cleaning.clean_records(raw)
    assert clean.count() == 601
    assert clean.filter("id = 1").first().vote_count == 299


def test_hot_actor_in_leaderboard(spark):
    rows = [(i, f"t{i}", "Star|Extra" if i % 3 == 0 else f"Actor{i}", 1.0, 7.0) for i in range(900)]
    cat = spark.createDataFrame(rows, "id bigint, title string, cast string, revenue_musd double, vote_average double")
    lead = {r.name: r for r in summaries.actor_leaderboard(cat.repartition(8)).collect()}
    assert lead["Star"].films == 300 and lead["Star"].total_revenue_musd == 300.0
    assert len(lead) == 2 + 600
    top = summaries.top_cast_per_genre(cat.withColumn("genres", F.lit("Drama")))
    ranks = {r.name: r["rank"] for r in top.collect()}
    # Star and Extra share rank 1; every one-film actor ties at rank 3 and is kept
    assert ranks["Star"] == ranks["Extra"] == 1 and len(ranks) == 602 and set(ranks.values()) == {1, 3}
