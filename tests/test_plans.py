"""Physical plans: no Python outside the fetcher, top-k without a full sort, pruned scans."""

from __future__ import annotations

from reelframe.operators import cleaning, rankings, summaries
from reelframe.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    plan = _plan(cleaning.clean_records(tables.movies_raw(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rankings_use_bounded_top_k(spark, sf001):
    cat = tables.catalogue(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(rankings.rank_top_n(cat, "revenue_musd"))
    board = _plan(rankings.kpi_board(cat))
    assert "WindowGroupLimit" in board and "Python" not in board


def test_scan_reads_only_needed_columns(spark, sf001):
    df = summaries.release_calendar(tables.catalogue(spark, sf001))
    plan = _plan(df)
    read = plan[plan.index("ReadSchema"):].split("\n")[0] if "ReadSchema" in plan else ""
    assert "cast" not in read and "overview" not in read
