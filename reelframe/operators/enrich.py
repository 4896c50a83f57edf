"""Profit and return on investment: the enriched catalogue every analysis reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import money
from reelframe.functions import sqltext as S
from reelframe.functions.names import is_blank_spaces, is_blank_ws

FRANCHISE = "Franchise"
STANDALONE = "Standalone"


def profit_col() -> Column:
    return money.profit_musd("revenue_musd", "budget_musd")


def roi_col() -> Column:
    return money.roi("revenue_musd", "budget_musd")


def enrich(catalogue: DataFrame) -> DataFrame:
    """Add profit_musd (2 places) and roi (4 places) to every catalogue row."""
    return catalogue.withColumns({"profit_musd": profit_col(), "roi": roi_col()})


def franchise_type(collection: str = "belongs_to_collection", any_white_space: bool = False) -> Column:
    """'Franchise' when the collection name is present and not blank, else 'Standalone'."""
    blank = is_blank_ws(collection) if any_white_space else is_blank_spaces(collection)
    return F.when(blank, F.lit(STANDALONE)).otherwise(F.lit(FRANCHISE))


# DuckDB reference query for enrich(): the catalogue view plus profit and roi.
ENRICH_PROFIT_ROI_SQL = f"SELECT *, {S.profit()} AS profit_musd, {S.roi()} AS roi FROM catalogue"
