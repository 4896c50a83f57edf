"""Per-name views of the joined-name columns: genre membership and friends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import sqltext as S
from reelframe.functions.names import split_names


def genre_list(col: str = "genres") -> Column:
    """Distinct genre names of a film, trimmed of white space, empties dropped."""
    return split_names(col, trim="ws", distinct=True)


def genre_membership(catalogue: DataFrame) -> DataFrame:
    """One row per (film id, genre)."""
    return catalogue.select("id", F.explode(genre_list()).alias("genre"))


def pairs_in_sorted(arr: Column) -> Column:
    """All (a, b) with a < b from an array sorted by code point and distinct."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.array_size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )


# DuckDB reference query of genre_membership().
GENRE_MEMBERSHIP_SQL = f"SELECT DISTINCT id, unnest({S.names('genres')}) AS genre FROM catalogue"
