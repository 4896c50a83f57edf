"""Film searches over the joined-name strings of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.names import split_names


def _has(col: str, text: str, exact: bool) -> Column:
    """Substring test on the whole joined string (so 'Action' matches
    'Live Action'), or with exact=True a whole-name match; null never matches."""
    if exact:
        return F.coalesce(F.array_contains(split_names(col, trim="none"), text), F.lit(False))
    return F.coalesce(F.col(col).contains(text), F.lit(False))


def search(
    films: DataFrame,
    genres: list[str] | None = None,
    cast: list[str] | None = None,
    director: list[str] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Films whose genres, cast and director strings contain every given name."""
    cond = F.lit(True)
    for col, names in (("genres", genres), ("cast", cast), ("director", director)):
        for name in names or []:
            cond = cond & _has(col, name, exact)
    return films.filter(cond)


def search_genres_actor(
    catalogue: DataFrame,
    genre_a: str = "Science Fiction",
    genre_b: str = "Action",
    actor: str = "Bruce Willis",
    exact: bool = False,
) -> DataFrame:
    """Films in both genres featuring the actor, best rated first."""
    return (
        search(catalogue, genres=[genre_a, genre_b], cast=[actor], exact=exact)
        .select("id", "title", "release_date", "genres", "vote_average", "vote_count", "cast")
        .orderBy(F.col("vote_average").desc_nulls_last(), "id")
    )


def search_actor_director(
    catalogue: DataFrame,
    actor: str = "Uma Thurman",
    director_name: str = "Quentin Tarantino",
    exact: bool = False,
) -> DataFrame:
    """Films with the actor directed by the director, shortest first."""
    return (
        search(catalogue, cast=[actor], director=[director_name], exact=exact)
        .select("id", "title", "release_date", "runtime", "vote_average", "director", "cast")
        .orderBy(F.col("runtime").asc_nulls_first(), "id")
    )


# DuckDB reference queries of the two preset searches.
SEARCH_GENRES_ACTOR_SQL = """
SELECT id, title, release_date, genres, vote_average, vote_count, "cast" FROM catalogue
WHERE contains(genres, 'Science Fiction') AND contains(genres, 'Action') AND contains("cast", 'Bruce Willis')
ORDER BY vote_average DESC NULLS LAST, id
"""

SEARCH_ACTOR_DIRECTOR_SQL = """
SELECT id, title, release_date, runtime, vote_average, director, "cast" FROM catalogue
WHERE contains("cast", 'Uma Thurman') AND contains(director, 'Quentin Tarantino')
ORDER BY runtime ASC NULLS FIRST, id
"""
