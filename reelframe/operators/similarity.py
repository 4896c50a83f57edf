"""Near-duplicate titles and films with overlapping casts.

similar_films is an exact set-similarity join.  Instead of pairing every
two films that share an actor (quadratic in the busiest actor's films),
it uses prefix filtering: names are ordered globally from rarest to most
common, and a film only indexes the first |s| - o + 1 names of its set,
where o is the smallest overlap a qualifying pair can have
(max(min_shared, ceil(threshold * |s|))).  Any two sets with that overlap
share a name inside both prefixes, so every qualifying pair is found,
while common names (ordered last) rarely enter a prefix.  Candidates are
then verified exactly on the full sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import sqltext as S
from reelframe.functions.names import split_names
from reelframe.functions.text import normalized_title


# Any character that Python's str.split() does not treat as white space.
_NOT_PY_SPACE = "[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def duplicate_titles(catalogue: DataFrame) -> DataFrame:
    """Films sharing a normalised title and release year with another film."""
    # A normalised title is empty exactly when the title holds only white
    # space as Python defines it; testing that in the JVM first keeps the
    # filter from being evaluated through the Python function a second time.
    films = (
        catalogue.filter(F.col("release_date").isNotNull() & F.col("title").rlike(_NOT_PY_SPACE))
        .select(
            "id",
            "title",
            F.coalesce(normalized_title("title"), F.lit("")).alias("norm_title"),
            F.year("release_date").alias("release_year"),
        )
    )
    groups = (
        films.groupBy("norm_title", "release_year")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return films.join(groups, ["norm_title", "release_year"]).select(
        "id", "title", "norm_title", "release_year", "group_size"
    )


def similar_films(
    catalogue: DataFrame, names_col: str = "cast", threshold: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Pairs (id_a < id_b) sharing at least min_shared names with Jaccard >= threshold."""
    sets = catalogue.select("id", split_names(names_col, trim="ws").alias("names")).filter(F.array_size("names") > 0)
    tokens = sets.select("id", F.explode("names").alias("name"))
    freq = tokens.groupBy("name").agg(F.count(F.lit(1)).alias("freq"))
    ordered = (
        tokens.join(freq, "name")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("freq", "name"))).alias("ordered"))
    )
    size = F.array_size("ordered")
    need = F.greatest(F.lit(min_shared), F.ceil(F.lit(threshold) * size - F.lit(1e-9)).cast("int"))
    prefix_len = size - need + 1
    prefixes = ordered.filter(prefix_len >= 1).select(
        "id", size.alias("size"), F.explode(F.slice("ordered", 1, prefix_len)).alias("tok")
    ).select("id", "size", F.col("tok.name").alias("name"))
    a = prefixes.alias("a")
    b = prefixes.alias("b")
    candidates = (
        a.join(b, (F.col("a.name") == F.col("b.name")) & (F.col("a.id") < F.col("b.id")))
        .filter(
            (F.col("b.size") >= F.lit(threshold) * F.col("a.size") - 1e-9)
            & (F.col("a.size") >= F.lit(threshold) * F.col("b.size") - 1e-9)
        )
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
    sa = sets.select(F.col("id").alias("id_a"), F.col("names").alias("na"))
    sb = sets.select(F.col("id").alias("id_b"), F.col("names").alias("nb"))
    shared = F.array_size(F.array_intersect("na", "nb"))
    union = F.array_size("na") + F.array_size("nb") - shared
    return (
        candidates.join(sa, "id_a")
        .join(sb, "id_b")
        .select("id_a", "id_b", shared.cast("int").alias("shared"), (shared / union).alias("jaccard"))
        .filter((F.col("shared") >= min_shared) & (F.col("jaccard") >= threshold))
    )



# DuckDB reference query of similar_films() over the catalogue's cast column:
# every pair of films compared directly, which is fine at test scale.
SIMILAR_MOVIES_SQL = f"""
WITH s AS (SELECT id, {S.names('"cast"')} AS names FROM catalogue WHERE len({S.names('"cast"')}) > 0),
     p AS (SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.names, b.names)) AS shared,
                  len(a.names) + len(b.names) - len(list_intersect(a.names, b.names)) AS total
           FROM s a JOIN s b ON a.id < b.id)
SELECT id_a, id_b, CAST(shared AS INTEGER) AS shared, shared / total AS jaccard FROM p WHERE shared >= 2 AND shared / total >= 0.5
"""
