"""Publishing freshly cleaned films into the catalogue, and the change report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.cleaning import CLEAN_MOVIES_SQL
from reelframe.schemas import CLEAN_SCHEMA


def _conform(df: DataFrame, like: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in like.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in like.columns])


def upsert_catalogue(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per id of either side: the fresh row whole when present, else the published one.

    Nothing is deleted, and running it again on its own output with the same
    fresh rows gives the same table.
    """
    fresh = _conform(fresh, published)
    kept = published.join(fresh.select("id"), "id", "left_anti")
    return kept.unionByName(fresh)


def _differing(a: str, b: str, columns: list[str]) -> Column:
    """Names of the columns in which two structs differ; null equals null."""
    return F.array_compact(F.array(*[F.when(~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")), F.lit(c)) for c in columns]))


def publish_history(versions: DataFrame) -> DataFrame:
    """The published versions that added or changed each film, with the differing columns.

    Each version of a film is compared with the one before that holds it.  Of
    several rows for a film in one version, that with the highest record_id counts.
    """
    others = [c for c in CLEAN_SCHEMA.fieldNames() if c != "id"]
    rows = versions.groupBy("id", "version").agg(F.max_by(F.struct("published_at", *others), "record_id").alias("n"))
    by_version = Window.partitionBy("id").orderBy("version")
    told = rows.select("*", F.lag("n").over(by_version).alias("p"), F.lag("version").over(by_version).alias("previous_version"))
    new = F.col("previous_version").isNull()
    changed = F.when(new, F.array().cast("array<string>")).otherwise(_differing("p", "n", others))
    return told.select(
        "id", "version", "n.published_at", F.when(new, "insert").otherwise("update").alias("change"), changed.alias("changed_columns"), "previous_version"
    ).where((F.col("change") == "insert") | (F.array_size("changed_columns") > 0))


def catalogue_changes(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """insert / update / same / only_published per id, with the differing columns."""
    fresh = _conform(fresh, published)
    others = [c for c in CLEAN_SCHEMA.fieldNames() if c != "id"]
    p = published.select("id", F.struct(*others).alias("p"), F.lit(True).alias("_in_p"))
    n = fresh.select("id", F.struct(*others).alias("n"), F.lit(True).alias("_in_n"))
    both = p.join(n, "id", "full_outer")
    diffs = _differing("p", "n", others)
    in_p = F.coalesce("_in_p", F.lit(False))
    in_n = F.coalesce("_in_n", F.lit(False))
    change = (
        F.when(in_n & ~in_p, "insert")
        .when(in_p & ~in_n, "only_published")
        .when(F.array_size(diffs) > 0, "update")
        .otherwise("same")
    )
    return both.select(
        "id",
        change.alias("change"),
        F.when(in_p & in_n, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        (F.col("n.vote_count") - F.col("p.vote_count")).alias("vote_count_delta"),
    )



# ------------------------------------------------- DuckDB reference queries
_COLS = ", ".join(chr(34) + c + chr(34) for c in CLEAN_SCHEMA.fieldNames())

PUBLISH_CATALOGUE_SQL = f"""
WITH fresh AS ({CLEAN_MOVIES_SQL})
SELECT {_COLS} FROM catalogue WHERE id NOT IN (SELECT id FROM fresh)
UNION ALL SELECT {_COLS} FROM fresh
"""

_OTHERS = [c for c in CLEAN_SCHEMA.fieldNames() if c != "id"]

CATALOGUE_CHANGES_SQL = f"""
WITH fresh AS ({CLEAN_MOVIES_SQL}),
     j AS (SELECT coalesce(p.id, n.id) AS id, p.id IS NOT NULL AS in_p, n.id IS NOT NULL AS in_n,
                  list_filter([{", ".join(f"CASE WHEN p.{chr(34)}{c}{chr(34)} IS DISTINCT FROM n.{chr(34)}{c}{chr(34)} THEN '{c}' END" for c in _OTHERS)}],
                              lambda x: x IS NOT NULL) AS diffs,
                  n.vote_count - p.vote_count AS vote_count_delta
           FROM catalogue p FULL OUTER JOIN fresh n ON p.id = n.id)
SELECT id,
       CASE WHEN in_n AND NOT in_p THEN 'insert' WHEN in_p AND NOT in_n THEN 'only_published'
            WHEN len(diffs) > 0 THEN 'update' ELSE 'same' END AS change,
       CASE WHEN in_p AND in_n THEN diffs ELSE []::VARCHAR[] END AS changed_columns,
       vote_count_delta
FROM j
"""

PUBLISH_HISTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id, version ORDER BY record_id DESC) AS pos FROM catalogue_versions),
     j AS (SELECT *, lag(version) OVER w AS previous_version, {", ".join(f'lag("{c}") OVER w AS "old_{c}"' for c in _OTHERS)}
           FROM r WHERE pos = 1 WINDOW w AS (PARTITION BY id ORDER BY version)),
     d AS (SELECT *, list_filter([{", ".join(f"""CASE WHEN "{c}" IS DISTINCT FROM "old_{c}" THEN '{c}' END""" for c in _OTHERS)}], lambda x: x IS NOT NULL) AS diffs FROM j)
SELECT id, version, published_at, CASE WHEN previous_version IS NULL THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN previous_version IS NULL THEN []::VARCHAR[] ELSE diffs END AS changed_columns, previous_version
FROM d WHERE previous_version IS NULL OR len(diffs) > 0
"""
