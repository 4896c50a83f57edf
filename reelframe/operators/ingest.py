"""Logged responses to the typed raw film table.

Accepted responses (status 200, a JSON-object body whose integer id equals
the requested film id) are typed field by field against the raw schema;
unknown keys are ignored and missing keys become null.  One record per
film id is kept: the latest fetch (then the highest response id), chosen by
a mergeable max aggregation so a hot film collapses on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.payload import integer_field, is_object, parse_body, record_columns
from pyspark.sql import types as T

from reelframe.schemas import CAST_ENTRY, CREW_ENTRY, PAYLOAD_FIELDS, PAYLOAD_KEYS, RAW_COLUMNS


def is_film_record(v: str | Column) -> Column:
    """True when the variant is a film record for the requested id; never null."""
    return F.coalesce(is_object(v) & (integer_field(v, "$.id") == F.col("movie_id")), F.lit(False))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Status-200 rows whose body is a film record for the requested id, with its variant."""
    v = parse_body("body")
    return (
        responses.filter(F.col("http_status") == 200)
        .select("response_id", "movie_id", "fetched_at", v.alias("v"))
        .filter(is_film_record("v"))
    )


def parse_records(responses: DataFrame) -> DataFrame:
    """Every usable response as a raw record plus response_id and fetched_at."""
    return usable_responses(responses).select("response_id", "fetched_at", *record_columns("v"))


def latest_per_film(records: DataFrame) -> DataFrame:
    """One raw record per film id: the latest fetch, ties to the highest response id."""
    best = records.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in RAW_COLUMNS if c != "id"]), F.struct("fetched_at", "response_id")).alias("r")
    )
    return best.select(*[F.col("id") if c == "id" else F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])


def ingest_movies(responses: DataFrame) -> DataFrame:
    """Response log to the raw film table, one row per film id."""
    return latest_per_film(parse_records(responses))


def ingest_accepted(accepted: DataFrame) -> DataFrame:
    """Raw film table from responses already judged usable (see response_verdicts)."""
    v = parse_body("body")
    records = accepted.select("response_id", "fetched_at", *record_columns(v))
    return latest_per_film(records)


# ------------------------------------------------- DuckDB reference queries


def _duck_type(t: T.DataType) -> str:
    if isinstance(t, T.StructType):
        return "{" + ",".join(f'"{f.name}":{_duck_type(f.dataType)}' for f in t.fields) + "}"
    if isinstance(t, T.ArrayType):
        return "[" + _duck_type(t.elementType) + "]"
    names = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE", T.StringType: "VARCHAR", T.BooleanType: "BOOLEAN"}
    return '"' + names[type(t)] + '"'


_PAYLOAD_STRUCTURE = _duck_type(
    T.StructType(PAYLOAD_FIELDS + [T.StructField("credits", T.StructType([T.StructField("cast", T.ArrayType(CAST_ENTRY)), T.StructField("crew", T.ArrayType(CREW_ENTRY))]))])
)

# The raw table built from the api_responses view: usable responses, the
# latest per film, typed field by field, credits lifted (missing gives []).
INGEST_MOVIES_CTE = f"""
  SELECT {", ".join(f'j."{c}"' for c in PAYLOAD_KEYS)},
         coalesce(j.credits."cast", []) AS cast_raw, coalesce(j.credits.crew, []) AS crew_raw
  FROM (SELECT json_transform(body, '{_PAYLOAD_STRUCTURE}') AS j FROM (
          SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) AS pos
          FROM (SELECT DISTINCT * FROM api_responses)
          WHERE http_status = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false)
            AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(body, '$.id') AS BIGINT) = movie_id)
        WHERE pos = 1)
"""

INGEST_MOVIES_SQL = f"SELECT {", ".join(chr(34) + c + chr(34) for c in RAW_COLUMNS)} FROM ({INGEST_MOVIES_CTE})"
