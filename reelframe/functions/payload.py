"""JSON response bodies as Spark variants.

A body is parsed once with try_parse_json (strict JSON, independent of white
space and key order) and fields are read with try_variant_get, so one field
of the wrong type nulls only that field instead of the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.schemas import CAST_ENTRY, CREW_ENTRY, PAYLOAD_FIELDS

# Expected JSON kind of every known top-level key of a film record.
KNOWN_KINDS = {
    "adult": "boolean",
    "backdrop_path": "string",
    "belongs_to_collection": "object",
    "budget": "number",
    "genres": "array",
    "homepage": "string",
    "id": "number",
    "imdb_id": "string",
    "origin_country": "array",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "number",
    "poster_path": "string",
    "production_companies": "array",
    "production_countries": "array",
    "release_date": "string",
    "revenue": "number",
    "runtime": "number",
    "spoken_languages": "array",
    "status": "string",
    "tagline": "string",
    "title": "string",
    "video": "boolean",
    "vote_average": "number",
    "vote_count": "number",
    "credits": "object",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: str | Column) -> Column:
    """Variant of the body, or null unless it is exactly one valid JSON value.

    The parser stops at the end of the first value.  Inside an object that
    goes on after the body, anything behind that value is an error or leaves
    other members than the two expected ones.  Repeated keys are invalid.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"body":'), _col(body), F.lit(',"end of body":true}')))
    members = F.try_variant_get(framed, "$", "map<string,variant>")
    whole = (F.size(members) == 2) & F.map_contains_key(members, "end of body")
    return F.when(whole, F.try_variant_get(framed, "$.body", "variant"))


def top_level(v: str | Column) -> Column:
    """The top-level members of a JSON object as map<string, variant>; null otherwise."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def is_object(v: str | Column) -> Column:
    """True when the variant is one JSON object."""
    return F.coalesce(top_level(v).isNotNull(), F.lit(False))


def json_kind(value: str | Column) -> Column:
    """JSON kind of a variant value: object, array, string, boolean, null or number."""
    s = F.schema_of_variant(_col(value))
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def integer_field(v: str | Column, path: str) -> Column:
    """The field as bigint only when it is a JSON integer; else null."""
    field = F.try_variant_get(_col(v), path, "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def string_field(v: str | Column, path: str) -> Column:
    """The field only when it is a JSON string; else null."""
    field = F.try_variant_get(_col(v), path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def number_field(v: str | Column, path: str) -> Column:
    """The field as double only when it is a JSON number; else null."""
    field = F.try_variant_get(_col(v), path, "variant")
    kind = F.schema_of_variant(field)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(field, "$", "double"))


def typed_field(v: str | Column, path: str, dtype: T.DataType) -> Column:
    return F.try_variant_get(_col(v), path, dtype.simpleString())


def record_columns(v: str | Column) -> list[Column]:
    """The 28 raw-table columns read from a film-record variant.

    Credits are lifted from credits.cast and credits.crew; a missing or null
    credits member gives empty arrays.
    """
    v = _col(v)
    cols = []
    for f in PAYLOAD_FIELDS:
        if isinstance(f.dataType, T.LongType):
            # numbers written as text (e.g. budget "1200") are still read
            c = F.coalesce(F.try_variant_get(v, f"$.{f.name}", "bigint"), F.lit(None).cast("bigint"))
        else:
            c = typed_field(v, f"$.{f.name}", f.dataType)
        cols.append(c.alias(f.name))
    cast_t = T.ArrayType(CAST_ENTRY).simpleString()
    crew_t = T.ArrayType(CREW_ENTRY).simpleString()
    cols.append(F.coalesce(F.try_variant_get(v, "$.credits.cast", cast_t), F.array().cast(cast_t)).alias("cast_raw"))
    cols.append(F.coalesce(F.try_variant_get(v, "$.credits.crew", crew_t), F.array().cast(crew_t)).alias("crew_raw"))
    return cols
