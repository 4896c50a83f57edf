"""Schemas of the raw, payload and clean film tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Joins multi-valued names into one string in the published catalogue.
SEP = "|"

_PERSON_FIELDS = [
    T.StructField("adult", T.BooleanType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("known_for_department", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_name", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("profile_path", T.StringType()),
]

CAST_ENTRY = T.StructType(
    _PERSON_FIELDS
    + [
        T.StructField("cast_id", T.IntegerType()),
        T.StructField("character", T.StringType()),
        T.StructField("credit_id", T.StringType()),
        T.StructField("order", T.IntegerType()),
    ]
)

CREW_ENTRY = T.StructType(
    _PERSON_FIELDS
    + [
        T.StructField("credit_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job", T.StringType()),
    ]
)

COLLECTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
    ]
)

# The 26 record fields that a movie-details response carries at top level,
# in raw-table order.  The credits arrive nested under "credits".
PAYLOAD_FIELDS = [
    T.StructField("adult", T.BooleanType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("belongs_to_collection", COLLECTION),
    T.StructField("budget", T.LongType()),
    T.StructField("genres", T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))),
    T.StructField("homepage", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("origin_country", T.ArrayType(T.StringType())),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField(
        "production_companies",
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("logo_path", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("origin_country", T.StringType()),
                ]
            )
        ),
    ),
    T.StructField(
        "production_countries",
        T.ArrayType(T.StructType([T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())])),
    ),
    T.StructField("release_date", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.LongType()),
    T.StructField(
        "spoken_languages",
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("english_name", T.StringType()),
                    T.StructField("iso_639_1", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            )
        ),
    ),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
]

PAYLOAD_KEYS = [f.name for f in PAYLOAD_FIELDS]

RAW_SCHEMA = T.StructType(
    PAYLOAD_FIELDS
    + [
        T.StructField("cast_raw", T.ArrayType(CAST_ENTRY)),
        T.StructField("crew_raw", T.ArrayType(CREW_ENTRY)),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Published catalogue columns, in order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("genres", T.StringType()),
        T.StructField("belongs_to_collection", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("budget_musd", T.DoubleType()),
        T.StructField("revenue_musd", T.DoubleType()),
        T.StructField("production_companies", T.StringType()),
        T.StructField("production_countries", T.StringType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("overview", T.StringType()),
        T.StructField("spoken_languages", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("cast_size", T.IntegerType()),
        T.StructField("director", T.StringType()),
        T.StructField("crew_size", T.IntegerType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

ENRICHED_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField("profit_musd", T.DoubleType()), T.StructField("roi", T.DoubleType())]
)

# The response log of the fetcher: one row per HTTP attempt.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)
