"""Read the project's tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.schemas import CLEAN_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA, RESPONSE_SCHEMA

_SCHEMAS = {
    "movies_raw": RAW_SCHEMA,
    "catalogue": CLEAN_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "fetch_requests": REQUEST_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, with the fixed schema when one is known.

    A fixed schema keeps types stable when a file is empty or all-null, and
    skips schema inference on large folders.
    """
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def movies_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies_raw")


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalogue")


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def fetch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_requests")
