"""Versioned Parquet checkpoints whose previous version survives a failed write.

A checkpoint at `path` holds data versions in `path/v<id>/` and a small
commit log `path/_commits/` (a Parquet table with one row per completed
version).  A write first stores the new version, and only after that job
has committed appends the version to the log.  Readers take the newest
logged version, so a write that fails part-way leaves the old data as the
readable table.  Everything goes through Spark, so the same code works on
local disks, HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _commits_path(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def _new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version id, or None when nothing was committed."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(_commits_path(path))
        row = log.agg(F.max("version").alias("v")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["v"]


def exists(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None


def read_checkpoint(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest committed version of a checkpoint."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed checkpoint at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/v{version}")


def _commit(spark: SparkSession, path: str, version: str, rows: int | None) -> None:
    spark.createDataFrame([(version, None, rows)], _COMMIT_SCHEMA).withColumn(
        "committed_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(_commits_path(path))


def write_checkpoint(
    df: DataFrame, path: str, partition_by: list[str] | None = None, skip_if_empty: bool = False
) -> str | None:
    """Write df as a new version of the checkpoint at path; return the version.

    Types are kept as they are (nested and all-null columns included).  If
    the write fails, no version is logged and readers keep seeing the
    previous one.  With skip_if_empty, a version without rows is not
    committed (readers keep the previous version) and None is returned.
    """
    spark = df.sparkSession
    version = _new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    target = f"{path.rstrip('/')}/v{version}"
    writer.parquet(target)
    rows = spark.read.schema(df.schema).parquet(target).count()
    if skip_if_empty and rows == 0:
        return None
    _commit(spark, path, version, rows)
    return version


def write_checkpoint_set(frames: dict[str, DataFrame], path: str, parallel_jobs: int = 4) -> str:
    """Write several tables as one version (path/v<id>/<name>/), committed together.

    The writes are independent Spark jobs, submitted from up to
    parallel_jobs driver threads so that small tables do not leave the
    cluster idle; the version is committed only after every write succeeded.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        raise ValueError("no tables to write")
    version = _new_version()
    spark = next(iter(frames.values())).sparkSession

    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v{version}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        list(pool.map(write, frames.items()))
    _commit(spark, path, version, None)
    return version


def read_checkpoint_member(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of the newest committed set written by write_checkpoint_set."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed checkpoint at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v{version}/{name}")
