"""Run a streaming aggregation into an append-only changelog table.

Streaming aggregations run in update mode: each micro-batch emits only the
groups whose value changed.  foreachBatch appends those rows, tagged with
the batch id, to a Parquet changelog.  The current value of a group is its
row from the highest batch id, so replaying a batch after a failure only
writes identical rows again.  Progress (offsets and state) lives in the
checkpoint location, so a restarted query resumes where it stopped without
losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.schemas import RESPONSE_SCHEMA

BATCH = "_batch"


def response_stream(spark: SparkSession, folder: str, file_glob: str = "api_responses*", max_files_per_trigger: int | None = None) -> DataFrame:
    """The response log read as a stream: all Parquet files, and folders of part files, that match in a folder."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def run_to_changelog(updates: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None):
    """Start the update-mode query writing to the changelog; with available_now
    it processes everything present and stops, and this call waits for it."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("append").parquet(sink_path)

    # An empty typed file first, so the changelog is readable before any group changes.
    spark = updates.sparkSession
    spark.createDataFrame([], updates.schema.add(BATCH, "long")).write.mode("append").parquet(sink_path)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_values(spark: SparkSession, sink_path: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row of every key in a changelog."""
    log = spark.read.parquet(sink_path) if schema is None else spark.read.schema(schema).parquet(sink_path)
    value_cols = [c for c in log.columns if c not in keys and c != BATCH]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
