"""From raw documents to training tokens, in stages that are written and read again.

Each stage takes (spark, docs, base_dir) and works on all that its predecessor
kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.llm import bpe, decontaminate, language, near_copies, passages
from reelframe.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without letters and in no known language go."""
    return language.keep_known_languages(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near-copies, the document with the smallest id stays."""
    return near_copies.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A passage that several documents share stays in the first of them only."""
    return passages.remove_repeated(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers, and the digest of what they decode to."""
    return bpe.encode_texts(docs, bpe.read_vocabulary(), digest="decoded_sha256").drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus")
    return docs
