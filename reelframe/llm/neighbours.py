"""Nearest vectors by cosine, found by counting hash collisions around each query.

Every vector is projected on a number of random lines, and each line's values
are kept in order.  A query opens a window around its own value on every line;
vectors that lie in many of its windows are near it.  Vectors over the collision threshold are compared exactly, in
double precision.  All windows are widened (virtual rehashing: nothing is hashed again)
until they are so wide that any vector nearer than the best ones found would
have been among the compared ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.groups import sorted_groups

#: Lines; share of them on which a vector must meet the query.
LINES = 80
THRESHOLD = 0.7

#: Half width of the first windows and the factor that widens them, for unit vectors.
WIDTH = 0.5
WIDEN = 1.15

#: Windows are wide enough at this multiple of the distance to the last vector wanted: one as near
#: as that lies in 77% of them on average, so that it hardly ever stays below the threshold.
SAFE_WIDTH = 1.2

#: Vectors and queries that are compared in one group.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        places = (vectors @ self.lines).T
        self.order = np.argsort(places, axis=1).astype(np.int32)
        self.places = np.take_along_axis(places, self.order, 1)

    def near(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the compared vectors, with the ``wanted`` nearest among them."""
        centre = query @ self.lines
        met = np.zeros(len(self.vectors), np.int64)
        score = np.full(len(self.vectors), -np.inf)
        middle = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre)])
        low, high, width = middle, middle, WIDTH
        while True:
            down = [np.searchsorted(p, c - width) for p, c in zip(self.places, centre)]
            up = [np.searchsorted(p, c + width, "right") for p, c in zip(self.places, centre)]
            new = [o[a:b] for o, a, b in zip(self.order, down, low)] + [o[a:b] for o, a, b in zip(self.order, high, up)]
            met += np.bincount(np.concatenate(new), minlength=len(met))
            low, high = down, up
            over = np.flatnonzero((met >= THRESHOLD * LINES) & np.isneginf(score))
            score[over] = (self.vectors[over] * query).sum(1)
            found = np.flatnonzero(score > -np.inf)
            if len(found) == len(met):
                return found, score
            if len(found) >= wanted:
                last = np.partition(score[found], -wanted)[-wanted]
                if width >= SAFE_WIDTH * np.sqrt(max(0.0, 2 - 2 * last)):
                    return found, score[found]
            width *= WIDEN


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest other vectors of each query, by cosine.

    Both tables hold (vec_id, embedding).  Vectors that are null, zero, of
    another length than most or hold a null or a non-finite number take no
    part.  Ties go to the smaller vec_id.
    """
    usable = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    vectors, queries = usable(vectors), usable(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size = lengths[0]["n"] if lengths else 0
    vectors, queries = vectors.where(F.size("embedding") == size), queries.where(F.size("embedding") == size)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    deal = lambda df, own, n, other, m, asked: df.select(F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other), F.lit(asked).alias("asked"), "vec_id", "embedding")
    rows = deal(vectors, "shard", shards, "block", blocks, 0).unionByName(deal(queries, "block", blocks, "shard", shards, 1))
    rows = rows.repartition(shards * blocks, "shard", "block").sortWithinPartitions("shard", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard", "block"]):
            asked = group["asked"] == 1
            given = np.array(group["embedding"], np.float64)
            if asked.all() or not asked.any():
                continue
            index, ids = CollisionIndex(_unit(given[~asked])), group["vec_id"][~asked]
            out = []
            for query_id, query in zip(group["vec_id"][asked], _unit(given[asked])):
                found, score = index.near(query, k + 1)
                found, score = found[ids[found] != query_id], score[ids[found] != query_id]
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), query_id), ids[found][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth embedding, among all."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
