"""Near-duplicate texts: a Jaccard join on word shingles by chosen paths.

Each text becomes the set of its shingles (five consecutive words).  Texts with
equal sets form one class at once.  The rest is found by recursive splitting:
at every node of a tree, a few of a set's min-hash coordinates are drawn, the
same for all sets of the node, and the set goes on to one child for each drawn
coordinate, named by its value.  Similar sets share children, others part ways
after a few levels.  In nodes with few sets, every set is held against all others by
one-bit sketches, and close ones are kept for comparison; in larger
ones, sets close to the node's first set stay
together, and the others are split further, unless nearly all have come together
elsewhere by then: the few others are held against all sets of the node.
The whole is repeated until pairs at the threshold are met with the wanted recall.  Every comparison is exact, on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.groups import sorted_groups
from reelframe.llm.keyfilter import part_by_keys
from reelframe.llm.stored import discard, stored
from reelframe.llm.words import SMALL_BLOCK, mix, shingles, text_blocks, word_bounds, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999

#: Min-hash coordinates of a set.
COORDINATES = 96

#: Coordinates drawn at a node are such that sets of this similarity keep one child in common on average.
DRAWN_FOR = 0.7

#: Levels that a node is split by at a time, and how often at most.
LEVELS = 4
ROUNDS = 3

#: Sets in a node that are compared without further splitting.
SMALL_NODE = 24

#: Estimated similarities to a node's first set: from the lower one on a set
#: stays with it, up to the higher one it is split off as well, so that a
#: similar pair is never parted between the two.
STAYS, LEAVES = 0.55, 0.8

#: Shingles and sets that one comparison block holds, about.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 1500

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = (_SEEDS | np.uint64(1))[:, None]


def _minhashes(own: np.ndarray) -> np.ndarray:
    """Lowest value of each coordinate's hash over a set, a few thousand shingles at a time."""
    return np.min([(own[i : i + 4096] * _FACTORS).min(1) for i in range(0, len(own), 4096)], axis=0)


def _set_id(own: np.ndarray) -> int | None:
    return int(mix(own).sum() >> np.uint64(1)) if len(own) else None


def shingle_sets(docs: DataFrame, key: str) -> DataFrame:
    """(key, set_id, n_shingles, minhashes) of every text; texts without words have set_id null."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, size=SMALL_BLOCK):
            starts, ends, words = word_bounds(data, offsets)
            grams, bounds = shingles(word_hashes(data, starts, ends), words, SHINGLE_WORDS)
            sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
            ids = [_set_id(own) for own in sets]
            low = [_minhashes(own).tobytes() if len(own) else None for own in sets]
            columns = [part.column(key), pa.array(ids, pa.int64()), pa.array([len(own) for own in sets], pa.int32()), pa.array(low, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "set_id", "n_shingles", "minhashes"])

    return docs.select(key, "text").mapInArrow(build, f"`{key}` {dict(docs.dtypes)[key]}, set_id long, n_shingles int, minhashes binary")


def _with_shingles(rows: DataFrame) -> DataFrame:
    """The sorted distinct shingles of each row's text, in place of the text; rows whose set_id is not theirs go."""
    names = [c for c in rows.columns if c != "text"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, size=SMALL_BLOCK):
            starts, ends, words = word_bounds(data, offsets)
            grams, bounds = shingles(word_hashes(data, starts, ends), words, SHINGLE_WORDS)
            sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
            same = pa.array([_set_id(own) for own in sets], pa.int64())
            rows = pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array([own.tobytes() for own in sets], pa.binary())], names=[*names, "shingles"])
            yield rows.filter(pc.fill_null(pc.equal(same, part.column("set_id")), False))

    return rows.mapInArrow(build, ", ".join([*(f"`{c}` {t}" for c, t in rows.dtypes if c != "text"), "shingles binary"]))


def _runs(recall: float) -> int:
    """Repetitions after which a pair at the threshold has met with the wanted probability."""
    met, mean = 1.0, SIMILARITY / DRAWN_FOR
    for _ in range(LEVELS):
        met = 1 - math.exp(-mean * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _coordinates(part: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("minhashes").to_pylist()), np.uint64).reshape(-1, COORDINATES)


def _sketches(sets: DataFrame) -> DataFrame:
    """(set_id, a, b) of (set_id, minhashes) rows: a and b hold one bit of each of 128 coordinates' hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                low = _coordinates(part)
                bits = (mix(np.concatenate([low, low[:, : 128 - COORDINATES] + np.uint64(1)], 1)) & np.uint64(1)).astype(np.uint8)
                a, b = np.packbits(bits, axis=1).view(np.int64).T
                yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.array(a), pa.array(b)], names=["set_id", "a", "b"])

    return sets.select("set_id", "minhashes").mapInArrow(sketch, "set_id long, a long, b long")


def _split(nodes: DataFrame) -> DataFrame:
    """(set_id, node): children, LEVELS further down, of (set_id, node, minhashes) rows."""
    limit = np.uint64(int(2**64 / (DRAWN_FOR * COORDINATES)))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                low = _coordinates(part)
                row, node = np.arange(len(part)), part.column("node").to_numpy().astype(np.uint64)
                for _ in range(LEVELS):
                    at, drawn = np.nonzero(mix(node[:, None] ^ _SEEDS) < limit)
                    row, node = row[at], mix(node[at] * np.uint64(0x9E3779B97F4A7C15) + (low[row[at], drawn] ^ _SEEDS[drawn]))
                yield pa.RecordBatch.from_arrays([part.column("set_id").take(pa.array(row)), pa.array(node.astype(np.int64))], names=["set_id", "node"])

    return nodes.select("set_id", "node", "minhashes").mapInArrow(descend, "set_id long, node long")


def _one_of_each_set(sets: DataFrame) -> DataFrame:
    """The rows with one for each set_id; only those of repeated sets are moved."""
    repeated = sets.groupBy("set_id").count().where("count > 1")
    doubtful, single = part_by_keys(sets, repeated, "set_id")
    return single.unionByName(doubtful.dropDuplicates(["set_id"]))


def _fewer_links(met: DataFrame) -> DataFrame:
    """(id, hub) rows that join the same sets: all hubs of a set are linked to the lowest of them, and so is the set.

    Sets that are alike have many hubs, but mostly the same lowest one.
    """
    hubs = met.groupBy("id").agg(F.collect_set("hub").alias("hubs")).withColumn("hub", F.array_min("hubs"))
    return hubs.select(F.explode(F.array_union("hubs", F.array("id"))).alias("id"), "hub").distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    """(id, hub) links of (set_id, hub) pairs, for the hub as well."""
    return pairs.select(F.col("set_id").alias("id"), "hub").unionByName(pairs.select(F.col("hub").alias("id"), "hub"))


def _alike(a: Column, b: Column) -> Column:
    """Estimated similarity of a row's set to one with this sketch."""
    return 1 - (F.bit_count(F.col("a").bitwiseXOR(a)) + F.bit_count(F.col("b").bitwiseXOR(b))) / 64


def _still_open(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """(set_id, node, hubs): what is left to do in nodes, of (set_id, node, a, b) rows, after sets were joined into groups.

    Sets of one group need not meet again.  Where all but a few sets of a node
    are in one group, every set is held against those few, and close ones are its hubs.
    Rows of other nodes, which are to be split further, have no hubs but null.
    """
    node = Window.partitionBy("node")
    rows = nodes.join(groups.select(F.col("id").alias("set_id"), "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    rows = rows.withColumn("stray", F.col("root") != F.mode("root", True).over(node))
    rows = rows.withColumn("strays", F.count_if("stray").over(node)).where("strays > 0")
    few = F.col("strays") < SMALL_NODE
    strays = F.collect_list(F.when(few & F.col("stray"), F.struct("set_id", "a", "b"))).over(node)
    hubs = F.filter(strays, lambda o: (o.set_id != F.col("set_id")) & (_alike(o.a, o.b) >= STAYS))
    return rows.select("set_id", "node", F.when(few, F.transform(hubs, lambda o: o.set_id)).alias("hubs")).where("hubs is null or size(hubs) > 0")


def _meeting_sets(sets: DataFrame, recall: float) -> tuple[DataFrame, list[DataFrame]]:
    """(id, hub) rows: sets that share a hub are close by their sketches, or hard to part, and are to be compared.

    A hub is a set itself, such as the first one of a node.
    The second part are the stored tables that the rows are read from.
    """
    roots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(_runs(recall))), lambda r: F.xxhash64(r)))
    open_nodes = _one_of_each_set(sets).select("set_id", "minhashes", roots.alias("node"))
    whole, in_order = Window.partitionBy("node"), Window.partitionBy("node").orderBy("set_id")
    first = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.collect_list(F.struct("set_id", "a", "b")).over(in_order.rowsBetween(1 - SMALL_NODE, -1))
    close = F.filter(before, lambda o: _alike(o.a, o.b) >= STAYS)
    # A set that is close to a later one of these is linked through that one.
    onward = lambda o, i: F.exists(F.slice("close", i + 2, F.lit(SMALL_NODE)), lambda p: 1 - (F.bit_count(p.a.bitwiseXOR(o.a)) + F.bit_count(p.b.bitwiseXOR(o.b))) / 64 >= STAYS)
    small = F.col("n") <= SMALL_NODE
    met, tables = [], []
    for left in reversed(range(ROUNDS)):
        # Most nodes hold one set; sketches are sent only to the others.
        shared = stored(_split(open_nodes).withColumn("n", F.count("*").over(whole)).where("n > 1"), "near-copies-shared")
        shared_sets = part_by_keys(sets, shared, "set_id")[0]
        tables.append(shared)
        shared = shared.join(_sketches(shared_sets).dropDuplicates(["set_id"]), "set_id")
        nodes = shared.select("set_id", "node", "n", "a", "b", F.first("set_id").over(first).alias("first"), _alike(F.first("a").over(first), F.first("b").over(first)).alias("alike"), close.alias("close"))
        nodes = nodes.where(~small | (F.size("close") > 0)).withColumn("close", F.when(small, F.transform(F.filter("close", lambda o, i: ~onward(o, i)), lambda o: o.set_id)))
        nodes = stored(nodes, "near-copies-nodes")
        tables.append(nodes)
        pairs = nodes.where(small).select("set_id", F.explode("close").alias("hub"))
        met.append(_both_ways(pairs))
        met.append(nodes.where(~small & ((F.col("alike") >= STAYS) | F.lit(not left))).select(F.col("set_id").alias("id"), F.col("first").alias("hub")))
        large = nodes.where(~small & (F.col("alike") < LEAVES)).select("set_id", "node", "a", "b")
        if left and not large.isEmpty():
            groups = components(_fewer_links(_fewer_links(reduce(DataFrame.unionByName, met))), "near-copies-groups")
            large = stored(_still_open(large, groups), "near-copies-open")
            discard(*tables)
            tables = [large]
            pairs = large.select("set_id", F.explode("hubs").alias("hub"))
            met = [groups.withColumnRenamed("root", "hub"), _both_ways(pairs)]
            large = large.where("hubs is null").select("set_id", "node")
        if not left or large.isEmpty():
            return _fewer_links(_fewer_links(reduce(DataFrame.unionByName, met))), tables
        open_nodes = large.join(part_by_keys(sets, large, "set_id")[0].dropDuplicates(["set_id"]), "set_id")


def components(links: DataFrame, name: str) -> DataFrame:
    """(id, root) for every id in (id, hub) links: the smallest id of its connected group.

    Each round sends the smallest root through the hubs and then follows
    roots of roots, so a chain shrinks by more than half; it ends at the fixed point.
    """
    links = stored(links.select("id", "hub").distinct(), f"{name}-links")
    roots, last = links.groupBy("id").agg(F.min("id").alias("root")), None
    while True:
        by_hub = links.join(roots, "id").groupBy("hub").agg(F.min("root").alias("low"))
        by_id = links.join(by_hub, "hub").groupBy("id").agg(F.min("low").alias("low"))
        moved = roots.join(by_id, "id")
        taken = moved.groupBy(F.col("root").alias("id")).agg(F.min("low").alias("next"))
        lowest = F.least("low", "next")
        lower = stored(moved.join(taken, "id", "left").select("id", lowest.alias("root"), (lowest < F.col("root")).alias("moved")), f"{name}-roots")
        if last is not None:
            discard(last)
        last = lower
        if lower.where("moved").isEmpty():
            discard(links)
            return lower.select("id", "root")
        further = lower.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = lower.select("id", "root").join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root"))


def _compare(batch: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For sets of one group: links of each (in documents), and the smallest set_id it reaches over links.

    ``side`` 0 and 1 mark two blocks, of which only pairs across are compared; -1 a whole block.
    """
    ids, sizes, side = batch["set_id"], batch["n_shingles"].astype(np.float64), batch["side"]
    owner = np.repeat(np.arange(len(ids)), batch["n_shingles"])
    grams, column, seen = np.unique(np.frombuffer(b"".join(batch["shingles"]), np.uint64), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, min(4096, 4_000_000 // len(ids)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(ids), width), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    near, links = np.zeros(common.shape, bool), np.zeros(len(ids))
    slabs = [slice(first, first + 128) for first in range(0, len(ids), 128)]
    for rows in slabs:
        near[rows] = common[rows] >= threshold * (sizes[rows, None] + sizes - common[rows]) - 1e-6
        near[rows] &= (side[rows, None] != side) | (side[rows, None] < 0)
    np.fill_diagonal(near, False)
    for rows in slabs:
        links[rows] = near[rows] @ batch["copies"].astype(np.float64)
    root = ids.copy()
    while True:
        low = np.minimum(root, np.concatenate([np.where(near[rows], root, np.iinfo(np.int64).max).min(1) for rows in slabs]))
        if (low == root).all():
            return links.astype(np.int64), root
        root = low


def near_copies(docs: DataFrame, key: str, threshold: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(key, class_id, n_links) for every row of docs.

    Rows are in one class if a chain of links joins them, a link being a
    shingle similarity of at least the threshold; class_id is the smallest key
    in it.  n_links counts the other rows that a row is linked to.  A repeated row
    counts as a copy.  A text
    without words is null in set and forms a class of its own with no links;
    a text of fewer than five words is one shingle.
    """
    full = stored(shingle_sets(docs, key), "near-copies-sets")
    sets = full.where("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"), F.min(key).alias("first"), F.first("n_shingles").alias("n_shingles"))
    met, nodes = _meeting_sets(full.where("set_id is not null").select("set_id", "minhashes"), recall)
    groups = components(met, "near-copies-met").select(F.col("id").alias("set_id"), F.col("root").alias("near"))
    met_sets = stored(groups.join(sets, "set_id"), "near-copies-candidates")
    discard(*nodes)

    blocks_of = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).cast("int")
    firsts = met_sets.withColumnRenamed("first", key)
    rows = _with_shingles(firsts.join(part_by_keys(docs.select(key, "text"), firsts, key)[0], key).drop(key))
    shapes = met_sets.groupBy("near").agg(blocks_of.alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.explode(F.transform(others, lambda o: F.struct(F.least(own, o).alias("a"), F.greatest(own, o).alias("b"), F.when(own == o, -1).when(own < o, 0).otherwise(1).alias("side"))))
    dealt = rows.join(shapes, "near").select("*", pairs.alias("p")).select("set_id", "copies", "n_shingles", "shingles", "near", "p.*")
    dealt = dealt.repartition("near", "a", "b").sortWithinPartitions("near", "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["near", "a", "b"]):
            if len(group["set_id"]) > 1:
                links, root = _compare(group, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(group["set_id"]), pa.array(links), pa.array(root)], names=["set_id", "links", "root"])

    found = stored(dealt.mapInArrow(compare, "set_id long, links long, root long"), "near-copies-found")
    discard(met_sets)
    linked = found.where("links > 0")
    edges = linked.select(F.col("set_id").alias("id"), F.col("root").alias("hub")).unionByName(linked.select(F.col("root").alias("id"), F.col("root").alias("hub")))
    classes = components(edges, "near-copies-classes").select(F.col("id").alias("set_id"), F.col("root"))
    counts = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = sets.join(classes, "set_id", "left").join(counts, "set_id", "left").select("set_id", "copies", "first", F.coalesce("root", "set_id").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    lowest = named.groupBy("root").agg(F.min("first").alias("class_id"))
    by_set = named.join(lowest, "root").select("set_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return full.select(key, "set_id").join(by_set, "set_id", "left").select(key, F.coalesce("class_id", F.col(key)).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), "doc_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies, unchanged: the one with the smallest doc_id.

    Rows without a doc_id stay as they are; rows that share one stay or go together.
    """
    named = docs.where("doc_id is not null")
    classes = near_copies(named.select("doc_id", "text"), "doc_id")
    gone = stored(classes.where("class_id != doc_id").select("doc_id"), "near-copies-gone")
    doubtful, kept = part_by_keys(docs, gone, "doc_id")
    return kept.unionByName(doubtful.join(gone, "doc_id", "left_anti").select(*docs.columns))
