"""Passages that several documents share, found with a sparse suffix array.

Of all word positions only minimisers are kept: those whose next words hash
lowest among their neighbours.  They depend on the words alone, so two copies
of a passage keep the same ones.  The suffixes that begin there are sorted, by a hash of
their first words, and compared with their neighbours: equal ones from different
documents are a match.  Any shared passage holds a match near its beginning.  So
matches are extended to the left, by the suffixes of all words shortly before
one, which are sorted and compared in the same way by as many words as a passage
has at least.  Overlapping ones are joined, which extends them to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.keyfilter import part_by_keys
from reelframe.llm.stored import discard, stored
from reelframe.llm.words import SMALL_BLOCK, range_hashes, shingles, text_blocks, word_bounds, word_hashes

#: Words that a passage has at least.
PASSAGE_WORDS = 50

#: Words whose hash decides on a minimiser, and how many neighbours it is the lowest of.
DECIDING_WORDS = 8
NEIGHBOURS = 16

#: First words by which these suffixes are compared; a passage holds them after any first minimiser.
ORDER_WORDS = PASSAGE_WORDS - NEIGHBOURS - 2


def _minimisers(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Kept positions, in order, of texts whose word hashes lie end to end."""
    if len(hashes) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    grams, bounds = shingles(hashes, words, DECIDING_WORDS)
    if len(grams) < NEIGHBOURS:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, NEIGHBOURS).argmin(1) + np.arange(len(grams) - NEIGHBOURS + 1)
    inside = np.zeros(len(grams) + 1, np.int64)
    counts = np.diff(bounds)
    long = counts >= NEIGHBOURS
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - NEIGHBOURS + 1, -1)
    kept = np.unique(lowest[np.cumsum(inside)[: len(lowest)] > 0])
    text = np.searchsorted(bounds, kept, "right") - 1
    at = kept - bounds[text] + words[text]
    return at[at + ORDER_WORDS <= words[text + 1]]


def suffix_marks(docs: DataFrame, key: str) -> DataFrame:
    """(key, word, order_key) of every kept suffix: the word it begins at and the hash of its first words."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, size=SMALL_BLOCK):
            starts, ends, words = word_bounds(data, offsets)
            hashes = word_hashes(data, starts, ends)
            at = _minimisers(hashes, words)
            text = np.searchsorted(words, at, "right") - 1
            keys = range_hashes(hashes, at, at + ORDER_WORDS)
            yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(text)), pa.array((at - words[text]).astype(np.int32)), pa.array(keys.astype(np.int64))], names=[key, "word", "order_key"])

    return docs.select(key, "text").mapInArrow(mark, f"`{key}` {dict(docs.dtypes)[key]}, word int, order_key long")


def passage_marks(matched: DataFrame, key: str) -> DataFrame:
    """(key, word, order_key) of every suffix that begins less than NEIGHBOURS words before one of the text's ``hits``.

    The order key is the hash of its first PASSAGE_WORDS words; shorter suffixes are left out.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, size=SMALL_BLOCK):
            starts, ends, words = word_bounds(data, offsets)
            hits = part.column("hits")
            first = np.repeat(words[:-1], hits.value_lengths().to_numpy())
            at = hits.flatten().to_numpy() + first
            near = np.zeros(len(starts), bool)
            for back in range(NEIGHBOURS):
                near[(at - back)[at - back >= first]] = True
            at = np.flatnonzero(near)
            text = np.searchsorted(words, at, "right") - 1
            whole = at + PASSAGE_WORDS <= words[text + 1]
            at, text = at[whole], text[whole]
            keys = range_hashes(word_hashes(data, starts, ends), at, at + PASSAGE_WORDS)
            yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(text)), pa.array((at - words[text]).astype(np.int32)), pa.array(keys.astype(np.int64))], names=[key, "word", "order_key"])

    return matched.select(key, "text", "hits").mapInArrow(mark, f"`{key}` {dict(matched.dtypes)[key]}, word int, order_key long")


def _shared_runs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by order key and document: whether neighbours of another document have the same key, and the first of these documents."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    first = docs[starts]
    return np.repeat(first != docs[starts + lengths - 1], lengths), np.repeat(first, lengths)


def _undecided(shared: np.ndarray, first: np.ndarray, docs: np.ndarray, begun: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Which rows of a range need the other ranges: to find any second document, or one before the range's first.

    ``edge`` marks runs that may go on in another range, ``begun`` those that may begin in one.
    """
    return edge & (~shared | (begun & (docs == first)))


def _in_several(marks: DataFrame, key: str) -> DataFrame:
    """Marks (key, word) of the suffixes that several documents have; ``first`` is below key if an earlier document has it too.

    The suffixes are sorted into ranges, in which equal ones are neighbours.  A very
    common one takes up several ranges.  So the outer runs of a range, at most two order
    keys, are summed up over all ranges.  Only the marks of one document in each
    are looked up there; a range itself decides on all others.
    """
    kind = dict(marks.dtypes)[key]
    in_order = marks.select(key, "word", "order_key").repartitionByRange("order_key", key).sortWithinPartitions("order_key", key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, outer = [], True
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("order_key").to_numpy()
            if held and held[0].column("order_key")[0].as_py() == keys[-1]:
                held.append(batch)
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if held or last:
                yield from matched([*held, batch.slice(0, last)], outer, False)
                outer = False
            held = [batch.slice(last)]
        if held:
            yield from matched(held, True, True)

    def matched(parts: list[pa.RecordBatch], first_open: bool, last_open: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        keys, docs = rows.column("order_key").to_numpy(), rows.column(key).to_numpy()
        shared, first = _shared_runs(keys, docs)
        begun = first_open & (keys == keys[0])
        edge = begun | (last_open & (keys == keys[-1]))
        undecided = _undecided(shared, first, docs, begun, edge)
        kept = np.flatnonzero(shared | edge)
        found = rows.take(pa.array(kept)).append_column("first", pa.array(first[kept]).cast(rows.schema.field(key).type))
        yield from found.append_column("edge", pa.array(edge[kept])).append_column("undecided", pa.array(undecided[kept])).to_batches()

    found = stored(in_order.mapInArrow(compare, f"`{key}` {kind}, word int, order_key long, first {kind}, edge boolean, undecided boolean"), "passage-matches")
    edges = found.where("edge").groupBy("order_key").agg(F.min(key).alias("first"), F.max(key).alias("last")).where("first != last").drop("last")
    outer = found.where("undecided").drop("first").join(F.broadcast(edges), "order_key")
    return found.where("not undecided").select(key, "word", "first").unionByName(outer.select(key, "word", "first"))


def shared_passages(docs: DataFrame, key: str) -> DataFrame:
    """(key, first_word, end_word, later) of each passage that a document shares with another one.

    Words are counted from 0, end_word lies behind the passage.  ``later`` says
    that a document with a smaller key has the passage too.  Keys must be
    unique and not null; null and short texts share nothing.
    """
    sparse = stored(suffix_marks(docs, key), "passage-marks")
    hits = _in_several(sparse, key).groupBy(key).agg(F.collect_list("word").alias("hits"))
    discard(sparse)
    hits = stored(hits, "passage-hits")
    marks = stored(passage_marks(part_by_keys(docs.select(key, "text"), hits, key)[0].join(hits, key), key), "passage-starts")
    discard(hits)
    matches = _in_several(marks, key)
    discard(marks)
    found = matches.select(key, "word", (F.col("first") < F.col(key)).alias("later"))
    in_order = Window.partitionBy(key, "later").orderBy("word")
    begins = F.coalesce(F.col("word") - F.lag("word").over(in_order) > PASSAGE_WORDS, F.lit(True))
    joined = found.withColumn("begins", begins).withColumn("passage", F.count_if("begins").over(in_order))
    return joined.groupBy(key, "later", "passage").agg(F.min("word").alias("first_word"), (F.max("word") + PASSAGE_WORDS).alias("end_word")).select(key, "first_word", "end_word", "later")


def cut_words(docs: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Documents without the words of their (key, first_word, end_word) spans; documents that were nothing else go."""
    names = docs.columns
    free = max(names, key=len) + "_cuts"
    cuts = spans.groupBy(key).agg(F.collect_list(F.struct("first_word", "end_word")).alias(free))
    touched, whole = part_by_keys(docs, spans, key)
    rows = touched.join(cuts, key)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, size=SMALL_BLOCK):
            starts, ends, words = word_bounds(data, offsets)
            texts = part.column("text").to_pylist()
            raw = data.tobytes()
            for i, cuts in enumerate(part.column(free).to_pylist()):
                if cuts:
                    kept, at = [], offsets[i]
                    for a, b in sorted((c["first_word"], min(c["end_word"], words[i + 1] - words[i])) for c in cuts if c["first_word"] < words[i + 1] - words[i]):
                        kept.append(raw[at : max(at, starts[words[i] + a])])
                        at = max(at, ends[words[i] + b - 1])
                    texts[i] = (b"".join(kept) + raw[at : offsets[i + 1]]).decode()
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else part.column(n) for n in names], names=names)

    left = rows.select(*names, free).mapInArrow(cut, docs.schema)
    blank = F.trim(F.regexp_replace("text", r"[\s\p{Punct}]+", "")) == ""
    return left.where(~blank).unionByName(whole).unionByName(touched.join(cuts, key, "left_anti").select(*names))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its passages of 50 words and more that other documents hold too, and how many words they make."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = shared_passages(docs, "doc_id").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word", "later"))).alias("passages"))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    further = lambda done, p: F.struct((done.n + F.greatest(F.lit(0), p.end_word - F.greatest(done.end, p.first_word))).alias("n"), F.greatest(done.end, p.end_word).alias("end"))
    length = lambda spans: F.aggregate(spans, none, further, lambda done: done.n.cast("long"))
    counted = found.select("doc_id", "passages", length(F.col("passages")).alias("n_repeated"), length(F.filter("passages", lambda p: p.later)).alias("n_removable"))
    return docs.select("doc_id").join(counted, "doc_id", "left").select(
        "doc_id", F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"), F.coalesce("n_removable", F.lit(0)).alias("n_removable"), F.coalesce("passages", F.array()).alias("passages")
    )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Documents with each shared passage left only in the one with the smallest doc_id; n_chars follows the text.

    Rows without a doc_id stay as they are; a document that was nothing but
    such passages goes.
    """
    named = docs.where("doc_id is not null")
    spans = stored(shared_passages(named.select("doc_id", "text"), "doc_id").where("later"), "passage-spans")
    left = cut_words(named, spans, "doc_id")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))
    return left.unionByName(docs.where("doc_id is null"))
