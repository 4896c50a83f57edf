"""Phrases whose words belong together, counted through a dictionary of text chunks.

Texts are cut where their own words say so (prefix-free parsing): three consecutive
words whose hash is a trigger end a chunk, which overlaps the next one by them.  The same text is cut
the same way wherever it stands, so repeated text becomes one dictionary entry
with a count, and phrases are counted inside the entries.  A phrase that begins in an
overlap belongs to the later chunk alone.  Phrases of three and four words are
only counted where all their word pairs may be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.stored import stored
from reelframe.llm.words import LOWER, mix, range_hashes, text_blocks, word_bounds, word_hashes

#: Words of a phrase at most; chunks overlap by one less.
LONGEST = 4
OVERLAP = LONGEST - 1

#: One in so many word positions is a trigger.
TRIGGER = 16

#: Bits of the filter of frequent word pairs.  Pairs that share a bit are only counted in vain.
FILTER_BITS = 1 << 27

#: Bytes that end a piece of text; no phrase reaches over them.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True

PHRASE_WORD = ~ENDS_PIECE
PHRASE_WORD[[*b" \t"]] = False


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[start:end] of all starts and ends, as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words laid end to end with one space behind each, and where each begins; the last place is the end."""
    places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    at = np.arange(places[-1]) + np.repeat(starts - places[:-1], ends - starts + 1)
    words = LOWER[data[np.minimum(at, len(data) - 1)]] if len(data) else data
    words[places[1:] - 1] = 0x20
    return words, places


def text_chunks(docs: DataFrame) -> DataFrame:
    """(lang, chunk, overlaps) of all texts; the last OVERLAP words of a chunk that overlaps belong to the next one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, cut_after=ENDS_PIECE):
            starts, ends, words = word_bounds(data, offsets, PHRASE_WORD)
            if not len(starts):
                continue
            text = np.searchsorted(words, np.arange(len(starts)), "right") - 1
            piece = np.cumsum(ENDS_PIECE[data])[starts] + text
            first = np.concatenate([[True], piece[1:] != piece[:-1]])
            hashes = word_hashes(data, starts, ends)
            trigger = np.zeros(len(starts), bool)
            at = np.arange(len(starts) - OVERLAP + 1)
            at = at[piece[at] == piece[at + OVERLAP - 1]]
            trigger[at] = range_hashes(hashes, at, at + OVERLAP) % np.uint64(TRIGGER) == 0
            begins = np.flatnonzero(first | trigger)
            until = np.append(begins[1:], len(starts))
            overlaps = np.append(~first[begins[1:]], False)
            spaced, places = _spaced(data, starts, ends)
            chunks = _slices(spaced, places[begins], places[until + OVERLAP * overlaps] - 1)
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(text[begins])), chunks.cast(pa.string()), pa.array(overlaps)], names=["lang", "chunk", "overlaps"])

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(cut, "lang string, chunk string, overlaps boolean")


def _pairs(part: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a block of chunks: its chunk, whether a phrase may begin there, and the hash of it and the next word, by language."""
    chunk = np.repeat(np.arange(len(part)), np.diff(words))
    owned = np.arange(len(starts)) < (words[1:] - OVERLAP * part.column("overlaps").to_numpy(False))[chunk]
    langs = part.column("lang").dictionary_encode()
    salt = np.array([hash_text(lang) for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    hashes = word_hashes(data, starts, ends)
    pair = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + salt[chunk[:-1]]) if len(hashes) else hashes
    return chunk, owned, pair


def hash_text(text: str) -> int:
    """A 64-bit hash of a short text that is the same in every process."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(word_hashes(data, np.zeros(1, np.int64), np.array([len(data)]))[0])


def _frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """A bit for each word pair that occurs often enough in its language, by its hash; of a fixed size at any number of pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, "chunk"):
            starts, ends, words = word_bounds(data, offsets, PHRASE_WORD)
            chunk, owned, pair = _pairs(part, data, starts, ends, words)
            at = np.flatnonzero(owned[:-1] & (chunk[1:] == chunk[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(pair[at].view(np.int64)), pa.array(part.column("n").to_numpy()[chunk[at]])], names=["pair", "n"])

    often = chunks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("pair").bitwiseAND(FILTER_BITS - 1)
    filled = often.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pair & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return bits.view(np.uint64)


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, a) of all phrases of one to LONGEST words that occur at least ``least`` times."""
    frequent = chunks.sparkSession.sparkContext.broadcast(_frequent_pairs(chunks, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for part, data, offsets in text_blocks(batches, "chunk"):
            starts, ends, words = word_bounds(data, offsets, PHRASE_WORD)
            chunk, owned, pair = _pairs(part, data, starts, ends, words)
            place = pair & np.uint64(FILTER_BITS - 1)
            goes_on = (chunk[1:] == chunk[:-1]) & ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
            at, found = np.flatnonzero(owned), []
            for length in range(1, LONGEST + 1):
                found.append((at, np.full(len(at), length, np.int8)))
                at = at[at + length < len(starts)]
                at = at[goes_on[at + length - 1]]
            at, length = (np.concatenate(c) for c in zip(*found))
            phrases = pa.table(
                {
                    "lang": part.column("lang").take(pa.array(chunk[at])),
                    "phrase": _slices(data, starts[at], ends[at + length - 1]),
                    "words": length,
                    "n": part.column("n").to_numpy()[chunk[at]],
                }
            )
            summed = phrases.group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
            yield from summed.rename_columns(["lang", "phrase", "words", "n"]).cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int8()), ("n", pa.int64())])).to_batches()

    counted = chunks.mapInArrow(count, "lang string, phrase string, words byte, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words keep together best.

    Takes (lang, text) rows and returns (lang, rank, phrase, a, l, r, n, score).  Upper-case A-Z
    count as lower-case; a piece of text ends at . , ; : ! ? and line ends,
    and its words are what spaces and tabs part.  ``a`` counts the phrase, ``l`` and ``r`` the two parts of
    its weakest cut, ``n`` all words of the language; score is 2,000,000 a / (l + r), rounded
    down.  Phrases that occur fewer than ``least`` times are left out, and so are those
    of whose occurrences ``inside`` percent or more lie in one longer phrase.  A null text is
    empty, a null language is ``und``; repeated rows count each time.
    """
    chunks = stored(text_chunks(docs).groupBy("lang", "chunk", "overlaps").agg(F.count("*").alias("n")), "phrase-chunks")
    length = F.char_length("chunk") - F.char_length(F.replace("chunk", F.lit(" "), F.lit(""))) + 1 - F.when(F.col("overlaps"), OVERLAP).otherwise(0)
    totals = chunks.groupBy("lang").agg(F.sum(length * F.col("n")).alias("n"))
    counts = stored(phrase_counts(chunks, least), "phrase-counts")
    phrases = counts.where("words > 1")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k")).withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("tail", F.substring("phrase", F.char_length("head") + 2, F.char_length("phrase")))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    longer = phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20, 0)")
    own = weakest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * inside))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
