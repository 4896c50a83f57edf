"""Language identification by Bayesian fusion of independent evidence.

Four kinds of evidence speak for a text's language: its letters, the language
its markup declares, the suffix of its address, and what else its host
publishes.  How far each can be trusted is learned by grouped aggregation over
all rows: declarations and suffixes from how often they agree with the text,
host priors from the languages of the host's other rows, smoothed towards its
domain and that towards the whole table.  A text that fits no known language,
or has no letters, gets the language ``und``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.llm.held import held
from reelframe.llm.stored import stored
from reelframe.llm.words import LOWER, SMALL_BLOCK, text_blocks

UNKNOWN = "und"

#: Hash buckets of letter trigrams.
BUCKETS = 1 << 15

#: Distinct texts of each language that the letter model is fitted on, about; a language with fewer gives all.
TRAINING_ROWS = 5000

#: Trigrams that count in full; a longer text is not more certain than this.
FULL_LENGTH = 60.0

#: Rows that a coarser prior counts for at each level of the host hierarchy.
PRIOR_ROWS = 20.0

_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = LOWER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes at every position; BUCKETS where they are blank or end another text."""
    low = np.concatenate([_LETTERS[data], np.full(2, 0x20, np.uint32)])
    three = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    found = (three * np.uint32(2654435761)) >> np.uint32(17)
    found[three == 0x202020] = BUCKETS
    ends = offsets[1:]
    for back in (1, 2):
        found[ends[ends >= back] - back] = BUCKETS
    return found


def fit_letters(labelled: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Log-probabilities of trigram buckets for each language of a (lang, text) table.

    About ``rows`` distinct texts of each language, chosen by their hash, are
    read, so that rare languages are known however large the table is; null
    languages and texts are left out.  ``und`` is the even distribution.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.approx_count_distinct(F.xxhash64("text")) / rows)).alias("every"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), "every") == 0).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, data, offsets in text_blocks(batches, size=SMALL_BLOCK):
            found = _trigrams(data, offsets)
            for lang, a, b in zip(part.column("lang").to_pylist(), offsets, offsets[1:]):
                totals[lang] = totals.get(lang, 0) + np.bincount(found[a:b], minlength=BUCKETS + 1)[:BUCKETS]
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], names=["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    seen: dict[str, np.ndarray] = {}
    for row in counts.collect():
        seen.setdefault(row.lang, np.zeros(BUCKETS))[row.bucket] = row.n
    model = {lang: np.log((n + 0.02) / (n.sum() + 0.02 * BUCKETS)).astype(np.float32) for lang, n in sorted(seen.items())}
    return model | {UNKNOWN: np.full(BUCKETS, -math.log(BUCKETS), np.float32)}


def letter_table(model: dict[str, np.ndarray]) -> np.ndarray:
    """The model as one row a bucket; the last one, for blanks, says nothing."""
    return np.vstack([np.stack([*model.values()], 1), np.zeros((1, len(model)), np.float32)])


def letter_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text, up to FULL_LENGTH trigrams, in each language of the table."""
    found = _trigrams(data, offsets)
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        sums[full] = np.add.reduceat(table[found], offsets[full], axis=0)
        counted = np.add.reduceat((found < BUCKETS).astype(np.float64), offsets[full])
        sums[full] *= np.minimum(1.0, FULL_LENGTH / np.maximum(counted, 1))[:, None]
    return sums


def text_evidence(df: DataFrame, model: dict[str, np.ndarray], column: str = "text", keep: bool = False) -> DataFrame:
    """Rows with ``letters``: for each language of the model, in order, the text's log-likelihood up to FULL_LENGTH trigrams.

    The text itself stays only if ``keep`` is set.
    """
    kept = df.drop("letters")
    table = df.sparkSession.sparkContext.broadcast(letter_table(model))
    names = [c for c in kept.columns if keep or c != column]

    fitted = uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters_of = held(("letters", fitted), lambda: table.value)
        for part, data, offsets in text_blocks(batches, column, SMALL_BLOCK):
            sums = letter_scores(data, offsets, letters_of)
            letters = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * len(model), pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), letters], names=[*names, "letters"])

    return kept.mapInArrow(score, T.StructType([*(kept.schema[c] for c in names), T.StructField("letters", T.ArrayType(T.DoubleType()))]))


def _best(scores: list[Column], names: list[str]) -> Column:
    """Language with the highest score; the first in order on a tie."""
    if len(names) == 1:
        return F.lit(names[0])
    return F.greatest(*(F.struct(s.alias("score"), F.lit(-i).alias("at"), F.lit(n).alias("lang")) for i, (s, n) in enumerate(zip(scores, names)))).lang


def identify(df: DataFrame, model: dict[str, np.ndarray], clues: tuple[str, ...] = (), levels: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_found`` and ``confidence`` (its posterior) to rows that hold ``letters``.

    ``clues`` are columns that name a language (a declaration, an address
    suffix), ``levels`` columns of the host hierarchy, widest first.  A null
    clue or level says nothing.  A text without letters is ``und``.
    """
    names = [*model]
    letters = [F.get("letters", F.lit(i)) for i in range(len(names))]
    rows = df.withColumn("_guess", _best(letters, names))
    tally = stored(rows.groupBy("_guess", *clues, *levels).agg(F.count("*").alias("_n")), "language-votes")
    overall = {r["_guess"]: r["n"] for r in tally.groupBy("_guess").agg(F.sum("_n").alias("n")).collect()}
    total = sum(overall.values())
    prior = [F.lit((overall.get(n, 0) + 0.5) / (total + 0.5 * len(names))) for n in names]
    scores = [*letters]
    for clue in clues:
        votes = tally.where(F.col(clue).isNotNull()).groupBy("_guess").agg(F.sum("_n").alias("n"), F.sum(F.when(F.col(clue) == F.col("_guess"), F.col("_n")).otherwise(0)).alias("same")).collect()
        right = {v["_guess"]: (v["same"] + 1) / (v["n"] + 2) for v in votes}
        for i, n in enumerate(names):
            trust = right.get(n, 0.5)
            said = F.when(F.col(clue) == n, math.log(trust)).otherwise(math.log((1 - trust) / max(1, len(names) - 2)))
            scores[i] = scores[i] + F.when(F.col(clue).isin(names), said).otherwise(0.0)
    for k, level in enumerate(levels):
        n_of = lambda i: f"_n{k}_{i}"
        votes = tally.where(F.col(level).isNotNull()).groupBy(level).agg(*(F.sum(F.when(F.col("_guess") == n, F.col("_n")).otherwise(0)).alias(n_of(i)) for i, n in enumerate(names)))
        rows = rows.join(votes, level, "left")
        others = [F.coalesce(F.col(n_of(i)) - (F.col("_guess") == n).cast("long"), F.lit(0)) for i, n in enumerate(names)]
        rows = rows.select("*", F.array(*((o + PRIOR_ROWS * p) for o, p in zip(others, prior))).alias(f"_prior{k}"))
        mass = F.aggregate(f"_prior{k}", F.lit(0.0), lambda a, x: a + x)
        rows = rows.withColumn(f"_mass{k}", mass)
        prior = [F.get(f"_prior{k}", F.lit(i)) / F.col(f"_mass{k}") for i in range(len(names))]
    scores = [s + F.log(p) for s, p in zip(scores, prior)]
    rows = rows.select("*", F.array(*scores).alias("_scores"))
    scores = [F.get("_scores", F.lit(i)) for i in range(len(names))]
    blank = F.forall("letters", lambda x: x == 0)
    top = F.array_max("_scores")
    rows = rows.withColumn("lang_found", F.when(blank, UNKNOWN).otherwise(_best(scores, names)))
    rows = rows.withColumn("confidence", F.when(blank, 0.0).otherwise(1 / F.aggregate("_scores", F.lit(0.0), lambda a, x: a + F.exp(x - top))))
    return rows.select(*df.columns, "lang_found", "confidence")


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&\w+;", " ")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every crawled page, with the evidence that spoke for it."""
    model = fit_letters(spark.read.parquet(f"{base_dir}/documents.parquet"))
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    clue = lambda found: F.when(found != "", F.lower(found))
    evidence = pages.select(
        "page_id",
        clue(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        clue(F.regexp_extract("url", r"^\w+://[^/:?#]*\.([a-z]{2})(?:[/:?#]|$)", 1)).alias("suffix"),
        clue(host).alias("host"),
        clue(F.substring_index(host, ".", -2)).alias("domain"),
        visible_text(F.col("html")).alias("text"),
    )
    found = identify(text_evidence(evidence, model), model, ("declared", "suffix"), ("domain", "host"))
    return found.select("page_id", "lang_found", F.round("confidence", 6).alias("confidence"), "declared", "suffix", "host")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents in a known language, unchanged; texts without letters and those that fit no language go.

    The letter model is fitted on the documents' own language labels; a
    document's source serves as its host.
    """
    model = fit_letters(docs)
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("source").alias("host"), "text")
    found = identify(text_evidence(rows, model, keep=True), model, levels=("host",))
    return found.where(F.col("lang_found") != UNKNOWN).select("row.*", "text").select(*docs.columns)
