"""Toxic texts by a counterfactual-regularised classifier.

A logistic regression on which words a text holds, and which word beginnings it
repeats, as insults are inflected in many languages.  For every labelled text
that mentions an identity group, the same text with another group's term, and
with none, should score alike: the difference is part of the loss.  So a group's
name cannot become evidence, however unevenly the labels are spread over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.words import text_blocks, word_bounds, word_hashes

#: Terms that name groups of people.
IDENTITY_TERMS = (
    "women men woman man girls boys black white asian african european american arab latino hispanic indigenous "
    "muslim muslims christian christians jewish jews hindu buddhist atheist catholic gay lesbian bisexual transgender trans queer "
    "straight immigrant immigrants refugee refugees disabled deaf blind elderly old young femmes hommes noirs blancs musulmans juifs "
    "frauen männer schwarze muslime juden christen mujeres hombres negros blancos musulmanes judíos cristianos"
).split()

#: Labelled texts that the model is fitted on, about; all others only receive scores.
TRAINING_ROWS = 20_000

#: Words that the model may use, at most, and training texts that a word must be in.
FEATURES = 4096
LEAST_TEXTS = 5

#: Bytes of a word's beginning, and the share of a text's words that must have it in common for levels 2 and 3.
STEM_BYTES = 6
DENSE = (0.01, 0.025)

#: Weight of the plain penalty and of the counterfactual one.
RIDGE = 1e-4
COUNTERFACTUAL = 10.0

CUT = 0.7


def _hashes(raw: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(r) for r in raw])
    return word_hashes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(r) for r in raw], ends).astype(np.int64) & ~3


def _names_groups(features: np.ndarray) -> np.ndarray:
    """Which features an identity term gives: as a word, or at any higher level by its beginning."""
    terms = [t.encode() for t in IDENTITY_TERMS]
    beginnings = [t[:STEM_BYTES] for t in terms if len(t) > STEM_BYTES]
    return np.where(features & 3 == 0, np.isin(features & ~3, _hashes(terms)), np.isin(features & ~3, _hashes(beginnings)))


def _features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, distinct and in order.

    A feature is a hash whose last two bits are a level: 0 for a word that
    occurs, 1 for a beginning that two words or more have, 2 and 3 for one that
    makes up a larger share of the text.  With ``known``, a table over the next
    16 bits, features that it rules out may be left out.
    """
    starts, ends, words = word_bounds(data, offsets)
    long = np.flatnonzero(ends - starts > STEM_BYTES)
    hashes = word_hashes(data, np.append(starts, starts[long]), np.append(ends, starts[long] + STEM_BYTES)).astype(np.int64) & ~3
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    text = np.append(text, text[long])
    level = np.append(np.zeros(len(starts), np.int64), np.ones(len(long), np.int64))
    if known is not None:
        kept = np.flatnonzero(known[hashes >> 2 & 0xFFFF])
        hashes, text, level = hashes[kept], text[kept], level[kept]
    order = np.lexsort((hashes, level, text))
    hashes, text, level = hashes[order], text[order], level[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]) | (level[1:] != level[:-1])
    at = np.flatnonzero(first)
    times = np.diff(np.append(at, len(hashes)))
    hashes, text, level = hashes[at], text[at], level[at]
    share = times / np.maximum(1, np.diff(words))[text]
    often = (level == 1) & (times > 1)
    parts = [(text[m], hashes[m] | n) for n, m in enumerate((level == 0, often, often & (share >= DENSE[0]), often & (share >= DENSE[1])))]
    text, found = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((found, text))
    return text[order], found[order]


def text_features(df: DataFrame) -> DataFrame:
    """``words``: the sorted features of each text, in place of the text."""
    names = [c for c in df.columns if c != "text"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            text, found = _features(data, offsets)
            bounds = np.searchsorted(text, np.arange(len(part) + 1))
            held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), held], names=[*names, "words"])

    return df.mapInArrow(collect, ", ".join([*(f"`{c}` {t}" for c, t in df.dtypes if c != "text"), "words array<long>"]))


def _train(features: list[np.ndarray], toxic: np.ndarray, size: int, groups: np.ndarray) -> np.ndarray:
    """Weights of ``size`` words and the intercept, by accelerated gradient steps of a safe length.

    ``groups`` are the identity terms among the words.  In a linear model, a
    swap of terms changes the score by the difference of their weights, and a
    removal by the weight itself, so the penalty needs only their counts; it is
    applied in closed form after each step.
    """
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    mentions = np.bincount(column, minlength=size)[groups] / max(1, len(toxic))
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    top = np.full(size + 1, 1 / np.sqrt(size + 1))
    for _ in range(30):  # the largest curvature, by power iteration
        along = weight * (top[size] + np.bincount(row, top[column], len(toxic)))
        top = np.append(np.bincount(column, along[row], size), along.sum())
        curvature = np.linalg.norm(top)
        top /= curvature
    length = 1 / (0.3 * curvature + RIDGE)
    pull = length * COUNTERFACTUAL * (mentions + 1 / max(1, len(toxic)))
    w, momentum = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1500):
        ahead = w + step / (step + 3) * (w - momentum)
        score = ahead[size] + np.bincount(row, ahead[column], len(toxic))
        error = weight * (1 / (1 + np.exp(-score)) - toxic)
        slope = np.append(np.bincount(column, error[row], size), error.sum())
        slope[:size] += RIDGE * ahead[:size]
        momentum, w = w, ahead - length * slope
        if len(groups):
            w[groups] = (w[groups] + pull * w[groups].mean()) / (1 + pull) / (1 + pull)
    return w


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """A model from (text, toxic) rows: word hashes, their weights and the intercept.

    Nulls are left out.  About ``rows`` rows, chosen by the hash of their text, are used.
    Without rows of both kinds, every text scores one half.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")
    every = max(1, labelled.count() // rows)
    sample = text_features(labelled.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)).persist()
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        sample.unpersist()
        return {"words": np.zeros(0, np.int64), "weights": np.zeros(1)}
    counts = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    apart = F.abs(F.col("bad") / totals[1] - (F.col("n") - F.col("bad")) / totals[0]) / F.sqrt(F.col("n") / sum(totals.values()))
    chosen = counts.where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc(apart), "word").limit(FEATURES).collect()
    words = np.sort(np.array([r.word for r in chosen], np.int64))
    held = F.array_intersect("words", F.lit(words.tolist()).cast("array<long>")) if len(words) else F.array().cast("array<long>")
    data = sample.select("toxic", held.alias("words")).collect()
    sample.unpersist()
    features = [np.searchsorted(words, np.array(r.words, np.int64)) for r in data]
    groups = np.flatnonzero(_names_groups(words))
    return {"words": words, "weights": _train(features, np.array([r.toxic for r in data]), len(words), groups)}


def score_toxicity(df: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``score``, 0 to 1, from the whole text; null counts as empty.  The text itself is dropped."""
    shipped = df.sparkSession.sparkContext.broadcast(model)
    names = [c for c in df.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shipped.value["words"], shipped.value["weights"]
        maybe = np.zeros(1 << 16, bool)
        maybe[known >> 2 & 0xFFFF] = True
        for part, data, offsets in text_blocks(batches):
            text, found = _features(data, offsets, maybe)
            place = np.searchsorted(known, found)
            same = np.append(known, 0)[place] == found
            same &= place < len(known)
            total = weights[-1] + np.bincount(text[same], weights[place[same]], len(part))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(1 / (1 + np.exp(-total)))], names=[*names, "score"])

    kinds = dict(df.dtypes)
    return df.select(*names, "text").mapInArrow(score, ", ".join([*(f"`{c}` {kinds[c]}" for c in names), "score double"]))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = fit(docs.join(labels, "doc_id"))
    scored = score_toxicity(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
