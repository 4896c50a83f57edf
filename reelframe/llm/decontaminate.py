"""Find and remove benchmark passages in training texts.

Benchmark items are cut into windows of consecutive words.  The set of window
texts is small, so it travels with the plan as a hash set, and each document is
scanned in place: a window is looked up by hash, and a hit is verified on its
words.  A benchmark too large for that is joined with the documents' windows
by hash instead, with the same verification.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Everything but digits, letters and what lies outside ASCII parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words that make a window.
WINDOW = 13

#: First words of a window that are looked up before the rest.
LEAD = 4

#: Windows that may travel with the plan, about 100 bytes each.
MAX_SHIPPED_WINDOWS = 200_000


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once a row, however often and wherever it is used later.

    A plain projection would be repeated inside every filter and lambda that
    refers to it; a generated row is not.
    """
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != name], F.explode_outer(F.array(value)).alias(name))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows (n_words, passage, hash, lead: hash of the first words) with the ids of the items that hold them.

    An item of fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    n = F.least(F.size("w"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - n + 1))
    cut = items.select("item_id", "w", n.alias("n_words"), starts.alias("start"))
    cut = cut.select("item_id", "n_words", F.slice("w", F.col("start"), F.col("n_words")).alias("gram"))
    lead = F.xxhash64(F.slice("gram", 1, LEAD))
    grouped = cut.groupBy("n_words", F.array_join("gram", " ").alias("passage"), F.xxhash64("gram").alias("hash"), lead.alias("lead"))
    return grouped.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _window_starts(w: Column, n: int) -> Column:
    """First positions, from 0, of every n consecutive words."""
    return F.when(F.size(w) >= n, F.sequence(F.lit(0), F.size(w) - n)).otherwise(F.array().cast("array<int>"))


def _at(i: Column, n: int) -> list[Column]:
    """The n words of ``w`` from position i; picked one by one, as slice() copies the whole array each time."""
    return [F.get("w", i + k) for k in range(n)]


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Documents with their words and the benchmark windows in them, kept in row.

    Adds ``w`` (words) and ``hits`` (array of start, n_words, passage).  Rows,
    repeated ones too, and all other columns stay; a null text has no words.
    """
    windows = benchmark_windows(benchmark, size)
    known = windows.select("n_words", "lead", "hash", "passage").limit(MAX_SHIPPED_WINDOWS + 1).collect()
    tokenised = computed_once(docs, "w", words(F.col("text")))
    if len(known) > MAX_SHIPPED_WINDOWS:
        return _find_by_join(tokenised, windows, sorted(r[0] for r in windows.select("n_words").distinct().collect()))
    found = [F.array().cast("array<struct<start:int,n_words:int,passage:string>>")]
    for n in sorted({row.n_words for row in known}):
        found.append(_verified_hits(n, [row for row in known if row.n_words == n]))
    return computed_once(tokenised, "hits", F.concat(*found))


def _verified_hits(n: int, known: list[Row]) -> Column:
    """Windows of n words whose hash is known, kept if their words are.

    The hash of the first words is looked up before that of the whole window,
    which few places in a text ever need.
    """
    lead = min(n, LEAD)
    leads, hashes, passages = ([row[c] for row in known] for c in ("lead", "hash", "passage"))
    likely = F.filter(_window_starts(F.col("w"), n), lambda i: F.xxhash64(*_at(i, lead)).isin(leads) & F.xxhash64(*_at(i, n)).isin(hashes))
    spelled = F.transform(likely, lambda i: F.struct(i.alias("start"), F.lit(n).alias("n_words"), F.concat_ws(" ", *_at(i, n)).alias("passage")))
    return F.filter(spelled, lambda x: x.passage.isin(passages))


def _find_by_join(tokenised: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """The same hits through a join on the window hash, for benchmarks of any size."""
    texts = tokenised.select(F.xxhash64("text").alias("text_hash"), "text", "w")
    hashed = lambda n: F.transform(_window_starts(F.col("w"), n), lambda i: F.struct(i.alias("start"), F.xxhash64(*_at(i, n)).alias("hash")))
    grams = reduce(DataFrame.unionByName, [texts.select("text_hash", F.lit(n).alias("n_words"), F.explode(hashed(n)).alias("at")) for n in sizes])
    likely = grams.select("text_hash", "n_words", "at.*").join(windows.select("n_words", "hash", "passage"), ["n_words", "hash"])
    per_text = likely.groupBy("text_hash").agg(F.collect_set(F.struct("start", "n_words", "passage")).alias("likely"))
    joined = tokenised.withColumn("text_hash", F.xxhash64("text")).join(per_text, "text_hash", "left")
    verified = F.filter(F.coalesce("likely", F.array()), lambda x: x.passage == F.array_join(F.slice("w", x.start + 1, x.n_words), " "))
    return joined.withColumn("hits", verified).drop("text_hash", "likely")


def covered_words(hits: Column) -> Column:
    """How many words lie inside any hit; overlapping hits count once."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h.start.alias("a"), (h.start + h.n_words).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda acc, s: F.struct(F.greatest(acc.end, s.b).alias("end"), (acc.n + F.greatest(F.lit(0), s.b - F.greatest(acc.end, s.a))).alias("n"))
    return F.aggregate(spans, start, step, lambda acc: acc.n).cast("long")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words, and one at least, come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, unchanged, with their own columns only."""
    kept = docs.select(F.struct("*").alias("row"), "text")
    found = find_passages(kept, benchmark, size)
    return found.where(~is_contaminated(covered_words(F.col("hits")), F.size("w"))).select("row.*")


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items that hold them, and the verdict."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    passages = F.array_distinct(F.transform("hits", lambda h: F.struct(h.n_words.alias("gram"), h.passage.alias("passage"))))
    found = find_passages(docs, benchmark).select("doc_id", F.size("w").cast("long").alias("n_words"), covered_words(F.col("hits")).alias("n_hit"), F.explode_outer(passages).alias("p"))
    windows = benchmark_windows(benchmark).select(F.col("n_words").alias("gram"), "passage", "item_ids")
    named = found.select("doc_id", "n_words", "n_hit", "p.*").join(windows, ["gram", "passage"], "left")
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>"))
    return named.groupBy("doc_id", "n_words", "n_hit").agg(items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
