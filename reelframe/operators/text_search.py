"""Film overviews as a stored word index, and ranked searches over it.

The index is written once, sorted by word, so that a search reads only the parts
of the files that hold its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import composed_lower

#: A word: letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"

#: How fast further occurrences of a word lose weight, and how much a text's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_word_index(catalogue: DataFrame, path: str) -> None:
    """Store which film's overview holds which word how often, under path.

    ``words`` has (word, id, title, f, length) rows, sorted by word; ``summary`` has one row:
    the films with at least one word and the mean length of their overviews.
    """
    texts = catalogue.where("overview is not null").select("id", "title", composed_lower("overview").alias("text"))
    found = texts.select("id", "title", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")).where("size(words) > 0")
    counted = found.select("id", "title", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("word", "id", "title", "length").agg(F.count("*").alias("f"))
    counted.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/words")
    # Each film's length is the number of its words, so both figures come from the stored rows.
    stored = catalogue.sparkSession.read.parquet(f"{path}/words")
    stored.agg(F.sum(F.col("f") / F.col("length")).alias("films"), F.sum("f").alias("words")).select(
        F.round("films").cast("long").alias("films"), (F.col("words") / F.round("films")).alias("mean_length")
    ).write.parquet(f"{path}/summary")


def search_overviews(spark: SparkSession, path: str, words: str, n: int = 10) -> DataFrame:
    """(id, title, score) of the n films whose overviews fit the words best, by BM25; not all words need occur."""
    asked = spark.createDataFrame([(words,)], "text string").select(F.explode(F.array_distinct(F.regexp_extract_all(composed_lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    wanted = [r["word"] for r in asked.collect()]
    found = spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
    spread = found.groupBy("word").agg(F.count("*").alias("df"))
    summary = spark.read.parquet(f"{path}/summary")
    rows = found.join(F.broadcast(spread), "word").crossJoin(F.broadcast(summary))
    rarity = F.log1p((F.col("films") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    score = rarity * F.col("f") * (SATURATION + 1) / (F.col("f") + damping)
    return rows.groupBy("id", "title").agg(F.sum(score).alias("score")).where("score > 0").orderBy(F.desc("score"), "id").limit(n)


# DuckDB reference query of a search for three words over freshly split overviews.
OVERVIEW_SEARCH_SQL = """
WITH w AS (SELECT id, title, regexp_extract_all(lower(nfc_normalize(overview)), '[\\p{L}\\p{M}\\p{Nd}]+') AS words FROM catalogue WHERE overview IS NOT NULL),
     d AS (SELECT *, len(words) AS length FROM w WHERE len(words) > 0),
     s AS (SELECT count(*) AS films, avg(length) AS mean_length FROM d),
     t AS (SELECT unnest(['retired', 'detective', 'island']) AS word),
     f AS (SELECT d.id, d.title, d.length, t.word, len(list_filter(d.words, lambda x: x = t.word)) AS f FROM d, t),
     df AS (SELECT word, count(*) AS df FROM f WHERE f > 0 GROUP BY word)
SELECT id, title, sum(ln(1 + (films - df + 0.5) / (df + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
FROM f JOIN df USING (word), s WHERE f > 0 GROUP BY id, title ORDER BY score DESC, id LIMIT 10
"""
