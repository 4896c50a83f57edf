"""People whose names are nearly the same, as candidates for being one person.

Names within an edit distance of two are found by keys that such names must share,
never by comparing all names.  From a short name up to two letters are deleted in every
way: names at most two edits apart have a result in common.  A long name is cut into
three parts: two edits leave one of them whole, moved by two letters at most.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.operators.people import credit_entries, people_directory
from reelframe.session import checkpoint_root

MAX_DISTANCE = 2

#: Letters of a name from which letters are deleted; the number of results grows with the square.
SHORT = 30


@F.pandas_udf(T.StringType())
def comparable(names: pd.Series) -> pd.Series:
    """Composed accents, lower case and single spaces."""
    return names.map(lambda s: " ".join(unicodedata.normalize("NFC", s).lower().split()), na_action="ignore")


def _one_deleted(name: Column) -> Column:
    """The name without each of its letters in turn."""
    rest = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))), rest)


def _deletion_keys(name: Column) -> Column:
    once = F.array_distinct(_one_deleted(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _one_deleted))))


def _part(name: Column, length: Column, k: int, shift: Column | int = 0) -> Column:
    """Part k of three of a name of this length, read ``shift`` letters further on, with its number and that length."""
    start, end = (F.floor(length * i / 3).cast("int") for i in (k, k + 1))
    return F.concat_ws(" ", F.lit(k), length, F.substring(name, start + 1 + shift, end - start))


def close_names(names: DataFrame) -> DataFrame:
    """All (name_a, name_b, distance) of different names, name_a < name_b, at most two edits apart, from distinct ``name`` rows."""
    # Names are few bytes and many keys, so their number of tasks is set here and not by their size.
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.char_length("name")
    name = F.col("name")
    short = names.where(size <= SHORT + MAX_DISTANCE).select("name", F.explode(_deletion_keys(name)).alias("key"))
    long = names.where(size > SHORT)
    own = long.select("name", F.explode(F.array(*(_part(name, size, k) for k in range(3)))).alias("key"))
    moves = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    sought = long.select("name", F.explode(F.array_distinct(F.array(*(_part(name, size + d, k, s) for d in moves for k in range(3) for s in moves)))).alias("key"))
    met = _meet(short, short, F.col("a") < F.col("b")).union(_meet(own, sought, F.col("a") != F.col("b")))
    return met.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "distance").distinct()


def _meet(left: DataFrame, right: DataFrame, wanted: Column) -> DataFrame:
    """(a, b, distance) of close names with a key in common; far too different lengths are left out before anything is compared.

    A name has over a hundred keys, which Spark's size estimates leave out.  So the
    join is told to sort both sides: it would send all keys to every task through the driver.
    """
    a, b = (side.select(F.xxhash64("key").alias("key"), F.col("name").alias(x)) for side, x in ((left, "a"), (right, "b")))
    pairs = a.join(b.hint("merge"), "key").where(wanted & (F.abs(F.char_length("a") - F.char_length("b")) <= MAX_DISTANCE))
    return pairs.select("a", "b", F.levenshtein("a", "b", MAX_DISTANCE).alias("distance")).where("distance >= 0")


def person_merge_candidates(raw: DataFrame) -> DataFrame:
    """Pairs of person ids whose usual names are at most two edits apart, and the films that credit both.

    Many shared films speak for two people.  Names that differ only in case,
    spacing or composed accents have distance 0.  People without a name take no part.
    """
    checkpoint_root(raw.sparkSession)
    people = people_directory(raw).select("person_id", comparable("name").alias("name")).where("name != ''").checkpoint()
    names = people.select("name").distinct()
    close = close_names(names)
    either_way = close.union(close.select("name_b", "name_a", "distance")).union(names.select("name", "name", F.lit(0)))
    a, b = (people.select(F.col("person_id").alias(f"person_{x}"), F.col("name").alias(f"name_{x}")) for x in "ab")
    pairs = either_way.join(a, "name_a").join(b, "name_b").where("person_a < person_b")
    credits = credit_entries(raw).where("film_id is not null and person_id is not null").select("film_id", "person_id").distinct()
    of_a, of_b = (credits.select("film_id", F.col("person_id").alias(f"person_{x}")) for x in "ab")
    shared = pairs.select("person_a", "person_b").join(of_a, "person_a").join(of_b, ["person_b", "film_id"]).groupBy("person_a", "person_b").agg(F.count("*").alias("shared_films"))
    return pairs.join(shared, ["person_a", "person_b"], "left").select(
        "person_a", "person_b", "name_a", "name_b", "distance", F.coalesce("shared_films", F.lit(0).cast("long")).alias("shared_films")
    )
