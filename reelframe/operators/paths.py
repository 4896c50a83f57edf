"""The shortest chains of shared films between people.

All people asked about are searched from at once, one film further each round.  Two
people's searches meet half-way, so a chain of d films takes d / 2 rounds,
and what is reached stays small.  A person is searched from only while
one of their pairs is open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root


def film_casts(raw: DataFrame) -> DataFrame:
    """Distinct (film, person) of all raw rows with an id."""
    return raw.where("id is not null").select(F.col("id").alias("film"), F.explode("cast_raw.id").alias("person")).where("person is not null").distinct()


def highest_pairs(raw: DataFrame, people: int = 10) -> DataFrame:
    """All pairs of the highest person ids in any cast, the lower id first."""
    top = film_casts(raw).select("person").distinct().orderBy(F.desc("person")).limit(people)
    return top.select(F.col("person").alias("from_person")).join(top.select(F.col("person").alias("to_person")), F.col("from_person") < F.col("to_person"))


def costar_path(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """(from_person, to_person, distance, people, films) of each distinct pair.

    ``people`` and ``films`` are one shortest chain.  All three are null if there is
    none, or if one of the two is in no cast.
    """
    checkpoint_root(raw.sparkSession)
    casts = film_casts(raw).checkpoint()
    open_ = pairs.select("from_person", "to_person").distinct().checkpoint()
    ends = open_.select(F.col("from_person").alias("start")).union(open_.select("to_person")).distinct()
    known = casts.select("person").distinct()
    no_films = F.array().cast("array<bigint>")
    # Chains are written from the start on; the last person is the one reached.
    edge = ends.join(known, F.col("start") == F.col("person")).select("start", "person", F.array("person").alias("people"), no_films.alias("films")).checkpoint()
    reached, answers = [edge], []
    while True:
        within = reduce(DataFrame.unionByName, reached)
        # Any chain not found before ends, on one side, at a person of the newest round.
        near = within.select(F.col("start").alias("from_person"), "person", F.col("people").alias("a"), F.col("films").alias("f"))
        far = within.select(F.col("start").alias("to_person"), "person", F.col("people").alias("b"), F.col("films").alias("g"))
        met = open_.join(near, "from_person").join(far, ["to_person", "person"])
        people = F.concat("a", F.slice(F.reverse("b"), 2, F.greatest(F.size("b") - 1, F.lit(0))))
        chain = F.struct((F.size("f") + F.size("g")).alias("distance"), people.alias("people"), F.concat("f", F.reverse("g")).alias("films"))
        found = met.groupBy("from_person", "to_person").agg(F.min(chain).alias("chain")).checkpoint()
        answers.append(found)
        open_ = open_.join(found, ["from_person", "to_person"], "left_anti").checkpoint()
        # A pair stays open while both ends still reach new people.
        live = edge.select("start").distinct()
        going = open_.join(live.withColumnRenamed("start", "from_person"), "from_person", "left_semi").join(live.withColumnRenamed("start", "to_person"), "to_person", "left_semi")
        starts = going.select(F.col("from_person").alias("start")).union(going.select("to_person")).distinct()
        films = edge.join(starts, "start", "left_semi").join(casts, "person").groupBy("start", "film").agg(F.min(F.struct("films", "people")).alias("way"))
        step = films.join(casts, "film").select("start", "person", F.struct(F.concat("way.films", F.array("film")).alias("films"), "way.people").alias("way"))
        new = step.join(within.select("start", "person"), ["start", "person"], "left_anti").groupBy("start", "person").agg(F.min("way").alias("way"))
        edge = new.select("start", "person", F.concat("way.people", F.array("person")).alias("people"), "way.films").checkpoint()
        if edge.isEmpty():
            break
        reached.append(edge)
    answered = reduce(DataFrame.unionByName, answers)
    same = F.col("from_person").eqNullSafe(F.col("a")) & F.col("to_person").eqNullSafe(F.col("b"))
    asked = pairs.select("from_person", "to_person").distinct()
    return asked.join(answered.select(F.col("from_person").alias("a"), F.col("to_person").alias("b"), "chain"), same, "left").select("from_person", "to_person", "chain.distance", "chain.people", "chain.films")
