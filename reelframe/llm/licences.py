"""Licence statements in texts: a trained paragraph classifier, confirmed by templates.

Paragraphs that speak of licensing are scored by a sparse logistic regression
on word n-grams, trained on variants of known statements, of the same without
the licence's name (``unknown``), and on ordinary paragraphs (``none``).  A
family counts if its probability is above a calibrated threshold and the
paragraph holds most of one of the family's templates; licensing terms that
fit no family are ``unknown``.  All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.decontaminate import computed_once, words

#: Usual statements of each licence family.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT license"),
    ("MIT", "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License Version 2.0"),
    ("Apache-2.0", "You may obtain a copy of the License at http www apache org licenses LICENSE 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License version 3"),
    ("GPL-3.0", "This program is free software you can redistribute it and or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License version 3"),
    ("BSD", "Licensed under the BSD 3 Clause License"),
    ("BSD", "Redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License v 2.0"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY SA 4.0"),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("CC-BY-NC", "Licensed under CC BY NC 4.0"),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("CC0", "To the extent possible under law the author has waived all copyright and dedicated this work to the public domain CC0"),
)

#: Statements of rights that belong to no family.
RIGHTS_STATEMENTS = (
    "All rights reserved",
    "Some rights reserved",
    "Copyright by the author all rights reserved",
    "No part of this publication may be reproduced without the prior written permission of the publisher",
)

#: Every statement about a licence or rights has one of these in it, once hyphens and line ends are blanks.
LICENSING_STEMS = (
    "licen", "copyright", "permission", "redistribut", "public domain", "rights reserved", "creative commons", "cc by", "cc0",
    "gpl", "gnu general", "gnu lesser", "gnu affero", "apache 2", "mpl 2", "mozilla public", "bsd 2", "bsd 3", "under bsd", "under the bsd", "under mit", "under the mit",
)

#: Ends of paragraphs: blank lines, and line ends behind a full sentence; other line ends only wrap a paragraph.
PARAGRAPH_END = r"\n\s*\n|(?<=[.!?])[\s\"')]*\n"

UNKNOWN, NONE = "unknown", "none"

#: Ordinary paragraphs to train on, about, and the share of a template that confirms a family.
ORDINARY_PARAGRAPHS = 1500
CONFIRMING_SHARE = 0.7

#: Share of right predictions that the calibrated threshold may give up.
GIVEN_UP = 0.02


def speaks_of_licensing(text: Column) -> Column:
    flat = F.replace(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), F.lit("-"), F.lit(" "))
    # As the variable of a function, the text is made flat once and not for every stem.
    return F.exists(F.array(flat), lambda t: reduce(Column.__or__, (F.contains(t, F.lit(stem)) for stem in LICENSING_STEMS)))


def word_ngrams(w: Column) -> Column:
    """Distinct runs of one to three words."""
    of = lambda n: F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.array_join(F.slice(w, i, n), " "))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(of(1), of(2), of(3)))


def _templates(spark: SparkSession, statements: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    rows = spark.createDataFrame([(i, family, text) for i, (family, text) in enumerate(statements)], "template int, family string, text string")
    return computed_once(rows, "w", words(F.col("text")))


def _training(docs: DataFrame) -> DataFrame:
    """(family, grams, part) rows; part 1 is for calibration."""
    templates = _templates(docs.sparkSession)
    cuts = F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda a: F.transform(F.sequence(F.lit(0), F.lit(2)), lambda b: F.struct(a.alias("a"), b.alias("b"))))))
    varied = lambda rows: rows.select("family", "template", "w", cuts.alias("c")).select("family", (F.col("template") + F.col("c.a") + F.col("c.b")).alias("n"), F.slice("w", F.col("c.a") + 1, F.greatest(F.lit(1), F.size("w") - F.col("c.a") - F.col("c.b"))).alias("w"))
    variants = varied(templates)
    rights = varied(_templates(docs.sparkSession, tuple((UNKNOWN, text) for text in RIGHTS_STATEMENTS)))
    by_word = templates.select("family", F.explode("w").alias("word")).groupBy("word").agg(F.count_distinct("family").alias("families"))
    names = [r.word for r in by_word.where(F.col("families") < len({f for f, _ in TEMPLATES}) / 3).collect()]
    nameless = variants.select(F.lit(UNKNOWN).alias("family"), "n", F.filter("w", lambda x: ~x.isin(names)).alias("w"))
    every = max(1, docs.count() // ORDINARY_PARAGRAPHS)
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).select(F.element_at(F.split("text", PARAGRAPH_END), -1).alias("text")).where(~speaks_of_licensing(F.col("text")))
    ordinary = sample.select(F.lit(NONE).alias("family"), F.lit(0).alias("n"), words(F.col("text")).alias("w"))
    rows = computed_once(variants.unionByName(nameless).unionByName(rights).unionByName(ordinary).select("family", "n", "w"), "grams", word_ngrams(F.col("w")))
    return rows.select("family", "grams", (F.col("n") % 4 == 3).cast("int").alias("part"))


def fit_families(docs: DataFrame) -> tuple[list[str], DataFrame, list[float], float]:
    """Families, (gram, weights) rows, intercepts and the threshold, from a table with ``text``."""
    spark = docs.sparkSession
    rows = _training(docs).persist()
    families = sorted({family for family, _ in TEMPLATES}) + [UNKNOWN, NONE]
    labelled = rows.withColumn("label", (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double"))
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(labelled.where(F.col("family") != NONE))
    model = LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=0.5, maxIter=60).fit(vectors.transform(labelled.where("part = 0")))
    calibrated = model.transform(vectors.transform(labelled.where(~F.col("family").isin(UNKNOWN, NONE) & (F.col("part") == 1)))).where("prediction = label")
    own = F.get(vector_to_array("probability"), F.col("label").cast("int"))
    threshold = calibrated.agg(F.percentile(own, F.lit(GIVEN_UP)).alias("p")).first()["p"] or 0.5
    rows.unpersist()
    weights = model.coefficientMatrix.toArray().T
    kept = [(gram, w.tolist()) for gram, w in zip(vectors.vocabulary, weights) if w.any()]
    return families, spark.createDataFrame(kept, "gram string, weights array<double>"), model.interceptVector.toArray().tolist(), min(threshold, 0.9)


def licence_paragraphs(docs: DataFrame, key: str) -> DataFrame:
    """(key, paragraph, text, family, probability) of every paragraph that states a licence.

    Paragraphs, which may be wrapped over several lines, are counted from 0.
    Each is scored as a whole and line by line, as its lines may as well be
    statements of their own; ``text`` is what states the family.  A paragraph is
    unknown only if no part of it names a family.  Null and empty texts have none.
    """
    families, weights, intercepts, threshold = fit_families(docs)
    paragraphs = docs.where(speaks_of_licensing(F.col("text"))).select(key, F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text")).where(speaks_of_licensing(F.col("text")))
    parts = paragraphs.select(key, "paragraph", F.explode(F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))).alias("text")).where(speaks_of_licensing(F.col("text")))
    grams = computed_once(computed_once(parts, "w", words(F.col("text"))), "grams", word_ngrams(F.col("w"))).drop("w")
    rows = grams.select(key, "paragraph", "text", F.explode("grams").alias("gram"))
    shared = _templates(docs.sparkSession).select("template", "family", F.explode(word_ngrams(F.col("w"))).alias("gram"))
    held = shared.groupBy("gram").agg(F.collect_list("template").alias("templates"))
    sizes = {r.template: r["count"] for r in shared.groupBy("template").count().collect()}
    logits = [(F.coalesce(F.sum(F.get("weights", F.lit(i))), F.lit(0.0)) + b).alias(f"_l{i}") for i, b in enumerate(intercepts)]
    shares = [(F.count_if(F.array_contains("templates", t)) / n).alias(f"_t{t}") for t, n in sorted(sizes.items())]
    scored = rows.join(F.broadcast(weights), "gram", "left").join(F.broadcast(held), "gram", "left").groupBy(key, "paragraph", "text").agg(*logits, *shares)
    top = F.greatest(*(F.col(f"_l{i}") for i in range(len(families))))
    total = reduce(Column.__add__, (F.exp(F.col(f"_l{i}") - top) for i in range(len(families))))
    best = F.greatest(*(F.struct(F.col(f"_l{i}").alias("l"), F.lit(f).alias("family")) for i, f in enumerate(families)))
    named = scored.select("*", best.family.alias("_best"), (1 / total).alias("probability"))
    confirmed = reduce(Column.__or__, ((F.col("_best") == family) & (F.col(f"_t{t}") >= CONFIRMING_SHARE) for t, (family, _) in enumerate(TEMPLATES)))
    family = F.when(confirmed & (F.col("probability") >= threshold), F.col("_best")).otherwise(UNKNOWN)
    stated = named.where(F.col("_best") != NONE).select(key, "paragraph", "text", family.alias("family"), "probability")
    once = stated.groupBy(key, "paragraph", "family").agg(F.struct(F.max_by("text", "probability").alias("text"), "family", F.max("probability").alias("probability")).alias("found"))
    found = once.groupBy(key, "paragraph").agg(F.collect_list("found").alias("found"))
    told = F.filter("found", lambda f: (f.family != UNKNOWN) | (F.size("found") == 1))
    return found.select(key, "paragraph", F.inline(told))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence families that each document states, and how many statements fit no family."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = licence_paragraphs(docs, "doc_id").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("family") != UNKNOWN, F.col("family")))).alias("licences"),
        F.count_if(F.col("family") == UNKNOWN).alias("n_unknown"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"))
