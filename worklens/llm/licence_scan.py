"""Find licence notices and tell which family of licences they belong to.

A logistic regression over words and word pairs scores each paragraph (line), and the
runs of lines that a notice may be wrapped over. It is trained on the notices below
and on ordinary paragraphs, its scores are accepted
only above a level that ordinary paragraphs hardly reach, and a notice counts when
its wording is also close to one of the family's templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.store import written

# Customary notices of common licences and reservations of rights.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public_domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "reserved": [
        "All rights reserved.",
        "Copyright by the author. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
FAMILIES = ["unknown", *TEMPLATES]
FEATURES = 1 << 14
#: The share of ordinary paragraphs that may score above the level.
FALSE_ALARMS = 0.001
#: The share of a template's word pairs that a notice must have.
LIKENESS = 0.6


def _words(paragraph: Column) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: str) -> Column:
    """Pairs of neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws("_", a, b))


def _template_pairs(notice: str) -> list[str]:
    words = re.findall("[a-z0-9]+", notice.lower())
    return sorted({f"{a}_{b}" for a, b in zip(words, words[1:])})


def _mandatory_pairs() -> str:
    """A pattern for word pairs of which every notice close enough to a template has one.

    Of each template it takes one pair more than a notice may lack: the longest, as
    ordinary texts seldom have them.
    """
    chosen = set()
    for notice in (notice for notices in TEMPLATES.values() for notice in notices):
        pairs = sorted(_template_pairs(notice), key=lambda pair: (-len(pair), pair))
        chosen.update(pairs[:int((1 - LIKENESS) * len(pairs) + 1e-9) + 1])
    return (r"(?<![\p{L}\p{N}])(?:" + "|".join(sorted(chosen)).replace("_", r"[^\p{L}\p{N}]+") + r")(?![\p{L}\p{N}])")


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    """``words``, their ``pairs``, and both together as ``terms``."""
    return (paragraphs.withColumn("words", _words(F.col("paragraph"))).withColumn("pairs", _pairs("words"))
            .withColumn("terms", F.concat("words", "pairs")))


def _featured(paragraphs: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(paragraphs)


def _examples(spark: SparkSession) -> DataFrame:
    """Each notice whole, and in versions that lack its beginning or end."""
    rows = []
    for family, notices in TEMPLATES.items():
        for notice in notices:
            words = notice.split()
            cuts = {0, len(words) // 6, len(words) // 4}
            rows += [F.struct(F.lit(float(FAMILIES.index(family))).alias("label"),
                              F.lit(" ".join(words[a:len(words) - b])).alias("paragraph")) for a in cuts for b in cuts]
    examples = spark.range(1).select(F.explode(F.array(*rows)).alias("example")).select("example.*")
    return _with_terms(examples).select("label", "terms")


def _likeness(families: Iterable[str]) -> Column:
    """The largest share of one of the families' templates' word pairs that ``pairs`` holds."""
    templates = F.lit([_template_pairs(notice) for family in families for notice in TEMPLATES[family]])
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect("pairs", t)) / F.size(t)))


def train(paragraphs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The model and the probability from which on a family is accepted.

    Ordinary paragraphs are all distinct ``paragraphs`` that don't resemble a
    template. The model learns from one half of them, the other sets the level.
    """
    spark = paragraphs.sparkSession
    ordinary = _featured(_with_terms(paragraphs.distinct()).where(_likeness(TEMPLATES) < 0.3))
    ordinary = written(ordinary.select("features", F.pmod(F.xxhash64("paragraph"), F.lit(2)).alias("half")), "ordinary")
    notices = written(_featured(_examples(spark)).select("label", "features"), "examples")
    sample = notices.unionByName(ordinary.where("half = 0").select(F.lit(0.0).alias("label"), "features"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30).fit(sample)
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    level = model.transform(ordinary.where("half = 1")).agg(
        F.percentile_approx(best, F.lit(1 - FALSE_ALARMS), F.lit(10_000))).first()[0]
    return model, max(0.5, level or 0.0)


def _template_table(spark: SparkSession) -> DataFrame:
    """(pair, template, size): the word pairs of each template, and how many it has."""
    notices = [notice for notices in TEMPLATES.values() for notice in notices]
    rows = F.lit([_template_pairs(notice) for notice in notices])
    return (spark.range(1).select(F.posexplode(rows).alias("template", "pairs"))
            .select("template", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")))


def _possible_notices(texts: DataFrame) -> DataFrame:
    """(id, text_key, line, last): lines, and runs of lines, that hold enough word pairs of one template.

    ``texts`` holds id, text_key and lines. Pairs may cross the end of a line but no
    blank line; a line of comment marks alone is blank. A run ends where more other
    words follow than a notice may lack pairs. It is cut down to the lines it needs.
    """
    def words(line: Column, i: Column) -> Column:
        found = _words(line)
        return F.transform(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(""))),
                           lambda w: F.struct(i.alias("line"), w.alias("word")))

    placed = texts.select("id", "text_key", F.flatten(F.transform("lines", words)).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(
        a["line"].alias("line"), b["line"].alias("last"), F.concat_ws("_", a["word"], b["word"]).alias("pair")))
    # The last word has no successor, and no template has it as a pair.
    hits = (placed.select("id", "text_key", F.posexplode(pairs).alias("at", "hit")).select("id", "text_key", "at", "hit.*")
            .join(F.broadcast(_template_table(texts.sparkSession)), "pair").distinct())
    enough = F.count_distinct("pair") >= LIKENESS * F.col("size")
    single = (hits.where("line = last").groupBy("id", "text_key", "template", "size", "line").agg(enough.alias("enough"))
              .where("enough").select("id", "text_key", "line", F.col("line").alias("last")))

    of_text = Window.partitionBy("id", "text_key", "template").orderBy("at")
    apart = F.col("at") - F.lag("at").over(of_text) > F.greatest((1 - LIKENESS) * F.col("size"), F.lit(3)) + 1
    run = ["id", "text_key", "template", "size", "run"]
    runs = hits.withColumn("apart", apart.cast("int")).withColumn("run", F.coalesce(F.sum("apart").over(of_text), F.lit(0)))
    # From the first line after which every pair still comes, to the last line by which every pair has come.
    ends = runs.groupBy(*run, "pair").agg(F.max("line").alias("latest"))
    begin = ends.groupBy(*run).agg(enough.alias("enough"), F.min("latest").alias("begin")).where("enough").drop("enough")
    wrapped = (runs.join(begin, run).where("line >= begin").groupBy(*run, "begin", "pair").agg(F.min("last").alias("soonest"))
               .groupBy(*run, "begin").agg(F.max("soonest").alias("last")).where("last > begin")
               .select("id", "text_key", F.col("begin").alias("line"), "last"))
    return single.unionByName(wrapped).distinct()


def _best_runs(found: Column) -> Column:
    """Of notices of one family (line, last, like, confidence) that overlap, the best; ``found`` is in order."""
    def add(kept: Column, x: Column) -> Column:
        before = F.try_element_at(kept, F.lit(-1))
        rank = lambda y: F.struct(y["line"] == y["last"], y["like"], y["line"] - y["last"], y["confidence"])
        apart = (F.size(kept) == 0) | (before["last"] < x["line"])
        return F.when(apart, F.concat(kept, F.array(x))).when(
            rank(x) > rank(before), F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(x))).otherwise(kept)

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_licences(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, licences) for every row of ``docs``.

    ``licences`` lists (line, family, confidence) of each licence notice, in order.
    A notice is a line, or several lines without a blank one between them; then
    ``line`` is the first. Wrapped notices of the same wording that follow each other
    without a blank line count as one. Lines count from 0. What the model takes for no
    family, or takes for one with little confidence, or whose wording is unlike
    the family's templates, is left out as unknown. Null and empty texts have no
    notices. Rows that share an id are one document; rows without an id are
    returned without notices. Texts may have any length; an empty table gives an empty result.
    """
    # A text without these pairs can't be confirmed by a template, so it needs no score.
    texts = docs.where(F.col(doc_id).isNotNull() & F.lower(text).rlike(_mandatory_pairs())).select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines"))
    texts = written(texts, "texts")
    # The model only judges these texts, so it learns from all of their paragraphs.
    model, level = train(texts.select(F.explode("lines").alias("paragraph")))
    runs = _possible_notices(texts).groupBy("id", "text_key").agg(F.collect_list(F.struct("line", "last")).alias("runs"))
    paragraph = lambda r: F.struct(r["line"].alias("line"), r["last"].alias("last"), F.array_join(
        F.slice("lines", r["line"] + 1, r["last"] - r["line"] + 1), " ").alias("paragraph"))
    possible = _with_terms(texts.join(runs, ["id", "text_key"]).select("id", F.inline(F.transform("runs", paragraph))))
    scored = model.transform(_featured(possible)).where("prediction > 0").select(
        "id", "line", "last", "pairs", F.col("prediction").cast("int").alias("family"), vector_to_array("probability").alias("p"))
    confidence = F.element_at("p", F.col("family") + 1)
    like = reduce(lambda other, i: F.when(F.col("family") == i, _likeness([FAMILIES[i]])).otherwise(other),
                  range(1, len(FAMILIES)), F.lit(0.0))
    names = F.array(*map(F.lit, FAMILIES))
    notices = scored.select("id", "family", "line", "last", confidence.alias("confidence"), like.alias("like")).where(
        (F.col("confidence") >= level) & (F.col("like") >= LIKENESS))
    of_family = notices.groupBy("id", "family").agg(
        F.array_sort(F.collect_set(F.struct("line", "last", "like", "confidence"))).alias("found"))
    best = of_family.select("id", "family", F.inline(_best_runs(F.col("found"))))
    found = best.groupBy("id").agg(F.array_sort(F.collect_set(F.struct(
        "line", F.element_at(names, F.col("family") + 1).alias("family"), F.round("confidence", 4).alias("confidence")))).alias("licences"))
    none = F.expr("cast(array() as array<struct<line: int, family: string, confidence: double>>)")
    return docs.select(doc_id).join(found, F.col(doc_id) == F.col("id"), "left").select(
        doc_id, F.coalesce("licences", none).alias("licences"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in each document of ``documents``."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
