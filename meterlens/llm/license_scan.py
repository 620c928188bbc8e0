"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

Every line of a text is a paragraph, and so are lines that follow each other without a blank
line, as notices are often wrapped. A sparse logistic regression over its words and word
pairs, those that notices use, names the licence family or ``none``. It learns from the templates below, whole and
in part, against ordinary paragraphs of the corpus. A family counts only above a
probability that held-out ordinary paragraphs do not reach, and only if the paragraph
has the family's name and shares enough words, and enough pairs of neighbouring words, with a
template of that family, as long ordinary texts soon hold many single words.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.sampling import sample_rows

#: Usual short notices by licence family.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is distributed under the terms of the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "isc": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ),
}
#: Words of which a notice of the family has at least one; other texts may share all the rest.
NAMES = {
    "apache": ("apache",),
    "bsd": ("bsd", "redistribution"),
    "creative-commons": ("cc", "creative"),
    "gpl": ("gnu", "gpl"),
    "isc": ("isc",),
    "mit": ("mit", "granted"),
    "mpl": ("mozilla", "mpl"),
    "unlicense": ("unlicense", "unencumbered"),
}
NONE = "none"

#: Documents whose paragraphs stand for ordinary text at most, and characters taken of each.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 8_192
#: Part of a template's words that a paragraph must share with it.
SHARED_WORDS = 0.6
#: Part of a template's word pairs that a paragraph must share with it.
SHARED_PAIRS = 0.5
#: Pairs that it must share at least with a short template, if that has as many.
LEAST_PAIRS = 3
#: Probability below which no family counts, however well ordinary paragraphs are told apart.
LEAST_PROBABILITY = 0.5


@dataclass(frozen=True)
class LicenseModel:
    """The fitted classifier, its classes in order, and the probability that a family needs."""

    stages: PipelineModel
    families: list[str]
    threshold: float


def train(docs: DataFrame) -> LicenseModel:
    """Fit on the templates and on a bounded sample of the paragraphs of ``docs``."""
    spark = docs.sparkSession
    families = [NONE, *TEMPLATES]
    notices = spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "family string, paragraph string")
    begins = docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("doc_id", "text").alias("draw"))
    sample = sample_rows(begins, F.col("draw"), SAMPLE_DOCS, "text <> ''")
    lines = sample.select("draw", F.posexplode(F.split("text", "\n")).alias("line", "paragraph")).filter(F.size(_words("paragraph")) > 0)
    wrapped = _passages(sample.select("draw", "text"), "draw").filter("n_lines > 1").filter(_in_order(_words("text"), list(TEMPLATES)))
    inside = wrapped.select("draw", F.explode(F.sequence("paragraph", F.col("paragraph") + F.col("n_lines") - 1)).alias("line"))
    ordinary = lines.join(inside, ["draw", "line"], "left_anti")
    ordinary = ordinary.withColumn("words", _words("paragraph")).filter(_likeness(F.col("words"), list(TEMPLATES)) < SHARED_WORDS)
    ordinary = ordinary.select(F.lit(NONE).alias("family"), "words", (F.xxhash64("paragraph") % 4 == 0).alias("held")).cache()
    whole = notices.select("family", _words("paragraph").alias("words"))
    # Each notice also without every third word, from either of three places on.
    parts = whole.select("family", "words", F.explode(F.array(*map(F.lit, range(3)))).alias("skip")).select(
        "family", F.filter("words", lambda _, i: i % 3 != F.col("skip")).alias("words")
    )
    learned = whole.unionByName(parts).unionByName(ordinary.filter("not held").select("family", "words"))
    place = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    counter = CountVectorizer(binary=True, inputCol="grams", outputCol="features")
    counted = counter.fit(whole.select(_grams("words").alias("grams")))
    rows = counted.transform(learned.select(place.cast("double").alias("label"), _grams("words").alias("grams")))
    weighted = rows.withColumn("weight", F.when(F.col("label") == 0, 1.0).otherwise(20.0))
    regression = LogisticRegression(weightCol="weight", regParam=0.002, elasticNetParam=0.5, maxIter=60, family="multinomial")
    stages = PipelineModel([counted, regression.fit(weighted)])
    held = stages.transform(ordinary.filter("held").select(_grams("words").alias("grams")))
    highest = held.agg(F.max(1 - vector_to_array("probability")[0])).first()[0]
    ordinary.unpersist()
    return LicenseModel(stages, families, max(LEAST_PROBABILITY, highest or 0.0))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Every paragraph of ``docs`` that is a licence notice.

    Columns: doc_id, paragraph (its first line, from 0), family, probability, likeness (part
    of the nearest template's words that it shares) and text (all its lines). Of paragraphs
    that overlap, the one nearest to a template counts. Documents without a notice, and
    null or empty texts, have no rows. Rows that share a ``doc_id`` are scanned alike.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    passages = _passages(numbered, "row", "doc_id")
    scored = model.stages.transform(passages.withColumn("grams", _grams(_words("text"))))
    chances = vector_to_array("probability")
    likely = scored.filter((F.col("prediction") > 0) & (F.array_max(chances) >= model.threshold)).select(
        "row",
        "doc_id",
        "paragraph",
        "n_lines",
        F.get(F.array(*map(F.lit, model.families)), F.col("prediction").cast("int")).alias("family"),
        F.array_max(chances).alias("probability"),
        "text",
    )
    words = _words("text")
    confirmed = likely.withColumn("likeness", _of_family(words, _likeness)).filter(F.col("likeness") >= SHARED_WORDS)
    confirmed = confirmed.filter(F.exists(_pieces(words), lambda piece: _of_family(piece, _named) & _of_family(piece, _in_order)))
    confirmed = confirmed.withColumn("nearness", _of_family(words, _nearness))
    return _nearest(confirmed).select("doc_id", "paragraph", "family", "probability", "likeness", "text")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents, with their families."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs, train(docs))


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _grams(words: str | Column) -> Column:
    """Words and pairs of neighbours."""
    words = F.col(words) if isinstance(words, str) else words
    return F.concat(words, _pairs(words))


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _telling_words() -> str:
    """Pattern of words of which every text has one that shares enough words with a template.

    Of each template it holds one word more than may be missing, everyday words last.
    """
    everyday = {"a", "and", "by", "in", "is", "of", "the", "this", "to", "under", "use", "with", "work", "you"}
    telling = set()
    for text in (t for texts in TEMPLATES.values() for t in texts):
        words = sorted(set(_template_words(text)), key=lambda w: (w in everyday, -len(w), w))
        telling.update(words[: int(len(words) * (1 - SHARED_WORDS) + 1e-9) + 1])
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(telling))})(?![\p{{L}}\p{{N}}])"


_TELLING = _telling_words()
#: Words after the first line that end a passage: those of the longest template.
_LONGEST = max(len(_template_words(t)) for texts in TEMPLATES.values() for t in texts)


def _passages(docs: DataFrame, *keys: str) -> DataFrame:
    """Every line that can be a notice, alone and joined with each number of lines after it.

    Lines are joined up to a blank line, or until those after the first have as many words as
    the longest template. Columns: the ``keys``, paragraph (first line, from 0), n_lines and text.
    """
    telling = lambda text: F.lower(text).rlike(_TELLING)
    # Arrays leave through ``inline``, so that they are not computed again for each of their elements.
    lines = docs.filter(telling(F.col("text"))).select(*keys, F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    told = lines.select(*keys, "lines", F.inline(F.array(F.struct(F.transform("lines", telling).alias("told")))))
    near = F.filter(
        F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.array_contains(F.slice("told", i + 1, F.lit(_LONGEST + 1)), True)
    )
    ahead = F.transform(near, lambda i: F.struct(i.alias("paragraph"), F.slice("lines", i + 1, F.lit(_LONGEST + 1)).alias("ahead")))
    starts = told.select(*keys, F.inline(ahead))
    sizes = F.transform("ahead", lambda line: F.size(_words(line)))
    # Lines joined so far, and words that may still follow; none after a blank line.
    reach = F.aggregate(
        F.slice(sizes, 2, _LONGEST),
        F.struct(F.lit(1).alias("n"), F.lit(_LONGEST).alias("left")),
        lambda at, size: F.when(
            (at["left"] > 0) & (size > 0), F.struct((at["n"] + 1).alias("n"), (at["left"] - size).alias("left"))
        ).otherwise(F.struct(at["n"].alias("n"), F.lit(0).alias("left"))),
        lambda at: at["n"],
    )
    joined = starts.filter(F.size(_words(F.get("ahead", F.lit(0)))) > 0).select(
        *keys, "paragraph", "ahead", F.explode(F.sequence(F.lit(1), reach)).alias("n_lines")
    )
    texts = joined.select(*keys, "paragraph", "n_lines", F.array_join(F.slice("ahead", F.lit(1), F.col("n_lines")), "\n").alias("text"))
    return texts.filter(telling(F.col("text")))


def _of_family(words: Column, measure: Callable[[Column, list[str]], Column]) -> Column:
    """The measure of ``words`` for the family that the classifier names."""
    return F.coalesce(*(F.when(F.col("family") == f, measure(words, [f])) for f in TEMPLATES))


def _pieces(words: Column) -> Column:
    """Overlapping pieces of a paragraph, each twice as long as the longest template.

    A notice lies whole in one of them, while words strewn over a long text do not.
    """
    last = F.floor(F.greatest(F.size(words) - 1, F.lit(0)) / _LONGEST).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(words, i * _LONGEST + 1, F.lit(2 * _LONGEST)))


def _named(words: Column, families: list[str]) -> Column:
    """Whether ``words`` has a name of one of the families."""
    return F.arrays_overlap(words, F.array(*(F.lit(name) for f in families for name in NAMES[f])))


def _nearest(found: DataFrame) -> DataFrame:
    """Of overlapping passages of a text, those nearest to a template."""
    fields = [c for c in found.columns if c not in ("row", "doc_id", "paragraph", "n_lines")]
    match = F.struct("paragraph", (-F.col("n_lines")).alias("less"), (F.col("paragraph") + F.col("n_lines") - 1).alias("last"), *fields)
    texts = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(match)).alias("found"))
    texts = texts.select("doc_id", F.inline(F.array(F.struct("found"))))
    # What a passage holds comes after it, at most so many places on.
    places = (_LONGEST + 1) ** 2
    whole = F.filter(
        "found",
        lambda m, i: ~F.exists(
            F.slice("found", i + 2, F.lit(places)), lambda o: (o["last"] <= m["last"]) & (o["nearness"] >= m["nearness"])
        ),
    )
    apart = F.aggregate(
        whole,
        F.slice("found", 1, 0),
        lambda kept, m: F.when((F.size(kept) == 0) | (F.get(kept, F.size(kept) - 1)["last"] < m["paragraph"]), F.concat(kept, F.array(m)))
        .when(
            F.get(kept, F.size(kept) - 1)["nearness"] < m["nearness"],
            F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(m)),
        )
        .otherwise(kept),
    )
    return texts.select("doc_id", F.inline(apart))


def _likeness(words: Column, families: list[str]) -> Column:
    """Largest part of a template's words that ``words`` has, over the families' templates."""
    return _largest(families, lambda template: _shared(template, words) / len(set(template)))


def _in_order(words: Column, families: list[str]) -> Column:
    """Whether ``words`` has enough words and pairs of neighbours of one of the families' templates."""
    pairs = _pairs(words)

    def near(template: list[str]) -> Column:
        own = set(_template_pairs(template))
        enough = max(SHARED_PAIRS * len(own), min(LEAST_PAIRS, len(own)))
        return (_shared(template, words) >= SHARED_WORDS * len(set(template))) & (_shared(sorted(own), pairs) >= enough)

    return _largest(families, near)


def _nearness(words: Column, families: list[str]) -> Column:
    """Pairs of neighbours that ``words`` and a template share, as a part of all pairs of both."""
    pairs = _pairs(words)

    def part(template: list[str]) -> Column:
        shared = _shared(_template_pairs(template), pairs)
        return shared / (F.size(F.array_distinct(pairs)) + len(set(_template_pairs(template))) - shared)

    return _largest(families, part)


def _template_pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _shared(template: list[str], words: Column) -> Column:
    return F.size(F.array_intersect(F.array(*map(F.lit, template)), words))


def _largest(families: list[str], measure: Callable[[list[str]], Column]) -> Column:
    return F.array_max(F.array(*(measure(_template_words(t)) for f in families for t in TEMPLATES[f])))
