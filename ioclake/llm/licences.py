"""Finding licence notices in documents, paragraph by paragraph.

A logistic regression over word n-grams tells licence families from ordinary
text. It is trained on notices of each family, whole and in part, and on all
paragraphs of the corpus, of which only the terms that notices use count, so that
paragraphs with the same ones are one weighted example. How sure it must be is set on paragraphs that were
kept out of the training, and each finding has to share enough of its wording
with a notice of the family, or name the licence in a short form. A notice may
be wrapped over any number of lines. Everything runs in Spark's own operators.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.llm.storage import once, written

# Notices by licence family, as they are commonly written above or below a text.
NOTICES: dict[str, list[str]] = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "creative-commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "reserved": [
        "All rights reserved.",
    ],
}
# Names of the licences, for short forms such as "Licensed under the GPL v3".
NAMES: dict[str, list[str]] = {
    "apache": ["Apache License", "Apache Licence", "Apache Software License", "Apache 2", "Apache v2"],
    "bsd": ["BSD", "2-clause BSD", "3-clause BSD", "New BSD", "Modified BSD", "Simplified BSD"],
    "creative-commons": ["CC BY", "CC0", "Creative Commons"],
    "gpl": ["GPL", "GPLv2", "GPLv3", "LGPL", "LGPLv2", "LGPLv3", "AGPL", "AGPLv3", "General Public License",
            "Lesser General Public License", "Affero General Public License"],
    "mit": ["MIT"],
    "mozilla": ["MPL", "MPLv2", "Mozilla Public License"],
}
SHORT_FORMS = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the terms of the {}",
               "License: {}", "SPDX-License-Identifier: {}", "{} licensed"]
UNKNOWN = "unknown"
FEATURES = 1 << 14
ORDINARY_WEIGHT = 6_400    # of all ordinary paragraphs together, at most; a part of a notice weighs 1
LEVELS = 10_000            # steps of the probability that a finding must have
WRONG_SHARE = 0.001        # of ordinary paragraphs that may pass the classifier
SHARED_WORDING = 0.6       # of a notice's word pairs that a finding must have


def paragraphs(docs: DataFrame) -> DataFrame:
    """Non-blank lines of ``doc_id, text`` as ``doc_id, paragraph`` (from 0), ``line`` and its ``words``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")).where(
        F.length(F.trim("line")) > 0)
    return lines.select("doc_id", "paragraph", "line", word_list(F.col("line")).alias("words"))


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    """Neighbouring words as one term each."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)).otherwise(a))


def _notice_terms(words: Column) -> Column:
    """Words and word pairs that also occur in a notice or a short form, each once and in order."""
    texts = [text for texts in NOTICES.values() for text in texts]
    texts += [form.format(name) for names in NAMES.values() for name in names for form in SHORT_FORMS]
    pairs = {pair for text in texts for pair in _pairs_of(text)}
    known = sorted(pairs | {word for pair in pairs for word in pair.split()})
    return F.array_sort(F.array_distinct(F.filter(F.concat(words, word_pairs(words)), lambda term: term.isin(known))))


def _features(rows: DataFrame) -> DataFrame:
    """Add ``features`` of the column ``terms``."""
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").select("family", word_list(F.col("notice")).alias("words"))


def _pairs_of(notice: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", notice.lower())
    return sorted({" ".join(pair) for pair in zip(words, words[1:])})


def _any_name(names: list[str]) -> str:
    return f"(?:gnu )?(?:{'|'.join(' '.join(re.findall(r'[a-z0-9]+', n.lower())) for n in names)})"


def _under(names: list[str]) -> str:
    """Pattern of "under the terms of the" and the like before a name, in lower-case words between single spaces."""
    return f"under (?:the )?(?:terms of (?:the )?)?(?:version [0-9]+ (?:[0-9]+ )?of (?:the )?)?{_any_name(names)}"


def _short_form(names: list[str]) -> str:
    """Pattern of all short forms with these names, in lower-case words between single spaces."""
    name = _any_name(names)
    return (f"(?<![\\p{{L}}\\p{{N}}])(?:{_under(names)}|(?:^|spdx )licen[sc]e (?:identifier )?{name}|{name} licen[sc]ed)"
            "(?![\\p{L}\\p{N}])")


def _marks() -> list[str]:
    """Words and word pairs of which every text with enough of a notice's wording has one.

    Long words come first, as few other texts have them; short ones count only in pairs.
    """
    marks = set()
    for notice in (text for texts in NOTICES.values() for text in texts):
        pairs = _pairs_of(notice)
        words = {w for p in pairs for w in p.split() if len(w) >= 6}
        for mark in sorted(words, key=lambda w: (-len(w), w)) + sorted(pairs, key=lambda p: (-len(p), p)):
            left = [p for p in pairs if p not in marks and not marks & set(p.split())]
            if len(left) < SHARED_WORDING * len(pairs):
                break
            if mark in words or mark in left:
                marks.add(mark)
    return sorted(marks)


def _may_have_notice(text: Column) -> Column:
    """False only for texts without any notice; spares them the search line by line."""
    between = "[^\\p{L}\\p{N}]+"
    words = ["licen", *[m for m in _marks() if " " not in m]]
    pairs = "|".join(m.replace(" ", between) for m in _marks() if " " in m)
    # Of the short forms, only those with "under" can do without "licen".
    short = _under([n for names in NAMES.values() for n in names]).replace(" ", between)
    found = [lambda t, w=w: t.contains(w) for w in words] + [lambda t: t.contains("under") & t.rlike(short)]
    if pairs:
        found.append(lambda t: t.rlike(f"(?:{pairs})(?![\\p{{L}}\\p{{N}}])"))
    return once(F.lower(text), lambda t: reduce(or_, [has(t) for has in found]))


def _shared_wording(words: Column, family: str) -> Column:
    """Largest share of a notice's word pairs that the words hold, over the notices of the family."""
    return once(word_pairs(words), lambda pairs: _share_of_notice(pairs, family))


def _share_of_notice(terms: Column, family: str) -> Column:
    shares = [F.size(F.array_intersect(F.lit(p), terms)) / len(p) for p in map(_pairs_of, NOTICES[family])]
    return F.greatest(F.lit(0.0), *shares)


def _names_licence(words: Column, family: str) -> Column:
    """1 if the words hold a short form of the family, else 0."""
    if family not in NAMES:
        return F.lit(0.0)
    return once(F.array_join(words, " "), lambda t: ((t.contains("under") | t.contains("licen"))
                                                     & t.rlike(_short_form(NAMES[family]))).cast("double"))


def _wording(words: Column, family: str) -> Column:
    return F.greatest(_shared_wording(words, family), _names_licence(words, family))


def _of_family(measure: Callable[[Column, str], Column], words: Column) -> Column:
    """The measure for the family in the column ``family``."""
    value = F.lit(0.0)
    for family in NOTICES:
        value = F.when(F.col("family") == family, measure(words, family)).otherwise(value)
    return value


def wordings(docs: DataFrame) -> DataFrame:
    """Runs of lines with enough of the wording of a notice: ``row, doc_id, family, first, last, paragraph, words, wording``.

    No run can lose its first or last line. ``row`` tells the rows of ``docs``
    apart; ``first`` and ``last`` count its lines that have words.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("paragraph"), word_list(line).alias("words"))),
                     lambda line: F.size(line["words"]) > 0)
    # A line has a word at least, so no notice is wrapped over more lines than it has words.
    longest = max(len(_pairs_of(text)) + 1 for texts in NOTICES.values() for text in texts)
    from_each = once(lines, lambda every: F.transform(every, lambda line, i: F.struct(
        line["paragraph"].alias("paragraph"), F.slice(every, i + 1, F.lit(longest))["words"].alias("lines"))))
    starts = (docs.where(_may_have_notice(F.col("text"))).select(F.monotonically_increasing_id().alias("row"), "doc_id", from_each.alias("starts"))
              .select("row", "doc_id", F.posexplode("starts").alias("first", "start"))
              .select("row", "doc_id", "first", "start.*"))
    # What a notice has after its first line is no longer than the notice.
    near = F.concat(F.get("lines", F.lit(0)), F.slice(F.flatten(F.slice("lines", 2, longest)), 1, longest))
    starts = starts.withColumn("near", near).where(_may_have_notice(F.array_join("near", " ")))
    enough = [F.when(_wording(F.col("near"), family) >= SHARED_WORDING, F.lit(family)) for family in sorted(NOTICES)]
    starts = written(starts.withColumn("families", F.array_compact(F.array(*enough))).where(F.size("families") > 0).drop("near"), "licence_lines")

    def enough_of(measure: Callable[[Column, str], Column], words: Column) -> Column:
        return _of_family(measure, words) >= SHARED_WORDING

    def run(first: int, n: Column) -> Column:
        return F.flatten(F.slice("lines", first, n))

    runs = starts.withColumn("family", F.explode("families")).drop("families")
    runs = runs.withColumn("n", F.explode(F.sequence(F.lit(1), F.size("lines"))))
    # All of a line between the first and the last belongs to the notice.
    runs = runs.where((F.col("n") <= 2) | (F.size(run(2, F.greatest(F.col("n") - 2, F.lit(0)))) <= longest))
    runs = runs.select("*", run(1, F.col("n")).alias("words"))
    # A short form can be a part of a longer notice, so each kind has its own runs.
    whole = [enough_of(measure, F.col("words")) & ~enough_of(measure, run(1, F.col("n") - 1)) & ~enough_of(measure, run(2, F.col("n") - 1))
             for measure in (_shared_wording, _names_licence)]
    runs = runs.where(reduce(or_, whole)).withColumn("wording", _of_family(_wording, F.col("words")))
    return runs.select("row", "doc_id", "family", "first", (F.col("first") + F.col("n") - 1).alias("last"),
                                    "paragraph", "words", "wording")


def train(ordinary: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """Fit the classifier; returns it with the least probability that a finding must have.

    ``ordinary`` has ``words`` of paragraphs. Every fifth, by a hash, is kept out of the training to set that
    probability. Those with the wording of a notice are left out.
    """
    spark = ordinary.sparkSession
    families = [*sorted(NOTICES), UNKNOWN]
    every_name = _short_form([n for names in NAMES.values() for n in names])
    named = once(F.array_join("words", " "), lambda t: (t.contains("under") | t.contains("licen")) & t.rlike(every_name))
    some = (ordinary.where(~named).groupBy(_notice_terms(F.col("words")).alias("terms"),
                                           (F.pmod(F.xxhash64("words"), F.lit(5)) == 0).alias("kept_out"))
            .agg(F.count(F.lit(1)).alias("n")))
    shared = F.greatest(*[_share_of_notice(F.col("terms"), family) for family in NOTICES])
    some = written(some.where(shared < SHARED_WORDING / 2), "ordinary_paragraphs")
    total = some.where("not kept_out").agg(F.sum("n")).first()[0] or 1
    notices = _notices(spark)
    # Notices also occur cut short and inside other text, so their parts of half the length and more are examples too.
    parts = notices.select("family", "words", F.explode(F.sequence(F.ceil(F.size("words") / 2).cast("int"), F.size("words"))).alias("n"))
    parts = parts.select("family", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("at"))
    parts = parts.select("family", F.slice("words", F.col("at"), F.col("n")).alias("words"))
    short = spark.createDataFrame([(family, form.format(name)) for family, names in NAMES.items() for name in names
                                   for form in SHORT_FORMS], "family string, notice string")
    parts = parts.union(short.select("family", word_list(F.col("notice"))))
    blank = spark.createDataFrame([(UNKNOWN, ["the"]), (UNKNOWN, [])], "family string, words array<string>")
    examples = parts.union(blank).select("family", _notice_terms(F.col("words")).alias("terms"), F.lit(1.0).alias("weight"))
    examples = examples.union(some.where("not kept_out").select(
        F.lit(UNKNOWN), "terms", F.col("n") * min(1.0, ORDINARY_WEIGHT / total)))
    number = F.array_position(F.lit(families), F.col("family")).cast("double") - 1
    examples = written(_features(examples).select("features", number.alias("label"), "weight"), "licence_examples")
    model = LogisticRegression(regParam=0.001, maxIter=40, family="multinomial", weightCol="weight").fit(examples)
    step = F.ceil(F.col("probability") * LEVELS) / LEVELS  # rounded, so that few levels are counted
    level = _most_probable(some.where("kept_out"), model).agg(F.percentile(step, 1 - WRONG_SHARE, F.col("n"))).first()[0]
    return model, max(0.5, level or 0.0)


def classify(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the most probable licence ``family`` of each row's ``words`` and its ``probability``."""
    return _most_probable(rows.withColumn("terms", _notice_terms(F.col("words"))), model)


def _most_probable(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    families = sorted(NOTICES)
    odds = vector_to_array("scores")
    scored = model.setProbabilityCol("scores").setRawPredictionCol("").setPredictionCol("").transform(_features(rows))
    scored = scored.withColumn("odds", F.slice(odds, 1, len(families))).withColumn("probability", F.array_max("odds"))
    return scored.withColumn("family", F.element_at(F.lit(families), F.array_position("odds", F.col("probability")).cast("int"))
                             ).drop("terms", "features", "scores", "odds")


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in documents: ``doc_id, paragraph, family, probability, wording``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A paragraph
    is a line, numbered from 0; a notice that is wrapped over several lines has
    the number of its first. Lines that the classifier is not sure about, or that
    share too little wording with the family's notices, are unknown and have no
    row; so have null, empty and blank texts. Repeated rows give repeated findings.
    """
    model, least = train(paragraphs(docs))
    found = classify(wordings(docs).withColumnRenamed("family", "worded"), model)
    found = found.where((F.col("probability") >= least) & (F.col("family") == F.col("worded")))
    # Runs that overlap are parts of one notice; the first of them stands for it.
    in_order = Window.partitionBy("row", "family").orderBy("first", F.desc("last"), F.desc("wording"))
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") < F.col("first")))
            .select("doc_id", "paragraph", "family", "probability", "wording"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the corpus."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
