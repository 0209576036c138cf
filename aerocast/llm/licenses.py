"""Licence scan: a sparse word n-gram classifier of paragraphs, confirmed by comparison with templates.

Everything runs as DataFrame expressions. Only lines with a few neighbouring
words of a template, or with words that declare a licence, are scored. The
classifier is a lasso logistic regression, so few n-grams carry weight.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.tables import read_text_table, stored

#: Notices by which texts declare their licence, by family.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "BSD": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}
UNKNOWN = "unknown"
#: Variants of each template that the classifier learns from; each lacks about a tenth of the words.
VARIANTS = 40
#: Paragraphs of the corpus that stand for the unknown class, chosen by a hash.
BACKGROUND = 2000
#: One row in so many is kept from the fit, to calibrate its probabilities.
HELD_OUT = 4
TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0]
PENALTY = 0.0005
#: A prediction stands if its probability and the share of a template's words in the notice reach these.
LEAST_PROBABILITY, LEAST_SIMILARITY = 0.5, 0.75
#: Lines that a notice may be wrapped over; each line that may begin one is read with the next ones of its paragraph.
SPANS = [1, 2, 4, 8]
#: How texts declare a licence by its name, whatever the family.
DECLARED = r"\b(?i:licen[sc]ed|released|distributed|published|available)\s+(?i:under)"
NAMED = DECLARED + r"\s+(?i:the\s+terms\s+of\s+)?(?i:(?:the|an?)\s+)?\p{Lu}"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def grams_of(words: Column) -> Column:
    """Distinct words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def similarity(found: Column, templates: list[str], parts=lambda words: F.array_distinct(words)) -> Column:
    """Largest share of a template's different words, or other ``parts``, that are among those ``found``."""
    of = F.array(*[parts(words_of(F.lit(t))) for t in templates])
    return F.array_max(F.transform(of, lambda t: F.size(F.array_intersect(t, found)) / F.size(t)))


def pairs_of(words: Column) -> Column:
    """The pairs of neighbours among ``grams_of(words)``."""
    return F.filter(grams_of(words), lambda g: g.contains(" "))


def template_words() -> str:
    """A pattern of any three neighbouring words of a template, in lower case."""
    texts = [re.findall(r"\w+", t.lower()) for ts in TEMPLATES.values() for t in ts]
    triples = sorted({"[^a-z0-9]+".join(words) for t in texts for words in zip(t, t[1:], t[2:])})
    # Grouped by their first character, so that few alternatives are tried at each word.
    groups = [f"{first}(?:{'|'.join(t[1:] for t in same)})" for first, same in groupby(triples, lambda t: t[0])]
    return r"\b(?:" + "|".join(groups) + r")\b"


def possible_notices(docs: DataFrame) -> DataFrame:
    """Each line with three neighbouring words of a template or a declaration, by itself and with the lines after it.

    A paragraph ends at a line without letters and digits.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines"))
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("paragraph"), line.alias("line")))
    telling = F.filter(numbered, lambda x: F.lower(x.getField("line")).rlike(template_words()) | x.getField("line").rlike(DECLARED))
    following = lambda x: F.array_join(F.slice("lines", x.getField("paragraph") + 1, SPANS[-1]), "\n")
    begun = lines.select("doc_id", "text_key", F.inline(F.transform(telling, lambda x: F.struct(x.getField("paragraph").alias("paragraph"), following(x).alias("rest")))))
    wrapped = begun.withColumn("rest", F.split(F.get(F.split("rest", r"\n[^\p{L}\p{N}\n]*(?:\n|$)", 2), F.lit(0)), "\n"))
    spans = F.filter(F.lit(SPANS), lambda n: (n == 1) | (F.size("rest") > n / 2))
    return wrapped.withColumn("n_lines", F.explode(spans)).withColumn("content", F.array_join(F.slice("rest", F.lit(1), F.col("n_lines")), "\n")).drop("rest")


def training_rows(docs: DataFrame) -> DataFrame:
    """``family`` and ``grams`` of template variants, and of corpus paragraphs unlike any template."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() for t in ts], "family string, content string")
    dropped = F.filter("words", lambda w: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, "variant"), F.lit(10)) > 0))
    variants = known.withColumn("words", words_of(F.col("content"))).withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))).select("family", dropped.alias("words"))
    lines = docs.select(F.explode(F.split("text", "\n")).alias("content")).where(F.length("content").between(1, 2000))
    sample = lines.orderBy(F.xxhash64("content"), "content").limit(BACKGROUND).withColumn("words", words_of(F.col("content")))
    other = sample.where(similarity(F.col("words"), [t for ts in TEMPLATES.values() for t in ts]) < 0.5).select(F.lit(UNKNOWN).alias("family"), "words")
    return variants.union(other).select("family", grams_of(F.col("words")).alias("grams"))


def fit_weights(rows: DataFrame) -> tuple[list[str], list[float], dict[str, list[float]]]:
    """Families, their intercepts, and the weights of each n-gram that has any."""
    families = [*TEMPLATES, UNKNOWN]
    label = F.array_position(F.lit(families), F.col("family")).cast("double") - 1
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=5).fit(rows)
    model = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(counter.transform(rows.withColumn("label", label)))
    matrix = model.coefficientMatrix.toArray()
    # Without background rows the last class is missing from the model; it then has no evidence.
    short = [0.0] * (len(families) - len(matrix))
    weights = {g: [*matrix[:, k].tolist(), *short] for k, g in enumerate(counter.vocabulary) if abs(matrix[:, k]).max() > 1e-3}
    return families, [*model.interceptVector.toArray().tolist(), *short], weights


def class_scores(grams: Column, weights: Column, intercepts: list[float]) -> Column:
    """The intercepts plus the weights of all n-grams that have any."""
    add = lambda sums, g: F.when(weights.getItem(g).isNull(), sums).otherwise(F.zip_with(sums, weights.getItem(g), lambda x, y: x + y))
    return F.aggregate(grams, F.lit(intercepts), add)


def probability(scores: Column, of: Column, temperature: float) -> Column:
    """Probability of the class with score ``of``."""
    return 1 / F.aggregate(scores, F.lit(0.0), lambda total, x: total + F.exp((x - of) / temperature))


def calibrated_temperature(rows: DataFrame, scores: Column, families: list[str]) -> float:
    """The temperature that makes the right classes of held-out rows likeliest."""
    own = F.element_at("scores", F.array_position(F.lit(families), F.col("family")).cast("int"))
    loss = [F.avg(-F.log(F.greatest(probability(F.col("scores"), own, t), F.lit(1e-12)))).alias(str(k)) for k, t in enumerate(TEMPERATURES)]
    losses = rows.withColumn("scores", scores).agg(*loss).first()
    return TEMPERATURES[min(range(len(TEMPERATURES)), key=lambda k: (losses[k] is None, losses[k] or 0.0))]


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``), each with the line on which it begins.

    Gives ``doc_id``, ``paragraph`` (number of the line), ``family``,
    ``probability``, ``similarity`` to the family's nearest template,
    ``n_lines`` and ``content``. A notice may be wrapped over up to eight
    lines of a paragraph. One that declares a licence of no known family by name is of
    family ``unknown``. Null and empty texts have no notices, and an empty
    table gives none. Rows that repeat both id and text count once. Other
    columns are not read.
    """
    rows = stored(training_rows(docs), "licence_rows")
    held_out = F.pmod(F.xxhash64("grams"), F.lit(HELD_OUT)) == 0
    families, intercepts, weights = fit_weights(rows.where(~held_out))
    table = F.create_map(*[F.lit(x) for g, row in weights.items() for x in (g, row)])
    temperature = calibrated_temperature(rows.where(held_out).withColumn("weights", table), class_scores(F.col("grams"), F.col("weights"), intercepts), families)

    found = possible_notices(docs).withColumn("words", words_of(F.col("content"))).withColumn("grams", grams_of(F.col("words")))
    scored = found.withColumn("weights", table).withColumn("scores", class_scores(F.col("grams"), F.col("weights"), intercepts))
    best = F.array_max("scores")
    scored = scored.withColumn("guess", F.array_position("scores", best).cast("int")).withColumn("probability", probability(F.col("scores"), best, temperature))

    # Many lines hold most words of a short template by chance, so wrapped notices need its pairs of neighbours.
    near = lambda *how: F.element_at(F.array(*[similarity(*how[:1], TEMPLATES[f], *how[1:]) for f in families[:-1]], F.lit(0.0)), F.col("guess"))
    scored = scored.withColumn("similarity", F.when(F.col("n_lines") == 1, near(F.col("words"))).otherwise(near(F.col("grams"), pairs_of)))
    sure = (F.col("guess") < len(families)) & (F.col("probability") >= LEAST_PROBABILITY) & (F.col("similarity") >= LEAST_SIMILARITY)
    named = F.col("content").rlike(r"^[^\n]*" + NAMED)
    judged = scored.withColumn("family", F.when(sure, F.element_at(F.lit(families), F.col("guess"))).when(named, F.lit(UNKNOWN))).where("family is not null")

    # The fewest lines that settle the family tell where a notice ends.
    notice = F.struct("family", "probability", "similarity", "n_lines", "content")
    order = F.struct(F.col("family") == UNKNOWN, F.col("n_lines"))
    notices = judged.groupBy("doc_id", "text_key", "paragraph").agg(F.min_by(notice, order).alias("notice")).select("doc_id", "text_key", "paragraph", "notice.*")
    # A wrapped notice gives way to a better one that begins within its lines, and the other way round.
    place = Window.partitionBy("doc_id", "text_key", "family").orderBy("paragraph").rangeBetween(1 - SPANS[-1], SPANS[-1] - 1)
    others = F.collect_list(F.struct("paragraph", "n_lines", "similarity")).over(place)
    start, own = F.col("paragraph"), F.col("similarity")

    def better(other: Column) -> Column:
        begins, likeness = other.getField("paragraph"), other.getField("similarity")
        within = (begins > start) & (begins < start + F.col("n_lines")) & (likeness >= own)
        return within | (begins < start) & (begins + other.getField("n_lines") > start) & (likeness > own)

    return notices.withColumn("others", others).where(~F.exists("others", better)).drop("text_key", "others")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the table documents."""
    return license_notices(read_text_table(spark, root, "documents"))
