"""License notices found by diagonal voting over word k-grams.

Every k-gram of a text is joined to the places where the same k-gram stands
in a license template.  Matches of one template that keep the same offset lie
on one diagonal; a diagonal with all of a template's k-grams is an exact
place, and neighbouring diagonals together tolerate inserted or lost words.
Words that tell one license from another, such as versions, must agree.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words per k-gram.
K = 3
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Short phrases that name a license wherever their words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Notices of which a large enough part names a license.
NOTICES = (
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)
#: Versions; the 0 in 2.0 tells nothing more.
VERSION = "[1-9][0-9]?"
#: Words that make another license of one whose notice has the first word.
VARIANTS = (
    ("gnu", "lesser|library|affero"),
    ("commons", "noncommercial|commercial|nc|sharealike|alike|sa|noderivatives|noderivs|derivatives|derivs|nd"),
)


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, digits and characters beyond ASCII; none in a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), "")


def kgrams(words: Column) -> Column:
    """A hash of each run of K words; empty if there are fewer."""
    last = F.size(words) - K
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(K)])))


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORDS, text.lower()) if w]


def deciding(words: list[str]) -> tuple[str, list[str], int]:
    """For a notice: a pattern of the words that tell its license from others,
    those that it has itself, and where its version ends."""
    versions = [k for k, w in enumerate(words) if w.isdecimal()]
    pattern = "|".join([VERSION] * bool(versions) + [others for word, others in VARIANTS if word in words])
    return f"^({pattern})$", sorted({w for w in words if pattern and re.fullmatch(pattern, w)}), max(versions, default=-1) + 1


def template_kgrams(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per template k-gram: template, label, exact, pattern, decides, version_end, n_kgrams, at, kgram."""
    rows = []
    for k, (label, text) in enumerate((*phrases, *notices)):
        pattern, decides, version_end = deciding(_template_words(text))
        rows.append(F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(k < len(phrases)).alias("exact"),
                             F.lit(pattern).alias("pattern"), F.array(*map(F.lit, decides)).cast("array<string>").alias("decides"),
                             F.lit(version_end).alias("version_end"), F.lit(text).alias("text")))
    templates = spark.range(1).select(F.inline(F.array(*rows))).withColumn("kgrams", kgrams(words_of(F.col("text"))))
    return templates.select("template", "label", "exact", "pattern", "decides", "version_end", F.size("kgrams").alias("n_kgrams"),
                            F.posexplode("kgrams").alias("at", "kgram"))


def _hits(words: Column, grams: Column, templates: list[list[str]], slack: int) -> Column:
    """The k-grams that some template has: place, gram, and the words near it that may tell licenses apart."""
    known = {tuple(t[k:k + K]) for t in templates for k in range(len(t) - K + 1)}
    hashes = [F.xxhash64(*map(F.lit, gram)) for gram in sorted(known)]
    places = F.array_compact(F.transform(grams, lambda gram, k: F.when(gram.isin(hashes), k)))
    reach = max(map(len, templates), default=0) + slack
    any_deciding = "^(" + "|".join([VERSION, *[others for _, others in VARIANTS]]) + ")$"

    def hit(place: Column) -> Column:
        first = F.greatest(place - reach, F.lit(0))
        around = F.transform(F.slice(words, first + 1, F.lit(2 * reach + K)),
                             lambda word, k: F.struct((first + k).alias("place"), word.alias("word")))
        return F.struct(place.alias("place"), F.get(grams, place).alias("gram"),
                        F.filter(around, lambda near: near["word"].rlike(any_deciding)).alias("near"))

    return F.transform(places, hit)


def find_licenses(docs: DataFrame, text: str = "text", phrases=PHRASES, notices=NOTICES, coverage: float = 0.75,
                  slack: int = 3) -> DataFrame:
    """Adds ``n_words`` and ``licenses`` to each row, replacing columns of these names.

    ``licenses`` lists structs (label, exact, start, end, score), in words from
    0, end exclusive: each place where all words of a phrase stand in a row
    (score 1), and each stretch that holds at least ``coverage`` of a notice's
    k-grams on diagonals at most ``slack`` words apart, and the same deciding
    words as the notice.  Null and empty texts have no words and an empty
    list.  Templates need K words or more.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "licenses", text)]
    row = F.struct(F.monotonically_increasing_id().alias("row"), *[F.col(c) for c in kept]).alias("_row")
    words = docs.select(row, words_of(F.col(text)).alias("_words")).select("*", kgrams(F.col("_words")).alias("_grams"))
    hits = _hits(F.col("_words"), F.col("_grams"), [_template_words(t) for _, t in (*phrases, *notices)], slack)
    # a text without hits keeps one row, with a null
    grams = words.select("_row", F.size("_words").alias("_n"), F.explode_outer(hits).alias("_hit")).select("_row", "_n", "_hit.*")
    templates = F.broadcast(template_kgrams(docs.sparkSession, phrases, notices))  # a few hundred rows
    votes = grams.join(templates, grams["gram"] == templates["kgram"], "left")
    template = ["_row", "_n", "template", "label", "exact", "pattern", "decides", "version_end", "n_kgrams"]
    lines = votes.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"),
        F.array_distinct(F.flatten(F.collect_set("near"))).alias("near"))
    by_template = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_template) > slack), F.lit(True))
    lines = lines.withColumn("stretch", F.sum(apart.cast("int")).over(by_template))
    spans = lines.groupBy(*template, "stretch").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + K).alias("end"),
        F.max_by("diagonal", "last").alias("diagonal"), F.flatten(F.collect_list("near")).alias("near"))
    # a version that differs stands after the last k-gram in common
    read_to = F.greatest("end", F.col("diagonal") + F.col("version_end"))
    inside = F.filter("near", lambda w: (w["place"] >= F.col("first")) & (w["place"] < read_to) & F.rlike(w["word"], F.col("pattern")))
    agree = F.array_sort(F.array_distinct(F.transform(inside, lambda w: w["word"]))) == F.col("decides")
    score = F.least(F.lit(1.0), F.col("votes") / F.col("n_kgrams"))
    good = F.when(F.col("exact"), F.col("votes") == F.col("n_kgrams")).otherwise((score >= coverage) & agree)
    span = F.when(F.col("template").isNotNull() & good, F.struct("label", "exact", F.col("first").alias("start"), "end",
                                                                 score.alias("score")))
    found = spans.groupBy("_row", "_n").agg(F.sort_array(F.collect_list(span)).alias("licenses"))
    return found.select(*[F.col("_row")[c].alias(c) for c in kept], F.col("_n").cast("long").alias("n_words"), "licenses")
