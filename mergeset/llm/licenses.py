"""License phrases and notices by diagonal voting.

All rolling word pairs of a text are joined to the pairs of known phrases.
Pairs that lie in a text as they lie in a phrase have the same offset between
the two: they vote for a diagonal. Neighbouring diagonals are merged, which
bridges inserted or missing words. In a span, a diagonal counts if it goes on in
the phrase after those before it in the text. A span is verified if enough of the phrase
is on such diagonals, and with it the words that tell its license from similar ones.
Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeset.llm.jobs import read_table

#: Words are what is left of a lower-cased text between these ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that count only where all their words stand together.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Notices that count from SPAN_SHARE of their word pairs, if all their MARKS are there too.
#: A notice has at most 62 words and marks.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "either version 2 of the license or at your option any later version": "gpl-2.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: What tells a notice from those of other licenses or versions. Of each mark, one of the word pairs must be in the span.
MARKS = {
    "this work is licensed under the gnu general public license version 3": [["gnu general", "the general"], ["version 3", "license 3", "license v3", "v 3"]],
    "either version 2 of the license or at your option any later version": [["version 2", "either 2", "either v2", "v 2"], ["2 of", "v2 of", "2 0"]],
    "this source code form is subject to the terms of the mozilla public license v 2 0": [["the mozilla", "mozilla public"], ["v 2", "version 2", "license 2", "license v2"]],
    "licensed under cc by nc 4 0": [["by nc"], ["nc 4", "nc v", "nc version", "nc license", "nc international"]],
    "licensed under cc by sa 4 0": [["by sa"]],
}
SPAN_SHARE = 0.75
#: Diagonals up to so many words apart belong to one span.
NEAR = 3


def phrase_pairs() -> DataFrame:
    """One row for each word pair of each phrase; their number is that of the tables above."""
    rows = []
    for exact, phrases in ((True, PHRASES), (False, NOTICES)):
        for phrase, label in phrases.items():
            words, marks = phrase.split(), MARKS.get(phrase, [])
            n = len(words) - 1
            of_phrase = (phrase, label, exact, n, (1 << n + len(marks)) - (1 << n))
            rows += [(one, other, *of_phrase, at, 1 << at) for at, (one, other) in enumerate(zip(words, words[1:]))]
            for bit, mark in enumerate(marks, n):
                for one, other in map(str.split, mark):
                    at = words.index(one) if one in words else words.index(other) - 1 if other in words else n - 1
                    rows.append((one, other, *of_phrase, at, 1 << bit))
    # every text also has the pair 0, so that texts without a phrase stay
    rows.append((None, None, None, None, False, 1, 0, 0, 0))
    names = {"phrase": "string", "label": "string", "exact": "boolean", "phrase_pairs": "int", "marks": "bigint", "at": "int", "bit": "bigint"}
    values = [F.struct((F.xxhash64(F.lit(one), F.lit(other)) if one else F.lit(0).cast("bigint")).alias("pair"), *(F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, names.items()))) for one, other, *row in rows]
    return SparkSession.active().range(1).select(F.inline(F.array(*values)))


def split_words(text: Column) -> Column:
    """Words in order; an empty string comes first or last where a separator does.

    The Kelvin sign is the only character outside ASCII whose lower case is
    an ASCII letter. It is replaced, so that only A-Z are folded.
    """
    return F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))), SEPARATORS)


def license_spans(docs: DataFrame) -> DataFrame:
    """Places of phrases and notices in ``docs`` (doc_id, text).

    Returns row (a number of the text's row), doc_id, n_words, label, exact,
    first_word (from 0), share (of the phrase's pairs that were found in
    order) and marked (whether all its MARKS were).
    Every text has at least one row; in a text without any place, label is
    null.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", split_words(F.col("text")).alias("words"))
    size = F.size("words")
    lead = (F.element_at("words", 1) == "").cast("int")
    trail = ((size > 1) & (F.element_at("words", -1) == "")).cast("int")
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(size - 1, F.lit(0))), lambda one, other: F.xxhash64(one, other))
    paired = words.select("row", "doc_id", (size - lead - trail).cast("bigint").alias("n_words"), lead.alias("lead"), F.array_append(pairs, F.lit(0).cast("bigint")).alias("pairs"))
    placed = paired.select("row", "doc_id", "n_words", "lead", F.posexplode_outer("pairs").alias("place", "pair"))
    votes = placed.join(F.broadcast(phrase_pairs()), "pair").withColumn("diagonal", F.when(F.col("label").isNotNull(), F.col("place") - F.col("lead") - F.col("at")))
    text, phrase = ["row", "doc_id", "n_words"], ["label", "exact", "phrase", "phrase_pairs", "marks"]
    diagonals = votes.groupBy(*text, *phrase, "diagonal").agg(F.bit_or("bit").alias("found"), F.min(F.col("place") - F.col("lead")).alias("first_word"), F.min("at").alias("begin"), F.max("at").alias("end"))
    order = Window.partitionBy("row", "phrase").orderBy("diagonal")
    begins = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR), F.lit(True))
    spans = diagonals.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(order))
    before = Window.partitionBy("row", "phrase", "span").orderBy("first_word", "begin").rowsBetween(Window.unboundedPreceding, -1)
    ordered = spans.withColumn("in_order", F.coalesce(F.col("begin") > F.max("end").over(before), F.lit(True)))
    merged = ordered.groupBy(*text, *phrase, "span").agg(F.bit_or(F.when(F.col("in_order"), F.col("found"))).alias("found"), F.min("first_word").cast("bigint").alias("first_word"))
    share = F.bit_count(F.col("found").bitwiseAND(F.expr("shiftleft(1L, phrase_pairs) - 1"))) / F.col("phrase_pairs")
    marked = F.col("found").bitwiseAND(F.col("marks")) == F.col("marks")
    return merged.select(*text, "label", "exact", "first_word", share.alias("share"), marked.alias("marked"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of PHRASES, ``first_word`` and ``last_word``
    are the first word of the first and last of them (null without any), and
    ``base_labels`` names them. ``labels`` also has the notices found.
    ``score`` is the largest share of a phrase or notice that the text has.
    A null text counts as empty.
    """
    spans = license_spans(docs)
    base = F.col("exact") & (F.col("share") == 1)
    listed = lambda condition: F.concat_ws(",", F.array_sort(F.collect_set(F.when(condition, F.col("label")))))
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).alias("last_word"),
            listed(base).alias("base_labels"),
            listed(base | ~F.col("exact") & F.col("marked") & (F.col("share") >= SPAN_SHARE)).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_report(read_table(spark, folder, "documents"))
