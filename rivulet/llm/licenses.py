"""Finding licence phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is joined to the pairs of the templates. Matches of a
template that start at the same place of the text lie on one diagonal; its votes say how much
of the template stands there. Neighbouring diagonals are merged, which bridges a word put in or
left out. A notice then counts only if the words that tell it from other licences match too.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import from_files, text_or_empty, with_address

#: Phrases whose words must all stand together, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings and notices of public licences. ``COVERED`` of a notice's word pairs have to match.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
COVERED = 0.8
#: Words that tell licences apart. Each has to follow the word before it in the notice: "GNU Lesser
#: General" is not "GNU General", and "BY-NC-SA 4" is neither "BY-NC 4" nor "BY-SA 4".
TELLING = {"2", "3", "4", "nc", "sa", "general"}
GAP = 2  # merged diagonals are at most so many words apart

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """The word pairs of all templates: a table whose size is fixed by the lists above."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        needed = sum(1 << at for at, word in enumerate(words[1:]) if word in TELLING)
        rows += [(number, label, number < len(PHRASES), len(words) - 1, needed, at, one, other)
                 for at, (one, other) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, pairs int, needed bigint, at int, one string, other string")
    return table.withColumn("gram", F.xxhash64("one", "other"))


def _words() -> Column:
    """The lower-case words of column ``text``."""
    return F.array_remove(F.split(F.lower(text_or_empty()), _SEPARATORS), "")


def _labels(which: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(which)), ",")


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the licences it names.

    ``n_words`` counts the text's words: runs of ASCII letters, digits and non-ASCII characters.
    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word they start at (from 0; null if there is none), ``base_labels`` and
    ``labels`` are sorted labels of the phrases, and of phrases and notices, joined by commas.
    ``score`` is the largest part of a template found, 0 to 1. Null and empty texts have no
    words and no labels. Other columns are ignored.

    Result: ``_row``, ``doc_id`` and these.
    """
    texts = with_address(from_files(docs).select("doc_id", "text")).select("_row", "doc_id", _words().alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))),
                       lambda one, other: F.struct(one.alias("one"), other.alias("other")))
    grams = texts.select("_row", "doc_id", F.posexplode_outer(pairs).alias("place", "pair")).select(
        "_row", "doc_id", "place", "pair.one", "pair.other", F.xxhash64("pair.one", "pair.other").alias("gram"))
    met = grams.join(F.broadcast(_templates(docs.sparkSession)), ["gram", "one", "other"], "left")

    by_template = Window.partitionBy("_row", "template").orderBy("start")
    diagonals = met.groupBy("_row", "doc_id", "template", "label", "phrase", "pairs", "needed", (F.col("place") - F.col("at")).alias("start")).agg(
        F.count("at").alias("votes"), F.bit_or(F.expr("shiftleft(1L, at)")).alias("matched"), F.max("place").alias("last_place"))
    apart = F.col("start") - F.lag("start").over(by_template) > GAP
    merged = diagonals.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_template))
    spans = merged.groupBy("_row", "doc_id", "template", "label", "phrase", "pairs", "needed", "run").agg(
        F.bit_or("matched").alias("matched"),
        F.collect_list(F.when(F.col("phrase") & (F.col("votes") == F.col("pairs")), F.col("start"))).alias("starts"),
        F.max("last_place").alias("last_place"))
    phrase, covered = F.size("starts") > 0, F.bit_count("matched") / F.col("pairs")
    found = phrase | (
        ~F.col("phrase") & (covered >= COVERED) & (F.col("matched").bitwiseAND(F.col("needed")) == F.col("needed")))
    return spans.groupBy("_row", "doc_id").agg(
        F.coalesce(F.max("last_place") + 1, F.lit(0)).cast("long").alias("n_words"),
        F.sum(F.size("starts")).alias("n_base"),
        F.min(F.array_min("starts")).cast("long").alias("first_word"),
        F.max(F.array_max("starts")).cast("long").alias("last_word"),
        _labels(F.when(phrase, F.col("label"))).alias("base_labels"), _labels(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max(covered), F.lit(0.0)).alias("score"))
