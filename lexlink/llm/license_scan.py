"""Licence notices: fixed phrases by position and templates by exact set similarity.

Each text is cut into words once. Of these only the words of phrases and templates
are kept, with their places, and both searches work on them alone.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexlink.llm.columns import WORD, WORD_ANY_CASE, ascii_lower, stored

# Phrases that name a licence wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual wordings of licence notices and the label each one gives a text.
TEMPLATES = (
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Released under the MIT License", "mit"),
    ("Licensed under the GNU General Public License, version 2", "gpl-2.0"),
    ("Licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("Licensed under CC BY 4.0", "cc-by-4.0"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa-4.0"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met", "bsd"),
)

# Share of a template's distinct words that a block must contain.
CONTAINMENT = 0.9
# Length of a block in words, as a multiple of its template's words.
SPREAD = 1.25


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def place_words(docs: DataFrame, vocabulary: set[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places``: where words of ``vocabulary`` stand in each text, in words from 0; A-Z count as a-z."""
    known = sorted(vocabulary)
    cut = docs.select(F.col(id_col).alias("doc_id"), F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_ANY_CASE), F.lit(0)).alias("words"))
    placed = F.transform("words", lambda word, i: F.struct(i.alias("at"), word.alias("word")))
    # ``lower`` is fast, but also turns some letters beyond ASCII into a-z; what is left is compared exactly.
    likely = F.filter(placed, lambda p: F.lower(p["word"]).isin(known))
    exact = F.transform(likely, lambda p: F.struct(p["at"].alias("at"), ascii_lower(p["word"]).alias("word")))
    return stored(cut.select("doc_id", F.size("words").alias("n_words"),
                             F.filter(exact, lambda p: p["word"].isin(known)).alias("places")), "placed-words")


def similar_blocks(texts: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                   containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, start, template, label, shared, containment``: every block that contains enough of a template.

    An exact set-similarity join. ``texts`` are the placed words of texts. A block is
    a run of words, ``SPREAD`` times as long as the template, whatever lines it
    stands on. Words are ordered from the rarest in the corpus to the most common.
    A block with enough words of a template holds one of the first few in that order
    (prefix filter), so only the surroundings of these are looked at. They are left
    out if too few template words stand there at all (length filter) or too few from
    a start on (positional filter); then the overlap is counted. Around each such
    word the fullest block counts, of equal ones the last; ``start`` is its first
    word and ``shared`` its number of template words. ``template`` is the number of
    the template in ``templates``. Texts without words have no blocks.
    """
    spark = texts.sparkSession
    counts = {r["word"]: r["n"] for r in texts.select(F.explode("places.word").alias("word"))  # one row per known word
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    leads = []
    for number, (text, label) in enumerate(templates):
        words = sorted(set(_words(text)), key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(containment * len(words))
        leads += [(word, number, label, words, need, math.ceil(SPREAD * len(_words(text))))
                  for word in words[:len(words) - need + 1]]
    reach = max(lead[-1] for lead in leads)
    leads = spark.createDataFrame(
        leads, "lead string, template int, label string, template_words array<string>, need int, span int")
    rare = [r["lead"] for r in leads.select("lead").distinct().collect()]
    # A block has at most one known word per place, so these neighbours include all of it.
    around = texts.select("doc_id", F.inline(F.filter(F.transform("places", lambda p, i: F.struct(
        p["word"].alias("lead"), p["at"].alias("at"),
        F.when(p["word"].isin(rare), F.slice("places", F.greatest(i - reach + 2, F.lit(1)), F.lit(2 * reach - 1)))
        .alias("near"))), lambda p: p["near"].isNotNull())))
    near = F.filter("near", lambda p: F.array_contains("template_words", p["word"])
                    & (F.abs(p["at"] - F.col("at")) < F.col("span")))
    joined = (around.join(F.broadcast(leads), "lead").withColumn("near", near)
              .where(F.size(F.array_distinct("near.word")) >= F.col("need")))

    def block(start: Column, i: Column) -> Column:
        words = F.filter("near", lambda p: (p["at"] >= start["at"]) & (p["at"] < start["at"] + F.col("span")))
        enough = (F.size("near") - i >= F.col("need")) & (start["at"] <= F.col("at"))
        return F.struct(F.when(enough, F.size(F.array_distinct(words["word"]))).alias("shared"), start["at"].alias("start"))

    return (joined.withColumn("best", F.array_max(F.transform("near", block)))
            .where(F.col("best.shared") >= F.col("need"))
            .select("doc_id", "best.start", "template", "label", "best.shared",
                    (F.col("best.shared") / F.size("template_words")).alias("containment")).distinct())


def _places(phrase: str, label: str) -> Column:
    """Where the words of ``phrase`` stand consecutively, with the label."""
    first, *others = phrase.split(" ")

    def stands(place: Column, i: Column) -> Column:
        match = place["word"] == first
        for k, word in enumerate(others, 1):
            following = F.get("places", i + k)
            match = match & F.coalesce((following["word"] == word) & (following["at"] == place["at"] + k), F.lit(False))
        return match

    return F.transform(F.filter("places", stands), lambda p: F.struct(p["at"].alias("at"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licences its text names.

    ``doc_id, n_words, n_base`` (places of ``phrases``), ``first_word,
    last_word`` (smallest and largest place, in words from 0), ``base_labels``
    (of the phrases), ``labels`` (also of similar notices) and ``score`` (1 for a
    phrase, else the best share of a template). Labels are distinct, sorted and
    joined by commas. A null text is empty: no words, empty labels, score 0.
    Rows that share an id share the labels of their notices.
    """
    phrases = PHRASES if phrases is None else phrases
    texts = place_words(docs, {w for text in (*phrases, *(t for t, _ in templates)) for w in _words(text)}, id_col, text_col)
    # Of several templates whose blocks start at one word, the one with most words there is the notice.
    notices = (similar_blocks(texts, templates).groupBy("doc_id", "start")
               .agg(F.max(F.struct("shared", "containment", "label")).alias("most"))
               .groupBy("doc_id").agg(F.collect_set("most.label").alias("own"), F.max("most.containment").alias("best")))
    base = texts.select("doc_id", "n_words", F.flatten(F.array(*(_places(*p) for p in phrases.items()))).alias("found"))
    own = F.coalesce("own", F.array().cast("array<string>"))
    return (base.join(notices, "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("found").cast("long").alias("n_base"),
                    F.array_min("found.at").cast("long").alias("first_word"),
                    F.array_max("found.at").cast("long").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("found.label", own)), ",").alias("labels"),
                    F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
