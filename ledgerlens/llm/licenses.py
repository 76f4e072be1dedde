"""Licence notices in text: named phrases, and an exact set-similarity join with templates.

The join finds every block of a text that holds at least a given share of a template's
distinct words. A block is a run of words from one of the template's words on, up to twice as many
as the template has, wherever lines break: notices are often wrapped, and may have words put in. Words are ordered by their
frequency over all texts, rarest first. Texts are cut into overlapping passages, so that every
block lies within one, and three filters leave few passages to search for blocks:

* prefix: a block that meets the threshold holds one of the template's rarest words, so only
  texts and passages with such a word are looked into;
* length: the passage holds enough words that occur in templates at all;
* position: enough words follow the first common one, in the passage and in the template.

Notices of different licences may differ in one word. A template that holds its licence's name
therefore matches only blocks with that name.

Everything is a DataFrame expression; texts do not shuffle.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import quoted

# Words: runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary wordings of licence notices.
TEMPLATES = (
    ("apache", "under the Apache License"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a "
               "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License"),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("agpl", "under the GNU Affero General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("epl", "under the terms of the Eclipse Public License"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
)

# Names that tell apart licences whose notices are nearly the same. A block matches a template
# that holds a name of its label only if such a name stands in the block too, word after word.
NAMES = {
    "apache license": "apache",
    "apache org": "apache",
    "gnu general public": "gpl",
    "gnu lesser general public": "lgpl",
    "gnu affero general public": "agpl",
    "mit license": "mit",
    "mozilla public": "mpl",
    "eclipse public": "epl",
    "attribution license": "cc-by",
    "attribution international": "cc-by",
    "attribution 1": "cc-by",
    "attribution 2": "cc-by",
    "attribution 3": "cc-by",
    "attribution 4": "cc-by",
    "attribution noncommercial": "cc-by-nc",
    "by nc": "cc-by-nc",
    "attribution sharealike": "cc-by-sa",
}
THRESHOLD = 0.8
BLOCK_SHARE = 2         # words of a block for each word of the template
PASSAGE = 128           # template words at which the blocks of one passage start


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words as a whole word, in any ASCII case."""
    return f"(?i)(?<!{WORD})(?:{'|'.join(map(re.escape, words))})(?!{WORD})"


def _phrase(phrase: str) -> str:
    return GAP.join(phrase.split())


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "+")).cast("long")


def phrase_places(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and the places of the licence phrases, counted in words.

    ``n_base`` counts all places, ``first_word`` and ``last_word`` are the smallest and
    largest start (null without a place), and ``base_labels`` lists the labels in order.
    Case matters for no ASCII letter. Null counts as an empty text.
    """
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    anywhere = f"(?i)(?<!{WORD})(?:{'|'.join(map(_phrase, PHRASES))})(?!{WORD})"
    count = F.regexp_count(text, F.lit(anywhere)).cast("long")
    # The text before the first place, and before the last one.
    before_first = F.regexp_extract(text, f"(?s)^(.*?){anywhere}", 1)
    before_last = F.regexp_extract(text, f"(?s)^(.*){anywhere}", 1)
    labels = F.array_compact(F.array(*[
        F.when(F.regexp_like(text, F.lit(f"(?i)(?<!{WORD}){_phrase(phrase)}(?!{WORD})")), F.lit(label))
        for phrase, label in sorted(PHRASES.items(), key=lambda x: x[1])]))
    found = F.col("n_base") > 0
    return (docs.withColumn("n_words", n_words(text)).withColumn("n_base", count)
            .withColumn("first_word", F.when(found, n_words(before_first)))
            .withColumn("last_word", F.when(found, n_words(before_last)))
            .withColumn("base_labels", F.when(found, labels).otherwise(F.array().cast("array<string>"))))


def template_words(templates: tuple[tuple[str, str], ...]) -> list[set[str]]:
    """The distinct lower-cased words of each template."""
    return [set(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.lower())) for _, text in templates]


def holds_name(template: tuple[str, str]) -> bool:
    """Whether the template's text holds a name of its own label."""
    label, text = template
    words = " ".join(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.lower()))
    return any(f" {name} " in f" {words} " for name, named in NAMES.items() if named == label)


def block_sizes(templates: tuple[tuple[str, str], ...]) -> list[int]:
    """The most words that a block may have, for each template."""
    return [BLOCK_SHARE * len(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.lower()))
            for _, text in templates]


def word_ranks(docs: DataFrame, words: set[str], text_col: str = "text") -> dict[str, int]:
    """Place of each word when ordered by frequency over all texts, rarest first.

    Only occurrences of ``words`` are counted, in one pass, with one row per word at the end.
    """
    found = docs.select(F.explode(F.regexp_extract_all(
        F.col(quoted(text_col)), F.lit(_any_of(sorted(words, key=lambda w: (-len(w), w)))), F.lit(0)))
        .alias("word"))
    counts = {row["word"]: row["count"]
              for row in found.groupBy(F.lower("word").alias("word")).count().collect()}
    ordered = sorted(words, key=lambda w: (counts.get(w, 0), w))
    return {word: place for place, word in enumerate(ordered)}


def _template_table(spark: SparkSession, templates: tuple[tuple[str, str], ...],
                    ranks: dict[str, int], threshold: float) -> DataFrame:
    """One row per template and word of its prefix: every match shares one of these words."""
    rows = []
    for number, ((label, _), words, size) in enumerate(zip(
            templates, template_words(templates), block_sizes(templates))):
        ordered = sorted(ranks[w] for w in words)
        least = max(1, math.ceil(threshold * len(ordered) - 1e-9))
        named = holds_name(templates[number])
        rows += [(rank, place, number, label, named, ordered, least, size)
                 for place, rank in enumerate(ordered[:len(ordered) - least + 1])]
    return spark.createDataFrame(rows, "rank int, place int, template int, label string, named boolean, "
                                       "template_words array<int>, least int, block_size int")


def _passages(texts: DataFrame, words: list[str], longest: int) -> DataFrame:
    """``texts`` with one row per ``passage``: template words, their places in the text, and the
    label of the licence whose name begins there, if any.

    Each block of at most ``longest`` words that starts with a template word is in a passage.
    """
    def name_at(place: Column) -> Column:
        return F.coalesce(*[F.when(reduce(and_, [F.get("every", place + i) == word for i, word in
                                                 enumerate(name.split())]), F.lit(label))
                            for name, label in NAMES.items()])

    found = F.filter(F.transform("every", lambda w, at: F.struct(at.alias("at"), w.alias("word"))),
                     lambda hit: hit["word"].isin(words))
    hits = F.transform(found, lambda hit: F.struct(hit["at"].alias("at"), hit["word"].alias("word"),
                                                   name_at(hit["at"]).alias("name")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("hits"), F.lit(1)), F.lit(PASSAGE))
    return (texts.withColumn("every", F.regexp_extract_all(F.lower("text"), F.lit(WORD + "+"), F.lit(0)))
            .withColumn("hits", hits)
            .withColumn("passage", F.explode(F.transform(
                starts, lambda start: F.slice("hits", start, PASSAGE + longest))))
            .drop("hits", "every", "text"))


def _matching_blocks(docs: DataFrame, templates: tuple[tuple[str, str], ...], threshold: float,
                     id_col: str, text_col: str) -> DataFrame:
    """One row per passage and template with ``blocks``: the place of the first word of each
    block that meets the threshold, and how many words it shares with the template."""
    spark = docs.sparkSession
    ranks = word_ranks(docs, set().union(*template_words(templates)), text_col)
    table = _template_table(spark, templates, ranks, threshold)
    rare = {row["rank"] for row in table.select("rank").distinct().collect()}
    rare_words = [w for w, r in ranks.items() if r in rare]
    rank_of = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])

    texts = (docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
             .filter(F.regexp_like("text", F.lit(_any_of(rare_words))))
             .withColumn("digest", F.sha2("text", 256))
             # Words in each line, to tell the line of a word.
             .withColumn("line_words", F.transform(
                 F.split("text", "\n"), lambda line: F.regexp_count(line, F.lit(WORD + "+")))))
    ranked = (_passages(texts, list(ranks), max(block_sizes(templates)))
              .filter(F.exists("passage", lambda hit: hit["word"].isin(rare_words)))
              .withColumn("passage", F.transform("passage", lambda hit: F.struct(
                  hit["at"].alias("at"), F.element_at(rank_of, hit["word"]).alias("rank"),
                  hit["name"].alias("name"))))
              .withColumn("words", F.array_sort(F.array_distinct(F.col("passage.rank")))))
    pairs = (ranked.select("*", F.posexplode("words").alias("place_in_passage", "rank"))
             .join(F.broadcast(table), "rank", "inner"))
    enough_words = F.size("words") >= F.col("least")
    enough_left = (F.least(F.size("template_words") - F.col("place"),
                           F.size("words") - F.col("place_in_passage")) >= F.col("least"))
    common = F.array_intersect("words", "template_words")

    def block(hit: Column, n: Column) -> Column:
        following = F.filter(F.slice("shared", n + 1, F.col("block_size")),
                             lambda other: other["at"] < hit["at"] + F.col("block_size"))
        named = ~F.col("named") | F.exists("names", lambda name: (name >= hit["at"])
                                           & (name < hit["at"] + F.col("block_size")))
        common = F.when(named, F.size(F.array_distinct(following["rank"]))).otherwise(0)
        return F.struct(hit["at"].alias("at"), common.alias("common"))

    return (pairs.filter(enough_words & enough_left).withColumn("common", common)
            # A pair meets once for each rare word it shares; the first of them speaks for it.
            .filter((F.col("common")[0] == F.col("rank")) & (F.size("common") >= F.col("least")))
            .withColumn("shared", F.filter(
                "passage", lambda hit: F.array_contains("template_words", hit["rank"])))
            .withColumn("names", F.filter("passage", lambda hit: F.coalesce(
                hit["name"] == F.col("label"), F.lit(False)))["at"])
            .withColumn("blocks", F.filter(F.transform("shared", block),
                                           lambda found: found["common"] >= F.col("least")))
            .filter(F.size("blocks") > 0))


def similar_blocks(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                   threshold: float = THRESHOLD, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every line of a text on which a block begins that holds at least ``threshold`` of a
    template's distinct words. The block may go on over the next lines.

    Returns ``id_col``, ``line`` (from 0), ``template`` (its number), ``label`` and the best
    ``containment``. Null and empty texts have no match; rows that share an id share their lines.
    """
    found = _matching_blocks(docs, templates, threshold, id_col, text_col).select(
        "id", "line_words", "template", "label", F.size("template_words").alias("size"),
        F.explode("blocks").alias("block"))
    # Takes the words of line after line away until the block's first word is reached.
    start = F.struct(F.col("block.at").alias("left"), F.lit(0).alias("line"))
    line = F.aggregate("line_words", start, lambda so_far, n: F.when(
        so_far["left"] >= n, F.struct((so_far["left"] - n).alias("left"), (so_far["line"] + 1).alias("line")))
        .otherwise(F.struct(F.lit(-1).alias("left"), so_far["line"].alias("line"))))["line"]
    return (found.withColumn("line", line).groupBy("id", "line", "template", "label")
            .agg(F.max(F.col("block.common") / F.col("size")).alias("containment"))
            .withColumnRenamed("id", id_col))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  threshold: float = THRESHOLD, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the phrase places, and the ``labels`` of phrases and
    matching blocks together (distinct, in order).

    ``score`` is 1 with a phrase, else the best containment of a template, else 0. A null text
    counts as empty; rows may share an id or have none, and each gets the labels of its own text.
    """
    containment = F.array_max(F.col("blocks.common")) / F.size("template_words")
    matches = (_matching_blocks(docs, templates, threshold, id_col, text_col)
               .groupBy(F.col("id").alias("_id"), F.col("digest").alias("_text"))
               .agg(F.collect_set("label").alias("_labels"), F.max(containment).alias("_best")))
    base = (phrase_places(docs.select(F.col(quoted(id_col)), F.col(quoted(text_col))), text_col)
            .withColumn("_digest", F.sha2(F.col(quoted(text_col)), 256)).drop(text_col))
    own = F.col(quoted(id_col)).eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_text"))
    none = F.array().cast("array<string>")
    return (base.join(matches, own, "left")
            .withColumn("labels", F.array_sort(F.array_union(
                "base_labels", F.coalesce("_labels", none))))
            .withColumn("score", F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_best", F.lit(0.0))))
            .drop("_id", "_text", "_digest", "_labels", "_best"))
