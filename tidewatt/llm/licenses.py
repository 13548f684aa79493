"""Finding licence notices by the positions of their rarest words.

Each notice is a template: words at relative positions, some of them a key phrase that must be
there in full. Document frequencies over the whole corpus tell each template's rarest word. A
file's places of those words are looked up first; the template's other words are then compared at
their relative positions, and the key phrase is verified. All of this stays within a row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, lower_ascii

# A run of digits, letters and anything outside ASCII, in text whose A-Z are lower-cased.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_MATCH = 0.8


@dataclass(frozen=True)
class Template:
    """A notice's words; `key` is the phrase within it that must be there in full (default: all)."""

    label: str
    text: str
    key: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def required(self) -> range:
        key = (self.key or self.text).split()
        starts = range(len(self.words) - len(key) + 1)
        start = next(i for i in starts if self.words[i : i + len(key)] == key)
        return range(start, start + len(key))


TEMPLATES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("agpl", "affero general public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    # Whole sentences of full notices, so that a notice is still found when another of its sentences was changed.
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
             "public license as published by the free software foundation", "redistribute it and or modify it under the terms"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
             "general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
             "except in compliance with the license"),
    Template("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the software", "this permission notice shall be included"),
    Template("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
             "following disclaimer in the documentation and or other materials provided with the distribution",
             "must reproduce the above copyright notice"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
             "with or without fee"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "source code form is subject to"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def _any_of(word: Column, words: list[str]) -> Column:
    return word.isin(words)


def rarest_words(words: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of each template word over all rows of `words`."""
    vocabulary = sorted({word for template in templates for word in template.words})
    found = F.array_distinct(F.filter("words", lambda word: _any_of(word, vocabulary)))
    counts = dict(words.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    most = max(counts.values(), default=1)
    return {word: math.log((most + 1) / (counts.get(word, 0) + 0.5)) for word in vocabulary}


def _places(template: Template, rarity: dict[str, float], rare: Column) -> Column:
    """Where the template stands: structs of start, label, base and matched share of rarity."""
    words = template.words
    anchor = max(template.required, key=lambda i: rarity[words[i]])
    word_at = lambda start, i: F.get(F.col("words"), start + i)
    total = sum(rarity[word] for word in words) or 1.0

    def share(start: Column) -> Column:
        if len(template.required) == len(words):
            return F.lit(1.0)
        parts = (F.when(word_at(start, i) == w, rarity[w] / total).otherwise(0.0) for i, w in enumerate(words))
        return reduce(lambda a, b: a + b, parts)

    def verified(start: Column) -> Column:
        key = (F.coalesce(word_at(start, i) == words[i], F.lit(False)) for i in template.required)
        return reduce(lambda a, b: a & b, key)

    starts = F.transform(F.filter(rare, lambda i: F.get(F.col("words"), i) == words[anchor]), lambda i: i - anchor)
    return F.filter(
        F.transform(
            F.filter(starts, verified),
            lambda start: F.struct(
                start.alias("start"), F.lit(template.label).alias("label"),
                F.lit(template.base).alias("base"), share(start).alias("share"),
            ),
        ),
        lambda place: place["share"] >= LEAST_MATCH,
    )


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices of each document.

    Returns doc_id, n_words, and of the base templates n_base (all places), first_word and last_word
    (smallest and largest start, counted in words from 0; null without a place) and base_labels;
    labels also has the other templates' labels. Both are distinct, sorted and joined by commas,
    empty without any. score is the largest matched share of a template, by the rarity of its words,
    or 0. A null text is an empty one; repeated rows are scanned each for itself.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    words = documents.select("doc_id", F.regexp_extract_all(text, F.lit(LICENSE_WORD), F.lit(0)).alias("words"))
    rarity = rarest_words(words, templates)
    anchors = sorted({max((t.words[i] for i in t.required), key=rarity.get) for t in templates})
    marked = F.transform("words", lambda word, i: F.when(_any_of(word, anchors), i))
    looked_up = words.withColumn("rare", F.array_compact(marked))
    places = F.concat(*(_places(template, rarity, F.col("rare")) for template in templates))
    found = looked_up.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.size("rare") > 0, places).alias("places"),
    ).withColumn("base", F.filter("places", lambda place: place["base"]))

    def labels(places: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ","), F.lit(""))

    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        # The shares of many words may add up to a little more than 1.
        F.least(F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(corpus_table(spark, folder, "documents"))
