"""License notices in documents: an exact containment join of text blocks with templates, in Spark's own functions.

A template's distinct words are ordered by how often they occur in the whole corpus, rarest first. A block that holds
the needed share of them holds at least one of the first few (the prefix), so only blocks around such a word are looked
at. Of those, a block stays if it has enough template words at all (length), and if enough words follow the first shared
one on both sides (position). What is left is compared exactly. The templates are parameters and few, so every task
holds their index and the documents are not shuffled.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that are neither digits nor letters part words.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The only other letter whose lower case is an ASCII one (a k), and a letter like it without that trait.
KELVIN, LIKE_IT = "\u212a", "\u212b"
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.8


class Template(NamedTuple):
    """A license by its `label`. A `phrase` must stand word for word; of other texts `CONTAINMENT` suffices, in any order."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
]
#: Sentences by which the licenses themselves are known.
NOTICES = [
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]


def words(text: str = "text") -> Column:
    """The text's words in lower case; null has none."""
    plain = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(KELVIN), F.lit(LIKE_IT)))
    return F.array_remove(F.split(plain, NO_WORD), "")


def template_words(template: Template) -> list[str]:
    return [w for w in re.split(NO_WORD, template.text.lower()) if w]


def rarest_first(docs: DataFrame, vocabulary: set[str], text: str = "text") -> list[str]:
    """The words of `vocabulary` by the number of times they occur in `docs`; only these few counts reach the driver."""
    every = docs.select(F.explode(words(text)).alias("word")).where(F.col("word").isin(*vocabulary))
    counts = dict(map(tuple, every.groupBy("word").count().collect()))
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _ranks_and_need(template: Template, place: dict[str, int]) -> tuple[list[int], int]:
    """The template's words as places in the common order, and how many of them a block needs."""
    ranks = sorted({place[w] for w in template_words(template)})
    return ranks, len(ranks) if template.phrase else math.ceil(CONTAINMENT * len(ranks) - 1e-9)


def _prefix(template: Template, place: dict[str, int]) -> list[int]:
    """The rarest words, of which every block that holds enough has at least one."""
    ranks, need = _ranks_and_need(template, place)
    return ranks[: len(ranks) - need + 1]


def _index(template: Template, place: dict[str, int]) -> Column:
    """What the join knows of a template."""
    ranks, need = _ranks_and_need(template, place)
    lists = {"words": template_words(template), "ranks": ranks, "prefix": _prefix(template, place)}
    return F.struct(
        F.lit(template.label).alias("label"), F.lit(template.phrase).alias("phrase"), F.lit(need).alias("need"),
        *(F.array(*map(F.lit, values)).alias(name) for name, values in lists.items()),
    )


def _enough(ranks: Column, t: Column) -> Column:
    """Whether a block with these template words holds enough of template `t`."""
    first = F.array_min(F.array_intersect(ranks, t["prefix"]))
    after = F.least(F.size(ranks) - F.array_position(ranks, first), F.size(t["ranks"]) - F.array_position(t["ranks"], first))
    return first.isNotNull() & (F.size(ranks) >= t["need"]) & (after + 1 >= t["need"]) & (F.size(F.array_intersect(ranks, t["ranks"])) >= t["need"])


def with_licenses(docs: DataFrame, templates: list[Template] | None = None, text: str = "text") -> DataFrame:
    """Every row of `docs` as `doc`, with `n_words` and `found`: label, phrase, first word, end (exclusive) and containment of each match.

    A block is a stretch of twice as many words as the longest template has, and blocks start once in every such length,
    so each passage as long as a template lies whole in one. Phrases are reported once for each place, other templates
    once for each block. Null and empty texts have no words and no matches; rows may repeat and keep their other columns.
    """
    templates = PHRASES + NOTICES if templates is None else templates
    order = rarest_first(docs, {w for t in templates for w in template_words(t)}, text)
    place = {word: k for k, word in enumerate(order, 1)}
    half = max(len(template_words(t)) for t in templates)
    index = F.array(*(_index(t, place) for t in templates))
    prefixes = {order[k - 1] for t in templates for k in _prefix(t, place)}

    def block_matches(b: Column) -> Column:
        """The matches in the block of number `b`."""
        block = F.slice("words", b * half + 1, 2 * half)
        known = F.filter(F.transform(block, lambda w: F.array_position(F.array(*map(F.lit, order)), w).cast("int")), lambda k: k > 0)

        def match(t: Column, start: Column, end: Column, share: Column) -> Column:
            return F.struct(t["label"].alias("label"), t["phrase"].alias("phrase"), start.cast("long").alias("start"), end.cast("long").alias("end"), share.cast("double").alias("containment"))

        def of_template(t: Column, ranks: Column) -> Column:
            starts = F.filter(F.sequence(b * half, b * half + half - 1), lambda i: F.slice("words", i + 1, F.size(t["words"])) == t["words"])
            share = F.size(F.array_intersect(ranks, t["ranks"])) / F.size(t["ranks"])
            whole = F.array(match(t, b * half, F.least(b * half + 2 * half, F.size("words")), share))
            return F.when(t["phrase"], F.transform(starts, lambda i: match(t, i, i + F.size(t["words"]), F.lit(1.0)))).otherwise(whole)

        sets = F.array(F.array_sort(F.array_distinct(known)))
        return F.flatten(F.flatten(F.transform(sets, lambda ranks: F.transform(F.filter(index, lambda t: _enough(ranks, t)), lambda t: of_template(t, ranks)))))

    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*prefixes), F.floor(i / half).cast("int"))), lambda b: b.isNotNull())
    blocks = F.filter(F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), lambda b: F.array(b - 1, b)))), lambda b: b >= 0)
    found = docs.select(F.struct(*docs.columns).alias("doc"), words(text).alias("words")).withColumn("blocks", blocks)
    return found.select("doc", F.size("words").cast("long").alias("n_words"), F.flatten(F.transform("blocks", block_matches)).alias("found"))
