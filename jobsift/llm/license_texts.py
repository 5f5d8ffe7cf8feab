"""License notices in texts, found by an exact join of word sets.

A text is seen as overlapping blocks of words.  A block matches a notice if it
has a given share of the notice's different words (containment).  All words are
ordered by how often they occur in the corpus, the rarest first: if a block
shares enough words with a notice, then both have one in common among their
first few.  So only blocks around rare words are looked at, and most of those
are ruled out by their size or by the place of the first shared word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.passage_dedup import once

# Phrases that name a license wherever their words stand together.
PHRASES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]
# The opening words of common license notices.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("creative-commons", "This work is licensed under a Creative Commons"),
    ("gnu", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
            "to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
_BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
NOTICE = "array<struct<label string, exact boolean, start int, containment double>>"


def text_words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A to Z in lower case; null texts have none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _BREAKS + ascii_uppercase, " " * len(_BREAKS) + ascii_lowercase), " "), "")


@dataclass
class Template:
    """A notice, or with ``exact`` a phrase whose words must stand together."""

    label: str
    words: list[str]
    exact: bool = False

    @classmethod
    def of(cls, label: str, text: str, exact: bool = False) -> Template:
        """``text`` is in ASCII."""
        return cls(label, re.findall("[a-z0-9]+", text.lower()), exact)

    def needed(self, share: float) -> int:
        """The number of different words that a block must have."""
        return len(set(self.words)) if self.exact else math.ceil(share * len(set(self.words)) - 1e-9)


def word_order(words: Column, docs: DataFrame, templates: list[Template]) -> list[str]:
    """The different words of all templates, the rarest in ``docs`` first; few enough for any driver."""
    known = sorted({w for t in templates for w in t.words})
    counts = docs.select(F.explode(words).alias("word")).filter(F.col("word").isin(known)).groupBy("word").count().collect()
    often = {r["word"]: r["count"] for r in counts}
    return sorted(known, key=lambda w: (often.get(w, 0), w))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(template: Template, order: list[str], share: float, words: Column, rare: Column) -> Column:
    """The blocks that match ``template``: where they start, and the share of its words that they have.

    A block is twice as long as the template, and each begins in the middle of
    the one before, so every passage of the template's length lies in one.
    """
    ranks = sorted(order.index(w) + 1 for w in set(template.words))
    needed, step = template.needed(share), len(template.words)
    first = ranks[:len(ranks) - needed + 1]
    all_ranks, first_ranks, all_words = (F.array(*map(F.lit, x)) for x in (ranks, first, order))

    def shared(block: Column) -> Column:
        """How many words a block, given as sorted ranks, has in common; null as soon as it can't be enough."""
        common = F.array_min(F.array_intersect(F.slice(block, 1, F.size(block) - needed + 1), first_ranks))
        room = F.least(F.size(block) - F.array_position(block, common), len(ranks) - F.array_position(all_ranks, common)) + 1
        return F.when(F.size(block) >= needed, F.when(room >= needed, F.size(F.array_intersect(block, all_ranks))))

    def match(start: Column) -> Column:
        ranked = F.transform(F.slice(words, start + 1, F.lit(2 * step)), lambda w: F.array_position(all_words, w).cast("int"))
        block = F.array_sort(F.array_distinct(F.filter(ranked, lambda r: r > 0)))
        return F.struct(start.alias("start"), _let(block, shared).alias("shared"))

    around = F.filter(rare, lambda i: F.get(words, i).isin([order[r - 1] for r in first]))
    starts = F.transform(around, lambda i: F.array(i - i % step, F.greatest(i - i % step - step, F.lit(0))))
    found = F.filter(F.transform(F.array_distinct(F.flatten(starts)), match), lambda b: b["shared"] >= needed)
    return F.transform(found, lambda b: F.struct(b["start"].alias("start"), (b["shared"] / len(ranks)).alias("containment")))


def _places(template: Template, blocks: Column, words: Column) -> Column:
    """Where in the given blocks all words of ``template`` stand together, in its order."""
    size = len(template.words)
    phrase = F.array(*map(F.lit, template.words))
    inside = F.transform(blocks, lambda b: F.filter(F.sequence(b["start"], b["start"] + size), lambda i: F.slice(words, i + 1, F.lit(size)) == phrase))
    return F.transform(F.array_distinct(F.flatten(inside)), lambda i: F.struct(i.alias("start"), F.lit(1.0).alias("containment")))


def find_notices(docs: DataFrame, templates: list[Template], share: float = 0.9) -> DataFrame:
    """``docs`` (text, ...) with ``n_words`` and ``notices``, the places that match a template.

    A notice has the template's ``label``, whether it is ``exact``, its
    ``start`` (counted in words from 0) and its ``containment``.  Exact
    templates are phrases, found at every place where they stand; the others
    match blocks with at least ``share`` of their different words.  Columns of
    those names are replaced, all others stay.  Null and empty texts have no
    words and no notices; repeated rows are judged each.
    """
    docs = docs.drop("n_words", "notices")
    order = word_order(text_words(F.col("text")), docs, templates)
    rare = {order[r] for t in templates for r in sorted(order.index(w) for w in set(t.words))[:len(set(t.words)) - t.needed(share) + 1]}
    words = F.col("_words")
    rows = once(docs, text_words(F.col("text")), "_words")
    rows = once(rows, F.when(F.size(words) > 0, F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(sorted(rare)))), "_rare")

    def matches(template: Template) -> Column:
        blocks = _blocks(template, order, share, words, F.col("_rare"))
        places = _places(template, blocks, words) if template.exact else blocks
        return F.transform(places, lambda p: F.struct(F.lit(template.label).alias("label"), F.lit(template.exact).alias("exact"), p["start"].alias("start"), p["containment"].alias("containment")))

    notices = F.when(F.size("_rare") > 0, F.concat(*map(matches, templates))).otherwise(F.array().cast(NOTICE))
    return rows.withColumn("notices", notices).withColumn("n_words", F.size(words).cast("bigint")).drop("_words", "_rare")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the licenses that they name or carry.

    ``base_labels`` are those of :data:`PHRASES`, ``labels`` also those of
    :data:`NOTICES`; both distinct, sorted and joined by commas.  ``n_base``
    counts the places of phrases, ``first_word`` and ``last_word`` are the
    first and last of them (null without one), ``score`` is the largest
    containment of any notice, 0 without one.
    """
    templates = [Template.of(*x, exact=True) for x in PHRASES] + [Template.of(*x) for x in NOTICES]
    rows = once(find_notices(docs, templates), F.col("notices"), "_found")
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    phrases = F.filter("_found", lambda x: x["exact"])
    starts = F.transform(phrases, lambda x: x["start"].cast("bigint"))
    return (rows.withColumns({
        "n_base": F.size(phrases).cast("bigint"), "first_word": F.array_min(starts), "last_word": F.array_max(starts), "base_labels": labels(phrases),
        "labels": labels(F.col("_found")), "score": F.coalesce(F.array_max(F.transform("_found", lambda x: x["containment"])), F.lit(0.0))}).drop("_found"))
