"""Licence notices in documents: known phrases, and runs of words that contain a notice's words.

The second search is an exact set-similarity join.  Words are ordered by how rare
they are in the whole corpus.  A document that holds enough of a notice must hold one
of its rarest words, so only those are looked up; length and position rule out
most of what is left before the sets are compared.  In the documents that remain,
the words have to stand together, in a window of about the notice's length that
runs across line breaks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import broadcast_if_short, cut, let, row_key

#: Phrases and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Usual notices of well-known licences, by SPDX name.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"
    ],
    "cc-by-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    "gpl-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files, to deal in the Software without restriction",
        "Released under the MIT License",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Words that a notice in a document may spread over, as a multiple of its own.
SPREAD = 1.5
#: Everything ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced_words(text: Column) -> Column:
    """The text's words, A-Z lower-cased, each with a space before it, and one space at the end."""
    joined = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " "))
    return F.concat(F.lit(" "), F.translate(joined, UPPER, UPPER.lower()), F.lit(" "))


def _places(spaced: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another, as word numbers from 0."""
    wanted = phrase.split()

    def starts(words: Column) -> Column:
        def here(i: Column) -> Column:
            same = F.get(words, i) == wanted[0]
            for k, word in enumerate(wanted[1:], 1):
                same = same & F.get(words, i + k).eqNullSafe(F.lit(word))
            return same

        return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)

    places = let(F.split(F.trim(spaced), " "), starts)
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))


def notice_matches(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Rows of ``docs`` in which a window of words holds at least ``containment`` of a notice's distinct words.

    A window is ``SPREAD`` times as long as the notice.  Returns ``row_key`` (of
    ``doc_id`` and ``text``), ``label`` and ``share``, that of the best window.  Equal
    rows share their matches.
    """
    texts = [(label, re.sub(SEPARATORS, " ", text).lower().split()) for label, own in notices.items() for text in own]
    sets = [(label, set(words)) for label, words in texts]
    vocabulary = sorted(set().union(*(words for _, words in sets)))
    least = [math.ceil(containment * len(words) - 1e-9) for _, words in sets]
    spoken = F.split(F.trim(spaced_words(F.col("text"))), " ")
    known = F.array_intersect(spoken, F.array(*map(F.lit, vocabulary)))
    keyed = docs.select(row_key("doc_id", "text").alias("row_key"), "text")
    held = cut(keyed.select("row_key", known.alias("words")).where(F.size("words") >= min(least)))

    counts = {r.word: r["count"] for r in held.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = {word: k for k, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    ranked_words = F.array_intersect(F.array(*map(F.lit, order)), F.col("words"))
    rows, ways = [], []
    for n, ((label, words), need, (_, text)) in enumerate(zip(sets, least, texts, strict=True)):
        ranked = sorted(words, key=order.get)
        rows += [(ranked[k], n, ranked, need, k) for k in range(len(ranked) - need + 1)]
        ways.append((n, label, ranked, need, math.ceil(SPREAD * len(text))))
    prefixes = docs.sparkSession.createDataFrame(rows, "word string, n int, notice array<string>, need int, notice_at int")
    wanted = docs.sparkSession.createDataFrame(ways, "n int, label string, notice array<string>, need int, span int")

    # The notices are a short fixed list, hence the broadcasts.
    ranked_sets = held.select("row_key", ranked_words.alias("words"))
    found = ranked_sets.select("*", F.posexplode("words").alias("at", "word")).join(F.broadcast(prefixes), "word")
    # Both sides have the same order, so common words lie before the matched one on both sides or after it on both.
    before = F.least("at", "notice_at")
    after = F.least(F.size("words") - F.col("at"), F.size("notice") - F.col("notice_at"))
    found = found.where((F.size("words") >= F.col("need")) & (before + after >= F.col("need")))
    found = found.where(F.size(F.array_intersect("words", "notice")) >= F.col("need"))
    found = cut(found.select("row_key", "n").distinct())
    near = keyed.join(broadcast_if_short(found), "row_key").join(F.broadcast(wanted), "n")
    near = near.select("row_key", "label", "need", F.size("notice").alias("size"), _most_together(spoken).alias("common"))
    share = F.max(F.when(F.col("common") >= F.col("need"), F.col("common") / F.col("size")))
    return near.groupBy("row_key", "label").agg(share.alias("share")).where("share is not null")


def _most_together(words: Column) -> Column:
    """The most distinct words of ``notice`` that a window of ``span`` words holds; 0 where fewer than ``need`` can."""
    numbered = F.transform(words, lambda word, i: F.struct(i.alias("at"), word.alias("word")))
    hits = F.filter(numbered, lambda hit: F.array_contains("notice", hit["word"]))

    def best(hits: Column) -> Column:
        def together(hit: Column, k: Column) -> Column:
            end = hit["at"] + F.col("span")
            inside = F.filter(F.slice(hits, k + 1, F.col("span")), lambda other: other["at"] < end)
            enough = F.get(hits, k + F.col("need") - 1)["at"] < end
            return F.when(enough, F.size(F.array_distinct(F.transform(inside, lambda other: other["word"])))).otherwise(0)

        return F.array_max(F.transform(hits, together))

    return let(hits, best)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Licence findings for every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_base`` (all places of ``phrases``),
    ``first_word`` and ``last_word`` (their smallest and largest start, else null),
    ``base_labels``, ``labels`` (with those of matching ``notices``), both sorted and
    comma-joined, and ``score``: 1 with a phrase, else the best notice's share.

    A null text is empty: no words and no labels.
    """
    spaced = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), spaced_words(F.col("text")).alias("spaced"))
    places = {phrase: _places(F.col("spaced"), phrase) for phrase in phrases}
    base = spaced.select(
        "doc_id",
        "row_key",
        F.greatest(F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) - 1, F.lit(0)).alias("gaps"),
        (F.trim("spaced") == "").alias("blank"),
        F.concat(*places.values()).alias("places"),
        F.array_compact(F.array(*(F.when(F.contains("spaced", F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()))).alias("found"),
    )
    labels = notice_matches(docs, notices).groupBy("row_key").agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    nothing = F.array().cast("array<string>")
    return base.join(labels, "row_key", "left").select(
        "doc_id",
        F.when(F.col("blank"), 0).otherwise(F.col("gaps")).cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("found")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found", F.coalesce("noticed", nothing))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
