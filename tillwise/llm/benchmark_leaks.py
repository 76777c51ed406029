"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: every number, name and unit turns into a placeholder of
its kind.  Windows of five template words are hash-joined with those of the
benchmark, and so are windows of plain lower-case words, in which numbers alone are
placeholders: copies are found however they write their names.  A document that holds enough of an item's windows leaks it, if what
fills the placeholders fits together: one value of the item stands for one value
in the document throughout.  A document may ask the same question several times with
other values, so it is enough if they fit together in one of these places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import broadcast_if_short, cut, let, row_key

WORDS = 5
#: Part of an item's windows that a document has to hold.
CONTAINMENT = 0.8
#: Part of the placeholders whose values have to fit together.
CONSISTENCY = 0.8
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec secs min mins h hr hrs second seconds minute minutes hour hours day days week "
    "weeks month months year years meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons dollar dollars euro euros cent cents "
    "percent degree degrees"
).split()


def marked_words(text: Column) -> Column:
    """Lower-case words with one space between them; numbers start with #, units with % and names with @.

    A unit is a unit's word after a number.  Every capitalised word counts as a name,
    so that a word's mark doesn't depend on what stands before it.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), "[#%@]+", " ")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,:/](?=\p{N})", "")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=\p{N})", "#")
    text = F.regexp_replace(text, rf"(#\p{{N}}+)\s*(?i:({'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])", "$1 %$2")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}%])(?=\p{Lu}\p{Ll})", "@")
    return F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}#%@]+", " ")))


def template_windows(marked: Column) -> Column:
    """A hash of every run of five template words, in order; none for shorter texts."""
    template = F.split(F.regexp_replace(marked, r"([#%@])\S+", "$1"), " ")

    def runs(hashes: Column) -> Column:
        every = F.transform(hashes, lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, WORDS))))
        return F.slice(every, 1, F.greatest(F.size(hashes) - (WORDS - 1), F.lit(0)))

    return let(F.transform(template, lambda word: F.xxhash64(word)), runs)


def plain_windows(marked: Column) -> Column:
    """The same for words as they are, with placeholders for numbers only."""
    return template_windows(F.translate(marked, "%@", ""))


def _with_values(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per window and form, with its place and the marked words in it.

    Each text is marked and split once: its windows are complete before they become rows.
    """

    def windows(marked: Column, form: Callable[[Column], Column], plain: bool) -> Column:
        def placed(words: Column) -> Column:
            own = lambda at: F.slice(words, at + 1, WORDS)
            entry = lambda window, at: F.struct(at.alias("at"), window.alias("window"), own(at).alias("words"), F.lit(plain).alias("plain"))
            return F.transform(form(marked), entry)

        return let(F.split(marked, " "), placed)

    both = lambda marked: F.concat(windows(marked, template_windows, False), windows(marked, plain_windows, True))
    return texts.select(*keys, F.inline(let(marked_words(F.col("text")), both)))


def _unmarked(words: Column) -> Column:
    return F.translate(words, "#%@", "")


def _best_fit(pairs: DataFrame) -> DataFrame:
    """How well the values fit together in the whole document or in the best single occurrence of the item.

    Windows of one occurrence are about as far from their places in the item.  They are
    grouped by the exact distance and, for occurrences with words added or left out, by
    overlapping ranges of distances, shorter than the item.  A group counts if it holds
    enough of the item.
    """
    distance, width = F.col("at") - F.col("item_at"), F.greatest(F.floor(F.col("n_windows") * 0.4), F.lit(1))
    near = F.floor(distance / width)
    groups = [("whole", F.lit(0)), ("exact", distance), ("near", near), ("near", near + 1)]
    groups = F.array(*(F.struct(F.lit(kind).alias("kind"), k.cast("long").alias("k")) for kind, k in groups))
    keys = ["row_key", "item_id", "group"]
    grouped = pairs.withColumn("group", F.explode(groups))
    held = grouped.groupBy(*keys, "n_windows").agg(F.countDistinct("template").alias("held"))
    held = held.where((F.col("group.kind") == "whole") | (F.col("held") >= CONTAINMENT * F.col("n_windows")))
    values = grouped.select(*keys, F.explode(F.arrays_zip("item_words", "words")).alias("slot"))
    values = values.where(F.col("slot.item_words").rlike("^[#%@]"))
    values = values.groupBy(*keys, "slot.item_words", _unmarked(F.col("slot.words")).alias("value")).count()
    values = values.groupBy(*keys, "item_words").agg(F.max("count").alias("best"), F.sum("count").alias("all"))
    fit = values.groupBy(*keys).agg((F.sum("best") / F.sum("all")).alias("fit"))
    return fit.join(held.select(*keys), keys, "left_semi").groupBy("row_key", "item_id").agg(F.max("fit").alias("fit"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it leaks.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``row_key``, ``item_id``, ``containment`` (part of the item's
    windows in the document, in either form), ``verbatim`` (part of them that also agree in
    all values) and ``consistency`` (part of the placeholders that one mapping of
    values explains, in the best occurrence; 1 without placeholders).

    Null and empty texts leak nothing, and items of under five words can't be told
    from chance and are never found.  Equal rows give one pair.
    """
    items = cut(_with_values(benchmark, "item_id"))
    templates = items.where("not plain").select("item_id", "at", F.col("window").alias("template")).distinct()
    items = cut(items.drop("plain").distinct().join(templates, ["item_id", "at"]))
    sizes = items.groupBy("item_id").agg(F.countDistinct("template").alias("n_windows"))
    known = cut(items.select("window", "item_id", "template").distinct())
    keyed = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    both = let(marked_words(F.col("text")), lambda marked: F.array_union(template_windows(marked), plain_windows(marked)))
    windows = keyed.select("doc_id", "row_key", F.explode(both).alias("window"))
    shared = windows.join(broadcast_if_short(known), "window").groupBy("doc_id", "row_key", "item_id")
    shared = shared.agg(F.countDistinct("template").alias("found")).join(sizes, "item_id")
    close = cut(shared.where(F.col("found") >= CONTAINMENT * F.col("n_windows")))

    suspects = keyed.join(broadcast_if_short(close.select("row_key").distinct()), "row_key", "left_semi")
    suspects = cut(suspects.dropDuplicates(["row_key"]).select("row_key", "text").repartition("row_key"))
    wanted = items.withColumnsRenamed({"at": "item_at", "words": "item_words"})
    pairs = _with_values(suspects, "row_key").drop("plain").join(wanted, "window")
    pairs = pairs.join(close.select("row_key", "item_id").distinct(), ["row_key", "item_id"])
    pairs = cut(pairs.dropDuplicates(["row_key", "item_id", "at", "item_at"]))
    equal = _unmarked(F.array_join("words", " ")) == _unmarked(F.array_join("item_words", " "))
    same = pairs.where(equal).groupBy("row_key", "item_id").agg(F.countDistinct("template").alias("same"))
    fit = _best_fit(pairs.join(sizes, "item_id"))
    return (
        close.join(same, ["row_key", "item_id"], "left")
        .join(fit, ["row_key", "item_id"], "left")
        .select(
            "doc_id",
            "row_key",
            "item_id",
            (F.col("found") / F.col("n_windows")).alias("containment"),
            (F.coalesce("same", F.lit(0)) / F.col("n_windows")).alias("verbatim"),
            F.coalesce("fit", F.lit(1.0)).alias("consistency"),
        )
        .where((F.col("verbatim") >= CONTAINMENT) | (F.col("consistency") >= CONSISTENCY))
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that leak a benchmark item; all columns stay."""
    leaks = cut(benchmark_leaks(docs, benchmark).select(F.col("row_key").alias("__key")).distinct())
    keyed = docs.withColumn("__key", row_key("doc_id", "text"))
    return keyed.join(broadcast_if_short(leaks), "__key", "left_anti").select(*docs.columns)
