"""Quality rules for documents, cheapest rejections first.

A document is dropped as soon as one rule rejects it, so the order of the rules
decides how much work they cause, and nothing else.  Each rule's time and share of
rejected documents are measured on a sample; the rules that reject most per second
come first, and the later ones only see what the earlier ones let pass.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import cut, let

#: Words are what ASCII white space separates.
SPACE = r"\x20\x09-\x0D"
#: Characters that prose rarely holds.
SYMBOLS = "#*$%&|<>"
#: About how many documents the order of the rules is measured on.
SAMPLE = 2_000


def words_of(text: Column) -> Column:
    trimmed = F.regexp_replace(text, rf"^[{SPACE}]+|[{SPACE}]+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def _covered(starts: Column) -> Column:
    """How many words the three-word windows at ``starts``, in rising order, cover together."""
    new = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def repeated_words(words: Column) -> Column:
    """Words in runs of three words that occur twice or more, the first time included.

    Hashes tell at little cost that all windows of a text differ.  Only otherwise are
    the windows themselves sorted, which brings equal ones together.
    """

    def windows(make) -> Column:
        every = F.transform(words, lambda word, i: make(word, F.get(words, i + 1), F.get(words, i + 2), i))
        return F.slice(every, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def twice(ordered: Column) -> Column:
        same = lambda i, other: F.coalesce(F.get(ordered, other)["words"] == F.get(ordered, i)["words"], F.lit(False))
        marked = F.transform(ordered, lambda window, i: F.when(same(i, i + 1) | (i > 0) & same(i, F.abs(i - 1)), window["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    exact = windows(lambda a, b, c, i: F.struct(F.concat_ws(" ", a, b, c).alias("words"), i.alias("at")))
    hashes = windows(lambda a, b, c, i: F.xxhash64(a, b, c))
    differ = let(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return F.when(differ, F.lit(0).cast("long")).otherwise(let(let(F.sort_array(exact), twice), _covered))


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def measure_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, all ``long``.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters
    of ``SYMBOLS``; the last two are ``repeated_lines`` and ``repeated_words``.  A null
    text counts as empty, and all its figures are 0.  Columns of these names are
    replaced; all other columns stay.
    """
    text = F.coalesce("text", F.lit(""))
    measured = let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # A row-wise generator keeps the planner from working the figures out once per use.
    return docs.drop(*names).select("*", F.inline(F.array(measured)))


def default_rules() -> dict[str, Column]:
    """When a document is rejected, by columns of ``measure_text`` and its text."""
    n_words, text = F.col("n_words"), F.coalesce("text", F.lit(""))
    return {
        "few_words": n_words < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbols": 10 * F.col("n_symbols") > n_words,
        "word_length": ~F.col("word_chars").between(2 * n_words, 15 * n_words),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n")),
        "capitals": 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.regexp_count(text, F.lit(r"\p{L}")),
        "exclamations": 4 * F.regexp_count(text, F.lit("[!?]+")) > n_words,
        "words_without_letters": 2 * F.regexp_count(text, F.lit(rf"(?<![^{SPACE}])[^{SPACE}\p{{L}}]+(?![^{SPACE}])")) > n_words,
    }


def rule_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The names of ``rules``, those that reject most rows of ``sample`` per second first.

    Each rule runs alone over the sample, which should be stored.
    """

    def measure(rule: Column) -> tuple[float, int]:
        rejected = sample.select(F.count_if(rule).alias("n"))
        rejected.first()  # compiles the rule
        start = time.perf_counter()
        n = rejected.first()["n"]
        return time.perf_counter() - start, n

    idle, _ = measure(F.lit(False))
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = measure(rule)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with the columns of ``measure_text`` and ``kept``: whether no rule rejects the row.

    ``rules`` are conditions on these columns, by default ``default_rules``.  A rule
    that is null for a row doesn't reject it.  About ``sample`` rows decide in which
    order the rules run, never which rows are kept.  A null or empty text has too
    few words by default.
    """
    rules = rules or default_rules()
    part = docs.sample(min(1.0, sample / max(docs.count(), 1)), seed=1)
    verdict = F.lit(True)
    for name in reversed(rule_order(cut(measure_text(part).coalesce(1)), rules)):
        verdict = F.when(rules[name], F.lit(False)).otherwise(verdict)
    return measure_text(docs).withColumn("kept", verdict)
