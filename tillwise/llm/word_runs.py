"""Stretches in which a text repeats itself, found word by word on its diagonals.

Two words that are the same and q places apart are a match on diagonal q.  As long
as each next word also matches the word q places before it, the match grows; when it
ends and is long enough, it is a run of period q.

Frequent words have many earlier occurrences, most of which lead nowhere.  So every
word is looked up together with the words before it: the latest place where the same
1, 2, 4, 8... words end gives the one diagonal that can still grow.  A run of period q
shows on its diagonal with the first of these lengths that is q or more, because within
a run no q words in a row recur sooner than q places later.  Words whose context occurs
only once drop out, which leaves few of them for the longer contexts, and the work
stays near the number of words even in texts that say one thing over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words that are looked at together; a longer text is looked at on its own.
WORDS_TOGETHER = 250_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _last_seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every key where the same one stood last (-1: nowhere), a number for each different key, and whether it recurs."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[1:] = keys[order[1:]] == keys[order[:-1]]
    before = np.full(len(keys), -1)
    before[order[again]] = order[:-1][again[1:]]
    numbers, recurs = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    numbers[order] = np.cumsum(~again)
    recurs[order] = again | np.append(again[1:], False)
    return before, numbers, recurs


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int = 6, min_periods: int = 4) -> np.ndarray:
    """Rows of (first word, length, period) for every run of ``min_periods`` periods and ``min_words`` words or more.

    ``words`` numbers the words of one or more texts laid end to end, and ``text``
    numbers the text of each word in rising order.  Periods are the smallest ones, and
    runs are as long as they can be.  ``min_periods`` is 4 at least.
    """
    found = [np.empty((0, 3), np.int64)]
    total = len(words)
    first_of_text = np.searchsorted(text, text)
    longest = np.max(np.arange(total) - first_of_text, initial=-1) + 1
    places = np.arange(total)
    keys = text * (np.max(words, initial=0) + 1) + words
    numbers = np.full(total, -1)
    size = 1
    while len(places) and size < 2 * (longest // min_periods):
        before, names, recurs = _last_seen(keys)
        lag = np.where(before >= 0, places - places[before], 0)
        on = (2 * lag > size) & (lag <= size)
        at, lag = places[on], lag[on]
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0)) + 1
        begins, ends = np.append(0, breaks)[: len(at)], np.append(breaks, len(at))[: len(at)]
        if len(at):
            period = lag[begins]
            length = ends - begins + period + size - 1
            runs = np.column_stack([at[begins] - period - size + 1, length, period])
            found.append(runs[length >= np.maximum(min_words, min_periods * period)])

        numbers[:] = -1
        numbers[places[recurs]] = names[recurs]
        places = places[recurs]
        places = places[places - first_of_text[places] >= 2 * size - 1]
        places = places[numbers[places - size] >= 0]
        keys = numbers[places - size] * (total + 1) + numbers[places]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(texts: list[bytes | None]) -> Iterator[tuple[int, list[dict], str]]:
    """Number of words, runs and remaining text of every text."""
    split = [(text or b"").split() for text in texts]  # bytes split at ASCII white space only
    sizes = np.array([len(words) for words in split])
    flat = [word for words in split for word in words]
    numbers = {word: n for n, word in enumerate(set(flat))}
    words = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    text = np.repeat(np.arange(len(split)), sizes)
    runs = find_runs(words, text)
    starts = np.append(0, np.cumsum(sizes))
    bounds = np.searchsorted(runs[:, 0], starts)
    for k, own in enumerate(split):
        mine = runs[bounds[k] : bounds[k + 1]] - [starts[k], 0, 0]
        if len(mine):
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2], 1)
            np.add.at(change, mine[:, 0] + mine[:, 1], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        listed = [{"start": s, "length": n, "period": p} for s, n, p in mine.tolist()]
        yield int(sizes[k]), listed, b" ".join(own).decode()


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array([len(text or b"") for text in batch["__text"].to_pylist()])
        # A word and its space take two bytes at least.
        parts = np.cumsum(lengths // 2) // WORDS_TOGETHER
        for part in np.unique(parts):
            at, upto = np.searchsorted(parts, [part, part + 1])
            rows = batch.slice(at, upto - at)
            found = list(_without_repeats(rows["__text"].to_pylist()))
            counts, runs, texts = zip(*found, strict=True)
            rest = {c: rows[c] for c in rows.schema.names if c != "__text"}
            yield pa.RecordBatch.from_pydict(
                rest | {"n_words": pa.array(counts, pa.int64()), "runs": pa.array(runs, RUNS), "text": pa.array(texts, pa.string())}
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Cut every stretch in which ``text`` repeats itself down to its first period.

    A run is a stretch of six words or more that consists of at least four periods,
    with the smallest possible period, and that no neighbouring word prolongs.  Adds
    ``n_words``, ``runs`` (first word from 0, length and period of each, by first word,
    then period) and ``text``, in which one space joins the words that are left,
    replacing columns of these names; all other columns stay.

    Words are what ASCII white space separates.  A null, empty or blank text has no
    words, no runs and an empty remainder.  Every row is looked at on its own, so
    repeated rows give equal results.
    """
    rest = docs.drop("text", "n_words", "runs")
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [added]
    return docs.select(*rest.columns, docs["text"].cast("binary").alias("__text")).mapInArrow(_collapsed, ", ".join(schema))
