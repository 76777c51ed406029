"""Removal of lines that many documents repeat.

Two Bloom filters, of line hashes seen once and seen twice, come first.  They are
built from hash positions alone.  Only lines that the second filter suspects are
shuffled, as digests, to be counted exactly.  A filter that fills up suspects
more lines, which costs time and never changes the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import ROW_KEY, cut, row_key

#: Bits of each filter, a power of two; the second one is sent to every executor (16 MB).
FILTER_BITS = 2**27
#: The filters are merged in so many equal parts.
SEGMENTS = 64
SPACE = b" \t\n\v\f\r"


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit digest of every line's key, None for keys under ``min_chars`` code points.

    The key is the line without ASCII white space at its ends, with A-Z lower-cased.
    """
    keys = [line.strip(SPACE).lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
    short = [len(k) < 4 * min_chars and len(k.decode("utf-8", "surrogatepass")) < min_chars for k in keys]
    return [None if s else xxhash.xxh3_128_digest(k) for k, s in zip(keys, short, strict=True)]


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """The two filter positions of every digest, one row each."""
    return (np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) % np.uint64(bits)).astype(np.uint32)


def _seen(min_chars: int, bits: int):
    """Per part of the filter: the positions that a task's documents touch, and those that two of them touch."""
    width = bits // SEGMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [d for text in batch["text"].to_pylist() for d in set(line_digests(text, min_chars)) if d]
            if not digests:
                continue
            once, count = np.unique(_positions(digests, bits), return_counts=True)
            cuts = np.arange(1, SEGMENTS) * width
            parts = [np.split(x, np.searchsorted(x, cuts)) for x in (once, once[count > 1])]
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array(range(SEGMENTS), pa.int32())}
                | {name: pa.array([(x % width).astype(np.uint32).tobytes() for x in part], pa.binary()) for name, part in zip(("once", "twice"), parts, strict=True)}
            )

    return run


def _merged(bits: int):
    """The packed bits of the second filter, for the parts that a task gets."""
    width = bits // SEGMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, twice in zip(*(batch[c].to_pylist() for c in ("segment", "once", "twice")), strict=True):
                if segment not in filters:
                    filters[segment] = (np.zeros(width, bool), np.zeros(width, bool))
                seen, again = filters[segment]
                new = np.frombuffer(once, np.uint32)
                again[new[seen[new]]] = True
                again[np.frombuffer(twice, np.uint32)] = True
                seen[new] = True
        packed = [np.packbits(again).tobytes() for _, again in filters.values()]
        yield pa.RecordBatch.from_pydict({"segment": pa.array(list(filters), pa.int32()), "bits": pa.array(packed, pa.binary())})

    return run


def _bytes_by_line(text: str | None, digests: list[bytes | None]) -> Counter[bytes | None]:
    """How many bytes of ``text`` the lines of each digest take."""
    taken: Counter[bytes | None] = Counter()
    for digest, line in zip(digests, (text or "").encode("utf-8", "surrogatepass").split(b"\n"), strict=True):
        taken[digest] += len(line)
    return taken


def _suspects(min_chars: int, long_chars: int | None, bits: int, shared):
    """The digests of each document's lines that the second filter holds, once per document.

    With each: whether the line is long, how often it stands there and the bytes that it takes, all lines that have a digest, and all bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            keys, found, long, counts, sizes, totals = [], [], [], [], [], []
            for key, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                every = line_digests(text, min_chars)
                digests = [d for d in set(every) if d]
                if digests:
                    at = _positions(digests, bits)
                    hit = (twice[at >> 3] >> (7 - (at & 7)) & 1).all(axis=1)
                    passages = set(line_digests(text, long_chars)) if long_chars is not None and hit.any() else set()
                    times, taken = Counter(every), _bytes_by_line(text, every) if hit.any() else Counter()
                    for k in np.flatnonzero(hit):
                        keys.append(key)
                        found.append(digests[k])
                        long.append(digests[k] in passages)
                        counts.append(times[digests[k]])
                        sizes.append(taken[digests[k]])
                        totals.append((len(every) - times[None], taken.total()))
            yield pa.RecordBatch.from_pydict(
                {
                    "row_key": pa.array(keys, batch["row_key"].type),
                    "digest": pa.array(found, pa.binary()),
                    "long": pa.array(long, pa.bool_()),
                    "lines": pa.array(counts, pa.int64()),
                    "size": pa.array(sizes, pa.int64()),
                    "all_lines": pa.array([n for n, _ in totals], pa.int64()),
                    "all_bytes": pa.array([n for _, n in totals], pa.int64()),
                }
            )

    return run


def _cleaned(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            columns = (batch[c].to_pylist() for c in ("__text", "__drop", "__once"))
            for text, drop, once in zip(*columns, strict=True):
                split = (text or "").split("\n")
                if drop or once:
                    gone, first = set(drop or ()), set(once or ())
                    kept = []
                    for line, digest in zip(split, line_digests(text, min_chars), strict=True):
                        if digest not in gone:
                            kept.append(line)
                        if digest in first:
                            gone.add(digest)
                    text = "\n".join(kept)
                else:
                    kept = split
                texts.append(text)
                lines.append(len(split))
                dropped.append(len(split) - len(kept))
            rest = {c: batch[c] for c in batch.schema.names if c not in ("__text", "__drop", "__once")}
            yield pa.RecordBatch.from_pydict(
                rest | {"__text": pa.array(texts, pa.string()), "__lines": pa.array(lines, pa.int64()), "__dropped": pa.array(dropped, pa.int64())}
            )

    return run


def _total(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    filter_bits: int = FILTER_BITS,
    long_chars: int | None = None,
    copy_percent: int | None = None,
) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` rows.

    ``min_docs`` is 2 at least.  Lines whose key has ``long_chars`` code points or
    more are passages that don't recur by chance: two rows are enough for them.  With ``keep_first``, the row with the smallest
    ``doc_id`` keeps the first such line.  ``text`` is rewritten and ``n_lines`` (before) and ``n_dropped`` are
    added, replacing columns of these names; all other columns stay.

    With ``keep_first`` and ``copy_percent``, a row whose lines mostly stand in one other
    row is a copy as a whole.  It keeps the lines that this row keeps, so that a later
    search for near duplicates finds it; otherwise only scraps of it would be left.
    They must make up more than half of the lines, and at least so many per cent of the
    bytes, that all further rows leave: a long passage in a short text is no copy.

    A null or empty text is one empty line.  Rows that lose nothing keep their
    text, nulls included; rows that lose every line get an empty one.  A repeated
    row counts as another document.
    """
    spark, keyed = docs.sparkSession, docs.select("doc_id", "text", row_key("doc_id", "text").alias("row_key"))
    seen = docs.select("text").mapInArrow(_seen(min_chars, filter_bits), "segment int, once binary, twice binary")
    merged = seen.repartition("segment").mapInArrow(_merged(filter_bits), "segment int, bits binary").collect()
    empty = bytes(filter_bits // SEGMENTS // 8)
    parts = {r.segment: bytes(r.bits) for r in merged}
    shared = spark.sparkContext.broadcast(b"".join(parts.get(k, empty) for k in range(SEGMENTS)))

    suspects = cut(
        keyed.select("row_key", "text").mapInArrow(
            _suspects(min_chars, long_chars, filter_bits, shared), f"row_key {ROW_KEY}, digest binary, long boolean, lines long, size long, all_lines long, all_bytes long"
        )
    )
    repeated = suspects.groupBy("digest").agg(F.count("*").alias("docs"), F.max("long").alias("long"))
    repeated = repeated.where(F.col("docs") >= F.when(F.col("long"), 2).otherwise(min_docs))
    doomed = suspects.drop("long").join(repeated.select("digest"), "digest")
    if keep_first:
        owners = doomed.join(keyed.select("row_key", "doc_id"), "row_key")
        first = owners.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
        doomed = doomed.join(first.select("digest", F.col("first.row_key").alias("owner")), "digest")
    else:
        doomed = doomed.withColumn("owner", F.lit(None).cast(ROW_KEY))
    owned = F.col("owner").eqNullSafe(F.col("row_key"))
    by_owner = doomed.groupBy("row_key", "owner").agg(
        F.collect_set(F.struct("digest", "lines", "size")).alias("found"), F.max("all_lines").alias("all_lines"), F.max("all_bytes").alias("all_bytes")
    )
    by_owner = by_owner.select(
        F.col("row_key").alias("__key"),
        "all_lines",
        "all_bytes",
        F.when(owned, F.col("found.digest")).alias("own"),
        F.when(~owned, F.struct(_total("found.size").alias("size"), _total("found.lines").alias("lines"), "owner", F.col("found.digest").alias("digests"))).alias("other"),
    )
    lists = by_owner.groupBy("__key").agg(
        F.collect_list("other").alias("others"),
        F.max(F.struct("other.size", "other.lines", "other.owner")).alias("source"),
        (F.max("all_lines") - F.coalesce(F.sum("other.lines"), F.lit(0))).alias("lines_left"),
        (F.max("all_bytes") - F.coalesce(F.sum("other.size"), F.lit(0))).alias("bytes_left"),
        F.flatten(F.collect_list("own")).alias("__once"),
    )
    others = F.col("others")
    if keep_first and copy_percent is not None:
        most_bytes = (100 - copy_percent) * F.col("source.size") >= copy_percent * F.col("bytes_left")
        copied = most_bytes & (F.col("source.lines") > F.col("lines_left"))
        others = F.when(copied, F.filter("others", lambda x: x["owner"] != F.col("source.owner"))).otherwise(others)
    lists = lists.select("__key", F.flatten(F.transform(others, lambda x: x["digests"])).alias("__drop"), "__once")
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.withColumn("__key", row_key("doc_id", "text")).join(lists, "__key", "left")
    joined = joined.select(*rest, F.col("text").alias("__text"), "__drop", "__once")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    cleaned = joined.mapInArrow(_cleaned(min_chars), f"{schema}, __text string, __lines long, __dropped long")
    return cleaned.select(
        *(F.col("__text").alias("text") if c == "text" else c for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.col("__lines").alias("n_lines"),
        F.col("__dropped").alias("n_dropped"),
    )
