"""Near-duplicate documents by min-max hashing of word shingles.

Every random permutation of a document's shingles yields two independent-looking
samples, its smallest and its largest value, so half the permutations fill the
same number of signature bands.  Documents that agree in a band become
candidates; links are then confirmed on the full shingle sets.

The work is kept linear in large groups of copies.  Equal sets are merged first.
Inside a band's bucket each set is compared with one hub only.  Sets that the hub
doesn't settle are compared with the rest of their group in bounded blocks, and
only where both sides aren't in one component yet, so no link is lost to the
choice of a hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import ROW_KEY, broadcast_if_short, cut, row_key
from tillwise.llm.components import connected_components

ROWS_PER_BAND = 6
#: Per side, minima and maxima. A pair at similarity 0.8 escapes all 46 bands with probability 1e-6.
BANDS = 23
#: Shingles that one side of a block comparison holds.
BLOCK_SHINGLES = 500_000

_rng = np.random.default_rng(20_011)
_FACTORS = (_rng.integers(0, 2**31, ROWS_PER_BAND * BANDS, dtype=np.uint32) * 2 + 1)[:, None]
_OFFSETS = _rng.integers(0, 2**32, ROWS_PER_BAND * BANDS, dtype=np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are what ASCII white space separates, with A-Z lower-cased.  A text
    with fewer words has one shingle, all of it; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs * _MIX + hashes[k : len(hashes) - size + k + 1])
    return np.unique(runs)


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: first those of the minima, then those of the maxima."""
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    high = np.zeros(len(_FACTORS), np.uint32)
    narrow = shingles.astype(np.uint32)
    for at in range(0, len(narrow), 4096):
        values = narrow[at : at + 4096] * _FACTORS + _OFFSETS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    rows = np.concatenate([low, high]).reshape(2 * BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.arange(2 * BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = _mixed(keys * _MIX + column)
    return keys.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": pa.array(map(len, found), pa.int64()),
                    "set_id": pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in found], pa.binary()),
                    "bands": pa.array([min_max_bands(x) if len(x) else None for x in found], pa.list_(pa.int64())),
                }
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, words).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"set_id": batch["set_id"], "shingles": pa.array(found, pa.list_(pa.int64()))})

    return run


def _missing_links(percent: int):
    """Components that a block of two parts merges, each with the smallest one of its merger."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block["shingles"].map(len).to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        _, flat = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)
        names, component = np.unique(block["component"].to_numpy(), return_inverse=True)
        part, across = block["part"].to_numpy(), block["low"].iloc[0] != block["high"].iloc[0]
        root = np.arange(len(names))
        marks = np.zeros(flat.max() + 1, np.int64)
        for i in np.flatnonzero(~block["settled"].to_numpy()):
            own = flat[starts[i] : starts[i] + sizes[i]]
            marks[own] = 1
            common = np.add.reduceat(marks[flat], starts)
            marks[own] = 0
            linked = 100 * common >= percent * (sizes + sizes[i] - common)
            if across:
                linked &= part != part[i]
            for other in np.unique(root[component[linked]]):
                if other != (mine := root[component[i]]):
                    root[(root == other) | (root == mine)] = min(mine, other)
        merged = np.flatnonzero(root != np.arange(len(names)))
        return pd.DataFrame({"a": names[root[merged]], "b": names[merged]})

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are alike.

    Two rows are linked when their sets of ``words``-word shingles share at least
    ``percent`` per cent of their union, and groups are what links connect.
    Returns one row per input row: ``doc_id``, ``row_key``, ``n_shingles``,
    ``set_id`` (equal for equal sets), ``group_id`` and ``component_id``, the
    smallest ``doc_id`` of the group.

    Null and blank texts have no shingles, no ``set_id`` and no links: their
    ``component_id`` is their own ``doc_id``.  Repeated rows are linked like any
    equal texts.  A null ``doc_id`` never becomes a ``component_id`` unless a
    group has no other.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = cut(
        docs.select("doc_id", "row_key", "text").mapInArrow(
            _signatures(words), f"doc_id {id_type}, row_key {ROW_KEY}, n_shingles long, set_id binary, bands array<long>"
        )
    )
    nodes = rows.where("set_id is not null").dropDuplicates(["set_id"])
    pairs = cut(_hub_pairs(nodes.select("set_id", F.explode("bands").alias("band"))))
    candidates = pairs.select("set_id").union(pairs.select("hub")).distinct()
    sets = cut(_candidate_sets(docs, nodes, candidates, words))

    tested = cut(_tested(pairs, sets, percent))
    groups = connected_components(tested.where("linked").select("hub", "set_id"))
    groups = cut(
        candidates.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", F.coalesce("component", "set_id").alias("component")
        )
    )
    merges = connected_components(_links_hubs_missed(tested, groups, sets, percent))
    groups = groups.join(merges.toDF("component", "merged"), "component", "left").select(
        "set_id", F.coalesce("merged", "component").alias("group_id")
    )

    grouped = rows.drop("bands").join(groups, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    smallest = grouped.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group_id", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        "set_id",
        "group_id",
        F.when(F.col("group_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _hub_pairs(bands: DataFrame) -> DataFrame:
    """Each set with the smallest set of every bucket it shares."""
    hubs = bands.groupBy("band").agg(F.min("set_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    return bands.join(hubs, "band").where("set_id != hub").select("hub", "set_id").distinct()


def _candidate_sets(docs: DataFrame, nodes: DataFrame, candidates: DataFrame, words: int) -> DataFrame:
    wanted = cut(candidates.join(nodes.select("set_id", "row_key"), "set_id"))
    found = docs.select("row_key", "text").join(broadcast_if_short(wanted), "row_key").select("set_id", "text")
    return found.mapInArrow(_sets(words), "set_id binary, shingles array<long>").dropDuplicates(["set_id"])


def _tested(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    both = pairs.join(sets, "set_id").join(sets.toDF("hub", "hub_shingles"), "hub")
    common = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    return both.select(
        "hub", "set_id", (100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common)).alias("linked")
    )


def _links_hubs_missed(tested: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components whose sets share a bucket but aren't both like its hub."""
    near = (
        tested.where("not linked")
        .join(groups, "set_id")
        .join(groups.toDF("hub", "hub_component"), "hub")
        .where("component != hub_component")
        .select("component", "hub_component")
        .distinct()
    )
    circles = connected_components(near).toDF("component", "circle")
    members = cut(groups.join(circles, "component").join(sets.select("set_id", F.size("shingles").alias("n")), "set_id"))
    weights = members.groupBy("circle", "component").agg(F.sum("n").alias("n"))
    parts = weights.groupBy("circle").agg(
        F.max_by("component", "n").alias("largest"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts")
    )
    blocks = (
        members.join(parts, "circle")
        .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(sets, "set_id")
        .select(
            "circle",
            F.least("part", "with").alias("low"),
            F.greatest("part", "with").alias("high"),
            "part",
            "component",
            (F.col("component") == F.col("largest")).alias("settled"),
            "shingles",
        )
    )
    return blocks.groupBy("circle", "low", "high").applyInPandas(_missing_links(percent), "a binary, b binary")


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, the one with the smallest ``doc_id``.

    Rows without words all stay.  All columns stay as they are.
    """
    found = near_duplicates(docs, words, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    keys = found.where("group_id is not null").groupBy("group_id").agg(first.alias("first")).select("first.row_key")
    keys = keys.union(found.where("group_id is null").select("row_key")).distinct()
    blank = F.coalesce(F.trim(F.regexp_replace("text", r"[\t-\r]", " ")), F.lit("")) == ""
    marked = docs.withColumns(
        {"__key": row_key("doc_id", "text"), "__copy": F.when(blank, F.monotonically_increasing_id()).otherwise(F.lit(0))}
    )
    kept = marked.join(broadcast_if_short(cut(keys.withColumnRenamed("row_key", "__key"))), "__key", "left_semi")
    return kept.dropDuplicates(["__key", "__copy"]).select(*docs.columns)
