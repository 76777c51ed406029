"""Shards of near-equal size through fixed virtual slots.

Records hash into thousands of slots.  A small table says which shard holds each
slot, and rebalancing edits that table: whole slots move, and no record is hashed
anew.  Every edit is a new version of the table.

A key that repeats so often that its slot outweighs a share of a shard is dealt
over the slot's lanes, so that one hot key can still fill several shards.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwise.llm.common import cut

SLOTS = 4096
LANES = 16
#: A slot is dealt over its lanes when it holds more than this part of a mean shard.
SPLIT_ABOVE = 1 / 8

MAP_SCHEMA = "version int, slot int, lane int, bytes long, rows long, shard int"


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``virtual_slot`` and ``lane`` of every row.

    The size is the text's UTF-8 bytes plus 16 for the record; a null text has no
    bytes and the checksum of an empty one.  Rows with a null ``doc_id`` are spread
    by their checksum.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.crc32(text))).otherwise(F.xxhash64("doc_id"))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
        F.pmod(F.monotonically_increasing_id(), F.lit(LANES)).cast("int").alias("lane"),
    )


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot and lane, at most ``slots * LANES`` rows."""
    return records.groupBy(F.col("virtual_slot").alias("slot"), "lane").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )


def plan_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The next version of the slot-to-shard table for the measured ``sizes``.

    It lists every lane of all ``slots``, also those without records yet, so that
    later records find their shard too.

    Without ``current`` all slots are dealt out, largest first, each to the
    lightest shard.  With it, slots stay where they are, except those of removed
    shards and the few that have to leave the heaviest shards.  Only slot totals
    reach this planner, never records, so its input has a fixed bound.
    """
    known = {(r.slot, r.lane): (r.bytes, r.rows) for r in sizes.collect()}
    measured = [(slot, lane, *known.get((slot, lane), (0, 0))) for slot in range(slots) for lane in range(LANES)]
    held = {} if current is None else {(r.slot, r.lane): (r.shard, r.version) for r in current.collect()}
    version = max((v for _, v in held.values()), default=0) + 1
    mean = sum(m[2] for m in measured) / shards
    by_slot = defaultdict(list)
    for m in sorted(measured):
        by_slot[m[0]].append(m)
    pieces = []  # (bytes, lanes that move together)
    for lanes in by_slot.values():
        weight = sum(m[2] for m in lanes)
        apart = weight > SPLIT_ABOVE * mean or len({held.get(m[:2], (None,))[0] for m in lanes}) > 1
        pieces += [(m[2], [m]) for m in lanes] if apart else [(weight, lanes)]

    shard_of, loads = {}, [0] * shards
    loose = []
    for piece in sorted(pieces, key=lambda p: (-p[0], p[1][0][:2])):
        shard = held.get(piece[1][0][:2], (None,))[0]
        fits = shard is not None and shard < shards and loads[shard] + piece[0] <= max(mean, piece[0])
        if fits:
            loads[shard] += piece[0]
            shard_of[piece[1][0][:2]] = shard
        else:
            loose.append(piece)
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    for piece in loose:
        load, shard = lightest[0]
        heapq.heapreplace(lightest, (load + piece[0], shard))
        shard_of[piece[1][0][:2]] = shard

    table = [(version, *lane, shard_of[lanes[0][:2]]) for _, lanes in pieces for lane in sorted(lanes)]
    return sizes.sparkSession.createDataFrame(table, MAP_SCHEMA)


def store_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add ``slot_map`` to the versions kept below ``path``; an existing version is an error."""
    version = slot_map.agg(F.max("version")).first()[0] or 0
    slot_map.coalesce(1).write.parquet(f"{path}/map_version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the slot-to-shard table, the newest by default."""
    versions = spark.read.schema(MAP_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    wanted = version if version is not None else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(wanted))


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and their ``position`` in it, counted from 0 without gaps.

    ``slot_map`` may come from other records, as long as these have the same number of
    slots.  It has ``slots * LANES`` short rows, hence the broadcast.
    """
    shard_of = slot_map.select("slot", "lane", "shard")
    before = Window.partitionBy("shard").orderBy("slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("rows").over(before), F.lit(0))
    places = slot_sizes(records).join(F.broadcast(shard_of), ["slot", "lane"]).withColumn("first_position", first)
    places = places.select(F.col("slot").alias("virtual_slot"), "lane", "shard", "first_position")
    order = Window.partitionBy("virtual_slot", "lane").orderBy("doc_id", "text_crc32", "size")
    return (
        records.join(F.broadcast(places), ["virtual_slot", "lane"])
        .withColumn("position", F.col("first_position") + F.row_number().over(order) - 1)
        .drop("first_position")
    )


def shard_documents(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Deal all rows of ``docs`` into ``shards`` shards with nearly the same bytes.

    Keeps the slot-to-shard table below ``map_path``: the first call makes version
    1.  Returns the columns of ``with_slots``, ``shard`` and ``position``.  Repeated
    rows each get a position; an empty table gives no rows.
    """
    records = cut(with_slots(docs, slots))
    store_slot_map(plan_slots(slot_sizes(records), shards, slots=slots), map_path)
    return place(records, load_slot_map(docs.sparkSession, map_path))
