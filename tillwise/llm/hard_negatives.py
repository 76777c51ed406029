"""Hard negatives: vectors of another label that score nearly as high as a true match.

For each anchor the best vectors of its own label are found first, then, just below
the score of each, the best ones of other labels.  Both are threshold joins over an
inverted index.  The index leaves out a vector's weakest dimensions as long as these
can't lift any score to the threshold by themselves.  Scores are added up over the
indexed dimensions, and a pair goes on only if the norms of the rest could still bring
it to the threshold.  The threshold starts high and falls until every anchor has
enough partners or has seen its whole range.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwise.llm.common import cut

#: Vectors and score ranges that one task joins, and anchors whose scores it holds at once.
GROUP = 16_384
RANGES = 8_192
TOGETHER = 128
#: Dimensions that the index holds or leaves out together.
STEP = 8
#: How far below the top of a score range each threshold lies, the whole range last.
DEPTHS = (0.25, 0.5, 0.75, 1.0)
#: Norms are rounded, scores aren't.
SLACK = 1e-3

FOUND = "anchor_id long, range_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, filled with 0 to a multiple of STEP; doubles hold whole products exactly."""
    out = np.zeros((len(vectors), -(-width // STEP) * STEP))
    for row, values in zip(out, vectors, strict=True):
        row[: len(values)] = values
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector's first 0, STEP, 2 * STEP... dimensions."""
    squares = (vectors**2).reshape(len(vectors), -1, STEP).sum(axis=2)
    return np.sqrt(np.pad(np.cumsum(squares, axis=1), ((0, 0), (1, 0))))


def pairs_above(anchors: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor row, vector row and score of every pair that reaches the anchor's threshold."""
    anchor_norms, vector_norms = _norms(anchors), _norms(vectors)
    lowest = np.min(thresholds / np.maximum(anchor_norms[:, -1], SLACK))
    left_out = np.maximum((vector_norms < lowest - SLACK).sum(axis=1) - 1, 0)  # steps without a place in the index
    order = np.argsort(left_out, kind="stable")
    vectors, vector_norms, left_out = vectors[order], vector_norms[order], left_out[order]
    scores = np.zeros((len(anchors), len(vectors)))
    for step in range(vectors.shape[1] // STEP):
        listed, dims = np.searchsorted(left_out, step, "right"), slice(step * STEP, (step + 1) * STEP)
        scores[:, :listed] += anchors[:, dims] @ vectors[:listed, dims].T
    found = []
    for steps in np.unique(left_out):
        own = slice(*np.searchsorted(left_out, [steps, steps + 1]))
        rest = anchor_norms[:, steps, None] * vector_norms[None, own, steps]
        a, v = np.nonzero(scores[:, own] + rest >= thresholds[:, None] - SLACK)
        v += own.start
        full = scores[a, v] + np.einsum("ij,ij->i", anchors[a, : steps * STEP], vectors[v, : steps * STEP])
        reached = full >= thresholds[a]
        found.append((a[reached], order[v[reached]], full[reached]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _best_of_group(k: int, same_label: bool):
    """The ``k`` best vectors of a group in every score range."""

    def run(vectors: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int, int]] = []
        if len(vectors) and len(ranges):
            width = max(vectors["parts"].map(len).max(), ranges["parts"].map(len).max())
            matrix, ids, labels = _matrix(vectors["parts"], width), vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            longest = _norms(matrix)[:, -1].max()
            numbers, _ = pd.factorize(ranges["anchor_id"])
            for _, part in ranges.groupby(numbers // TOGETHER):
                search(part, matrix, ids, labels, longest, found)
        return pd.DataFrame(found, columns=["anchor_id", "range_id", "vec_id", "score"])

    def search(ranges: pd.DataFrame, matrix: np.ndarray, ids: np.ndarray, labels: np.ndarray, longest: float, found: list) -> None:
        anchors = ranges.drop_duplicates("anchor_id")
        own = _matrix(anchors["parts"], matrix.shape[1])
        reach = _norms(own)[:, -1] * longest + 1
        row_of = {anchor: row for row, anchor in enumerate(anchors["anchor_id"])}
        wanted = [
            (row_of[a], a, r, max(low, -reach[row_of[a]]), min(high, reach[row_of[a]]))
            for a, r, low, high in zip(*(ranges[c].tolist() for c in ("anchor_id", "range_id", "low", "high")), strict=True)
        ]
        for depth in DEPTHS:
            thresholds = np.full(len(own), np.inf)
            for row, _, _, low, high in wanted:
                thresholds[row] = min(thresholds[row], high - depth * (high - low))
            rows = np.flatnonzero(np.isfinite(thresholds))
            if not len(rows):
                break
            a, v, scores = pairs_above(own[rows], thresholds[rows], matrix)
            a = rows[a]
            other = ids[v] != anchors["anchor_id"].to_numpy()[a]
            usable = other & ((labels[v] == anchors["label"].to_numpy()[a]) == same_label)
            a, v, scores = a[usable], v[usable], scores[usable]
            order = np.lexsort((ids[v], -scores, a))
            a, v, scores = a[order], v[order], scores[order]
            still = []
            for item in wanted:
                row, anchor, range_id, low, high = item
                first, last = np.searchsorted(a, [row, row + 1])
                at = first + np.searchsorted(-scores[first:last], -high)
                upto = min(first + np.searchsorted(-scores[first:last], -low, "right"), at + k)
                if upto - at < k and depth < 1:
                    still.append(item)
                else:
                    found += [(anchor, range_id, int(ids[v[i]]), int(scores[i])) for i in range(at, upto)]
            wanted = still

    return run


def _best_in_ranges(vectors: DataFrame, ranges: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors in every score range, with their ``rank``.

    ``vectors`` are dealt into groups of bounded size.  The first group is searched
    alone; the k-th score found there is where each range ends for all others, so
    that they return little.
    """
    groups = max(1, math.ceil(vectors.count() / GROUP))
    chunks = max(1, math.ceil(ranges.count() / RANGES))
    grouped = cut(vectors.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups))))

    def search(ranges: DataFrame, first: int, last: int) -> DataFrame:
        every = lambda a, b: F.explode(F.sequence(F.lit(a).cast("long"), F.lit(b).cast("long")))
        held = grouped.where(F.col("group").between(first, last)).withColumn("chunk", every(0, chunks - 1))
        chunk = F.pmod(F.xxhash64("anchor_id"), F.lit(chunks).cast("long"))
        asked = ranges.withColumns({"chunk": chunk, "group": every(first, last)})
        keys = ["group", "chunk"]
        return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_best_of_group(k, same_label), FOUND)

    found = search(ranges, 0, 0)
    if groups > 1:
        found = cut(found)
        full = found.groupBy("anchor_id", "range_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") >= k)
        shorter = ranges.join(full, ["anchor_id", "range_id"], "left").withColumn("low", F.greatest("low", "kth")).drop("n", "kth")
        found = found.union(search(shorter, 1, groups - 1))
    order = Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """The best-scoring vectors of other labels just below each anchor's positives.

    Both tables have ``vec_id``, ``label`` and ``parts`` (whole numbers, see
    ``vector_search.whole_components``); rows with a null in them take no part.  A
    row's score is its inner product with the anchor, and equal scores go to the smaller
    ``vec_id``.  An anchor's positives are its ``positives`` best other rows of the same
    label.  For each of them the ``negatives`` best rows of other labels are returned
    whose scores are at most the positive's and at least ``percent`` per cent of it;
    positives below 0 have none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Fewer candidates give fewer rows.  An
    anchor's own id is no candidate.  Repeated vectors are candidates each; an anchor id
    that repeats is used once, with its largest label and vector.
    """
    whole = "vec_id is not null and label is not null and parts is not null"
    vectors = cut(vectors.where(whole).select("vec_id", "label", "parts"))
    once = anchors.where(whole).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.max(F.struct("label", "parts")).alias("row"))
    once = cut(once.select("anchor_id", "row.label", "row.parts"))
    ends = {"range_id": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    best = cut(_best_in_ranges(vectors, once.withColumns(ends), positives, same_label=True))

    # Copies of a positive have equal scores and ids, so they share one range and its negatives.
    scores = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).distinct()
    scores = cut(scores.withColumn("range_id", F.row_number().over(Window.partitionBy("anchor_id").orderBy("positive_id", "positive_score")).cast("long")))
    ranges = scores.where("positive_score >= 0").join(once, "anchor_id").select(
        "anchor_id",
        "label",
        "parts",
        "range_id",
        F.ceil(F.col("positive_score") * percent / 100).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"),
    )
    found = _best_in_ranges(vectors, cut(ranges), negatives, same_label=False)
    return found.join(scores, ["anchor_id", "range_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
