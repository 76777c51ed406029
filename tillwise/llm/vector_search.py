"""Exact top-k search over vectors, block by block.

Vectors lie in blocks of neighbouring ids.  From the largest and smallest value of
every component in a block follows the most that a query can score there.  Each
query visits blocks in falling order of that bound and stops once the bound is
below its k-th best score, so its result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwise.llm.common import cut

#: Vectors per block, and per group of blocks that one task searches.
BLOCK = 512
GROUP = 16_384
#: Queries that are searched together.
QUERIES = 4_096


def whole_components(vectors: DataFrame, scale: int = 64, *others: str) -> DataFrame:
    """``vec_id``, the columns ``others`` and ``parts``, the components as floor(scale * x).

    Rows are left out when the id or the vector is null, or a component is null or
    not finite.
    """
    values = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where("vec_id is not null and embedding is not null").where(usable).select("vec_id", *others, values.alias("parts"))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; doubles hold their products exactly. Shorter vectors are filled with 0."""
    out = np.zeros((len(column), width))
    for row, values in zip(out, column, strict=True):
        row[: len(values)] = values
    return out


def search_blocks(query_ids, queries, ids, vectors, k: int, block: int = BLOCK, least=None) -> list[tuple[int, int, int]]:
    """The k best (query, vector, score) of every query; equal scores go to the smaller id.

    ``least`` holds a score per query below which nothing is wanted.
    """
    least = np.full(len(queries), -np.inf) if least is None else least
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    starts = range(0, len(ids), block)
    high = np.array([vectors[s : s + block].max(axis=0) for s in starts])
    low = np.array([vectors[s : s + block].min(axis=0) for s in starts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        at = visits[active, turn]
        open_ = bounds[active, at] >= np.maximum(best_scores[active, -1], least[active])
        active, at = active[open_], at[open_]
        for b in np.unique(at):
            rows = active[at == b]
            own = slice(b * block, (b + 1) * block)
            scores = queries[rows] @ vectors[own].T
            scores[query_ids[rows][:, None] == ids[own][None, :]] = -np.inf
            scores = np.hstack([best_scores[rows], scores])
            names = np.hstack([best_ids[rows], np.broadcast_to(ids[own], (len(rows), len(ids[own])))])
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best_scores[rows] = np.take_along_axis(scores, top, 1)
            best_ids[rows] = np.take_along_axis(names, top, 1)
    rows, ranks = np.nonzero(np.isfinite(best_scores) & (best_scores >= least[:, None]))
    return [(int(query_ids[r]), int(best_ids[r, c]), int(best_scores[r, c])) for r, c in zip(rows, ranks, strict=True)]


def _search(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            width = int(max(vectors["parts"].map(len).max(), queries["parts"].map(len).max()))
            values, asked = _matrix(vectors["parts"], width), _matrix(queries["parts"], width)
            least = queries["least"].to_numpy(float)
            found = search_blocks(queries["query_id"].to_numpy(), asked, vectors["vec_id"].to_numpy(), values, k, least=least)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product.

    Both have ``vec_id`` and ``parts`` (whole numbers, see ``whole_components``).  A
    query's own id is no candidate.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go to the smaller ``vec_id``.  Fewer
    candidates give fewer rows.  Repeated rows of ``vectors`` are candidates each; an id
    that repeats in ``queries`` is searched once, with its largest vector.

    Groups of vectors with neighbouring ids meet groups of queries in tasks of bounded
    size.  All queries search the first group.  It holds the smallest ids, which win ties, so
    the others only return scores above the k-th one found there.
    """
    groups = max(1, math.ceil(vectors.count() / GROUP))
    grouped = cut(vectors.repartitionByRange(groups, "vec_id").withColumn("group", F.spark_partition_id()))
    last = grouped.agg(F.max("group")).first()[0] or 0
    queries = cut(queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.max("parts").alias("parts")).withColumn("least", F.lit(float("-inf"))))
    chunks = max(1, math.ceil(queries.count() / QUERIES))

    def search(queries: DataFrame, first: int, last: int) -> DataFrame:
        every = lambda a, b: F.explode(F.sequence(F.lit(a), F.lit(b)))
        held = grouped.where(F.col("group").between(first, last)).withColumn("chunk", every(0, chunks - 1))
        chunk = F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int")
        asked = queries.withColumns({"group": every(first, last), "chunk": chunk})
        keys = ["group", "chunk"]
        return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score long")

    found = search(queries, 0, 0)
    if last > 0:
        found = cut(found)
        full = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
        wanted = queries.join(full.where(F.col("n") >= k), "query_id", "left").withColumn("least", F.greatest("least", F.col("kth") + 1))
        found = found.union(search(wanted.drop("n", "kth"), 1, last))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
