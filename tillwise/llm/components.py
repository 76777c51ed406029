"""Connected components of an edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.llm.common import cut

#: Edges that one task handles; short edge lists aren't spread over many tasks and files.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-loops don't matter, and rows with a null end are ignored.  Returns
    ``(node, component)``, one row per node that occurs; no edges give no rows.

    Each round lets every node hang its larger neighbours, then its smaller
    ones, below the smallest node it knows.  Edges never grow in number, and a
    hub with many neighbours is only a join key with one partner row, which
    adaptive execution splits.  Rounds end when every component is a star.
    """
    src, dst = edges.columns
    edges = edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other"))
    edges = cut(edges.where("node != other and node is not null and other is not null").distinct())
    nodes = edges.select("node").union(edges.select("other")).distinct()
    while (state := _shape(edges)).tangled:
        tasks = -(-state.edges // EDGES_PER_TASK)
        edges = cut(_hang_larger(edges.coalesce(tasks)).coalesce(tasks))
        edges = cut(_hang_smaller(edges).coalesce(tasks))
    return nodes.join(edges.withColumnRenamed("other", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("other").alias("root"))
    moved = edges.join(least, "node").where("other != root").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.union(least.select("node", F.col("root").alias("other"))).distinct()


def _shape(edges: DataFrame) -> Row:
    """How many ``edges`` there are, and how many nodes keep them from being separate stars."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("other", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.agg(F.sum("up").alias("edges"), F.count_if(F.col("up") + F.col("down") > 1).alias("tangled")).first()
