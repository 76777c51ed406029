"""Reporting hierarchy of the sales team: top managers and team roll-ups.

Manager links form a forest that may hold broken links (a manager id that
names nobody) and cycles.  Both jobs are iterative DataFrame joins:

* ``seller_reporting_chain`` uses pointer jumping: every round each member's
  pointer jumps to its target's pointer, so a chain of length d resolves in
  about log2(d) rounds.  The loop stops once a round finishes no new member;
  members left unresolved sit on or above a cycle.
* ``reporting_closure`` walks every member's chain one link per round and
  collects (member, ancestor) pairs, stopping a walk when it revisits a
  member.  Roll-ups join pre-aggregated sales to these pairs.

Each round's state is checkpointed into the session's shared work folder, so
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import month_label
from tillwise.schemas import SUM_MONEY
from tillwise.session import work_dir


def _links(sales_team: DataFrame) -> DataFrame:
    """(id, next): next is the manager when that manager is a member, else null."""
    members = sales_team.select("id", "manager_id").where(F.col("id").isNotNull())
    ids = members.select(F.col("id").alias("_mid")).distinct()
    return members.join(ids, members.manager_id == ids._mid, "left").select(
        "id", F.col("_mid").alias("next")
    )


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def seller_reporting_chain(sales_team: DataFrame) -> DataFrame:
    """Each member's top-level manager and the number of links to reach them."""
    links = _links(sales_team)
    state = _cut(
        links.select(
            "id",
            F.col("next").alias("ptr"),
            F.when(F.col("next").isNotNull(), F.lit(1)).alias("dist"),
            F.when(F.col("next").isNull(), F.col("id")).alias("top"),
            F.when(F.col("next").isNull(), F.lit(0)).alias("depth"),
        )
    )
    done = state.where(F.col("top").isNotNull()).count()
    while True:
        target = state.select(
            F.col("id").alias("_tid"),
            F.col("ptr").alias("_tptr"),
            F.col("dist").alias("_tdist"),
            F.col("top").alias("_ttop"),
            F.col("depth").alias("_tdepth"),
        )
        joined = state.join(target, state.ptr == target._tid, "left")
        open_ = F.col("top").isNull() & F.col("_ttop").isNull()
        finish = F.col("top").isNull() & F.col("_ttop").isNotNull()
        state = _cut(
            joined.select(
                "id",
                F.when(open_, F.col("_tptr")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(open_, F.col("dist") + F.col("_tdist")).otherwise(F.col("dist")).alias("dist"),
                F.when(finish, F.col("_ttop")).otherwise(F.col("top")).alias("top"),
                F.when(finish, F.col("dist") + F.col("_tdepth")).otherwise(F.col("depth")).alias("depth"),
            )
        )
        now_done = state.where(F.col("top").isNotNull()).count()
        if now_done == done:
            break
        done = now_done
    return state.select("id", F.col("top").alias("top_manager_id"), F.col("depth").cast("int").alias("depth"))


def reporting_closure(sales_team: DataFrame) -> DataFrame:
    """(member, ancestor) pairs: every member reached by following manager links.

    A walk ends at a missing or unknown manager or when it would revisit a
    member (the starting member included).
    """
    links = _links(sales_team).where(F.col("next").isNotNull())
    step = links.select(F.col("id").alias("_from"), F.col("next").alias("_to"))
    frontier = _cut(
        links.where(F.col("next") != F.col("id")).select(F.col("id").alias("member"), F.col("next").alias("ancestor"))
    )
    closure = frontier
    while not frontier.isEmpty():
        advanced = frontier.join(step, frontier.ancestor == step._from).select(
            "member", F.col("_to").alias("ancestor")
        )
        advanced = advanced.where(F.col("ancestor") != F.col("member")).join(
            closure, ["member", "ancestor"], "left_anti"
        )
        frontier = _cut(advanced)
        closure = _cut(closure.unionByName(frontier))
    return closure


def manager_team_sales(enriched: DataFrame, sales_team: DataFrame) -> DataFrame:
    """Monthly sales of every manager's whole reporting tree, their own included."""
    closure = reporting_closure(sales_team)
    member_ids = sales_team.select(F.col("id").alias("manager_id")).where(F.col("manager_id").isNotNull()).distinct()
    named = sales_team.select("manager_id").where(F.col("manager_id").isNotNull()).distinct()
    managers = member_ids.join(named, "manager_id", "left_semi")
    tree = closure.select("member", F.col("ancestor").alias("manager_id")).join(
        managers, "manager_id", "left_semi"
    ).unionByName(managers.select(F.col("manager_id").alias("member"), "manager_id"))
    sizes = tree.groupBy("manager_id").agg(F.count(F.lit(1)).alias("team_size"))
    seller_months = enriched.groupBy("sales_person_id", month_label("sales_date").alias("sales_month")).agg(
        F.sum("total_cost").alias("s")
    )
    rolled = (
        seller_months.join(tree, seller_months.sales_person_id == tree.member)
        .groupBy("manager_id", "sales_month")
        .agg(F.sum("s").cast(SUM_MONEY).alias("team_sales"))
    )
    return rolled.join(sizes, "manager_id").select("manager_id", "sales_month", "team_size", "team_sales")
