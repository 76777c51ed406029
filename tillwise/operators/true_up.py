"""Incentives that late sale lines change after they were paid.

Both states of the incentive report come from one pass: every seller's month is
added up once over all lines and once over those that landed in time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import month_label
from tillwise.operators.quality import LATE_GRACE_DAYS, lands_late
from tillwise.operators.reports import INCENTIVE_RATE
from tillwise.operators.star import with_known_keys
from tillwise.schemas import SUM_MONEY


def seller_month_states(
    clean: DataFrame, shoppers: DataFrame, shops: DataFrame, sales_team: DataFrame, grace_days: int = LATE_GRACE_DAYS
) -> DataFrame:
    """Sales per store, seller and month over all lines (``due_sales``) and over those in time (``paid_sales``).

    ``paid_sales`` is null for sellers without a line in time.  Lines are added up
    before the star join, which only decides which of them count.
    """
    in_time = F.when(~lands_late(grace_days), F.col("total_cost"))
    keys = ["store_id", "sales_person_id", month_label("sales_date").alias("sales_month")]
    lines = clean.groupBy("customer_id", *keys).agg(F.sum("total_cost").alias("due"), F.sum(in_time).alias("paid"))
    known = with_known_keys(lines, shoppers, shops, sales_team)
    return known.groupBy("store_id", "sales_person_id", "sales_month").agg(
        F.sum("due").cast(SUM_MONEY).alias("due_sales"), F.sum("paid").cast(SUM_MONEY).alias("paid_sales")
    )


def incentive_true_up(states: DataFrame, rate: Decimal = INCENTIVE_RATE) -> DataFrame:
    """What sellers are still owed, or were paid too much, for each store and month.

    ``states`` comes from ``seller_month_states``.  Sellers are ranked separately by
    each of the two sums, and the leaders, ties included, earn ``rate`` of it.  Only
    sellers whose incentive changed are returned.
    """

    def incentive(sales: str) -> Column:
        best = F.max(sales).over(Window.partitionBy("store_id", "sales_month"))
        pay = F.when(F.col(sales) == best, F.round(F.col(sales) * F.lit(rate), 2))
        return F.coalesce(pay, F.lit(Decimal("0.00"))).cast(SUM_MONEY)

    both = states.withColumns({"paid_incentive": incentive("paid_sales"), "due_incentive": incentive("due_sales")})
    return both.where("paid_incentive != due_incentive").select(
        "store_id",
        "sales_person_id",
        "sales_month",
        "paid_incentive",
        "due_incentive",
        (F.col("due_incentive") - F.col("paid_incentive")).alias("adjustment"),
    )
