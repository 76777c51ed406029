"""Store views: seller rosters, the store-month scorecard and approximate
dashboards (distinct customers, bill value quantiles).

The approximate aggregates use mergeable sketches (HyperLogLog for distinct
counts, Greenwald-Khanna summaries for quantiles), so partial results combine
across tasks and a hot store never needs its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import month_label
from tillwise.operators import reports
from tillwise.schemas import SUM_MONEY, TOTAL_MONEY

# HyperLogLog sketch size (log2 of buckets): 2^14 buckets give a relative
# standard error near 0.8%.
HLL_LG_K = 14
# Quantile summary accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def store_roster(enriched: DataFrame) -> DataFrame:
    """Which sellers sell at which store, with line counts, dates and store spread."""
    pairs = enriched.groupBy("store_id", "sales_person_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("sales_date").alias("first_sales_date"),
        F.max("sales_date").alias("last_sales_date"),
    )
    per_seller = Window.partitionBy("sales_person_id")
    return pairs.withColumn("store_count", F.count(F.lit(1)).over(per_seller))


def store_month_scorecard(enriched: DataFrame) -> DataFrame:
    """Sales, activity, leaders, incentives paid and growth per store and month.

    One pass over the enriched lines builds (store, month, seller, customer)
    subtotals; totals, distinct counts, seller ranks with their incentives and
    the month-on-month growth are all derived from those compact rows.
    """
    activity = enriched.groupBy(
        "store_id", month_label("sales_date").alias("sales_month"), "sales_person_id", "customer_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("s"))
    base = activity.groupBy("store_id", "sales_month").agg(
        F.sum("s").cast(SUM_MONEY).alias("total_sales"),
        F.sum("n").cast("bigint").alias("line_count"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("sales_person_id").alias("active_sellers"),
    )
    seller_totals = activity.groupBy("store_id", "sales_month", "sales_person_id").agg(
        F.sum("s").cast(SUM_MONEY).alias("total_sales")
    )
    leaders = (
        reports.rank_in_store_month(seller_totals)
        .where(F.col("sales_rank") == 1)
        .groupBy("store_id", "sales_month")
        .agg(
            F.count(F.lit(1)).alias("leaders"),
            F.sum(reports.incentive()).cast(TOTAL_MONEY).alias("incentive_paid"),
        )
    )
    trend = reports.trend_from_totals(base.select("store_id", "sales_month", "total_sales"))
    return (
        base.join(leaders, ["store_id", "sales_month"], "left")
        .join(trend.select("store_id", "sales_month", "growth"), ["store_id", "sales_month"], "left")
        .select(
            "store_id",
            "sales_month",
            "total_sales",
            "line_count",
            "active_customers",
            "active_sellers",
            F.coalesce(F.col("leaders"), F.lit(0)).cast("bigint").alias("leaders"),
            "incentive_paid",
            "growth",
        )
    )


def approx_active_customers(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact lines and estimated distinct customers per store and month."""
    return enriched.groupBy("store_id", month_label("sales_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers"),
    )


def approx_bill_value_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Bill count and approximate median and 90th percentile bill value per store."""
    bills = clean.groupBy("store_id", "bill_no").agg(F.sum("total_cost").cast("double").alias("bill_value"))
    quantiles = F.percentile_approx("bill_value", [0.5, 0.9], accuracy)
    return (
        bills.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("bill_count"), quantiles.alias("q"))
        .select(
            "store_id",
            "bill_count",
            F.col("q")[0].alias("median_bill"),
            F.col("q")[1].alias("p90_bill"),
        )
    )
