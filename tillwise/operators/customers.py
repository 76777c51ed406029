"""Customer analytics over the customer mart: lifetime profile, repeat rate,
infrequent buyers and the retention offers made to them.

Each report first collapses lines to one row per customer and day (partial
aggregation absorbs a hot account such as the walk-in customer), then works on
those compact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import month_label
from tillwise.schemas import SUM_MONEY
from tillwise.session import work_dir

# Offer tiers by days since the last purchase: (name, lower bound in days,
# discount percent).  A customer who never bought gets WELCOME_OFFER.
RETENTION_TIERS = [
    ("reminder", 0, 5),
    ("comeback", 180, 10),
    ("win_back", 365, 15),
]
WELCOME_OFFER = ("welcome", 10)


def _customer_days(customer_mart: DataFrame) -> DataFrame:
    return customer_mart.groupBy("customer_id", "sales_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_cost").alias("spend")
    )


def customer_purchase_summary(customer_mart: DataFrame) -> DataFrame:
    """First and last purchase, visit days, active months, lines and lifetime spend."""
    days = _customer_days(customer_mart)
    return days.groupBy("customer_id").agg(
        F.min("sales_date").alias("first_purchase_date"),
        F.max("sales_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("visit_days"),
        F.count_distinct(month_label("sales_date")).alias("active_months"),
        F.sum("lines").alias("line_count"),
        F.sum("spend").cast(SUM_MONEY).alias("lifetime_sales"),
    )


def repeat_customer_rate(customer_mart: DataFrame) -> DataFrame:
    """Per month: active customers and those whose first purchase was in an earlier month.

    One aggregation to (customer, month) rows carries each month's first
    purchase date; a window over each customer's few month rows gives the
    customer's first month.
    """
    months = customer_mart.groupBy("customer_id", month_label("sales_date").alias("sales_month")).agg(
        F.min("sales_date").alias("first_in_month")
    )
    per_customer = Window.partitionBy("customer_id")
    flagged = months.withColumn("first_date", F.min("first_in_month").over(per_customer))
    return (
        flagged.groupBy("sales_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(month_label("first_date") < F.col("sales_month")).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_rate", F.col("repeat_customers").cast("double") / F.col("active_customers").cast("double")
        )
    )


def infrequent_buyers(
    customer_mart: DataFrame,
    shoppers: DataFrame,
    as_of: object | None = None,
    lookback_days: int = 365,
    max_visits: int = 1,
) -> DataFrame:
    """Customers with at most ``max_visits`` visit days in the lookback window.

    ``as_of`` defaults to the latest sale date in the mart, never the clock;
    sales after it are ignored.  Customers who never bought count as 0 visits.
    """
    days = customer_mart.select("customer_id", "sales_date").distinct()
    if as_of is None:
        as_of_col: Column = days.agg(F.max("sales_date")).scalar()
        upto = days  # nothing is later than the latest sale
    else:
        as_of_col = F.lit(as_of).cast("date")
        upto = days.where(F.col("sales_date") <= as_of_col)
    in_window = F.col("sales_date") > F.date_sub(as_of_col, lookback_days)
    per_customer = upto.groupBy("customer_id").agg(
        F.count_if(in_window).alias("visits"),
        F.max("sales_date").alias("last_purchase_date"),
    )
    everyone = shoppers.select("customer_id").join(per_customer, "customer_id", "left")
    return everyone.select(
        "customer_id",
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        "last_purchase_date",
        F.datediff(as_of_col, F.col("last_purchase_date")).cast("int").alias("recency_days"),
    ).where(F.col("visits") <= max_visits)


def retention_offers(infrequent: DataFrame, tiers=RETENTION_TIERS, welcome=WELCOME_OFFER) -> DataFrame:
    """Give each infrequent buyer one offer by recency tier."""
    recency = F.col("recency_days")
    offer = F.when(recency.isNull(), F.lit(welcome[0]))
    pct = F.when(recency.isNull(), F.lit(welcome[1]))
    for name, lower, discount in sorted(tiers, key=lambda t: -t[1]):
        offer = offer.when(recency >= lower, F.lit(name))
        pct = pct.when(recency >= lower, F.lit(discount))
    lowest = min(tiers, key=lambda t: t[1])
    offer = offer.otherwise(F.lit(lowest[0]))
    pct = pct.otherwise(F.lit(lowest[2]))
    return infrequent.select("*", offer.alias("offer"), pct.cast("int").alias("discount_pct"))


#: What each score ranks by, from the purchase summary.
RFM_MEASURES = {"recency_score": "last_purchase_date", "frequency_score": "visit_days", "spend_score": "lifetime_sales"}


def customer_rfm_scores(summary: DataFrame, scores: int = 5) -> DataFrame:
    """Every customer's recency, frequency and spend scored from 1 to ``scores``.

    A score is 1 plus the whole part of ``scores`` x the share of customers with a
    lower value, so equal values share a score.  Customers are counted per value, and
    the values are sorted by ranges with the count of all lower ranges added, so no task
    sees all of them.  From that follows the value above which each score begins.
    """
    work_dir(summary.sparkSession)
    summary = summary.select("customer_id", *RFM_MEASURES.values()).checkpoint()
    total = summary.count()
    number = {"last_purchase_date": F.unix_date("last_purchase_date")}
    measures = [
        F.struct(F.lit(score).alias("score"), number.get(column, F.col(column)).cast(SUM_MONEY).alias("value"))
        for score, column in RFM_MEASURES.items()
    ]
    values = summary.select(F.inline(F.array(*measures))).groupBy("score", "value").agg(F.count("*").alias("n"))
    values = values.repartitionByRange("score", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    lower_ranges = Window.partitionBy("score").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("score", "range").agg(F.sum("n").alias("in_range"))
    offsets = offsets.select("score", "range", F.coalesce(F.sum("in_range").over(lower_ranges), F.lit(0)).alias("offset"))
    upto = F.col("offset") + F.sum("n").over(Window.partitionBy("score", "range").orderBy("value"))
    counted = values.join(F.broadcast(offsets), ["score", "range"]).withColumn("upto", upto)
    # A customer reaches the next score once this many have a lower value.
    steps = F.explode(F.array(*(F.lit(-(-k * total // scores)) for k in range(1, scores))))
    last_below = counted.withColumn("least", steps).where("upto - n < least and least <= upto")
    bounds = {(r.score, r.least): r.value for r in last_below.select("score", "least", "value").collect()}

    def score(name: str, column: str) -> Column:
        value, result = number.get(column, F.col(column)).cast(SUM_MONEY), F.lit(1)
        for k in range(1, scores):
            if total:
                result = result + (value > F.lit(bounds[name, -(-k * total // scores)])).cast("int")
        return result.alias(name)

    return summary.select("customer_id", *(score(name, column) for name, column in RFM_MEASURES.items()))
