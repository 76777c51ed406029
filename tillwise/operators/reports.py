"""Monthly reports over the marts: customer spend, seller totals, ranks, incentives.

Every report aggregates with ``groupBy`` first (partial aggregation before the
shuffle) and ranks or compares only the aggregated rows, so a hot key such as
the walk-in customer or a busy store never lands whole on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.names import lenient_full_name, strict_full_name
from tillwise.functions.parsing import month_label, previous_month_label
from tillwise.operators.star import LINE_COUNT
from tillwise.schemas import SUM_MONEY, TOTAL_MONEY

# Customer and seller details carried through aggregations.  They depend on
# the customer or seller key alone, so grouping by them as well changes no
# group, and keeps every aggregation buffer fixed-width (hash aggregation).
CUSTOMER_DETAILS = ["customer_first_name", "customer_last_name", "phone_number"]
SELLER_NAMES = ["sales_first_name", "sales_last_name"]

# Share of a store's top seller's monthly sales paid as incentive.
INCENTIVE_RATE = Decimal("0.01")


def customer_address_sales(customer_mart: DataFrame) -> DataFrame:
    """Customer spend per store address and month, with the customer's name parts."""
    return (
        customer_mart.withColumn("sales_date_month", month_label("sales_date"))
        .groupBy(
            "customer_id",
            "store_address",
            "sales_date_month",
            *CUSTOMER_DETAILS,
        )
        .agg(F.sum("total_cost").alias("address_sales"))
    )


def customer_monthly_from_address_sales(by_address: DataFrame) -> DataFrame:
    """The customer monthly report from per-address subtotals."""
    per_month = Window.partitionBy("customer_id", "sales_date_month")
    return by_address.select(
        "customer_id",
        strict_full_name("customer_first_name", "customer_last_name").alias("full_name"),
        "store_address",
        "phone_number",
        "sales_date_month",
        F.sum("address_sales").over(per_month).cast(SUM_MONEY).alias("total_sales"),
    )


def customer_monthly_sales(customer_mart: DataFrame) -> DataFrame:
    """Monthly spend per customer, one row per store address visited that month.

    ``total_sales`` is the customer's full monthly total over all stores,
    repeated on each store-address row, so the column must not be summed
    (``customer_billing`` is the additive form).
    """
    return customer_monthly_from_address_sales(customer_address_sales(customer_mart))


def customer_billing(customer_mart: DataFrame) -> DataFrame:
    """One additive billing row per customer and month: line count and spend."""
    lines = F.coalesce(F.sum(LINE_COUNT), F.lit(0)) if LINE_COUNT in customer_mart.columns else F.count(F.lit(1))
    return (
        customer_mart.withColumn("sales_month", month_label("sales_date"))
        .groupBy("customer_id", "sales_month", "customer_first_name", "customer_last_name")
        .agg(
            lines.alias("line_count"),
            F.sum("total_cost").cast(SUM_MONEY).alias("total_sales"),
        )
        .select(
            "customer_id",
            strict_full_name("customer_first_name", "customer_last_name").alias("full_name"),
            "sales_month",
            "line_count",
            "total_sales",
        )
    )


def seller_month_totals(team_mart: DataFrame) -> DataFrame:
    """Per store, seller and month: total sales, line count and name parts."""
    return _seller_month_totals(team_mart)


def _seller_month_totals(team_mart: DataFrame) -> DataFrame:
    return team_mart.groupBy("store_id", "sales_person_id", "sales_month", *SELLER_NAMES).agg(
        F.sum("total_cost").cast(SUM_MONEY).alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )


def salesperson_monthly_sales(team_mart: DataFrame) -> DataFrame:
    """Each seller's total sales and line count per store and month."""
    return _seller_month_totals(team_mart).select(
        "store_id", "sales_person_id", "sales_month", "total_sales", "line_count"
    )


def _rank_in_store_month(totals: DataFrame) -> DataFrame:
    order = Window.partitionBy("store_id", "sales_month").orderBy(F.col("total_sales").desc_nulls_last())
    return totals.withColumn("sales_rank", F.rank().over(order))


def salesperson_rank(team_mart: DataFrame) -> DataFrame:
    """Sellers ranked within store and month by total sales; ties share a rank."""
    return _rank_in_store_month(_seller_month_totals(team_mart)).select(
        "store_id", "sales_person_id", "sales_month", "total_sales", "sales_rank"
    )


def ranked_incentives(team_mart: DataFrame, rate: Decimal = INCENTIVE_RATE) -> DataFrame:
    """The incentive report with each seller's rank kept alongside."""
    return incentives_from_totals(_seller_month_totals(team_mart), rate)


def incentive(rate: Decimal = INCENTIVE_RATE) -> Column:
    """``rate`` of ``total_sales`` rounded half away from zero to cents for rank 1, else 0.00."""
    pay = F.round(F.col("total_sales") * F.lit(rate), 2)
    return F.when(F.col("sales_rank") == 1, pay).otherwise(F.lit(Decimal("0.00"))).cast(SUM_MONEY)


def rank_in_store_month(totals: DataFrame) -> DataFrame:
    """Seller-month totals with ``sales_rank`` within store and month (ties share a rank)."""
    return _rank_in_store_month(totals)


def incentives_from_totals(totals: DataFrame, rate: Decimal = INCENTIVE_RATE) -> DataFrame:
    """Rank seller-month totals within store and month and pay the leaders."""
    ranked = _rank_in_store_month(totals)
    return ranked.select(
        "store_id",
        "sales_person_id",
        lenient_full_name("sales_first_name", "sales_last_name").alias("full_name"),
        "sales_month",
        "total_sales",
        incentive(rate).alias("incentive"),
        "sales_rank",
    )


def sales_incentives(team_mart: DataFrame, rate: Decimal = INCENTIVE_RATE) -> DataFrame:
    """Each store's top seller of the month earns ``rate`` of their own sales; others 0."""
    return ranked_incentives(team_mart, rate).drop("sales_rank")


def top_salespeople(team_mart: DataFrame, k: int = 10) -> DataFrame:
    """Sellers whose all-time sales rank is at most ``k``, ties at the boundary kept.

    The k-th largest total comes from a bounded top-k (each task keeps k rows);
    ranks are then computed over the at most k distinct qualifying totals, so no
    step gathers all sellers on one task.
    """
    totals = team_mart.groupBy("sales_person_id", *SELLER_NAMES).agg(
        F.sum("total_cost").cast(SUM_MONEY).alias("total_sales"),
    )
    kth = totals.where(F.col("total_sales").isNotNull()).orderBy(F.col("total_sales").desc()).limit(k)
    threshold = kth.agg(F.min("total_sales")).scalar()
    leaders = totals.where(F.col("total_sales") >= threshold)
    distinct_totals = leaders.groupBy("total_sales").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("total_sales").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = distinct_totals.select(
        "total_sales",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("sales_rank"),
    )
    return leaders.join(F.broadcast(ranks), "total_sales").select(
        "sales_person_id",
        lenient_full_name("sales_first_name", "sales_last_name").alias("full_name"),
        "total_sales",
        "sales_rank",
    )


def store_monthly_trend(team_mart: DataFrame) -> DataFrame:
    """Sales per store and month against the store's previous calendar month."""
    totals = team_mart.groupBy("store_id", "sales_month").agg(
        F.sum("total_cost").cast(SUM_MONEY).alias("total_sales")
    )
    return trend_from_totals(totals)


def _last_month(value: str, *keys: str) -> Column:
    """``value`` of the row before, if that is the calendar month before; gaps give null."""
    months = Window.partitionBy(*keys).orderBy("sales_month")
    follows = F.lag("sales_month").over(months) == previous_month_label("sales_month")
    return F.when(follows, F.lag(value).over(months))


def trend_from_totals(totals: DataFrame) -> DataFrame:
    """Store-month totals compared with the same store's previous calendar month."""
    joined = totals.withColumn("previous_sales", _last_month("total_sales", "store_id"))
    growth = F.when(
        F.col("previous_sales") != 0,
        (F.col("total_sales").cast("double") - F.col("previous_sales").cast("double"))
        / F.col("previous_sales").cast("double"),
    )
    return joined.select("store_id", "sales_month", "total_sales", "previous_sales", growth.alias("growth"))


def sales_team_growth(team_mart: DataFrame) -> DataFrame:
    """Monthly sales per active seller and its change against the previous month."""
    per_seller = team_mart.groupBy("sales_month", "sales_person_id").agg(F.sum("total_cost").alias("s"))
    monthly = per_seller.groupBy("sales_month").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.sum("s").cast(SUM_MONEY).alias("total_sales"),
    )
    monthly = monthly.withColumn(
        "sales_per_seller", F.col("total_sales").cast("double") / F.col("active_sellers").cast("double")
    )
    # One row per month is left, so a single window over all of them stays small.
    joined = monthly.withColumn("previous", _last_month("sales_per_seller"))
    growth = F.when(
        F.col("previous") != 0, (F.col("sales_per_seller") - F.col("previous")) / F.col("previous")
    )
    return joined.select("sales_month", "active_sellers", "total_sales", "sales_per_seller", growth.alias("growth"))


def business_summary(incentives: DataFrame) -> DataFrame:
    """Company totals from the incentive report: all sales and incentives paid."""
    return incentives.agg(
        F.sum("total_sales").cast(TOTAL_MONEY).alias("total_sales"),
        F.sum("incentive").cast(TOTAL_MONEY).alias("total_incentives"),
    )


def seller_incentive_history(team_mart: DataFrame, rate: Decimal = INCENTIVE_RATE) -> DataFrame:
    """Per seller over all stores: months led, incentives earned and sales.

    ``months_led`` counts the (store, month) pairs where the seller ranked
    first; sellers who never led show 0 and 0.00 with null first and last
    months.
    """
    ranked = ranked_incentives(team_mart, rate)
    leading = F.col("sales_rank") == 1
    # Months are compared as their first day (a fixed-width date) and shown as text.
    led_month = F.when(leading, F.to_date(F.concat(F.col("sales_month"), F.lit("-01"))))
    history = ranked.groupBy("sales_person_id", "full_name").agg(
        F.count_if(leading).alias("months_led"),
        F.sum("incentive").cast(TOTAL_MONEY).alias("total_incentive"),
        F.min(led_month).alias("first_led"),
        F.max(led_month).alias("last_led"),
        F.sum("total_sales").cast(TOTAL_MONEY).alias("total_sales"),
    )
    return history.select(
        "sales_person_id",
        "full_name",
        "months_led",
        "total_incentive",
        month_label("first_led").alias("first_month_led"),
        month_label("last_led").alias("last_month_led"),
        "total_sales",
    )


def month_to_date(daily: DataFrame, value: str) -> Column:
    """The store's sum of ``value`` from the first of the month up to the row's day; one row per store and day."""
    days = Window.partitionBy("store_id", F.trunc("sales_date", "month")).orderBy("sales_date")
    return F.sum(daily[value]).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def store_daily_rollup(team_mart: DataFrame) -> DataFrame:
    """Daily sales per store with the month-to-date running total and line count."""
    daily = team_mart.groupBy("store_id", "sales_date").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_cost").cast(SUM_MONEY).alias("total_sales")
    )
    return daily.select(
        "store_id",
        "sales_date",
        "line_count",
        "total_sales",
        month_to_date(daily, "line_count").alias("month_to_date_lines"),
        month_to_date(daily, "total_sales").cast(TOTAL_MONEY).alias("month_to_date_sales"),
    )
