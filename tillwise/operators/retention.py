"""How well customers won in a month stay, and which product wins one back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.schemas import SUM_MONEY


def customer_cohort_retention(customer_mart: DataFrame) -> DataFrame:
    """Active customers and sales of each month's new customers, for that month and every later one.

    A customer belongs to the month of their first purchase.  Months in which nobody of
    a cohort returned are listed with zeros, up to the latest month with any sale.
    Lines are added up per customer and month first, so a busy account weighs no more
    than any other; what follows has one row per pair of months.
    """
    month = (F.year("sales_date") * 12 + F.month("sales_date") - 1).alias("month")
    months = customer_mart.groupBy("customer_id", month).agg(F.sum("total_cost").alias("spend"))
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    active = joined.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("spend").alias("spend"))
    figures = F.map_from_entries(F.collect_list(F.struct("month", F.struct("customers", "spend"))))
    cohorts = active.groupBy("cohort").agg(figures.alias("figures"), F.max("month").alias("last"))
    last = F.max("last").over(Window.partitionBy())  # one row per cohort is left
    later = cohorts.withColumn("last", last).select(
        "cohort", "figures", F.explode(F.expr("sequence(0, last - cohort)")).alias("months_later")
    )
    own = F.try_element_at("figures", F.col("cohort") + F.col("months_later"))
    size = F.try_element_at("figures", F.col("cohort"))["customers"]
    customers = F.coalesce(own["customers"], F.lit(0))
    return later.select(
        F.date_format(F.make_date(F.expr("cohort div 12").cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM").alias("cohort_month"),
        "months_later",
        size.alias("cohort_size"),
        customers.alias("active_customers"),
        F.coalesce(own["spend"], F.lit(0)).cast(SUM_MONEY).alias("total_sales"),
        (customers / size).alias("retention"),
    )


def bought_products(clean: DataFrame) -> DataFrame:
    """Every named product that a customer ever paid for, once per customer."""
    return clean.where("product_name is not null and total_cost > 0").select("customer_id", "product_name").distinct()


def retention_product_offers(offers: DataFrame, bought: DataFrame, pairs: DataFrame) -> DataFrame:
    """The product to which each customer's retention discount applies.

    Of the products in ``pairs`` (as ``products_bought_together`` gives them) that sell
    with one the customer has ``bought`` but that they haven't bought themselves, the
    one with the highest confidence wins, then the first by name.  Customers for whom
    there is none keep their discount without a product.
    """
    own = bought.join(offers.select("customer_id"), "customer_id", "left_semi")
    candidates = own.join(pairs.select("product_name", "other_product_name", "confidence"), "product_name")
    known = own.withColumnRenamed("product_name", "other_product_name")
    new = candidates.join(known, ["customer_id", "other_product_name"], "left_anti")
    best = F.min(F.struct((-F.col("confidence")).alias("least"), "other_product_name", "product_name")).alias("best")
    return offers.join(new.groupBy("customer_id").agg(best), "customer_id", "left").select(
        "customer_id",
        "offer",
        "discount_pct",
        F.col("best.other_product_name").alias("offered_product"),
        F.col("best.product_name").alias("bought_product"),
        (-F.col("best.least")).alias("confidence"),
    )
