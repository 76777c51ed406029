"""Sales by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import WHITESPACE, month_label
from tillwise.schemas import SUM_MONEY


def category_monthly_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and sales per store, month and category, with the category's share of the store's month.

    Products are matched by name without regard to case and outer white space; of
    several, the one with the smallest number counts.  Lines without a match, or whose
    product has no category, stand under null, so nothing is missing from the totals.
    Lines are added up per product name before they meet the catalogue.
    """
    sold = clean.groupBy("store_id", month_label("sales_date").alias("sales_month"), "product_name").agg(
        F.count("*").alias("lines"), F.sum("total_cost").alias("sales")
    )
    name = F.lower(F.trim("product_name", F.lit(WHITESPACE))).alias("product_name")
    catalogue = products.groupBy(name).agg(F.min_by("category", "product_id").alias("category"))
    totals = sold.join(catalogue, "product_name", "left").groupBy("store_id", "sales_month", "category").agg(
        F.sum("lines").alias("line_count"), F.sum("sales").cast(SUM_MONEY).alias("total_sales")
    )
    whole = F.sum("total_sales").over(Window.partitionBy("store_id", "sales_month"))
    return totals.withColumn("share", F.col("total_sales").cast("double") / F.nullif(whole, F.lit(0)).cast("double"))
