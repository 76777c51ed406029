"""Jobs on products and prices, and on what late or rejected sale lines still change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, categories, customers, marts, prices, recovery, retention, star, true_up
from tillwise.plans.star import clean_fact, raw_sales, stored
from tillwise.sources import tables


def product_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's versions with the time in which each was valid."""
    return prices.product_price_history(tables.read_products(spark, root), tables.read_product_staging(spark, root))


def list_price_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Charged against list prices per store and month; the history is stored first, as it is read twice."""
    history = stored(product_price_history_job(spark, root), "product_price_history")
    return prices.list_price_audit(clean_fact(spark, root), history)


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(clean_fact(spark, root))


def category_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_monthly_sales(clean_fact(spark, root), tables.read_products(spark, root))


def retention_product_offers_job(spark: SparkSession, root: str) -> DataFrame:
    """A product for every retention offer; the clean lines, offers and purchases are stored first, as they are read repeatedly."""
    columns = [*star.LINE_COLUMNS, "bill_no", "product_name"]
    clean = stored(clean_fact(spark, root).select(*columns), "clean_sales")
    shoppers = tables.read_shoppers(spark, root)
    enriched = star.enrich_sales(clean, shoppers, tables.read_shops(spark, root), tables.read_sales_team(spark, root))
    infrequent = customers.infrequent_buyers(marts.customer_mart(enriched), shoppers)
    offers = stored(customers.retention_offers(infrequent), "retention_offers")
    bought = stored(retention.bought_products(clean), "bought_products")
    return retention.retention_product_offers(offers, bought, baskets.products_bought_together(clean))


def recover_rejected_sales_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the recovered lines as a table of their own, replacing those of an earlier run."""
    return stored(recovery.recover_rejected_sales(raw_sales(spark, root)), "recovered_sales", path)


def incentive_true_up_job(spark: SparkSession, root: str) -> DataFrame:
    dimensions = tables.read_shoppers(spark, root), tables.read_shops(spark, root), tables.read_sales_team(spark, root)
    return true_up.incentive_true_up(true_up.seller_month_states(clean_fact(spark, root), *dimensions))
