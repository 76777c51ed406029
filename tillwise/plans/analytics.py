"""Jobs for customer analytics, store views, audits and the staff hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customer_records, customers, forecast, hierarchy, quality, retention, source_checks, stores
from tillwise.plans.star import clean_fact, customer_mart_rows, enriched_fact, raw_sales, stored
from tillwise.schemas import DIMENSION_TABLES, SOURCE_TABLES
from tillwise.sources import tables

# --- customers ----------------------------------------------------------------


def customer_purchase_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_purchase_summary(customer_mart_rows(spark, root))


def repeat_customer_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_customer_rate(customer_mart_rows(spark, root))


def infrequent_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.infrequent_buyers(customer_mart_rows(spark, root), tables.read_shoppers(spark, root))


def retention_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.retention_offers(infrequent_buyers_job(spark, root))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return retention.customer_cohort_retention(customer_mart_rows(spark, root))


def clean_customers_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the cleaned customer table."""
    return stored(customer_records.clean_customers(tables.read_shoppers(spark, root)), "clean_customers", path)


def customer_rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_rfm_scores(customer_purchase_summary_job(spark, root))


# --- stores -------------------------------------------------------------------


def store_sales_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast.store_sales_forecast(enriched_fact(spark, root))


def store_roster_job(spark: SparkSession, root: str) -> DataFrame:
    return stores.store_roster(enriched_fact(spark, root))


def store_month_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return stores.store_month_scorecard(enriched_fact(spark, root))


def approx_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return stores.approx_active_customers(enriched_fact(spark, root))


def approx_bill_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return stores.approx_bill_value_quantiles(clean_fact(spark, root))


# --- audits -------------------------------------------------------------------


def dimension_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_key_check(
        {
            "shoppers": (tables.read_shoppers(spark, root), "customer_id"),
            "shops": (tables.read_shops(spark, root), "id"),
            "sales_team": (tables.read_sales_team(spark, root), "id"),
            "products": (tables.read_products(spark, root), "product_id"),
        }
    )


def orphan_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_sales(
        clean_fact(spark, root),
        tables.read_shoppers(spark, root),
        tables.read_shops(spark, root),
        tables.read_sales_team(spark, root),
    )


def duplicate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lines(clean_fact(spark, root))


def amount_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_mismatches(clean_fact(spark, root))


def unmatched_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_product_names(clean_fact(spark, root), tables.read_products(spark, root))


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_counts({name: tables.read_table(spark, root, name) for name in SOURCE_TABLES})


def load_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Read every dimension by name with its declared schema and count its rows."""
    return quality.full_read_counts({name: tables.read_table(spark, root, name) for name in DIMENSION_TABLES})


def landing_file_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_file_audit(raw_sales(spark, root))


def missing_sales_files_job(spark: SparkSession, root: str) -> DataFrame:
    return source_checks.missing_sales_files(raw_sales(spark, root))


def source_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return source_checks.source_profile({name: tables.read_table(spark, root, name) for name in SOURCE_TABLES})


def late_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_restatements(clean_fact(spark, root))


# --- hierarchy ----------------------------------------------------------------


def seller_reporting_chain_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.seller_reporting_chain(tables.read_sales_team(spark, root))


def manager_team_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.manager_team_sales(enriched_fact(spark, root), tables.read_sales_team(spark, root))


# --- propensity ---------------------------------------------------------------


def repeat_purchase_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    from tillwise.operators.propensity import repeat_purchase_propensity

    return repeat_purchase_propensity(customer_mart_rows(spark, root), tables.read_shoppers(spark, root))
