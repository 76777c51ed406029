"""Jobs for the clean fact, the star join, the marts and the monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, marts, reports, star
from tillwise.schemas import CUSTOMER_MART, SALES_TEAM_MART
from tillwise.session import scratch_path
from tillwise.sources import files, tables


def raw_sales(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw_sales(spark, root)


def clean_fact(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sales(raw_sales(spark, root))


def enriched_fact(spark: SparkSession, root: str) -> DataFrame:
    return star.enrich_sales(
        clean_fact(spark, root),
        tables.read_shoppers(spark, root),
        tables.read_shops(spark, root),
        tables.read_sales_team(spark, root),
    )


def customer_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_mart(enriched_fact(spark, root))


def customer_months(spark: SparkSession, root: str) -> DataFrame:
    """The customer mart with the lines of a customer, store, seller and month added up, for monthly reports."""
    months = star.add_up_months(clean_fact(spark, root))
    dims = (tables.read_shoppers(spark, root), tables.read_shops(spark, root), tables.read_sales_team(spark, root))
    return marts.customer_mart(star.enrich_months(months, *dims))


def team_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    return marts.sales_team_mart(enriched_fact(spark, root))


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name``, below the shared work folder by default, and read it back."""
    path = path or scratch_path(df.sparkSession, name)
    files.write_parquet(df, path)
    return files.read_parquet(df.sparkSession, path, df.schema)


# --- source-shaped jobs -------------------------------------------------------


def ingest_sales_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store all raw sale lines with their landing system; nothing trimmed or dropped."""
    return stored(cleaning.ingest_sales(raw_sales(spark, root)), "ingest_sales", path)


def conform_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines typed by the fact schema; bad fields become null, no row dropped."""
    return cleaning.conform_sales(raw_sales(spark, root))


def clean_sales_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the clean sales fact."""
    return stored(clean_fact(spark, root), "clean_sales", path)


def rejected_sales_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store rejected raw lines with the first rule they failed."""
    return stored(cleaning.rejected_sales(raw_sales(spark, root)), "rejected_sales", path)


def preview_sales_job(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean lines ordered by every column, nulls first."""
    clean = clean_fact(spark, root)
    return clean.orderBy(*[clean[c].asc_nulls_first() for c in clean.columns]).limit(n)


# --- star join ----------------------------------------------------------------


def sales_with_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return star.sales_with_customer(clean_fact(spark, root), tables.read_shoppers(spark, root))


def sales_with_store_job(spark: SparkSession, root: str) -> DataFrame:
    return star.sales_with_store(sales_with_customer_job(spark, root), tables.read_shops(spark, root))


def enriched_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return enriched_fact(spark, root)


# --- marts --------------------------------------------------------------------


def write_customer_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    files.write_parquet(mart, path)
    return files.read_parquet(spark, path, CUSTOMER_MART)


def write_sales_team_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    files.write_partitioned_parquet(mart, path, marts.TEAM_MART_PARTITIONS)
    return files.read_partitioned_parquet(spark, path, SALES_TEAM_MART)


def customer_data_mart_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the customer mart as Parquet (overwrite) and return it read back."""
    path = path or scratch_path(spark, "customer_data_mart")
    return write_customer_mart(spark, customer_mart_rows(spark, root), path)


def sales_team_data_mart_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the sales-team mart partitioned by month, then store, and read it back."""
    path = path or scratch_path(spark, "sales_team_data_mart")
    return write_sales_team_mart(spark, team_mart_rows(spark, root), path)


# --- reports ------------------------------------------------------------------


def customer_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_monthly_sales(customer_months(spark, root))


def customer_billing_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_billing(customer_months(spark, root))


def salesperson_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.salesperson_monthly_sales(team_mart_rows(spark, root))


def salesperson_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.salesperson_rank(team_mart_rows(spark, root))


def sales_incentives_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the incentive report."""
    return stored(reports.sales_incentives(team_mart_rows(spark, root)), "sales_incentives", path)


def top_salespeople_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_salespeople(team_mart_rows(spark, root), k)


def store_monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_monthly_trend(team_mart_rows(spark, root))


def sales_team_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_team_growth(team_mart_rows(spark, root))


def business_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.business_summary(reports.sales_incentives(team_mart_rows(spark, root)))


def seller_incentive_history_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_incentive_history(team_mart_rows(spark, root))


def store_daily_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_daily_rollup(team_mart_rows(spark, root))
