"""Read the source tables by name with their declared schemas.

A table lives at ``<root>/<name>.parquet``.  Reads are lazy scans, so column
pruning and filter pushdown reach the Parquet reader; a missing table or a
schema mismatch raises instead of yielding an empty or partial frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import SOURCE_TABLES
from tillwise.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema; other stored names or types raise ``ValueError``."""
    if name not in SOURCE_TABLES:
        raise KeyError(f"unknown source table {name!r}")
    declared, path = SOURCE_TABLES[name], table_path(root, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in declared if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} lacks the declared columns {', '.join(wrong)}")
    return spark.read.schema(declared).parquet(path)


def read_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_sales")


def read_shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")


def read_shops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shops")


def read_sales_team(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_team")


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def read_product_staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_staging")
