"""Declared schemas of the source tables, the clean fact and the reports.

Every read in the library uses one of these, so a changed upstream type fails
loudly at the scan instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(28, 2)
TOTAL_MONEY = DecimalType(38, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw sale lines as they land: every sale field is still text.
RAW_SALES = _schema(
    ("bill_no", StringType()),
    ("customer_id", StringType()),
    ("store_id", StringType()),
    ("product_name", StringType()),
    ("sales_date", StringType()),
    ("sales_person_id", StringType()),
    ("price", StringType()),
    ("quantity", StringType()),
    ("total_cost", StringType()),
    ("source_file", StringType()),
    ("landed_at", TimestampType()),
)

# The typed sales fact produced by cleaning.
CLEAN_SALES = _schema(
    ("bill_no", StringType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("product_name", StringType()),
    ("sales_date", DateType()),
    ("sales_person_id", LongType()),
    ("price", MONEY),
    ("quantity", IntegerType()),
    ("total_cost", MONEY),
    ("source_file", StringType()),
    ("landed_at", TimestampType()),
)

# The eight sale fields of the fact, without lineage.
FACT_FIELDS = [
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
]

SHOPPERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("address", StringType()),
    ("pincode", StringType()),
    ("phone_number", StringType()),
    ("customer_joining_date", DateType()),
)

SHOPS = _schema(
    ("id", LongType()),
    ("address", StringType()),
    ("store_pincode", StringType()),
    ("store_manager_name", StringType()),
    ("store_opening_date", DateType()),
    ("reviews", StringType()),
)

SALES_TEAM = _schema(
    ("id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("address", StringType()),
    ("pincode", StringType()),
    ("manager_id", LongType()),
    ("is_manager", StringType()),
    ("joining_date", DateType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("updated_at", TimestampType()),
)

PRODUCT_STAGING = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("change_type", StringType()),
    ("change_seq", LongType()),
    ("updated_at", TimestampType()),
)

# Source tables by name, in the order reports list them.
SOURCE_TABLES = {
    "pos_sales": RAW_SALES,
    "shoppers": SHOPPERS,
    "shops": SHOPS,
    "sales_team": SALES_TEAM,
    "products": PRODUCTS,
    "product_staging": PRODUCT_STAGING,
}

DIMENSION_TABLES = ["shoppers", "shops", "sales_team", "products", "product_staging"]

ENRICHED_SALES = _schema(
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("sales_date", DateType()),
    ("sales_person_id", LongType()),
    ("total_cost", MONEY),
    ("customer_first_name", StringType()),
    ("customer_last_name", StringType()),
    ("customer_pincode", StringType()),
    ("phone_number", StringType()),
    ("store_address", StringType()),
    ("store_manager_name", StringType()),
    ("sales_first_name", StringType()),
    ("sales_last_name", StringType()),
    ("sales_address", StringType()),
    ("sales_pincode", StringType()),
    ("manager_id", LongType()),
    ("is_manager", StringType()),
    ("joining_date", DateType()),
)

CUSTOMER_MART = _schema(
    ("customer_id", LongType()),
    ("customer_first_name", StringType()),
    ("customer_last_name", StringType()),
    ("store_address", StringType()),
    ("customer_pincode", StringType()),
    ("phone_number", StringType()),
    ("sales_date", DateType()),
    ("total_cost", MONEY),
)

SALES_TEAM_MART = _schema(
    ("store_id", LongType()),
    ("sales_person_id", LongType()),
    ("sales_first_name", StringType()),
    ("sales_last_name", StringType()),
    ("store_manager_name", StringType()),
    ("manager_id", LongType()),
    ("is_manager", StringType()),
    ("sales_address", StringType()),
    ("sales_pincode", StringType()),
    ("sales_date", DateType()),
    ("total_cost", MONEY),
    ("sales_month", StringType()),
)

CUSTOMER_MONTHLY_SALES = _schema(
    ("customer_id", LongType()),
    ("full_name", StringType()),
    ("store_address", StringType()),
    ("phone_number", StringType()),
    ("sales_date_month", StringType()),
    ("total_sales", SUM_MONEY),
)

SALES_INCENTIVES = _schema(
    ("store_id", LongType()),
    ("sales_person_id", LongType()),
    ("full_name", StringType()),
    ("sales_month", StringType()),
    ("total_sales", SUM_MONEY),
    ("incentive", SUM_MONEY),
)


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
