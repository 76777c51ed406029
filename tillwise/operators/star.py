"""The star join: clean sale lines to customer, store and seller.

The three inner equi-joins keep the grain of the fact: with unique dimension
keys a line appears once when all three keys match and not at all otherwise.
Dimension columns whose names clash (names, address, pincode) are qualified
before the join, and dimension values are passed on exactly as stored.

Spark broadcasts a dimension that is small in bytes and shuffles a larger one, where
adaptive execution splits the partition of a hot account such as the walk-in customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.schemas import ENRICHED_SALES, names
from tillwise.session import deal

LINE_COLUMNS = ["customer_id", "store_id", "sales_date", "sales_person_id", "total_cost"]

SALES_WITH_CUSTOMER = LINE_COLUMNS + ["first_name", "last_name", "address", "pincode", "phone_number"]
SALES_WITH_STORE = LINE_COLUMNS + [
    "first_name",
    "last_name",
    "pincode",
    "phone_number",
    "store_address",
    "store_manager_name",
]
ENRICHED_COLUMNS = names(ENRICHED_SALES)


MONTH_KEYS = ["customer_id", "store_id", "sales_person_id", "sales_date"]

#: How many lines a row stands for, where lines were added up.  The join carries it along.
LINE_COUNT = "line_count"


def with_line_count(rows: DataFrame, columns: list[str]) -> list[str]:
    """``columns`` and, if ``rows`` has it, the line count."""
    return [*columns, LINE_COUNT] if LINE_COUNT in rows.columns else columns


def add_up_months(clean: DataFrame) -> DataFrame:
    """Clean lines added up per customer, store, seller and month, for monthly reports.

    ``sales_date`` becomes the first of the month.  An account that holds a large share
    of all lines has few rows left for the task that joins it.  Lines are dealt to tasks
    by the keys first, since a map of the many keys in one input split takes more memory.
    """
    month = F.trunc("sales_date", "month").alias("sales_date")
    lines = clean.select("customer_id", "store_id", "sales_person_id", month, "total_cost")
    return deal(lines, *MONTH_KEYS).groupBy(*MONTH_KEYS).agg(F.sum("total_cost").alias("total_cost"), F.count("*").alias(LINE_COUNT))


def _customers(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", "first_name", "last_name", "address", "pincode", "phone_number")


def _stores(shops: DataFrame) -> DataFrame:
    return shops.select(
        F.col("id").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_manager_name",
    )


def _sellers(sales_team: DataFrame) -> DataFrame:
    return sales_team.select(
        F.col("id").alias("sales_person_id"),
        F.col("first_name").alias("sales_first_name"),
        F.col("last_name").alias("sales_last_name"),
        F.col("address").alias("sales_address"),
        F.col("pincode").alias("sales_pincode"),
        "manager_id",
        "is_manager",
        "joining_date",
    )


def sales_with_customer(clean: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Clean lines joined to their customer; lines with an unknown customer drop out.

    Spark broadcasts a customer table that is small in bytes.  A larger one is
    shuffled, and adaptive execution splits the partition of an account, such as
    a walk-in customer, that holds a large share of all lines.
    """
    lines = clean.select(*with_line_count(clean, LINE_COLUMNS))
    return lines.join(_customers(shoppers), "customer_id").select(*with_line_count(clean, SALES_WITH_CUSTOMER))


def sales_with_store(with_customer: DataFrame, shops: DataFrame) -> DataFrame:
    """Customer-matched lines extended with their store's address and manager."""
    return with_customer.join(_stores(shops), "store_id").select(*with_line_count(with_customer, SALES_WITH_STORE))


def enriched_from_store_lines(with_store: DataFrame, sales_team: DataFrame) -> DataFrame:
    """Store-matched lines completed with their seller: the 18-column enriched fact."""
    joined = with_store.join(_sellers(sales_team), "sales_person_id")
    return joined.select(
        "customer_id",
        "store_id",
        "sales_date",
        "sales_person_id",
        "total_cost",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("pincode").alias("customer_pincode"),
        "phone_number",
        "store_address",
        "store_manager_name",
        "sales_first_name",
        "sales_last_name",
        "sales_address",
        "sales_pincode",
        "manager_id",
        "is_manager",
        "joining_date",
        *with_line_count(with_store, []),
    )


def enrich_sales(clean: DataFrame, shoppers: DataFrame, shops: DataFrame, sales_team: DataFrame) -> DataFrame:
    """The enriched sales fact: each clean line with its customer, store and seller."""
    return enriched_from_store_lines(sales_with_store(sales_with_customer(clean, shoppers), shops), sales_team)


def enrich_months(months: DataFrame, shoppers: DataFrame, shops: DataFrame, sales_team: DataFrame) -> DataFrame:
    """The star join of ``add_up_months`` rows, dealt by customer, as the customers' reports group them."""
    return enrich_sales(deal(months, "customer_id"), shoppers, shops, sales_team)


def with_known_keys(lines: DataFrame, shoppers: DataFrame, shops: DataFrame, sales_team: DataFrame) -> DataFrame:
    """The ``lines`` that the star join keeps, without the dimensions' columns.

    They may be added up beforehand by anything besides the three keys.
    """
    return (
        lines.join(shoppers.select("customer_id"), "customer_id")
        .join(shops.select(F.col("id").alias("store_id")), "store_id")
        .join(sales_team.select(F.col("id").alias("sales_person_id")), "sales_person_id")
    )
