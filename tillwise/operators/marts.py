"""The two line-level data marts cut from the enriched fact.

* customer mart: one row per enriched line with the customer's details;
* sales-team mart: one row per enriched line with the seller's details and the
  ``yyyy-MM`` sales month, stored partitioned by month, then store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.functions.parsing import month_label
from tillwise.operators.star import with_line_count
from tillwise.schemas import CUSTOMER_MART, SALES_TEAM_MART, names

CUSTOMER_MART_COLUMNS = names(CUSTOMER_MART)
SALES_TEAM_MART_COLUMNS = names(SALES_TEAM_MART)
TEAM_MART_PARTITIONS = ["sales_month", "store_id"]


def customer_mart(enriched: DataFrame) -> DataFrame:
    """Eight customer-facing columns of each enriched line (and the line count of added-up ones)."""
    return enriched.select(*with_line_count(enriched, CUSTOMER_MART_COLUMNS))


def sales_team_mart(enriched: DataFrame) -> DataFrame:
    """Eleven seller-facing columns of each enriched line plus its sales month."""
    base = [c for c in SALES_TEAM_MART_COLUMNS if c != "sales_month"]
    return enriched.select(*base, month_label("sales_date").alias("sales_month"))
