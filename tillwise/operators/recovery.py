"""Rejected sale lines whose missing keys or date their bill still tells.

A bill number names the store and the day, and all lines of a bill have one
customer and one seller.  What a line lacks is filled from there, never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import clean_text, parse_bigint, parse_iso_date
from tillwise.operators.cleaning import CHECKED_FIELDS, REASON, classify_sales, valid_lines

#: Store number, day as yyyymmdd, running number.
BILL_NUMBER = r"\A([0-9]+)-([0-9]{4})([0-9]{2})([0-9]{2})-[0-9]+\z"
BILL_KEYS = ["customer_id", "sales_person_id"]


def _part(*groups: int) -> Column:
    return F.concat_ws("-", *(F.regexp_extract("bill_no", BILL_NUMBER, group) for group in groups))


def bill_keys(raw: DataFrame, bills: DataFrame) -> DataFrame:
    """Customer and seller of each of ``bills``, null where its lines in ``raw`` disagree or name none."""
    lines = raw.select("bill_no", *(parse_bigint(clean_text(key)).alias(key) for key in BILL_KEYS))
    ends = [end(key).alias(f"{name}_{key}") for key in BILL_KEYS for name, end in (("min", F.min), ("max", F.max))]
    agreed = [F.when(F.col(f"min_{key}") == F.col(f"max_{key}"), F.col(f"min_{key}")).alias(f"_bill_{key}") for key in BILL_KEYS]
    return lines.join(bills, "bill_no", "left_semi").groupBy("bill_no").agg(*ends).select("bill_no", *agreed)


def recover_rejected_sales(raw: DataFrame) -> DataFrame:
    """Rejected lines of ``raw`` that are complete once their bill fills the gaps, as rows of the clean fact.

    Store and date come from the bill number if it has the usual form and names a
    real day.  Customer and seller come from all lines of the same bill, if those that
    have one agree.  Repeated lines are recovered each time.
    """
    rejected = classify_sales(raw).where(F.col(REASON).isNotNull())
    unnamed = rejected.where(F.col("_p_customer_id").isNull() | F.col("_p_sales_person_id").isNull()).select("bill_no").distinct()
    day = parse_iso_date(_part(2, 3, 4))
    found = {
        "store_id": F.when(day.isNotNull(), parse_bigint(_part(1))),
        "sales_date": day,
        **{key: F.col(f"_bill_{key}") for key in BILL_KEYS},
    }
    filled = rejected.join(bill_keys(raw, unnamed), "bill_no", "left").withColumns(
        {f"_p_{field}": F.coalesce(f"_p_{field}", value) for field, value in found.items()}
    )
    return valid_lines(filled).dropna(subset=CHECKED_FIELDS)
