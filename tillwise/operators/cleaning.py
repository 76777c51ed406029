"""Cleaning raw sale lines into the typed sales fact.

Raw lines carry every sale field as text.  Cleaning trims white space, turns
empty text into null, parses keys, dates, amounts and quantities by strict
rules, fills a missing line total from price times quantity, and classifies
each line as valid or rejected with the first rule it fails:

* ``bad_key``: customer, store or seller number is missing or malformed;
* ``bad_date``: the sale date is not an exact ``yyyy-MM-dd`` calendar day;
* ``bad_amount``: no line total, even after filling.

Cleaning is one projection over the scan, so valid and rejected lines come
from the same pass and every raw line lands in exactly one of them.  Repeated
lines, zero amounts and refunds are kept: the fact has no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import (
    clean_text,
    parse_bigint,
    parse_int,
    parse_iso_date,
    parse_money,
)
from tillwise.schemas import CLEAN_SALES, MONEY, RAW_SALES, names

RAW_COLUMNS = names(RAW_SALES)
CLEAN_COLUMNS = names(CLEAN_SALES)
KEY_COLUMNS = ["customer_id", "store_id", "sales_person_id"]
REASON = "reject_reason"


def source_system(source_file: Column) -> Column:
    """Landing system of a file from its path prefix (case-sensitive)."""
    return (
        F.when(source_file.startswith("landing/pos/"), F.lit("pos"))
        .when(source_file.startswith("landing/erp/"), F.lit("erp"))
        .otherwise(F.lit("other"))
    )


def ingest_sales(*sources: DataFrame) -> DataFrame:
    """Union raw sale lines from every landing source into one raw table.

    Each source is brought to the all-text raw schema by column name, nothing
    is trimmed, dropped or deduplicated, and ``source_system`` records which
    landing system each line came from.
    """
    if not sources:
        raise ValueError("ingest_sales needs at least one source")
    aligned = [s.select(*[F.col(c).cast(RAW_SALES[c].dataType) for c in RAW_COLUMNS]) for s in sources]
    raw = aligned[0]
    for other in aligned[1:]:
        raw = raw.unionByName(other)
    return raw.withColumn("source_system", source_system(F.col("source_file")))


# Raw text fields that cleaning trims and parses.
TEXT_FIELDS = [
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
]


def _trimmed(raw: DataFrame) -> DataFrame:
    """Raw columns plus each text field trimmed once (``_t_`` prefix)."""
    return raw.select(*RAW_COLUMNS, *[clean_text(c).alias(f"_t_{c}") for c in TEXT_FIELDS])


def _trimmed_col(name: str) -> Column:
    return F.col(f"_t_{name}")


def _parsed_columns() -> list[Column]:
    t = _trimmed_col
    return [
        parse_bigint(t("customer_id")).alias("customer_id"),
        parse_bigint(t("store_id")).alias("store_id"),
        F.lower(t("product_name")).alias("product_name"),
        parse_iso_date(t("sales_date")).alias("sales_date"),
        parse_bigint(t("sales_person_id")).alias("sales_person_id"),
        parse_money(t("price")).alias("price"),
        parse_int(t("quantity")).alias("quantity"),
        parse_money(t("total_cost")).alias("total_cost"),
    ]


def conform_sales(raw: DataFrame) -> DataFrame:
    """Apply the declared fact schema to raw lines: every row kept, bad fields null."""
    return _trimmed(raw).select("bill_no", *_parsed_columns(), "source_file", "landed_at")


def _filled_total(price: Column, quantity: Column, total: Column) -> Column:
    return F.coalesce(total, (price * quantity).try_cast(MONEY))


def _reason(customer: Column, store: Column, seller: Column, date: Column, total: Column) -> Column:
    return (
        F.when(customer.isNull() | store.isNull() | seller.isNull(), F.lit("bad_key"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(total.isNull(), F.lit("bad_amount"))
    )


CHECKED_FIELDS = ["customer_id", "store_id", "sales_person_id", "sales_date", "total_cost"]


def classify_sales(raw: DataFrame) -> DataFrame:
    """Raw columns, their parsed values (``_p_`` prefix) and the reject reason.

    Rows with a null reason are valid.  Both outputs of cleaning are
    projections of this one frame.
    """
    parsed = dict(zip(TEXT_FIELDS, _parsed_columns(), strict=True))
    parsed["total_cost"] = _filled_total(parsed["price"], parsed["quantity"], parsed["total_cost"])
    named = {name: col.alias(f"_p_{name}") for name, col in parsed.items()}
    # Filters on the outcome stay above this one-row array, so the checked fields
    # are parsed once and not again inside the filter.
    checked = F.inline(F.array(F.struct(*(named.pop(name) for name in CHECKED_FIELDS))))
    staged = _trimmed(raw).select(*RAW_COLUMNS, *named.values(), checked)
    reason = _reason(
        F.col("_p_customer_id"),
        F.col("_p_store_id"),
        F.col("_p_sales_person_id"),
        F.col("_p_sales_date"),
        F.col("_p_total_cost"),
    )
    return staged.withColumn(REASON, reason)


def valid_lines(classified: DataFrame) -> DataFrame:
    """The clean fact's columns of classified lines (filter on the reason first)."""
    return classified.select(
        *[
            F.col(f"_p_{c}").alias(c) if c not in ("bill_no", "source_file", "landed_at") else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """The typed sales fact: every raw line that passes all rules, one row each."""
    classified = classify_sales(raw)
    return valid_lines(classified.where(F.col(REASON).isNull()))


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning rejects, exactly as read, with the first failed rule."""
    classified = classify_sales(raw)
    return classified.where(F.col(REASON).isNotNull()).select(*RAW_COLUMNS, REASON)


def split_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected lines from one classification of ``raw``."""
    classified = classify_sales(raw)
    valid = valid_lines(classified.where(F.col(REASON).isNull()))
    rejected = classified.where(F.col(REASON).isNotNull()).select(*RAW_COLUMNS, REASON)
    return valid, rejected
