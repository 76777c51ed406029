"""Checks of what the sources deliver: days without a sales file, and a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Paths of the daily files of tills and of the ERP export: the day, then the store's number.
DAILY_FILES = [
    r"\Alanding/pos/([0-9]{4}/[0-9]{2}/[0-9]{2})/store_([0-9]+)\.csv\z",
    r"\Alanding/erp/([0-9]{4}/[0-9]{2}/[0-9]{2})/store_([0-9]+)\.json\z",
]


def missing_sales_files(raw: DataFrame) -> DataFrame:
    """Unbroken runs of days for which a store's file never landed.

    Files are due from the day of a store's first one to the latest day of any store's,
    so a store that stopped sending has a run up to then.  Either kind of file will do;
    paths of other forms, with impossible days or with numbers beyond 64 bits don't count.
    """
    files = raw.select("source_file").distinct()
    part = lambda k: F.coalesce(*(F.nullif(F.regexp_extract("source_file", form, k), F.lit("")) for form in DAILY_FILES))
    day = F.translate(part(1), "/", "-").try_cast("date")
    landed = files.select(part(2).try_cast("bigint").alias("store_id"), day.alias("day")).dropna().distinct()
    after_last = F.date_add(landed.agg(F.max("day")).scalar(), 1)
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = landed.withColumn("next", F.coalesce(following, after_last))
    missing = F.date_diff("next", "day") - 1
    return gaps.select(
        "store_id",
        F.date_add("day", 1).alias("first_missing_date"),
        F.date_sub("next", 1).alias("last_missing_date"),
        missing.alias("missing_days"),
    ).where(F.col("missing_days") > 0)


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blank texts, different values and rows with the commonest value.

    Each table is read once.  Equal values are counted before the shuffle, so a value
    that fills a column costs one row per task.  An empty table gives zeros.
    """
    return reduce(DataFrame.unionByName, (_profile(name, table) for name, table in tables.items()))


def _profile(name: str, table: DataFrame) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in table.columns]
    counts = table.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    listed = table.sparkSession.createDataFrame([(c, None, 0) for c in table.columns], "column_name string, value string, n long")
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    given = F.col("value").isNotNull()
    return counts.unionByName(listed).groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("row_count"),
        rows(~given).alias("null_count"),
        rows(F.col("value").rlike(r"\A\p{IsWhite_Space}*\z")).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(given, F.col("n"))), F.lit(0)).alias("top_count"),
    )
