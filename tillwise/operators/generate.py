"""Synthetic sale lines drawn from the real dimensions.

Every random value is a hash of ``seed:field:row`` (the first 8 hex digits of
an MD5 read as an integer in [0, 2^32)), so the same seed gives the same rows
whatever the partitioning and the draws are reproducible in SQL.  A value is
drawn uniformly from a dimension by giving the dimension's rows a dense index
in key order and joining on ``floor(u * count)``; indexes come from a
distributed sort plus per-partition offsets, never from a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.schemas import MONEY
from tillwise.session import work_dir

UNIT = float(2**32)


def uniform(seed: int, field: str, row: Column) -> Column:
    """A reproducible uniform draw in [0, 1) for ``field`` of generated row ``row``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(UNIT)


def dense_index(df: DataFrame, key: str, index_col: str = "idx") -> DataFrame:
    """``df`` with a 0-based dense index in ascending ``key`` order.

    Rows are range-partitioned and sorted by ``key``; each partition's offset is
    the row count of the partitions before it (one small row per partition).
    The sorted rows are checkpointed first so both passes see the same layout.
    """
    work_dir(df.sparkSession)
    ordered = df.repartitionByRange(key).sortWithinPartitions(key)
    ordered = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select("*", (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(index_col))
        .drop("_part", "_mid", "_first", "_offset")
    )


# Categories of the demo catalogue, drawn uniformly.
DEMO_CATEGORIES = ["A", "B", "C"]


def generate_products(
    spark: SparkSession,
    n: int = 100,
    seed: int = 42,
    low: float = 10.0,
    high: float = 500.0,
) -> DataFrame:
    """A demo catalogue: ids 1..n named ``Item_<id>``, a uniform price in
    [low, high] to two places and a uniform category."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("id"))
    categories = F.array(*[F.lit(c) for c in DEMO_CATEGORIES])
    pick = (F.floor(uniform(seed, "category", F.col("id")) * len(DEMO_CATEGORIES)) + 1).cast("int")
    price = F.round(F.lit(low) + uniform(seed, "price", F.col("id")) * F.lit(high - low), 2)
    return ids.select(
        "id",
        F.format_string("Item_%d", F.col("id")).alias("name"),
        price.cast(MONEY).alias("price"),
        F.element_at(categories, pick).alias("category"),
    )


def generate_sales(
    spark: SparkSession,
    shoppers: DataFrame,
    roster: DataFrame,
    products: DataFrame,
    n: int = 50,
    seed: int = 42,
    start: dt.date = dt.date(2024, 3, 3),
    end: dt.date = dt.date(2024, 8, 20),
) -> DataFrame:
    """``n`` sale lines: customer, store, seller of that store, product and price.

    ``roster`` holds (store_id, sales_person_id) pairs seen in real sales;
    stores are drawn among those with a seller, and the seller among the
    store's own roster.
    """
    customers = dense_index(shoppers.select("customer_id").distinct(), "customer_id", "c_idx")
    pairs = roster.select("store_id", "sales_person_id").distinct()
    store_list = dense_index(pairs.select("store_id").distinct(), "store_id", "s_idx")
    per_store = Window.partitionBy("store_id").orderBy("sales_person_id")
    sellers = pairs.select(
        "store_id",
        "sales_person_id",
        (F.row_number().over(per_store) - 1).alias("p_idx"),
        F.count(F.lit(1)).over(Window.partitionBy("store_id")).alias("roster_size"),
    )
    catalogue = dense_index(products.select("product_id", "product_name", "price"), "product_id", "k_idx")
    n_customers = customers.agg(F.count(F.lit(1))).scalar()
    n_stores = store_list.agg(F.count(F.lit(1))).scalar()
    n_products = catalogue.agg(F.count(F.lit(1))).scalar()
    days = (end - start).days + 1

    rows = spark.range(n).select(
        F.col("id").alias("row"),
        F.floor(uniform(seed, "customer", F.col("id")) * n_customers).alias("c_idx"),
        F.floor(uniform(seed, "store", F.col("id")) * n_stores).alias("s_idx"),
        uniform(seed, "seller", F.col("id")).alias("u_seller"),
        F.floor(uniform(seed, "product", F.col("id")) * n_products).alias("k_idx"),
        F.date_add(F.lit(start), F.floor(uniform(seed, "date", F.col("id")) * days).cast("int")).alias("sales_date"),
        (F.floor(uniform(seed, "quantity", F.col("id")) * 10) + 1).cast("int").alias("quantity"),
    )
    drawn = (
        rows.join(customers, "c_idx")
        .join(store_list, "s_idx")
        .join(sellers.select("store_id", "roster_size").distinct(), "store_id")
        .withColumn("p_idx", F.floor(F.col("u_seller") * F.col("roster_size")))
        .join(sellers.select("store_id", "p_idx", "sales_person_id"), ["store_id", "p_idx"])
        .join(catalogue, "k_idx")
    )
    return drawn.select(
        "customer_id",
        "store_id",
        "product_name",
        "sales_date",
        "sales_person_id",
        F.col("price").cast(MONEY).alias("price"),
        "quantity",
        (F.col("price") * F.col("quantity")).cast(MONEY).alias("total_cost"),
    )
