"""Products that are often bought together.

A pair can't be frequent if one of its products is rare.  So rare products leave the
bills before pairs are formed, which keeps large bills affordable.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import work_dir

#: Part of all bills that has to hold a pair.
MIN_SUPPORT = Decimal("0.001")


def products_bought_together(clean: DataFrame, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` of all bills hold, with support, confidence and lift.

    A bill is what shares ``store_id`` and ``bill_no``; only named products with an
    amount above 0 count, each once per bill.  There are at most mean bill size /
    ``min_support`` frequent products, so their list is small however many bills there are.
    """
    bought = clean.where("product_name is not null and total_cost > 0")
    work_dir(clean.sparkSession)
    bills = bought.groupBy("store_id", "bill_no").agg(F.collect_set("product_name").alias("names")).select("names").checkpoint()
    total = bills.count()
    least = max(math.ceil(min_support * total), 1)
    per_product = bills.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent = per_product.checkpoint()
    wanted = [row.name for row in frequent.select("name").collect()]
    # A membership test looks each name up; an array of the frequent names would be hashed anew for every bill.
    names = F.sort_array(F.filter("names", lambda name: name.isin(wanted)))
    # Each name with those after it: every pair of a bill once.
    rest = bills.select(names.alias("names")).where(F.size("names") > 1).select("names", F.posexplode("names").alias("at", "a"))
    pairs = rest.select("a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("bill_count")).where(F.col("bill_count") >= least)
    ordered = lambda a, b: F.struct(F.col(a).alias("product_name"), F.col(b).alias("other_product_name"))
    both = pairs.select("bill_count", F.inline(F.array(ordered("a", "b"), ordered("b", "a"))))
    counted = both.join(F.broadcast(frequent.toDF("product_name", "own")), "product_name")
    counted = counted.join(F.broadcast(frequent.toDF("other_product_name", "other")), "other_product_name")
    confidence = F.col("bill_count") / F.col("own")
    return counted.select(
        "product_name",
        "other_product_name",
        "bill_count",
        (F.col("bill_count") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("other") / F.lit(total))).alias("lift"),
    )
