import math

from pyspark.sql import functions as F

from tillwise.functions.parsing import month_label
from tillwise.operators import stores
from tillwise.plans import star


def test_distinct_customer_estimates_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    enriched = star.enriched_fact(spark, root)
    exact = enriched.groupBy("store_id", month_label("sales_date").alias("sales_month")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("lines")
    )
    got = stores.approx_active_customers(enriched).join(exact, ["store_id", "sales_month"]).collect()
    assert got and all(r.line_count == r.lines for r in got)
    errors = [abs(r.approx_customers - r.exact) / r.exact for r in got]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_bill_quantiles_pick_the_right_positions(spark, small):
    clean = star.clean_fact(spark, small)
    bills = clean.groupBy("store_id", "bill_no").agg(F.sum("total_cost").cast("double").alias("v")).collect()
    by_store = {}
    for r in bills:
        by_store.setdefault(r.store_id, []).append(r.v)
    for r in stores.approx_bill_value_quantiles(clean).collect():
        values = sorted(by_store[r.store_id])
        n = len(values)
        assert r.bill_count == n
        for q, got in [(0.5, r.median_bill), (0.9, r.p90_bill)]:
            target = math.ceil(q * n)
            slack = max(0, math.floor(0.01 * n))
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in allowed
