import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import golden_dimensions, raw_line, raw_sales
from tests.oracle import assert_same_rows, duck
from tests.test_catalog import BASE, CHANGES, T0, _at, _replay
from tillwise.operators import baskets, cleaning, customers, forecast, prices, recovery, true_up
from tillwise.operators.catalog import merge_product_changes
from tillwise.plans import analytics, products, products_sql, star
from tillwise.schemas import PRODUCT_STAGING, PRODUCTS
from tillwise.sources import tables


@pytest.mark.parametrize(
    "name",
    ["product_price_history", "list_price_audit", "products_bought_together", "recover_rejected_sales", "incentive_true_up", "customer_rfm_scores"],
)
def test_jobs_match_reference_sql(spark, small, odd, name):
    job = getattr(products, f"{name}_job", None) or getattr(analytics, f"{name}_job")
    for root in (small, odd):
        assert_same_rows(job(spark, root), duck(root), getattr(products_sql, f"{name.upper()}_SQL"))


def test_history_equals_a_replay_at_every_moment(spark):
    # Made-up changes over several months, so that states carry over from one to the next.
    later = [
        (1, None, None, Decimal("60.00"), "update", 60, _at(60 * 24 * 40)),
        (1, None, None, Decimal("60.00"), "update", 61, _at(60 * 24 * 80)),
        (2, None, None, None, "delete", 62, _at(60 * 24 * 41)),
        (2, None, "oils", Decimal("9.00"), "insert", 63, _at(60 * 24 * 41)),
        (4, None, None, None, "delete", 64, _at(60 * 24 * 70)),
        (4, "soap", "home", Decimal("30.00"), "insert", 65, _at(60 * 24 * 75)),
        (6, None, None, None, "delete", 66, _at(7)),
    ]
    changes = CHANGES + later
    history = prices.product_price_history(spark.createDataFrame(BASE, PRODUCTS), spark.createDataFrame(changes, PRODUCT_STAGING)).collect()
    for moment in [T0 - dt.timedelta(1), *sorted({c[6] for c in changes})]:
        valid = [r for r in history if (r.valid_from is None or r.valid_from <= moment) and (r.valid_to is None or moment < r.valid_to)]
        state = [r[:4] for r in _replay(BASE, [c for c in changes if c[6] <= moment])]
        assert sorted((r.product_id, r.product_name, r.category, r.price) for r in valid) == state
    for product in {r.product_id for r in history}:
        own = sorted((r for r in history if r.product_id == product), key=lambda r: r.version)
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        for a, b in zip(own, own[1:], strict=False):
            assert a.valid_to < b.valid_from or a.valid_to == b.valid_from and a[2:5] != b[2:5]


def test_current_versions_are_the_merged_catalogue(spark, odd):
    merged = merge_product_changes(tables.read_products(spark, odd), tables.read_product_staging(spark, odd)).drop("updated_at")
    current = products.product_price_history_job(spark, odd).where("valid_to is null").select(*merged.columns)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_list_prices_hold_from_the_first_midnight(spark):
    day = lambda d, h=0: dt.datetime(2024, 3, d, h)
    history = spark.createDataFrame(
        [
            (1, 1, " Rice ", None, Decimal("50.00"), None, day(5)),
            (1, 2, "rice", None, Decimal("60.00"), day(5), day(7, 1)),
            (2, 1, "rice", None, Decimal("70.00"), day(7, 0), None),  # on the 7th two products have this name
            (3, 1, "oil", None, None, None, None),
        ],
        "product_id long, version int, product_name string, category string, price decimal(18,2), valid_from timestamp, valid_to timestamp",
    )
    rows = [raw_line(date=f"2024-03-0{d}", price="55.00", quantity="2") for d in (4, 5, 5, 6, 7, 8)]
    rows += [raw_line(product="oil"), raw_line(price=None), raw_line(date="2024-03-04", price="55.00", quantity="-1")]
    found = prices.list_price_audit(cleaning.clean_sales(raw_sales(spark, rows)), history).collect()
    # 4 March: 2 - 1 units at 50; 5 and 6 March: 6 units at 60; 8 March: 2 units at 70.
    assert [tuple(r) for r in found] == [(10, "2024-03", 6, 4, Decimal("550.00"), Decimal("495.00"))]


def test_true_up_moves_the_lead_and_ignores_unknown_customers(spark):
    late = dt.datetime(2024, 4, 3, 1)
    rows = [
        raw_line(seller="1", total="100.00", landed=dt.datetime(2024, 4, 2, 23)),
        raw_line(seller="2", total="90.00", landed=dt.datetime(2024, 3, 6)),
        raw_line(seller="2", total="20.00", landed=late),
        raw_line(seller="1", customer="999", total="500.00", landed=late),
        raw_line(seller="3", store="20", total="40.00", landed=late),  # nothing was paid there at all
        raw_line(seller="4", store="20", date="2024-02-01", total="40.00", landed=dt.datetime(2024, 2, 2)),
    ]
    states = true_up.seller_month_states(cleaning.clean_sales(raw_sales(spark, rows)), *golden_dimensions(spark))
    assert sorted(map(tuple, true_up.incentive_true_up(states).collect())) == [
        (10, 1, "2024-03", Decimal("1.00"), Decimal("0.00"), Decimal("-1.00")),
        (10, 2, "2024-03", Decimal("0.00"), Decimal("1.10"), Decimal("1.10")),
        (20, 3, "2024-03", Decimal("0.00"), Decimal("0.40"), Decimal("0.40")),
    ]


def test_recovery_fills_gaps_only_where_the_bill_is_clear(spark, tmp_out):
    bill = "10-20240305-0001"
    rows = [
        raw_line(bill=bill),
        raw_line(bill=bill, customer="N/A", store=" "),
        raw_line(bill=bill, customer="N/A", store=" "),
        raw_line(bill=bill, date=None, seller=None),
        raw_line(bill=bill, customer=None, total=None, price=None),  # no amount
        raw_line(bill="10-20240305-0002", customer="1"),
        raw_line(bill="10-20240305-0002", customer="2"),
        raw_line(bill="10-20240305-0002", customer=None),  # which of the two?
        raw_line(bill="10-20240230-0003", store=None),  # no such day
        raw_line(bill="10-20240305-0004\n", store=None),
        raw_line(bill="77-20240306-0005", date="2024-02-30"),
    ]
    raw = raw_sales(spark, rows)
    found = recovery.recover_rejected_sales(raw)
    assert found.schema.names == cleaning.CLEAN_COLUMNS
    got = sorted((r.bill_no, r.customer_id, r.store_id, str(r.sales_date), r.sales_person_id) for r in found.collect())
    assert got == [(bill, 1, 10, "2024-03-05", 1)] * 3 + [("77-20240306-0005", 1, 10, "2024-03-06", 1)]


def test_pairs_need_the_exact_support(spark):
    bills = [("a", "b")] * 2 + [("a", "c")] + [("a",)] * 3 + [("d", "d")] * 4
    rows = [raw_line(product=name, bill=f"10-20240305-{k}") for k, names in enumerate(bills) for name in names]
    rows += [raw_line(product="b", bill="10-20240305-3", total="-1.00"), raw_line(product=None, bill="x"), raw_line(product="b", store="20", bill="10-20240305-3")]
    clean = cleaning.clean_sales(raw_sales(spark, rows))
    found = {tuple(r)[:3]: (r.support, r.confidence, r.lift) for r in baskets.products_bought_together(clean, Decimal("0.1")).collect()}
    assert found == {("a", "b", 2): (2 / 11, 2 / 6, pytest.approx(2 / 6 / (3 / 11))), ("b", "a", 2): (2 / 11, 2 / 3, pytest.approx(2 / 3 / (6 / 11)))}
    assert baskets.products_bought_together(clean.limit(0)).count() == 0


def test_frequent_products_are_looked_up_by_hash(spark):
    """The work for a bill doesn't grow with the number of frequent products."""
    rows = [(1, f"b{k // 20}", f"p{k % 20}", Decimal(5)) for k in range(60)]
    clean = spark.createDataFrame(rows, "store_id long, bill_no string, product_name string, total_cost decimal(18,2)")
    found = baskets.products_bought_together(clean)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "array_intersect" not in plan
    assert {r.bill_count for r in found.collect()} == {3} and found.count() == 20 * 19


def test_equal_values_share_a_score(spark):
    rows = [(k, dt.date(2024, 1, 1 + k // 2), 1, Decimal(k * k - 20)) for k in range(10)]
    schema = "customer_id long, last_purchase_date date, visit_days long, lifetime_sales decimal(28,2)"
    found = sorted(map(tuple, customers.customer_rfm_scores(spark.createDataFrame(rows, schema)).collect()))
    assert found == [(k, 1 + k // 2, 1, 1 + k // 2) for k in range(10)]
    assert customers.customer_rfm_scores(spark.createDataFrame([], schema)).count() == 0


def test_forecast_uses_nothing_later_and_beats_last_month(spark, small):
    daily = star.enriched_fact(spark, small).select("store_id", "sales_date", "total_cost").checkpoint()
    found = forecast.store_sales_forecast(daily).collect()
    sold = {(r.store_id, r.sales_date): r.total for r in daily.groupBy("store_id", "sales_date").agg(F.sum("total_cost").alias("total")).collect()}
    last_month = sum(abs(r.actual_sales - sold.get((r.store_id, r.sales_date - dt.timedelta(28)), 0)) for r in found)
    assert sum(abs(r.forecast_sales - float(r.actual_sales)) for r in found) < float(last_month)
    first = min(r.sales_date for r in found)
    changed = daily.withColumn("total_cost", F.when(F.col("sales_date") >= F.lit(first), 1).otherwise(F.col("total_cost")))
    same = {(r.store_id, r.sales_date): r.forecast_sales for r in forecast.store_sales_forecast(changed).collect()}
    assert same == pytest.approx({(r.store_id, r.sales_date): r.forecast_sales for r in found})
    assert len(found) == 28 * len({r.store_id for r in found}) and all(r.actual_sales == sold.get((r.store_id, r.sales_date), 0) for r in found)


def test_forecast_of_a_store_with_one_sale(spark):
    rows = [(1, dt.date(2024, 1, 1), Decimal("70.00")), (2, dt.date(2024, 2, 20), Decimal("5.00"))]
    lines = spark.createDataFrame(rows, "store_id long, sales_date date, total_cost decimal(18,2)")
    found = forecast.store_sales_forecast(lines, dt.date(2024, 2, 1)).collect()
    assert {r.store_id for r in found} == {1} and len(found) == 28 and all(r.forecast_sales is not None for r in found)


def test_product_offers_parse_the_raw_lines_once(spark, small, monkeypatch):
    reads = []
    read = tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda s, root, name: reads.append(name) or read(s, root, name))
    assert products.retention_product_offers_job(spark, small).count() > 0
    assert reads.count("pos_sales") == 1
