import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import raw_line, raw_sales
from tests.oracle import assert_same_rows, duck
from tillwise.operators import categories, cleaning, customer_records, retention, source_checks
from tillwise.plans import analytics, analytics_sql, products, products_sql
from tillwise.schemas import PRODUCTS, SHOPPERS


@pytest.mark.parametrize(
    "name",
    [
        "customer_cohort_retention",
        "clean_customers",
        "missing_sales_files",
        "source_profile",
        "category_monthly_sales",
        "retention_product_offers",
    ],
)
def test_jobs_match_reference_sql(spark, small, odd, name):
    job = getattr(products, f"{name}_job", None) or getattr(analytics, f"{name}_job")
    sql = getattr(products_sql, f"{name.upper()}_SQL", None) or getattr(analytics_sql, f"{name.upper()}_SQL")
    for root in (small, odd):
        assert_same_rows(job(spark, root), duck(root), sql)


def test_cohorts_list_months_without_buyers(spark):
    sales = [
        (1, dt.date(2023, 12, 30), "10.00"),
        (1, dt.date(2023, 12, 30), "10.00"),
        (2, dt.date(2023, 12, 1), "5.00"),
        (2, dt.date(2024, 2, 1), "-1.00"),
        (3, dt.date(2024, 2, 29), "7.00"),
    ]
    mart = spark.createDataFrame([(c, d, Decimal(m)) for c, d, m in sales], "customer_id long, sales_date date, total_cost decimal(18,2)")
    assert sorted(map(tuple, retention.customer_cohort_retention(mart).collect())) == [
        ("2023-12", 0, 2, 2, Decimal("25.00"), 1.0),
        ("2023-12", 1, 2, 0, Decimal("0.00"), 0.0),
        ("2023-12", 2, 2, 1, Decimal("-1.00"), 0.5),
        ("2024-02", 0, 1, 1, Decimal("7.00"), 1.0),
    ]
    assert retention.customer_cohort_retention(mart.limit(0)).count() == 0


def test_returning_cohorts_add_up_to_repeat_customers(spark, odd):
    cohorts = analytics.customer_cohort_retention_job(spark, odd).where("months_later > 0")
    month = "date_format(add_months(to_date(cohort_month || '-01'), months_later), 'yyyy-MM')"
    returned = dict(map(tuple, cohorts.selectExpr(f"{month} as month", "active_customers").groupBy("month").sum().collect()))
    for row in analytics.repeat_customer_rate_job(spark, odd).collect():
        assert returned.get(row.sales_month, 0) == row.repeat_customers


def test_offered_products_are_new_to_the_customer(spark):
    offers = spark.createDataFrame([(1, "reminder", 5), (2, "comeback", 10), (3, "welcome", 10)], "customer_id long, offer string, discount_pct int")
    bought = spark.createDataFrame([(1, "rice"), (1, "oil"), (2, "rice"), (2, "oil"), (2, "salt"), (9, "rice")], "customer_id long, product_name string")
    pairs = [("rice", "oil", 0.9), ("rice", "salt", 0.5), ("oil", "salt", 0.5), ("oil", "soap", 0.5), ("salt", "oil", 0.8)]
    pairs = spark.createDataFrame(pairs, "product_name string, other_product_name string, confidence double")
    found = retention.retention_product_offers(offers, bought, pairs).collect()
    assert sorted(map(tuple, found), key=lambda row: row[0]) == [
        (1, "reminder", 5, "salt", "oil", 0.5),
        (2, "comeback", 10, "soap", "oil", 0.5),
        (3, "welcome", 10, None, None, None),
    ]


def test_customers_are_spelled_alike(spark):
    # Made-up records with odd spaces and split accents.
    rows = [
        (1, "José  Luis", " ", "1 Elm\r\n\tRoad ", " 012345", "555 0123 4567", None),
        (2, "José Luis", None, "1 Elm Road", "012345", "555-0123-4567", None),
        (3, "", "O'Neil\u0085", "　", "", "n/a ١", dt.date(2024, 1, 1)),
    ]
    cleaned = customer_records.clean_customers(spark.createDataFrame(rows, SHOPPERS))
    assert sorted(map(tuple, cleaned.collect())) == [
        (1, "José Luis", None, "1 Elm Road", "012345", "55501234567", None),
        (2, "José Luis", None, "1 Elm Road", "012345", "55501234567", None),
        (3, None, "O'Neil", None, None, None, dt.date(2024, 1, 1)),
    ]
    again = customer_records.clean_customers(cleaned)
    assert again.schema == cleaned.schema and again.exceptAll(cleaned).isEmpty()


def test_missing_files_end_on_the_last_day_of_any_store(spark):
    names = [
        "landing/pos/2024/02/27/store_1.csv",
        "landing/erp/2024/02/28/store_1.json",
        "landing/pos/2024/03/02/store_1.csv",
        "landing/pos/2024/03/02/store_01.csv",
        "landing/pos/2024/03/01/store_2.csv",
        "landing/pos/2024/03/04/store_3.csv",
        # None of these is a day's file.
        "landing/pos/2024/02/30/store_1.csv",
        "landing/pos/2024/03/09/store_1.json",
        "landing/pos/2024/03/09/store_1.csv\n",
        "landing/pos/2024/03/09/store_99999999999999999999.csv",
        "old/landing/pos/2024/03/09/store_1.csv",
    ]
    found = source_checks.missing_sales_files(raw_sales(spark, [raw_line(source=name) for name in names * 2]))
    day = lambda month, number: dt.date(2024, month, number)
    assert sorted(map(tuple, found.collect())) == [
        (1, day(2, 29), day(3, 1), 2),
        (1, day(3, 3), day(3, 4), 2),
        (2, day(3, 2), day(3, 4), 3),
    ]


def test_profile_counts_blank_and_common_values(spark):
    table = spark.createDataFrame([("a", 1), ("a", None), ("  ", None), ("", None), (None, None), ("A", 1)], "t string, `n.x` long")
    found = source_checks.source_profile({"some": table, "none": table.limit(0)}).collect()
    assert sorted(map(tuple, found)) == [
        ("none", "n.x", 0, 0, 0, 0, 0),
        ("none", "t", 0, 0, 0, 0, 0),
        ("some", "n.x", 6, 4, 0, 1, 2),
        ("some", "t", 6, 1, 2, 4, 2),
    ]


def test_categories_count_each_line_once(spark):
    now = dt.datetime(2024, 1, 1)
    catalogue = [(2, " Rice ", "grain", Decimal(1), now), (1, "rice", None, Decimal(1), now), (3, "oil", "oils", Decimal(1), now)]
    lines = [raw_line(product="rice"), raw_line(product="RICE "), raw_line(product="oil", total="300.00"), raw_line(product=None, total="-100.00")]
    lines += [raw_line(store="20", product="oil", total="5.00"), raw_line(store="20", product="new", total="-5.00")]
    found = categories.category_monthly_sales(cleaning.clean_sales(raw_sales(spark, lines)), spark.createDataFrame(catalogue, PRODUCTS))
    assert {tuple(row) for row in found.collect()} == {
        (10, "2024-03", None, 3, Decimal("100.00"), 0.25),
        (10, "2024-03", "oils", 1, Decimal("300.00"), 0.75),
        (20, "2024-03", "oils", 1, Decimal("5.00"), None),
        (20, "2024-03", None, 1, Decimal("-5.00"), None),
    }
