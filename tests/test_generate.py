import datetime as dt

from tillwise.operators.generate import generate_sales
from tillwise.operators.stores import store_roster
from tillwise.plans import star
from tillwise.sources import tables


def _generate(spark, root, n, seed, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        roster = store_roster(star.enriched_fact(spark, root))
        rows = generate_sales(
            spark, tables.read_shoppers(spark, root), roster, tables.read_products(spark, root), n=n, seed=seed
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    return rows, roster


def test_generated_lines_follow_the_dimensions(spark, small):
    rows, roster = _generate(spark, small, 200, 7, 8)
    assert len(rows) == 200
    customers = {r.customer_id for r in tables.read_shoppers(spark, small).collect()}
    pairs = {(r.store_id, r.sales_person_id) for r in roster.collect()}
    prices = {r.product_name: set() for r in tables.read_products(spark, small).collect()}
    for r in tables.read_products(spark, small).collect():
        prices[r.product_name].add(r.price)
    for r in rows:
        assert r.customer_id in customers
        assert (r.store_id, r.sales_person_id) in pairs
        assert r.price in prices[r.product_name]
        assert dt.date(2024, 3, 3) <= r.sales_date <= dt.date(2024, 8, 20)
        assert 1 <= r.quantity <= 10 and r.total_cost == r.price * r.quantity


def test_same_seed_same_rows_whatever_the_partitioning(spark, small):
    a, _ = _generate(spark, small, 50, 42, 3)
    b, _ = _generate(spark, small, 50, 42, 17)
    c, _ = _generate(spark, small, 50, 43, 3)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_demo_catalogue_follows_its_rules(spark):
    from decimal import Decimal

    from tillwise.operators.generate import generate_products

    rows = generate_products(spark, n=100, seed=42).collect()
    assert [r.id for r in sorted(rows)] == list(range(1, 101))
    assert all(r.name == f"Item_{r.id}" for r in rows)
    assert all(Decimal("10.00") <= r.price <= Decimal("500.00") for r in rows)
    assert {r.category for r in rows} == {"A", "B", "C"}
    again = generate_products(spark.range(1).sparkSession, n=100, seed=42).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
