"""Small hand-built tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillwise.schemas import RAW_SALES, SALES_TEAM, SHOPPERS, SHOPS

LANDED = dt.datetime(2024, 7, 1, 12, 0, 0)


def raw_line(
    customer="1",
    store="10",
    product="rice",
    date="2024-03-05",
    seller="1",
    price="50.00",
    quantity="2",
    total="100.00",
    bill="10-20240305-0001",
    source="landing/pos/2024/03/05/store_10.csv",
    landed=LANDED,
):
    return (bill, customer, store, product, date, seller, price, quantity, total, source, landed)


def raw_sales(spark, rows):
    return spark.createDataFrame(rows, RAW_SALES)


def golden_dimensions(spark):
    shoppers = spark.createDataFrame(
        [
            (1, "Ana", "Roy", "1 Elm", "100001", "0550001", dt.date(2020, 1, 1)),
            (2, "Ben", None, "2 Elm", "100002", "0550002", dt.date(2020, 1, 2)),
            (3, "Cy", "Lee", "3 Elm", "100003", "0550003", dt.date(2020, 1, 3)),
            (4, "Di", "Fox", "4 Elm", "100004", "0550004", dt.date(2020, 1, 4)),
        ],
        SHOPPERS,
    )
    shops = spark.createDataFrame(
        [
            (10, "North St", "200010", "Manager North", dt.date(2010, 1, 1), None),
            (20, "South St", "200020", "Manager South", dt.date(2011, 1, 1), "Good"),
        ],
        SHOPS,
    )
    team = spark.createDataFrame(
        [
            (1, "Eva", "Kim", "Q1", "300001", None, "Y", dt.date(2015, 1, 1)),
            (2, "Flo", None, "Q2", "300002", 1, "N", dt.date(2016, 1, 1)),
            (3, "Gus", "Orr", "Q3", "300003", None, "Y", dt.date(2017, 1, 1)),
            (4, "Hal", "Poe", "Q4", "300004", 3, "N", dt.date(2018, 1, 1)),
        ],
        SALES_TEAM,
    )
    return shoppers, shops, team


def golden_raw_sales(spark):
    """Sale lines covering ties, duplicates, nulls, orphans, refunds and half cents."""
    rows = [
        raw_line("1", "10", "rice", "2024-03-05", "1", "50.00", "2", "100.00"),
        raw_line("1", "10", "rice", "2024-03-05", "1", "50.00", "2", "100.00"),
        raw_line("2", "10", "oil", "2024-03-31", "2", "200.00", "1", "200.00"),
        raw_line("1", "20", "soap", "2024-03-10", "3", "14.50", "1", "14.50"),
        raw_line("3", "20", "salt", "2024-03-12", "4", "5.00", "2", "10.00"),
        raw_line("1", "10", "rice", "2024-04-01", "1", "50.00", "1", "50.00"),
        raw_line("99", "10", "oil", "2024-04-03", "2", "200.00", "5", "1000.00"),
        raw_line("1", "20", "rice", "2024-06-07", "3", "50.00", "-1", "-50.00"),
        raw_line("2", "30", "salt", "2024-03-15", "1", "5.00", "1", "5.00"),
        raw_line("2", "10", "salt", "2024-03-16", None, "5.00", "1", "5.00"),
    ]
    return raw_sales(spark, rows)


def money(text: str) -> Decimal:
    return Decimal(text)
