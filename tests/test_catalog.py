import datetime as dt
from decimal import Decimal

from tillwise.operators.catalog import merge_product_changes
from tillwise.schemas import PRODUCT_STAGING, PRODUCTS

T0 = dt.datetime(2024, 1, 1)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


BASE = [
    (1, "rice 1kg", "staples", Decimal("50.00"), T0),
    (2, "oil 1l", None, Decimal("120.00"), T0),
    (3, "salt 1kg", "spices", Decimal("20.00"), T0),
    (4, "soap", "home", Decimal("30.00"), T0),
]

# Made-up change log: repeated rows, out-of-order stamps, ties on updated_at,
# upper-case and padded types, an unknown type, delete then re-insert.
CHANGES = [
    (1, None, None, Decimal("55.00"), "update", 10, _at(5)),
    (1, None, None, Decimal("55.00"), "update", 10, _at(5)),
    (1, "rice 1 kg", None, None, " UPDATE ", 11, _at(3)),
    (2, None, None, None, "delete", 20, _at(1)),
    (2, None, "oils", None, "insert", 21, _at(2)),
    (3, None, None, Decimal("21.00"), "update", 30, _at(4)),
    (3, None, None, Decimal("22.00"), "update", 31, _at(4)),
    (3, None, None, None, "delete", 32, _at(6)),
    (5, "tea", "drinks", Decimal("99.00"), "insert", 50, _at(1)),
    (5, None, None, Decimal("98.00"), "upsert?", 51, _at(2)),
]


def _replay(base, changes):
    state = {r[0]: dict(zip(["product_id", "product_name", "category", "price", "updated_at"], r)) for r in base}
    kinds = {"insert", "update", "delete"}
    unique = sorted(set(changes), key=lambda c: (c[6], c[5]))
    for pid, name, cat, price, kind, _seq, at in unique:
        kind = kind.strip().lower()
        if kind not in kinds:
            continue
        if kind == "delete":
            state.pop(pid, None)
            continue
        row = state.setdefault(pid, {"product_id": pid, "product_name": None, "category": None, "price": None})
        for field, value in [("product_name", name), ("category", cat), ("price", price)]:
            if value is not None:
                row[field] = value
        row["updated_at"] = at
    return sorted(tuple(r.values()) for r in state.values())


def test_merge_matches_sequential_replay(spark):
    products = spark.createDataFrame(BASE, PRODUCTS)
    staging = spark.createDataFrame(CHANGES, PRODUCT_STAGING)
    got = sorted(tuple(r) for r in merge_product_changes(products, staging).collect())
    assert got == _replay(BASE, CHANGES)


def test_merging_twice_changes_nothing(spark):
    products = spark.createDataFrame(BASE, PRODUCTS)
    staging = spark.createDataFrame(CHANGES, PRODUCT_STAGING)
    once = merge_product_changes(products, staging)
    twice = merge_product_changes(once, staging)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
