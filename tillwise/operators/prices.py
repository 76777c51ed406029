"""The product catalogue over time, and charged prices against the list price of the day.

Both jobs sweep along time instead of pairing rows.  The history walks each
product's changes month by month: the state at the start of a month comes from
one summary row per earlier month, so a product with a huge change log is spread
over its months.  The audit adds up how many versions of a name begin and end, which
gives the versions valid on any day without meeting them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import WHITESPACE, month_label
from tillwise.operators.catalog import DELETE_TYPE, UPSERT_TYPES, VALUE_FIELDS
from tillwise.schemas import MONEY, TOTAL_MONEY

MICROS_PER_DAY = 86_400_000_000
_MONTH = ["product_id", "month"]


def _events(products: DataFrame, staging: DataFrame) -> DataFrame:
    """The catalogue rows, as changes before all others, and every change that takes effect."""
    kind = F.lower(F.trim(F.col("change_type"), F.lit(WHITESPACE)))
    changes = staging.select("product_id", *VALUE_FIELDS, kind.alias("kind"), "updated_at", "change_seq")
    base = products.select("product_id", *VALUE_FIELDS, F.lit(UPSERT_TYPES[0]), F.lit(None), F.lit(None))
    events = changes.where(F.col("kind").isin(*UPSERT_TYPES, DELETE_TYPE)).union(base)
    month = F.coalesce(F.year("updated_at") * 12 + F.month("updated_at"), F.lit(0))
    return events.withColumns({"month": month, "at": F.struct("updated_at", "change_seq")})


def _latest() -> dict[str, Column]:
    """What decides a product's state: its last deletion, its last upsert and the last value given for each field."""
    deleted = F.col("kind") == DELETE_TYPE
    latest = {"last_delete": F.when(deleted, F.col("at")), "last_upsert": F.when(~deleted, F.col("at"))}
    for field in VALUE_FIELDS:
        given = ~deleted & F.col(field).isNotNull()
        latest[f"last_{field}"] = F.when(given, F.struct("at", F.col(field).alias("value")))
    return {name: F.max(value) for name, value in latest.items()}


def _state(latest: dict[str, Column]) -> Column:
    """Whether the product exists and its fields; they are null while it doesn't."""
    after_delete = lambda at: at.isNotNull() & (latest["last_delete"].isNull() | (at > latest["last_delete"]))
    exists = after_delete(latest["last_upsert"])
    fields = [
        F.when(exists & after_delete(latest[f"last_{f}"]["at"]), latest[f"last_{f}"]["value"]).alias(f) for f in VALUE_FIELDS
    ]
    return F.struct(exists.alias("exists"), *fields)


def product_price_history(products: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per longest period in which a product keeps its name, category and price.

    ``products`` is the state before all changes in ``staging``, which apply as in
    ``catalog.merge_product_changes``; changes stamped alike act as one.  ``valid_from``
    (null: since ever) belongs to the period, ``valid_to`` (null: still valid) doesn't.
    A deletion ends a period, and ``version`` numbers a product's periods from 1.
    """
    events, latest = _events(products, staging), _latest()
    earlier_months = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = events.groupBy(*_MONTH).agg(*(value.alias(name) for name, value in latest.items()))
    opening = opening.select(*_MONTH, *(F.max(name).over(earlier_months).alias(f"earlier_{name}") for name in latest))

    in_month = Window.partitionBy(*_MONTH).orderBy("updated_at", "change_seq")
    rows = events.join(opening, _MONTH).withColumns({name: value.over(in_month) for name, value in latest.items()})
    before = _state({name: F.col(f"earlier_{name}") for name in latest})
    now = _state({name: F.greatest(name, f"earlier_{name}") for name in latest})
    following = F.lead(F.struct("updated_at")).over(in_month)
    rows = rows.select(*_MONTH, "updated_at", "change_seq", before.alias("opening"), now.alias("state"), following.alias("following"))
    rows = rows.where(F.col("following").isNull() | ~F.col("following.updated_at").eqNullSafe(F.col("updated_at")))
    previous = F.coalesce(F.lag("state").over(in_month), F.col("opening"))
    turns = rows.withColumn("previous", previous).where(~F.col("state").eqNullSafe(F.col("previous")))

    # The same again for the turning points that are left: what follows in later months, and how many came before.
    months = Window.partitionBy("product_id").orderBy("month")
    around = turns.groupBy(*_MONTH).agg(F.min("updated_at").alias("first"), F.count_if("state.exists").alias("periods"))
    around = around.select(*_MONTH, F.lead("first").over(months).alias("next_month"), F.sum("periods").over(earlier_months).alias("earlier"))
    own = Window.partitionBy(*_MONTH).orderBy("updated_at")
    version = F.coalesce("earlier", F.lit(0)) + F.count_if("state.exists").over(own)
    ends = F.coalesce(F.lead("updated_at").over(own), F.col("next_month"))
    periods = turns.join(around, _MONTH).withColumns({"version": version.cast("int"), "valid_to": ends})
    return periods.where("state.exists").select(
        "product_id", "version", *(f"state.{f}" for f in VALUE_FIELDS), F.col("updated_at").alias("valid_from"), "valid_to"
    )


def _first_midnight(at: str) -> Column:
    """The first UTC date whose midnight isn't before ``at``."""
    return F.date_from_unix_date(F.ceil(F.unix_micros(F.col(at)) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_list_prices(history: DataFrame, days: DataFrame) -> DataFrame:
    """The list price of every ``product_name`` and ``sales_date`` in ``days`` for which exactly one version holds at 00:00 UTC.

    Each version counts from its first midnight to its last.  Running sums per name
    over these steps tell how many versions hold and, if it is one, its price.
    """
    name = F.lower(F.trim(F.col("product_name"), F.lit(WHITESPACE))).alias("product_name")
    since_ever = F.coalesce(_first_midnight("valid_from"), F.lit("0001-01-01").cast("date"))
    starts = history.select(name, since_ever.alias("sales_date"), F.lit(1).alias("versions"), "price")
    ends = history.where("valid_to is not null").select(name, _first_midnight("valid_to"), F.lit(-1), -F.col("price"))
    steps = starts.union(ends).withColumn("priced", F.when(F.col("price").isNotNull(), F.col("versions")).otherwise(0))
    asked = days.select("product_name", "sales_date", F.lit(0), F.lit(None).cast(MONEY), F.lit(0))
    sums = steps.union(asked).groupBy("product_name", "sales_date").agg(*(F.sum(c).alias(c) for c in ("versions", "price", "priced")))
    so_far = Window.partitionBy("product_name").orderBy("sales_date")
    valid = sums.select("product_name", "sales_date", *(F.sum(c).over(so_far).alias(c) for c in ("versions", "price", "priced")))
    return valid.where("versions = 1 and priced = 1").select("product_name", "sales_date", F.col("price").cast(MONEY).alias("list_price"))


def list_price_audit(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Charged prices against list prices, per store and month.

    A line is compared if it has a price and a quantity and its product name has
    exactly one priced version on the day of sale.  Lines are added up per store, day,
    product and price before they meet the list prices.
    """
    priced = clean.where("price is not null and quantity is not null and product_name is not null")
    lines = priced.groupBy("store_id", "sales_date", "product_name", "price").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    prices = daily_list_prices(history, lines.select("product_name", "sales_date").distinct())
    value = lambda price: F.sum(F.col(price) * F.col("units")).cast(TOTAL_MONEY)
    compared = lines.join(prices, ["product_name", "sales_date"])
    return compared.groupBy("store_id", month_label("sales_date").alias("sales_month")).agg(
        F.sum("lines").alias("compared_lines"),
        F.sum(F.when(F.col("price") < F.col("list_price"), F.col("lines")).otherwise(0)).alias("below_list_lines"),
        value("list_price").alias("list_value"),
        value("price").alias("charged_value"),
    )
