"""Merging the product change log into the catalogue.

Per product, changes apply in order of ``updated_at`` then ``change_seq``.
``insert`` and ``update`` upsert (each non-null field replaces the current
value), ``delete`` removes the product, and a later upsert re-creates it from
null fields.  The whole log folds into one grouped aggregation per product:

* the last delete and the last upsert are maxima of (updated_at, change_seq);
* each field's final value is its last non-null upserted value when that comes
  after the last delete, else the catalogue's value when the product was never
  deleted, else null.

So the merge is one shuffle of the change log with partial aggregation (a
product with a huge history is combined map-side) and one join to the
catalogue; repeated identical changes act once because maxima are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import WHITESPACE

UPSERT_TYPES = ["insert", "update"]
DELETE_TYPE = "delete"
CATALOGUE_COLUMNS = ["product_id", "product_name", "category", "price", "updated_at"]
VALUE_FIELDS = ["product_name", "category", "price"]


def fold_changes(staging: DataFrame) -> DataFrame:
    """One row per changed product: last delete, last upsert and last non-null values."""
    kind = F.lower(F.trim(F.col("change_type"), F.lit(WHITESPACE)))
    order = F.struct(F.col("updated_at").alias("at"), F.col("change_seq").alias("seq"))
    changes = staging.select("product_id", *VALUE_FIELDS, kind.alias("kind"), order.alias("pos"), "updated_at")
    changes = changes.where(F.col("kind").isin(*UPSERT_TYPES, DELETE_TYPE))
    upsert = F.col("kind").isin(*UPSERT_TYPES)
    aggs = [
        F.max(F.when(F.col("kind") == DELETE_TYPE, F.col("pos"))).alias("last_delete"),
        F.max(F.when(upsert, F.col("pos"))).alias("last_upsert"),
    ]
    for field in VALUE_FIELDS:
        value = F.struct(F.col("pos").alias("pos"), F.col(field).alias("v"))
        aggs.append(F.max(F.when(upsert & F.col(field).isNotNull(), value)).alias(f"last_{field}"))
    return changes.groupBy("product_id").agg(*aggs)


def merge_product_changes(products: DataFrame, staging: DataFrame) -> DataFrame:
    """The catalogue after applying the change log: one row per surviving product."""
    folded = fold_changes(staging)
    base = products.select(*[F.col(c).alias(f"base_{c}") if c != "product_id" else F.col(c) for c in CATALOGUE_COLUMNS])
    merged = base.join(folded, "product_id", "full_outer")
    deleted = F.col("last_delete").isNotNull()
    has_upsert_after = F.col("last_upsert").isNotNull() & (~deleted | (F.col("last_upsert") > F.col("last_delete")))
    untouched = F.col("last_delete").isNull() & F.col("last_upsert").isNull()
    exists = (untouched & F.col("base_updated_at").isNotNull()) | has_upsert_after

    def field(name: str):
        last = F.col(f"last_{name}")
        after_delete = last.isNotNull() & (~deleted | (last["pos"] > F.col("last_delete")))
        fallback = F.when(~deleted, F.col(f"base_{name}"))
        return F.when(after_delete, last["v"]).otherwise(fallback).alias(name)

    updated = F.when(has_upsert_after, F.col("last_upsert")["at"]).otherwise(F.col("base_updated_at"))
    return merged.where(exists).select(
        "product_id", *[field(n) for n in VALUE_FIELDS], updated.alias("updated_at")
    )
