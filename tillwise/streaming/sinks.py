"""Idempotent micro-batch sink.

Each micro-batch is written into its own ``_batch=<id>`` folder with overwrite,
so a batch that stopped midway, or is replayed after a restart, replaces its
earlier output instead of adding to it.  Nothing that another batch wrote is
touched.  Together with the query checkpoint this makes every sink exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "_batch"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows into its own directory below ``path``."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``write_batch`` below ``path``, with their batch id."""
    return spark.read.parquet(path)


def read_appended(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of an append-style sink, without the batch id."""
    return read_batches(spark, path).select(*columns)
