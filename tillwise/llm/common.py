"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import table_path, work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet below ``root``."""
    return spark.read.parquet(table_path(root, name))


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


#: Rows of a few fixed-width columns that fit every executor: up to 64 bytes each, 32 MB together.
SHORT_ROWS = 500_000


def broadcast_if_short(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it has few rows; a larger one is left to a shuffle.

    Only for tables that were cut before and have nothing but fixed-width columns.
    """
    return F.broadcast(df) if df.count() <= SHORT_ROWS else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once even where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


#: The type of ``row_key``.
ROW_KEY = "struct<a: bigint, b: bigint>"


def row_key(*columns: str) -> Column:
    """A 128-bit key of a row's content; equal rows share it, and no others among any number that can be stored."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))
