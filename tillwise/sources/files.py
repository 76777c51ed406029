"""File sinks and scans: Parquet, partitioned Parquet and headed CSV.

Every reader takes a declared schema, so nothing is re-typed from text or from
directory names; every writer replaces earlier content, so a rerun leaves the
same rows instead of twice as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV options that keep text intact: quotes inside fields are doubled, every
# field is quoted when needed, outer spaces are kept, and an empty string
# stays distinct from null.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing anything at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at ``path`` with a declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    max_records_per_file: int | None = None,
) -> None:
    """Write Parquet in one directory per value of ``partition_cols``.

    Rows are rebalanced on the partition columns first, so each directory gets
    few files while adaptive execution still splits a hot partition into
    several tasks.  Earlier content at ``path`` is replaced.
    """
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a few tasks per core list the folders of tables that are opened meanwhile.

    Spark starts a task per folder, up to 10,000 at a time, and each one costs the driver
    more than the file names that it returns.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_partitioned_parquet(
    spark: SparkSession, path: str, schema: StructType, where: object | None = None, folders: str = ""
) -> DataFrame:
    """Scan a partitioned Parquet dataset typed by ``schema`` (partition columns included).

    A filter on partition columns given as ``where`` prunes directories before any file is
    opened.  Only folders below ``path`` that match the pattern ``folders`` are listed.
    """
    with few_listing_tasks(spark):
        df = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{folders}" if folders else path)
    if where is not None:
        df = df.where(where)
    return df.select(*schema.names)


#: Text may hold line breaks, so a task reads a CSV file as a whole. This bounds its work.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, single_file: bool = False, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write headed CSV in files of at most ``rows_per_file`` rows, replacing anything at ``path``.

    ``single_file`` funnels the rows through one task into one data file of any
    length; use it for small exports only (reports, not line-level facts).
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", 0 if single_file else rows_per_file).csv(path)


def write_sorted_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write one headed CSV data file with rows in ``order``.

    The rows, a report's, are gathered in one partition and sorted there, so their
    order doesn't depend on how partitions are put together.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# A quoted empty field ("") is read as this private-use character and turned
# back into empty text, so empty text and null (an empty unquoted field) stay
# apart on a round trip.
EMPTY_TEXT_MARK = "\ue000"


def _restore_empty_text(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(EMPTY_TEXT_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema (no inference)."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_TEXT_MARK)
    return _restore_empty_text(reader.schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV, inferring column types from the text (costs an extra pass)."""
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_TEXT_MARK)
        .option("inferSchema", "true")
        .option("preferDate", "true")
    )
    return _restore_empty_text(reader.csv(path))
