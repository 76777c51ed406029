"""Raw sale files as they land from the tills and the ERP export.

Every landing format is read with the one all-text raw schema, so no value is
re-typed or lost before cleaning sees it.  ``read_landing`` returns a frame
that ``tillwise.operators.cleaning.ingest_sales`` unions with the others.
CSV is read with the same options as ``tillwise.sources.files``: outer spaces
are kept and empty text stays apart from null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import RAW_SALES
from tillwise.sources import files

LANDING_FORMATS = ["csv", "json", "parquet"]


def read_landing(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Raw sale lines of one landing source (``csv``, ``json`` or ``parquet``)."""
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"unsupported landing format {fmt!r}")
    if fmt == "csv":
        return files.read_csv(spark, path, RAW_SALES).select(*RAW_SALES.names)
    reader = spark.read.format(fmt).schema(RAW_SALES)
    if fmt == "json":
        reader = reader.option("timestampFormat", files.CSV_OPTIONS["timestampFormat"])
    return reader.load(path).select(*RAW_SALES.names)
