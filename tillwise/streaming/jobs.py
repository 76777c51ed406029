"""Streaming jobs over a landing folder of raw sale files.

The source is a file stream of raw sale lines with the all-text raw schema.
Files are taken oldest first, a bounded number per micro-batch, and every job
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off and reprocesses nothing twice.

The running reports keep no streaming state.  Each micro-batch adds up its own
lines and stores the sums; a report adds up the sums of all batches.  Late files,
landing months after their sale dates, therefore need no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.parsing import month_label
from tillwise.operators import cleaning, quality, reports, star
from tillwise.schemas import CLEAN_SALES, RAW_SALES, SUM_MONEY, names
from tillwise.streaming.sinks import BATCH_COLUMN, read_appended, read_batches, write_batch


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sale lines as a stream of landing files, read with the raw schema."""
    reader = spark.readStream.schema(RAW_SALES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(df: DataFrame, name: str, checkpoint: str, handler) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- cleaning -------------------------------------------------------------------


def start_clean_sales(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Clean arriving lines into ``<out>/clean``; rejected lines go to ``<out>/rejected``."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = cleaning.classify_sales(batch).persist()
        try:
            valid = classified.where(F.col(cleaning.REASON).isNull())
            write_batch(cleaning.valid_lines(valid), batch_id, f"{out}/clean")
            rejected = classified.where(F.col(cleaning.REASON).isNotNull())
            write_batch(rejected.select(*cleaning.RAW_COLUMNS, cleaning.REASON), batch_id, f"{out}/rejected")
        finally:
            classified.unpersist()

    return _start(landing_stream(spark, landing_dir, max_files_per_trigger), "clean_sales", checkpoint, handle)


def streamed_clean_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir.rstrip('/')}/clean", names(CLEAN_SALES))


def streamed_rejected_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir.rstrip('/')}/rejected", cleaning.RAW_COLUMNS + [cleaning.REASON])


# --- running reports ---------------------------------------------------------------


def _added_up(spark: SparkSession, path: str, keys: list[str], *sums: str) -> DataFrame:
    """The sums of all micro-batches below ``path``, one row per key."""
    return read_batches(spark, path).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))


def start_store_daily_sales(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running line count and sales per store and day, late files included."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = cleaning.clean_sales(batch).groupBy(*DAILY_KEYS)
        write_batch(daily.agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_cost").alias("total_sales")), batch_id, out_dir)

    return _start(landing_stream(spark, landing_dir, max_files_per_trigger), "store_daily_sales", checkpoint, handle)


DAILY_KEYS = ["store_id", "sales_date"]


def store_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    daily = _added_up(spark, out_dir, DAILY_KEYS, "line_count", "total_sales")
    return daily.withColumn("total_sales", F.col("total_sales").cast(SUM_MONEY))


def _enriched_months(batch: DataFrame, shoppers: DataFrame, shops: DataFrame, sales_team: DataFrame) -> DataFrame:
    """A batch's spend per customer, store, seller and month, with their details.

    Lines are added up before the join, so an account with a large share of them
    has few rows left.  ``sales_date`` is the first of the month.
    """
    month = F.trunc("sales_date", "month").alias("sales_date")
    sums = cleaning.clean_sales(batch).groupBy("customer_id", "store_id", "sales_person_id", month)
    return star.enrich_sales(sums.agg(F.sum("total_cost").alias("total_cost")), shoppers, shops, sales_team)


def start_incentive_leaders(
    spark: SparkSession,
    landing_dir: str,
    shoppers: DataFrame,
    shops: DataFrame,
    sales_team: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running seller-month totals; the report ranks their sums."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        enriched = _enriched_months(batch, shoppers, shops, sales_team).withColumn("sales_month", month_label("sales_date"))
        write_batch(enriched.groupBy(*LEADER_KEYS).agg(F.sum("total_cost").alias("total_sales")), batch_id, out_dir)

    return _start(landing_stream(spark, landing_dir, max_files_per_trigger), "incentive_leaders", checkpoint, handle)


LEADER_KEYS = ["store_id", "sales_person_id", "sales_month", "sales_first_name", "sales_last_name"]


def incentive_leaders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The incentive report over all lines that have landed."""
    totals = _added_up(spark, out_dir, LEADER_KEYS, "total_sales")
    totals = totals.withColumn("total_sales", F.col("total_sales").cast(SUM_MONEY))
    return reports.incentives_from_totals(totals).drop("sales_rank")


def start_customer_monthly_sales(
    spark: SparkSession,
    landing_dir: str,
    shoppers: DataFrame,
    shops: DataFrame,
    sales_team: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running customer spend per store address and month."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        enriched = _enriched_months(batch, shoppers, shops, sales_team)
        write_batch(reports.customer_address_sales(enriched), batch_id, out_dir)

    return _start(landing_stream(spark, landing_dir, max_files_per_trigger), "customer_monthly_sales", checkpoint, handle)


ADDRESS_KEYS = [
    "customer_id",
    "store_address",
    "sales_date_month",
    "customer_first_name",
    "customer_last_name",
    "phone_number",
]


def customer_monthly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customer monthly report over all lines that have landed."""
    return reports.customer_monthly_from_address_sales(_added_up(spark, out_dir, ADDRESS_KEYS, "address_sales"))


#: Every so many micro-batches, the sums of all earlier ones are stored once more, added up.
MERGE_EVERY = 50


def start_store_daily_rollup(
    spark: SparkSession,
    landing_dir: str,
    shoppers: DataFrame,
    shops: DataFrame,
    sales_team: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Running line count and sales per store and day over the lines that the star join keeps.

    Each micro-batch stores its own sums.  Every ``merge_every``-th one also takes in
    the sums of all before it, so that a report never reads more batches than that.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = cleaning.clean_sales(batch).groupBy("customer_id", "store_id", "sales_person_id", "sales_date")
        sums = lines.agg(F.count("*").alias("line_count"), F.sum("total_cost").alias("total_sales"))
        new = star.with_known_keys(sums, shoppers, shops, sales_team).select(*DAILY_KEYS, "line_count", "total_sales")
        if batch_id and batch_id % merge_every == 0:
            new = new.union(_unmerged(spark, out_dir, merge_every, batch_id - 1).select(*new.columns))
        daily = new.groupBy(*DAILY_KEYS).agg(F.sum("line_count").alias("line_count"), F.sum("total_sales").alias("total_sales"))
        write_batch(daily, batch_id, out_dir)

    return _start(landing_stream(spark, landing_dir, max_files_per_trigger), "store_daily_rollup", checkpoint, handle)


def _unmerged(spark: SparkSession, out_dir: str, merge_every: int, last: int | None = None) -> DataFrame:
    """The latest merged sums up to batch ``last`` and those of the batches after them."""
    batches = read_batches(spark, out_dir)
    if last is None:
        last = batches.agg(F.max(BATCH_COLUMN)).first()[0] or 0
    return batches.where(F.col(BATCH_COLUMN).between(last // merge_every * merge_every, last))


def store_daily_rollup(spark: SparkSession, out_dir: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Daily sales per store with month-to-date figures, over all lines that have landed."""
    daily = _unmerged(spark, out_dir, merge_every).groupBy(*DAILY_KEYS)
    daily = daily.agg(F.sum("line_count").alias("line_count"), F.sum("total_sales").cast(SUM_MONEY).alias("total_sales"))
    return daily.select(
        "*",
        reports.month_to_date(daily, "line_count").alias("month_line_count"),
        reports.month_to_date(daily, "total_sales").cast(SUM_MONEY).alias("month_total_sales"),
    )


# --- landing audit ---------------------------------------------------------------


def start_landing_audit(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Audit landed files as they arrive.

    Each micro-batch stores its distinct raw lines with their counts and
    cleaning outcome; ``landing_audit`` adds up the counts of equal lines over
    all batches, so a source file split across micro-batches (or delivered
    again) is still audited exactly.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(quality.distinct_lines(batch), batch_id, out_dir)

    return _start(landing_stream(spark, landing_dir, max_files_per_trigger), "landing_audit", checkpoint, handle)


def landing_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per source file: the audit over every distinct line delivered so far."""
    lines = _added_up(spark, out_dir, quality.LINE_KEYS, "n")
    return quality.file_audit_from_distinct_lines(lines)
