"""The end-to-end sales ETL and its incremental variants.

* ``run_sales_etl``: extract, clean and quarantine, join the star once, write
  both marts, compute both reports and publish them.
* ``publish_marts``: write the marts and reports under fixed names below a
  data-lake root.
* ``restate_late_months``: refresh only the month-store partitions of the
  team mart that late lines touch.
* ``compact_sales_mart``: merge the small files that repeated loads leave in the
  team mart.
* ``customer_report_merge``: merge recomputed customer-months into the
  published customer report instead of replacing it.
* ``incremental_sales_load``: load landed files in batches, resuming after a
  stop without losing or repeating a file.
* ``product_staging_upsert``: merge the product change log into a catalogue
  table by adding only the products it changes.

Intermediate results that several outputs share are written once and read
back, which also cuts lineage: a lost executor recomputes from the written
table, not from the raw landing data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.parsing import month_label
from tillwise.operators import catalog, cleaning, marts, quality, reports, star
from tillwise.operators.generate import dense_index, generate_sales
from tillwise.operators.stores import store_roster
from tillwise.plans.star import enriched_fact, write_customer_mart, write_sales_team_mart
from tillwise.schemas import (
    CLEAN_SALES,
    DIMENSION_TABLES,
    CUSTOMER_MONTHLY_SALES,
    ENRICHED_SALES,
    PRODUCTS,
    RAW_SALES,
    SALES_TEAM_MART,
    SUM_MONEY,
    names,
)
from tillwise.session import scratch_path, work_dir
from tillwise.sources import changes, files, jdbc, tables

# Lines landing at or after this instant (UTC) arrive after the first load.
LATE_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)

REJECTED_SCHEMA_COLUMNS = names(RAW_SALES) + [cleaning.REASON]


def landed_before(cutoff: dt.datetime):
    """Predicate: ``landed_at`` strictly before ``cutoff``, whatever the session time zone."""
    micros = int(cutoff.timestamp() * 1_000_000)
    return F.unix_micros(F.col("landed_at")) < F.lit(micros)


def _dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, root, name) for name in ["shoppers", "shops", "sales_team"]}


def _check_keys(dims: dict[str, DataFrame]) -> None:
    """Stop before the star join if a dimension has a null or repeated key."""
    keys = {"shoppers": "customer_id", "shops": "id", "sales_team": "id"}
    quality.assert_dimension_keys(quality.dimension_key_check({name: (dims[name], key) for name, key in keys.items()}))


# --- the whole run ------------------------------------------------------------


def run_sales_etl(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    jdbc_target: dict | None = None,
    check_keys: bool = True,
    register_views: bool = True,
) -> DataFrame:
    """Extract, clean, enrich, write the marts, compute and publish both reports.

    Outputs go below ``out`` under their own names.  The customer report is
    published to a database table when ``jdbc_target`` (``url``, ``table``,
    ``properties``) is given, and stored as Parquet beside the others in any
    case.  Each stored output is also registered as a temporary view under
    its name, so it can be queried with ``spark.sql``.  Returns one
    (table_name, row_count) row per stored output.
    """
    out = (out or scratch_path(spark, "sales_etl")).rstrip("/")
    raw = tables.read_raw_sales(spark, root)
    dims = _dims(spark, root)
    # Load every dimension in full first: an unreadable input fails the run here.
    loaded = {name: tables.read_table(spark, root, name) for name in DIMENSION_TABLES}
    quality.full_read_counts(loaded).collect()
    if check_keys:
        _check_keys(dims)

    paths = {name: f"{out}/{name}" for name in [
        "ingest_sales", "clean_sales", "rejected_sales", "enriched_sales",
        "customer_data_mart", "sales_team_data_mart", "customer_monthly_sales", "sales_incentives",
    ]}
    files.write_parquet(cleaning.ingest_sales(raw), paths["ingest_sales"])
    landed = spark.read.parquet(paths["ingest_sales"]).select(*names(RAW_SALES))
    valid, rejected = cleaning.split_sales(landed)
    files.write_parquet(valid, paths["clean_sales"])
    files.write_parquet(rejected, paths["rejected_sales"])

    clean = files.read_parquet(spark, paths["clean_sales"], CLEAN_SALES)
    files.write_parquet(
        star.enrich_sales(clean, dims["shoppers"], dims["shops"], dims["sales_team"]), paths["enriched_sales"]
    )
    enriched = files.read_parquet(spark, paths["enriched_sales"], ENRICHED_SALES)
    customer_mart = write_customer_mart(spark, marts.customer_mart(enriched), paths["customer_data_mart"])
    team_mart = write_sales_team_mart(spark, marts.sales_team_mart(enriched), paths["sales_team_data_mart"])

    monthly = reports.customer_monthly_sales(customer_mart)
    files.write_parquet(monthly, paths["customer_monthly_sales"])
    if jdbc_target:
        published = files.read_parquet(spark, paths["customer_monthly_sales"], CUSTOMER_MONTHLY_SALES)
        jdbc.write_jdbc_table(published, jdbc_target["url"], jdbc_target["table"], jdbc_target.get("properties", {}))
    files.write_parquet(reports.sales_incentives(team_mart), paths["sales_incentives"])

    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    if register_views:
        for name, df in stored.items():
            df.createOrReplaceTempView(name)
    return quality.row_counts(stored)


def publish_marts(spark: SparkSession, root: str, root_uri: str | None = None) -> DataFrame:
    """Write both marts and both reports below ``root_uri`` under fixed names."""
    _check_keys(_dims(spark, root))
    root_uri = (root_uri or scratch_path(spark, "lake")).rstrip("/")
    staged = scratch_path(spark, "enriched_sales")
    files.write_parquet(enriched_fact(spark, root), staged)
    enriched = files.read_parquet(spark, staged, ENRICHED_SALES)
    customer_mart = write_customer_mart(spark, marts.customer_mart(enriched), f"{root_uri}/customer_data_mart")
    team_mart = write_sales_team_mart(spark, marts.sales_team_mart(enriched), f"{root_uri}/sales_team_data_mart")
    files.write_parquet(reports.customer_monthly_sales(customer_mart), f"{root_uri}/customer_monthly_sales")
    files.write_parquet(reports.sales_incentives(team_mart), f"{root_uri}/sales_incentives")
    names_ = ["customer_data_mart", "sales_team_data_mart", "customer_monthly_sales", "sales_incentives"]
    return quality.row_counts({n: spark.read.parquet(f"{root_uri}/{n}") for n in names_})


# --- incremental refreshes ----------------------------------------------------


def _enrich(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    dims = _dims(spark, root)
    return star.enrich_sales(clean, dims["shoppers"], dims["shops"], dims["sales_team"])


def restate_late_months(
    spark: SparkSession, root: str, cutoff: dt.datetime = LATE_CUTOFF, path: str | None = None
) -> DataFrame:
    """Build the team mart from lines landed before ``cutoff``, then refresh it.

    Only the (sales_month, store_id) partitions that receive a late enriched
    line are written anew, each with its full content.  Stored files are never
    touched, so a stop midway loses nothing.
    """
    _check_keys(_dims(spark, root))
    path = path or scratch_path(spark, "sales_team_data_mart")
    clean = cleaning.clean_sales(tables.read_raw_sales(spark, root))
    early = clean.where(landed_before(cutoff))
    changes.write_table(marts.sales_team_mart(_enrich(spark, root, early)), path, marts.TEAM_MART_PARTITIONS)
    refresh_mart_partitions(spark, root, clean, clean.where(~landed_before(cutoff)), path)
    return changes.read_table(spark, path, SALES_TEAM_MART)


def refresh_mart_partitions(spark: SparkSession, root: str, all_clean: DataFrame, new_clean: DataFrame, path: str) -> None:
    """Replace the team-mart partitions that ``new_clean`` lines touch, from ``all_clean``."""
    lines = _lines_sharing(spark, root, all_clean, new_clean, "store_id")
    refreshed = marts.sales_team_mart(_enrich(spark, root, lines))
    changes.replace_partitions(refreshed, path, marts.TEAM_MART_PARTITIONS)


def compact_sales_mart(spark: SparkSession, path: str) -> DataFrame:
    """Merge the small files that repeated loads left in the team mart at ``path``.

    One row per month and store: files before and after, and the rows and sales read
    back afterwards.  No row is lost or repeated if the job stops midway.
    """
    work_dir(spark)
    counts = changes.merge_small_files(spark, path, SALES_TEAM_MART, marts.TEAM_MART_PARTITIONS)
    sums = changes.read_table(spark, path, SALES_TEAM_MART).groupBy(*marts.TEAM_MART_PARTITIONS).agg(
        F.count("*").alias("row_count"), F.sum("total_cost").cast(SUM_MONEY).alias("total_sales")
    )
    return counts.join(sums, marts.TEAM_MART_PARTITIONS)


def _lines_sharing(spark: SparkSession, root: str, all_clean: DataFrame, new_clean: DataFrame, key: str) -> DataFrame:
    """All lines with the ``key`` and month of a new line that the star join keeps; only these need the join."""
    touched = star.with_known_keys(new_clean, **_dims(spark, root)).select(key, month_label("sales_date").alias("month")).distinct()
    return all_clean.withColumn("month", month_label("sales_date")).join(touched, [key, "month"], "left_semi")


REPORT_KEY = ["customer_id", "sales_date_month"]


def customer_report_merge(
    spark: SparkSession, root: str, cutoff: dt.datetime = LATE_CUTOFF, path: str | None = None
) -> DataFrame:
    """Publish the customer report from early lines, then merge in late changes.

    Every customer-month that gains a late line is recomputed over all lines;
    its store-address rows are updated or inserted, other rows stay.  The
    report is stored by month, and only months holding a changed
    customer-month are written anew.
    """
    _check_keys(_dims(spark, root))
    path = path or scratch_path(spark, "customer_monthly_sales")
    clean = cleaning.clean_sales(tables.read_raw_sales(spark, root))
    dims = _dims(spark, root)
    early = star.enrich_months(star.add_up_months(clean.where(landed_before(cutoff))), **dims)
    changes.write_table(reports.customer_monthly_sales(marts.customer_mart(early)), path, ["sales_date_month"])
    late = star.add_up_months(clean.where(~landed_before(cutoff)))
    lines = _lines_sharing(spark, root, star.add_up_months(clean), late, "customer_id")
    staged = scratch_path(spark, "customer_months")
    files.write_parquet(reports.customer_monthly_sales(marts.customer_mart(star.enrich_months(lines, **dims))), staged)
    recomputed = files.read_parquet(spark, staged, CUSTOMER_MONTHLY_SALES)
    merge_report_rows(spark, path, recomputed, recomputed.select(*REPORT_KEY).distinct())
    return changes.read_table(spark, path, CUSTOMER_MONTHLY_SALES)


def merge_report_rows(spark: SparkSession, path: str, updates: DataFrame, changed_keys: DataFrame) -> None:
    """Merge ``updates`` into the month-partitioned report at ``path`` by customer-month."""
    current = changes.read_table(spark, path, CUSTOMER_MONTHLY_SALES)
    months = changed_keys.select("sales_date_month").distinct()
    kept = current.join(months, "sales_date_month", "left_semi").join(changed_keys, REPORT_KEY, "left_anti")
    merged = kept.select(*CUSTOMER_MONTHLY_SALES.names).unionByName(updates.select(*CUSTOMER_MONTHLY_SALES.names))
    changes.replace_partitions(merged, path, ["sales_date_month"])


# --- batch loading of landed files --------------------------------------------

LOADED_FILES = "_loaded_files"
CLEAN_DIR = "clean_sales"
REJECTED_DIR = "rejected_sales"


#: Lines that one Spark job loads, as far as whole batches allow. A stop repeats no more than these.
LINES_PER_LOAD = 20_000_000

LOG_COLUMNS = "source_file string, last_landed_at timestamp, batches int, batch int"


def _loaded(spark: SparkSession, target: str) -> DataFrame:
    """The files loaded so far; ``batch`` is the first batch of their load and ``batches`` how many it took."""
    try:
        return spark.read.schema(LOG_COLUMNS).parquet(f"{target}/{LOADED_FILES}")
    except Exception as err:  # no batch committed yet
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG_COLUMNS)
        raise


def pending_files(spark: SparkSession, raw: DataFrame, loaded: DataFrame, files_per_batch: int) -> DataFrame:
    """Landed files with lines that aren't loaded yet, numbered by ``batch`` from 0 in landing order."""
    times = raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.max("landed_at").alias("last_landed_at"), F.count("*").alias("lines")
    )
    done = loaded.groupBy("source_file").agg(F.max("last_landed_at").alias("loaded_to"))
    pending = times.join(done, "source_file", "left").where("loaded_to is null or last_landed_at > loaded_to")
    ordered = dense_index(pending.withColumn("landing", F.struct("landed_at", "source_file")), "landing", "at")
    return ordered.drop("landing").withColumn("batch", F.floor(F.col("at") / files_per_batch).cast("int"))


def load_landed_files(
    spark: SparkSession, raw: DataFrame, target: str, files_per_batch: int = 5000, max_batches: int | None = None
) -> int:
    """Load pending files in batches of ``files_per_batch``; returns the number of batches loaded.

    One job loads as many batches as hold about ``LINES_PER_LOAD`` lines, so the number
    of jobs follows the lines and not the files.  It writes the clean and quarantine rows
    into a directory named after its first batch (overwritten if a stopped run left one),
    then commits by recording its files and the time up to which their lines have landed.
    A rerun after a stop therefore redoes the uncommitted batches exactly once.  A file of
    which more lines landed since is pending again, and only these lines are loaded.
    """
    target = target.rstrip("/")
    work_dir(spark)
    loaded = _loaded(spark, target)
    start = loaded.agg(F.coalesce(F.max(F.col("batch") + F.coalesce("batches", F.lit(1))), F.lit(0))).first()[0]
    pending = pending_files(spark, raw, loaded, files_per_batch).checkpoint(eager=True)
    found, lines = pending.agg(F.coalesce(F.max("batch") + 1, F.lit(0)), F.sum("lines")).first()
    if not found:
        return 0
    end = found if max_batches is None else min(found, max_batches)
    step = max(LINES_PER_LOAD * found // lines, 1)
    for first in range(0, end, step):
        upto = min(first + step, end)
        batch_files = pending.where((F.col("batch") >= first) & (F.col("batch") < upto))
        _load_files(spark, raw, batch_files, target, start + first, upto - first)
    return end


def _load_files(spark: SparkSession, raw: DataFrame, batch_files: DataFrame, target: str, batch: int, batches: int) -> None:
    """Load and commit the batches from number ``batch`` on, which ``batch_files`` lists."""
    first, last = batch_files.agg(F.min(F.coalesce("loaded_to", "landed_at")), F.max("last_landed_at")).first()
    # Lines are stored in landing order, so this range lets the scan skip row
    # groups by their statistics; the file list then picks the batches exactly.
    # A day of margin on each side absorbs any time-zone round trip.
    margin = dt.timedelta(days=1)
    in_range = raw.where((F.col("landed_at") >= F.lit(first - margin)) & (F.col("landed_at") <= F.lit(last + margin)))
    wanted = batch_files.select("source_file", "loaded_to", "last_landed_at")
    lines = in_range.join(wanted, "source_file").where("landed_at <= last_landed_at and (loaded_to is null or landed_at > loaded_to)")
    valid, rejected = cleaning.split_sales(lines.select(*names(RAW_SALES)))
    files.write_parquet(valid, f"{target}/{CLEAN_DIR}/batch={batch}")
    files.write_parquet(rejected, f"{target}/{REJECTED_DIR}/batch={batch}")
    commit = batch_files.select("source_file", "last_landed_at", F.lit(batches).alias("batches"))
    files.write_parquet(commit.coalesce(1), f"{target}/{LOADED_FILES}/batch={batch}")


def loaded_clean_sales(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLEAN_SALES).parquet(f"{target.rstrip('/')}/{CLEAN_DIR}").select(*CLEAN_SALES.names)


def loaded_rejected_sales(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.parquet(f"{target.rstrip('/')}/{REJECTED_DIR}")
    return df.select(*REJECTED_SCHEMA_COLUMNS)


def incremental_sales_load(
    spark: SparkSession, root: str, target: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Load every landed file into the clean fact in batches; return the fact."""
    work_dir_target = target or scratch_path(spark, "incremental_load")
    raw = tables.read_raw_sales(spark, root)
    load_landed_files(spark, raw, work_dir_target, files_per_batch)
    return loaded_clean_sales(spark, work_dir_target)


# --- product catalogue --------------------------------------------------------

def write_catalogue(products: DataFrame, path: str) -> None:
    """Store the catalogue as the first version of the table at ``path``, replacing what is there."""
    rows = products.select(*catalog.CATALOGUE_COLUMNS, F.lit(False).alias("deleted"), F.lit(0).alias("version"))
    rows.write.mode("overwrite").partitionBy("version").parquet(path)


def _latest_rows(spark: SparkSession, path: str) -> DataFrame:
    """Each product's newest row, deleted ones included."""
    stored = spark.read.parquet(path)
    newest = F.max_by(F.struct(*(c for c in stored.columns if c != "product_id")), "version").alias("row")
    return stored.groupBy("product_id").agg(newest).select("product_id", "row.*")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    latest = _latest_rows(spark, path).where("not deleted")
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTS.fields])


def merge_catalogue(spark: SparkSession, path: str, staging: DataFrame) -> None:
    """Apply the change log to the stored catalogue by adding a version with the products it changes.

    Stored files are never touched, so a stop midway loses nothing: what was added is
    right, and the next run adds the rest.  Changes that are in the catalogue already add
    nothing.  ``write_catalogue`` of what ``read_catalogue`` returns, to a new path, brings
    many versions back to one.
    """
    latest = _latest_rows(spark, path)
    current = latest.where("not deleted").join(staging.select("product_id").distinct(), "product_id", "left_semi")
    current = current.select(*catalog.CATALOGUE_COLUMNS)
    merged = catalog.merge_product_changes(current, staging)
    changed = merged.exceptAll(current).withColumn("deleted", F.lit(False))
    gone = current.join(merged.select("product_id"), "product_id", "left_anti").withColumn("deleted", F.lit(True))
    work_dir(spark)
    added = changed.unionByName(gone).checkpoint()
    if not added.isEmpty():
        version = spark.read.parquet(path).agg(F.max("version")).first()[0] + 1
        added.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)


def product_staging_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the catalogue, merge the staging change log into it, return the result."""
    path = path or scratch_path(spark, "products")
    write_catalogue(tables.read_products(spark, root), path)
    merge_catalogue(spark, path, tables.read_product_staging(spark, root))
    return read_catalogue(spark, path)


def generate_sales_job(spark: SparkSession, root: str, n: int = 50, seed: int = 42) -> DataFrame:
    """``n`` synthetic sale lines drawn from the real customers, rosters and catalogue."""
    roster = store_roster(enriched_fact(spark, root))
    return generate_sales(
        spark, tables.read_shoppers(spark, root), roster, tables.read_products(spark, root), n=n, seed=seed
    )

