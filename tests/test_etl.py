import datetime as dt
import os
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import golden_raw_sales
from tests.oracle import assert_same_rows, duck
from tillwise.operators import cleaning
from tillwise.plans import analytics, etl, etl_sql, star_sql
from tillwise.schemas import PRODUCT_STAGING, PRODUCTS, RAW_SALES, SOURCE_TABLES
from tillwise.sources import tables


def test_two_runs_leave_the_same_outputs(spark, small, tmp_out):
    con = duck(small)
    first = etl.run_sales_etl(spark, small, out=tmp_out)
    assert_same_rows(first, con, etl_sql.RUN_SALES_ETL_SQL)
    second = etl.run_sales_etl(spark, small, out=tmp_out)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_publish_marts_under_fixed_names(spark, small, tmp_out):
    con = duck(small)
    assert_same_rows(etl.publish_marts(spark, small, tmp_out), con, etl_sql.PUBLISH_MARTS_SQL)
    assert sorted(os.listdir(tmp_out)) == [
        "customer_data_mart", "customer_monthly_sales", "sales_incentives", "sales_team_data_mart"
    ]


def test_report_merge_equals_a_full_recompute(spark, small, tmp_out):
    con = duck(small)
    merged = etl.customer_report_merge(spark, small, path=os.path.join(tmp_out, "report"))
    assert_same_rows(merged, con, star_sql.CUSTOMER_MONTHLY_SALES_SQL)


def test_incremental_load_resumes_without_losing_or_repeating_files(spark, small, tmp_out):
    con = duck(small)
    raw = tables.read_raw_sales(spark, small)
    assert etl.load_landed_files(spark, raw, tmp_out, files_per_batch=300, max_batches=2) == 2
    # A stopped batch: data written, files not yet recorded.
    valid, _ = cleaning.split_sales(raw.limit(5))
    valid.write.mode("overwrite").parquet(os.path.join(tmp_out, "clean_sales", "batch=2"))
    etl.load_landed_files(spark, raw, tmp_out, files_per_batch=300)
    assert etl.load_landed_files(spark, raw, tmp_out, files_per_batch=300) == 0
    assert_same_rows(etl.loaded_clean_sales(spark, tmp_out), con, etl_sql.INCREMENTAL_SALES_LOAD_SQL)
    assert_same_rows(etl.loaded_rejected_sales(spark, tmp_out), con, star_sql.REJECTED_SALES_SQL)


def test_catalogue_merge_in_place_is_idempotent(spark, small, tmp_out):
    con = duck(small)
    path = os.path.join(tmp_out, "products")
    assert_same_rows(etl.product_staging_upsert(spark, small, path), con, etl_sql.PRODUCT_STAGING_UPSERT_SQL)
    etl.merge_catalogue(spark, path, tables.read_product_staging(spark, small))
    assert_same_rows(etl.read_catalogue(spark, path), con, etl_sql.PRODUCT_STAGING_UPSERT_SQL)


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_catalogue_merge_adds_changed_products_only(spark, tmp_out):
    path = os.path.join(tmp_out, "products")
    at = lambda day: dt.datetime(2024, 1, day)
    # Made-up products and changes.
    etl.write_catalogue(spark.createDataFrame([(k, f"p{k}", None, Decimal(k), at(1)) for k in range(1, 5)], PRODUCTS), path)
    before = _files(path)
    changes = [(1, None, None, Decimal("9.00"), "update", 1, at(2)), (2, None, None, None, "delete", 2, at(2)), (7, None, None, None, "delete", 3, at(2))]
    staging = spark.createDataFrame(changes, PRODUCT_STAGING)
    for _ in range(2):  # the second time nothing is left to do
        etl.merge_catalogue(spark, path, staging)
        assert before.items() <= _files(path).items()
        added = spark.read.parquet(path).where("version > 0").select("product_id", "deleted", "version").collect()
        assert sorted(map(tuple, added)) == [(1, False, 1), (2, True, 1)]
    again = spark.createDataFrame([(2, "back", None, None, "insert", 4, at(3))], PRODUCT_STAGING)
    etl.merge_catalogue(spark, path, again)
    found = sorted((r.product_id, r.product_name, r.price) for r in etl.read_catalogue(spark, path).collect())
    assert found == [(1, "p1", Decimal("9.00")), (2, "back", None), (3, "p3", Decimal("3.00")), (4, "p4", Decimal("4.00"))]


def test_late_cutoff_ignores_session_time_zone(spark):
    from pyspark.sql import Row

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        utc = dt.timezone.utc
        after = dt.datetime(2024, 10, 1, 3, 0, tzinfo=utc)
        before = dt.datetime(2024, 9, 30, 23, 0, tzinfo=utc)
        df = spark.createDataFrame([Row(landed_at=after), Row(landed_at=before)])
        got = [r.landed_at for r in df.where(etl.landed_before(etl.LATE_CUTOFF)).collect()]
        assert len(got) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_outputs_are_queryable_with_sql_after_a_run(spark, small, tmp_out):
    counts = {r.table_name: r.row_count for r in etl.run_sales_etl(spark, small, out=tmp_out).collect()}
    got = spark.sql("SELECT count(*) AS n FROM sales_incentives WHERE incentive > 0").first().n
    assert 0 < got <= counts["sales_incentives"]


def test_a_file_that_lands_in_two_parts_loses_no_line(spark, tmp_out):
    """Made-up landing: every file arrives half now, half five days later."""
    raw = golden_raw_sales(spark).drop("source_file", "landed_at")
    parts = [
        raw.withColumns({"source_file": F.lit(f"file{k}"), "landed_at": F.lit(dt.datetime(2024, 1, 1 + k + later))})
        for k in range(2)
        for later in (0, 5)
    ]
    landed = reduce(DataFrame.unionByName, parts).select(*RAW_SALES.names)
    etl.load_landed_files(spark, landed, tmp_out, files_per_batch=1)
    loaded = etl.loaded_clean_sales(spark, tmp_out).count() + etl.loaded_rejected_sales(spark, tmp_out).count()
    assert loaded == landed.count() > 0


def test_lines_that_land_after_their_file_was_loaded_are_added(spark, tmp_out):
    """Made-up landing: one file grows twice, another stays as it is."""
    raw = golden_raw_sales(spark).drop("source_file", "landed_at")
    part = lambda name, day: raw.withColumns({"source_file": F.lit(name), "landed_at": F.lit(dt.datetime(2024, 1, day))}).select(*RAW_SALES.names)
    landed = part("file1", 1).union(part("file2", 2))
    for day, batches in ((None, 1), (9, 1), (9, 0), (20, 1)):
        if batches and day:
            landed = landed.union(part("file1", day))
        assert etl.load_landed_files(spark, landed, tmp_out) == batches
        loaded = etl.loaded_clean_sales(spark, tmp_out)
        assert loaded.exceptAll(cleaning.clean_sales(landed)).isEmpty() and cleaning.clean_sales(landed).exceptAll(loaded).isEmpty()


def test_small_files_are_loaded_by_few_jobs(spark, small, tmp_out, monkeypatch):
    """The number of jobs follows the lines, however many batches the files make."""
    raw = tables.read_raw_sales(spark, small)
    landed = raw.select("source_file").distinct().count()
    folders = lambda: sorted(int(d.split("=")[1]) for d in os.listdir(os.path.join(tmp_out, "clean_sales")) if "=" in d)
    assert etl.load_landed_files(spark, raw, tmp_out, files_per_batch=1, max_batches=30) == 30
    assert folders() == [0]
    monkeypatch.setattr(etl, "LINES_PER_LOAD", raw.count() // 2)
    assert etl.load_landed_files(spark, raw, tmp_out, files_per_batch=1) == landed - 30
    assert folders()[:2] == [0, 30] and 3 <= len(folders()) <= 4
    assert_same_rows(etl.loaded_clean_sales(spark, tmp_out), duck(small), etl_sql.INCREMENTAL_SALES_LOAD_SQL)


@pytest.mark.parametrize("fault", ["type", "column", "table"])
def test_unreadable_dimensions_fail(spark, small, tmp_out, fault):
    for name in SOURCE_TABLES:
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(tmp_out, f"{name}.parquet"))
    products = spark.read.parquet(os.path.join(small, "products.parquet"))
    os.unlink(os.path.join(tmp_out, "products.parquet"))
    if fault != "table":
        broken = products.withColumn("price", F.col("price").cast("string")) if fault == "type" else products.drop("price")
        broken.write.parquet(os.path.join(tmp_out, "products.parquet"))
    for job in (analytics.load_dimensions_job, etl.run_sales_etl):
        with pytest.raises((ValueError, AnalysisException)):
            job(spark, tmp_out).collect()
