import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import golden_dimensions, golden_raw_sales, money
from tests.oracle import assert_same_rows, duck
from tillwise.plans import analytics_sql, star_sql
from tillwise.sources import tables
from tillwise.streaming import jobs
from tillwise.streaming.sinks import write_batch
from tillwise.streaming.streaming_sql import STORE_DAILY_ROLLUP_SQL, STORE_DAILY_SALES_SQL


def _land(spark, root, landing, months):
    raw = tables.read_raw_sales(spark, root)
    month = F.date_format("landed_at", "yyyy-MM")
    for m in months:
        raw.where(month == m).repartition(2, "source_file").write.mode("overwrite").parquet(f"{landing}/landed={m}")


def _months(spark, root):
    raw = tables.read_raw_sales(spark, root)
    return [r[0] for r in raw.select(F.date_format("landed_at", "yyyy-MM")).distinct().orderBy(1).collect()]


def _drain_in_two_parts(spark, root, base, start):
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    months = _months(spark, root)
    half = len(months) // 2
    for part in (months[:half], months[half:]):
        _land(spark, root, landing, part)
        jobs.run(start(landing, out, checkpoint))
    # A restart with nothing new must change nothing.
    jobs.run(start(landing, out, checkpoint))
    return out


def test_stream_cleaning_restarts_exactly_once(spark, small, tmp_out):
    con = duck(small)
    out = _drain_in_two_parts(
        spark, small, tmp_out, lambda landing, out, ck: jobs.start_clean_sales(spark, landing, out, ck, 4)
    )
    assert_same_rows(jobs.streamed_clean_sales(spark, out), con, star_sql.CLEAN_SALES_SQL)
    assert_same_rows(jobs.streamed_rejected_sales(spark, out), con, star_sql.REJECTED_SALES_SQL)


def test_running_store_days_include_late_files(spark, small, tmp_out):
    con = duck(small)
    out = _drain_in_two_parts(
        spark, small, tmp_out, lambda landing, out, ck: jobs.start_store_daily_sales(spark, landing, out, ck, 4)
    )
    assert_same_rows(jobs.store_daily_sales(spark, out), con, STORE_DAILY_SALES_SQL)


def test_running_rollup_merges_old_batches(spark, small, tmp_out):
    dims = (tables.read_shoppers(spark, small), tables.read_shops(spark, small), tables.read_sales_team(spark, small))
    out = _drain_in_two_parts(
        spark, small, tmp_out, lambda landing, out, ck: jobs.start_store_daily_rollup(spark, landing, *dims, out, ck, 8, merge_every=3)
    )
    found = jobs.store_daily_rollup(spark, out, merge_every=3)
    assert_same_rows(found, duck(small), STORE_DAILY_ROLLUP_SQL)
    last = max(int(folder.split("=")[1]) for folder in os.listdir(out) if "=" in folder)
    read = jobs._unmerged(spark, out, 3).select("_batch").distinct()
    assert last > 5 and {r._batch for r in read.collect()} <= set(range(last // 3 * 3, last + 1))


def test_live_reports_equal_batch_reports(spark, small, tmp_out):
    con = duck(small)
    dims = (tables.read_shoppers(spark, small), tables.read_shops(spark, small), tables.read_sales_team(spark, small))
    out = _drain_in_two_parts(
        spark, small, os.path.join(tmp_out, "leaders"),
        lambda landing, out, ck: jobs.start_incentive_leaders(spark, landing, *dims, out, ck, 4),
    )
    assert_same_rows(jobs.incentive_leaders(spark, out), con, star_sql.SALES_INCENTIVES_SQL)
    out = _drain_in_two_parts(
        spark, small, os.path.join(tmp_out, "customers"),
        lambda landing, out, ck: jobs.start_customer_monthly_sales(spark, landing, *dims, out, ck, 4),
    )
    assert_same_rows(jobs.customer_monthly_sales(spark, out), con, star_sql.CUSTOMER_MONTHLY_SALES_SQL)


def test_streamed_landing_audit_equals_batch_audit(spark, small, tmp_out):
    con = duck(small)
    out = _drain_in_two_parts(
        spark, small, tmp_out, lambda landing, out, ck: jobs.start_landing_audit(spark, landing, out, ck, 1)
    )
    assert_same_rows(jobs.landing_audit(spark, out), con, analytics_sql.LANDING_FILE_AUDIT_SQL)


def test_batch_stopped_after_a_partial_write_is_replayed(spark, tmp_out, monkeypatch):
    dims, raw = golden_dimensions(spark), golden_raw_sales(spark)
    landing, out, checkpoint = f"{tmp_out}/landing", f"{tmp_out}/out", f"{tmp_out}/checkpoint"

    def drain():
        jobs.run(jobs.start_incentive_leaders(spark, landing, *dims, out, checkpoint))

    def stopped(df, batch_id, path):
        write_batch(df.limit(1), batch_id, path)
        raise RuntimeError("stopped midway")

    raw.where("sales_person_id = '1'").coalesce(1).write.parquet(f"{landing}/first")
    drain()
    raw.where("not sales_person_id <=> '1'").coalesce(1).write.parquet(f"{landing}/second")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", stopped)
        with pytest.raises(StreamingQueryException):
            drain()
    drain()
    drain()

    got = sorted(
        (r.store_id, r.sales_person_id, r.sales_month, r.full_name, r.total_sales, r.incentive)
        for r in jobs.incentive_leaders(spark, out).collect()
    )
    assert got == [
        (10, 1, "2024-03", "Eva Kim", money("200.00"), money("2.00")),
        (10, 1, "2024-04", "Eva Kim", money("50.00"), money("0.50")),
        (10, 2, "2024-03", "Flo", money("200.00"), money("2.00")),
        (20, 3, "2024-03", "Gus Orr", money("14.50"), money("0.15")),
        (20, 3, "2024-06", "Gus Orr", money("-50.00"), money("-0.50")),
        (20, 4, "2024-03", "Hal Poe", money("10.00"), money("0.00")),
    ]
