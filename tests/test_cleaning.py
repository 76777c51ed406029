import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import raw_line, raw_sales
from tests.oracle import assert_same_rows, duck
from tillwise.operators import cleaning
from tillwise.plans import star, star_sql


# The raw field values below are made up for the tests, including the
# deliberately malformed keys, dates and amounts.


def _clean_one(spark, **changes):
    df = raw_sales(spark, [raw_line(**changes)])
    valid, rejected = cleaning.split_sales(df)
    return valid.collect(), rejected.collect()


def test_padded_upper_case_product_is_valid_and_lower_cased(spark):
    valid, rejected = _clean_one(spark, product="  RICE ")
    assert not rejected and valid[0].product_name == "rice"


def test_missing_total_is_filled_from_price_times_quantity(spark):
    valid, _ = _clean_one(spark, total="")
    assert valid[0].total_cost == Decimal("100.00")


def test_malformed_key_is_bad_key(spark):
    _, rejected = _clean_one(spark, customer="abc")
    assert rejected[0].reject_reason == "bad_key"


def test_dates_must_be_exact_iso_calendar_days(spark):
    for text in ["2024-02-30", "05/03/2024", "2024-3-5", "2024-03-05 00:00:00"]:
        _, rejected = _clean_one(spark, date=text)
        assert rejected[0].reject_reason == "bad_date", text
    valid, _ = _clean_one(spark, date=" 2024-02-29 ")
    assert valid[0].sales_date == dt.date(2024, 2, 29)


def test_no_amount_is_bad_amount(spark):
    _, rejected = _clean_one(spark, quantity="", total="")
    assert rejected[0].reject_reason == "bad_amount"


def test_first_failing_rule_wins(spark):
    _, rejected = _clean_one(spark, store="", date="")
    assert rejected[0].reject_reason == "bad_key"


def test_amount_text_rounds_half_up_and_rejects_non_plain_numbers(spark):
    valid, _ = _clean_one(spark, price="151.20000000000002", total="0.125")
    assert valid[0].price == Decimal("151.20") and valid[0].total_cost == Decimal("0.13")
    valid, _ = _clean_one(spark, price="1e3", total="-0.125")
    assert valid[0].price is None and valid[0].total_cost == Decimal("-0.13")


def test_keys_out_of_64_bit_range_are_bad_keys(spark):
    _, rejected = _clean_one(spark, customer="99999999999999999999")
    assert rejected[0].reject_reason == "bad_key"
    valid, _ = _clean_one(spark, customer=" -007 ")
    assert valid[0].customer_id == -7


def test_rejected_rows_keep_raw_text(spark):
    _, rejected = _clean_one(spark, customer=" N/A ", product="  Odd ")
    assert rejected[0].customer_id == " N/A " and rejected[0].product_name == "  Odd "


def test_every_raw_line_lands_once(spark, odd):
    raw = star.raw_sales(spark, odd)
    valid, rejected = cleaning.split_sales(raw)
    assert valid.count() + rejected.count() == raw.count()


def test_conform_keeps_every_row(spark, odd):
    assert star.conform_sales_job(spark, odd).count() == star.raw_sales(spark, odd).count()


def test_duplicates_and_refunds_are_kept(spark):
    rows = [raw_line(), raw_line(), raw_line(quantity="-1", total="-50.00")]
    valid = cleaning.clean_sales(raw_sales(spark, rows))
    assert valid.count() == 3
    assert valid.agg(F.sum("total_cost")).first()[0] == Decimal("150.00")


def test_cleaning_matches_reference_sql(spark, odd):
    con = duck(odd)
    assert_same_rows(star.clean_sales_job(spark, odd), con, star_sql.CLEAN_SALES_SQL)
    assert_same_rows(star.rejected_sales_job(spark, odd), con, star_sql.REJECTED_SALES_SQL)
    assert_same_rows(star.conform_sales_job(spark, odd), con, star_sql.CONFORM_SALES_SQL)
    assert_same_rows(star.ingest_sales_job(spark, odd), con, star_sql.INGEST_SALES_SQL)


def test_ingest_unions_sources_by_name(spark):
    a = raw_sales(spark, [raw_line(source="landing/pos/x.csv")])
    b = raw_sales(spark, [raw_line(source="landing/erp/y.json")]).select(*reversed(a.columns))
    c = raw_sales(spark, [raw_line(source="Landing/pos/z.csv")])
    got = sorted(r.source_system for r in cleaning.ingest_sales(a, b, c).collect())
    assert got == ["erp", "other", "pos"]


def test_cleaning_plan_stays_in_the_jvm(spark, small):
    plan = star.clean_fact(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_landing_sources_in_several_formats_ingest_to_the_same_lines(spark, small, tmp_out):
    from pyspark.sql import functions as F

    from tests.oracle import rows_of_spark
    from tillwise.sources import files
    from tillwise.sources.landing import read_landing

    raw = star.raw_sales(spark, small)
    pos = raw.where(F.col("source_file").startswith("landing/pos/"))
    erp = raw.where(~F.col("source_file").startswith("landing/pos/"))
    files.write_csv(pos, f"{tmp_out}/pos")
    erp.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{tmp_out}/erp")
    ingested = cleaning.ingest_sales(read_landing(spark, f"{tmp_out}/pos", "csv"), read_landing(spark, f"{tmp_out}/erp", "json"))
    assert rows_of_spark(ingested.drop("source_system")) == rows_of_spark(raw)
