from tests.oracle import assert_same_rows, duck
from tillwise.plans import analytics as jobs
from tillwise.plans import analytics_sql as sql


def test_analytics_match_reference_sql(spark, odd):
    con = duck(odd)
    for name in [
        "customer_purchase_summary",
        "repeat_customer_rate",
        "infrequent_buyers",
        "retention_offers",
        "store_roster",
        "store_month_scorecard",
        "dimension_key_check",
        "orphan_sales",
        "duplicate_lines",
        "amount_mismatches",
        "unmatched_product_names",
        "table_counts",
        "load_dimensions",
        "landing_file_audit",
        "late_restatements",
    ]:
        assert_same_rows(getattr(jobs, f"{name}_job")(spark, odd), con, getattr(sql, f"{name.upper()}_SQL"))


def test_clean_lines_equal_enriched_plus_orphans(spark, odd):
    from tillwise.plans import star

    orphans = jobs.orphan_sales_job(spark, odd).agg({"line_count": "sum"}).first()[0] or 0
    assert star.clean_fact(spark, odd).count() == star.enriched_fact(spark, odd).count() + orphans


def test_every_infrequent_buyer_gets_one_offer(spark, small):
    offers = jobs.retention_offers_job(spark, small)
    assert offers.count() == jobs.infrequent_buyers_job(spark, small).count()
    assert offers.where("offer IS NULL OR discount_pct IS NULL").count() == 0
