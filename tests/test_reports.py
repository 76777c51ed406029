from decimal import Decimal

from tests.builders import golden_dimensions, golden_raw_sales
from tests.oracle import assert_same_rows, duck
from tillwise.operators import cleaning, marts, reports, star
from tillwise.plans import star as jobs
from tillwise.plans import star_sql
from tillwise.sources import tables


def _marts(spark):
    shoppers, shops, team = golden_dimensions(spark)
    clean = cleaning.clean_sales(golden_raw_sales(spark))
    enriched = star.enrich_sales(clean, shoppers, shops, team)
    return marts.customer_mart(enriched), marts.sales_team_mart(enriched)


def test_customer_monthly_sales_repeats_full_total_per_address(spark):
    customer_mart, _ = _marts(spark)
    got = {
        (r.customer_id, r.store_address, r.sales_date_month): (r.full_name, r.total_sales)
        for r in reports.customer_monthly_sales(customer_mart).collect()
    }
    assert got[(1, "North St", "2024-03")] == ("Ana Roy", Decimal("214.50"))
    assert got[(1, "South St", "2024-03")] == ("Ana Roy", Decimal("214.50"))
    assert got[(1, "South St", "2024-06")] == ("Ana Roy", Decimal("-50.00"))
    assert got[(2, "North St", "2024-03")] == (None, Decimal("200.00"))
    assert (99, "North St", "2024-04") not in got


def test_incentives_pay_tied_and_negative_leaders(spark):
    _, team_mart = _marts(spark)
    got = {
        (r.store_id, r.sales_person_id, r.sales_month): (r.full_name, r.total_sales, r.incentive)
        for r in reports.sales_incentives(team_mart).collect()
    }
    assert got[(10, 1, "2024-03")] == ("Eva Kim", Decimal("200.00"), Decimal("2.00"))
    assert got[(10, 2, "2024-03")] == ("Flo", Decimal("200.00"), Decimal("2.00"))
    assert got[(20, 3, "2024-03")] == ("Gus Orr", Decimal("14.50"), Decimal("0.15"))
    assert got[(20, 4, "2024-03")] == ("Hal Poe", Decimal("10.00"), Decimal("0.00"))
    assert got[(20, 3, "2024-06")] == ("Gus Orr", Decimal("-50.00"), Decimal("-0.50"))
    assert (10, 2, "2024-04") not in got


def test_every_store_month_has_a_leader_and_totals_add_up(spark, small):
    team = jobs.team_mart_rows(spark, small)
    ranked = reports.salesperson_rank(team)
    assert ranked.where("sales_rank = 1").select("store_id", "sales_month").distinct().count() == (
        ranked.select("store_id", "sales_month").distinct().count()
    )
    total = team.agg({"total_cost": "sum"}).first()[0]
    assert reports.salesperson_monthly_sales(team).agg({"total_sales": "sum"}).first()[0] == total
    assert reports.business_summary(reports.sales_incentives(team)).first().total_sales == total


def test_top_salespeople_keeps_boundary_ties(spark):
    # Made-up sellers and totals for the test.
    rows = [(1, 1, "A", "a", "2024-01", Decimal("5.00")), (1, 2, "B", "b", "2024-01", Decimal("5.00")),
            (1, 3, "C", None, "2024-01", Decimal("9.00")), (1, 4, "D", "d", "2024-01", Decimal("1.00"))]
    mart = spark.createDataFrame(rows, "store_id long, sales_person_id long, sales_first_name string, "
                                 "sales_last_name string, sales_month string, total_cost decimal(18,2)")
    got = sorted((r.sales_person_id, r.full_name, r.sales_rank) for r in reports.top_salespeople(mart, k=2).collect())
    assert got == [(1, "A a", 2), (2, "B b", 2), (3, "C", 1)]


def test_trend_compares_with_the_calendar_month_before(spark):
    rows = [(1, "2023-12", Decimal("10.00")), (1, "2024-01", Decimal("15.00")), (1, "2024-03", Decimal("5.00")),
            (2, "2024-01", Decimal("0.00")), (2, "2024-02", Decimal("3.00"))]
    mart = spark.createDataFrame(rows, "store_id long, sales_month string, total_cost decimal(18,2)")
    got = {(r.store_id, r.sales_month): (r.previous_sales, r.growth) for r in reports.store_monthly_trend(mart).collect()}
    assert got[(1, "2024-01")] == (Decimal("10.00"), 0.5)
    assert got[(1, "2024-03")] == (None, None)
    assert got[(2, "2024-02")] == (Decimal("0.00"), None)


def test_reports_match_reference_sql(spark, odd):
    con = duck(odd)
    for job, sql in [
        (jobs.customer_monthly_sales_job, star_sql.CUSTOMER_MONTHLY_SALES_SQL),
        (jobs.customer_billing_job, star_sql.CUSTOMER_BILLING_SQL),
        (jobs.salesperson_monthly_sales_job, star_sql.SALESPERSON_MONTHLY_SALES_SQL),
        (jobs.salesperson_rank_job, star_sql.SALESPERSON_RANK_SQL),
        (jobs.sales_incentives_job, star_sql.SALES_INCENTIVES_SQL),
        (jobs.top_salespeople_job, star_sql.TOP_SALESPEOPLE_SQL),
        (jobs.store_monthly_trend_job, star_sql.STORE_MONTHLY_TREND_SQL),
        (jobs.sales_team_growth_job, star_sql.SALES_TEAM_GROWTH_SQL),
        (jobs.business_summary_job, star_sql.BUSINESS_SUMMARY_SQL),
        (jobs.seller_incentive_history_job, star_sql.SELLER_INCENTIVE_HISTORY_SQL),
        (jobs.store_daily_rollup_job, star_sql.STORE_DAILY_ROLLUP_SQL),
    ]:
        assert_same_rows(job(spark, odd), con, sql)


def test_star_join_matches_reference_sql(spark, odd):
    con = duck(odd)
    for job, sql in [
        (jobs.sales_with_customer_job, star_sql.SALES_WITH_CUSTOMER_SQL),
        (jobs.sales_with_store_job, star_sql.SALES_WITH_STORE_SQL),
        (jobs.enriched_sales_job, star_sql.ENRICHED_SALES_SQL),
        (jobs.customer_data_mart_job, star_sql.CUSTOMER_DATA_MART_SQL),
        (jobs.sales_team_data_mart_job, star_sql.SALES_TEAM_DATA_MART_SQL),
    ]:
        assert_same_rows(job(spark, odd), con, sql)
    assert_same_rows(jobs.preview_sales_job(spark, odd), con, star_sql.PREVIEW_SALES_SQL, ordered=True)


def test_star_join_broadcasts_small_dimensions_and_has_no_cartesian_product(spark, small):
    plan = jobs.enriched_sales_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_large_dimension_falls_back_to_a_shuffle_join(spark, small):
    clean = jobs.clean_fact(spark, small)
    joined = star.sales_with_customer(clean, tables.read_shoppers(spark, small))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan


def test_shuffled_star_join_scans_the_fact_once_and_equals_sql(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = star.sales_with_customer(jobs.clean_fact(spark, odd), tables.read_shoppers(spark, odd))
        plan = joined._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("pos_sales.parquet") == 1
        assert_same_rows(joined, duck(odd), star_sql.SALES_WITH_CUSTOMER_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_added_up_months_give_the_same_customer_reports_with_repeated_keys(spark):
    shoppers, shops, team = golden_dimensions(spark)
    dims = shoppers.union(shoppers.where("customer_id = 1")), shops, team.union(team.where("id = 3"))
    clean = cleaning.clean_sales(golden_raw_sales(spark))
    lines = marts.customer_mart(star.enrich_sales(clean, *dims))
    months = marts.customer_mart(star.enrich_months(star.add_up_months(clean), *dims))
    assert months.count() < lines.count()
    for report in (reports.customer_billing, reports.customer_monthly_sales):
        assert report(months).schema == report(lines).schema
        assert sorted(map(str, report(months).collect())) == sorted(map(str, report(lines).collect()))
