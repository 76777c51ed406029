import pytest

from tillwise.operators import reports
from tillwise.plans import analytics, etl, star

# Lazy jobs whose plans are checked; jobs that write files or train a model
# run actions while they are built and are covered elsewhere.
LAZY_JOBS = [
    star.ingest_sales_job,
    star.conform_sales_job,
    star.clean_sales_job,
    star.rejected_sales_job,
    star.preview_sales_job,
    star.sales_with_customer_job,
    star.sales_with_store_job,
    star.enriched_sales_job,
    star.customer_monthly_sales_job,
    star.customer_billing_job,
    star.salesperson_monthly_sales_job,
    star.salesperson_rank_job,
    star.sales_incentives_job,
    star.top_salespeople_job,
    star.store_monthly_trend_job,
    star.sales_team_growth_job,
    star.business_summary_job,
    star.seller_incentive_history_job,
    star.store_daily_rollup_job,
    analytics.customer_purchase_summary_job,
    analytics.repeat_customer_rate_job,
    analytics.infrequent_buyers_job,
    analytics.retention_offers_job,
    analytics.store_roster_job,
    analytics.store_month_scorecard_job,
    analytics.approx_active_customers_job,
    analytics.approx_bill_value_quantiles_job,
    analytics.orphan_sales_job,
    analytics.duplicate_lines_job,
    analytics.amount_mismatches_job,
    analytics.unmatched_product_names_job,
    analytics.landing_file_audit_job,
    analytics.late_restatements_job,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_pair_joins_or_sorting_aggregates(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    found = [name for name in FORBIDDEN if name in plan]
    assert not found, f"{job.__name__}: {found}"


def test_report_scans_read_only_needed_columns(spark, small):
    report = reports.sales_incentives(star.team_mart_rows(spark, small))
    plan = report._jdf.queryExecution().executedPlan().toString()
    sales_scan = [line for line in plan.split("\n") if "ReadSchema: struct<customer_id:string" in line]
    assert sales_scan and all("bill_no" not in line and "source_file" not in line for line in sales_scan)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_counted_after_lines_are_dealt_to_tasks(spark, small):
    plan = _plan(analytics.duplicate_lines_job(spark, small))
    assert "HashAggregate" not in plan.split("Exchange", 1)[1]


def _adds_up_before_joining(plan):
    return "HashAggregate" in plan.rsplit("Join ", 1)[1]


@pytest.mark.parametrize("job", [star.customer_monthly_sales_job, star.customer_billing_job], ids=lambda j: j.__name__)
def test_customer_reports_add_lines_up_before_the_join(spark, small, job):
    assert _adds_up_before_joining(_plan(job(spark, small)))


def test_report_merge_adds_lines_up_before_the_join(spark, small, monkeypatch):
    report, plans = reports.customer_monthly_sales, []
    monkeypatch.setattr(etl.reports, "customer_monthly_sales", lambda mart: plans.append(_plan(mart)) or report(mart))
    etl.customer_report_merge(spark, small)
    assert len(plans) == 2 and all(_adds_up_before_joining(plan) for plan in plans)
