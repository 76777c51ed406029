"""Reports over made-up sale lines, with results worked out by hand."""

import pytest

from tests.builders import golden_dimensions, golden_raw_sales, raw_sales
from tillwise.operators import cleaning, customers, marts, star


def test_repeat_rate_counts_known_customers_across_a_month_gap(spark):
    enriched = star.enrich_sales(cleaning.clean_sales(golden_raw_sales(spark)), *golden_dimensions(spark))
    found = customers.repeat_customer_rate(marts.customer_mart(enriched)).collect()
    assert sorted(map(tuple, found)) == [("2024-03", 3, 0, 0.0), ("2024-04", 1, 1, 1.0), ("2024-06", 1, 1, 1.0)]
