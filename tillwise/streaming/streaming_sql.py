"""Reference SQL (DuckDB dialect) for the streaming jobs whose final results
have no batch counterpart elsewhere.  See ``tillwise.plans.star_sql``."""

from tillwise.plans.star_sql import CLEAN_CTE, ENRICHED_CTE

STORE_DAILY_SALES_SQL = f"""
WITH {CLEAN_CTE}
SELECT store_id, sales_date, count(*) AS line_count, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
FROM clean GROUP BY store_id, sales_date
"""

STORE_DAILY_ROLLUP_SQL = f"""
WITH {ENRICHED_CTE},
daily AS (
  SELECT store_id, sales_date, count(*) AS line_count, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
  FROM enriched GROUP BY store_id, sales_date
)
SELECT d.*, CAST(sum(m.line_count) AS BIGINT) AS month_line_count, CAST(sum(m.total_sales) AS DECIMAL(28,2)) AS month_total_sales
FROM daily d JOIN daily m ON m.store_id = d.store_id AND m.sales_date BETWEEN date_trunc('month', d.sales_date) AND d.sales_date
GROUP BY ALL
"""
