"""Reference SQL (DuckDB dialect) for customer analytics, store views, audits
and the staff hierarchy.  See ``star_sql`` for how tests use these."""

from pyspark.sql.types import StringType

from tillwise.plans.star_sql import CLASSIFIED_CTE, CLEAN_CTE, ENRICHED_CTE, INCENTIVES_CTE
from tillwise.schemas import SOURCE_TABLES

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT customer_id, min(sales_date) AS first_purchase_date, max(sales_date) AS last_purchase_date,
       count(DISTINCT sales_date) AS visit_days, count(DISTINCT strftime(sales_date, '%Y-%m')) AS active_months,
       count(*) AS line_count, CAST(sum(total_cost) AS DECIMAL(28,2)) AS lifetime_sales
FROM customer_mart GROUP BY customer_id
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH {ENRICHED_CTE},
firsts AS (SELECT customer_id, min(sales_date) AS first_date FROM customer_mart GROUP BY customer_id),
active AS (SELECT DISTINCT customer_id, strftime(sales_date, '%Y-%m') AS sales_month FROM customer_mart)
SELECT a.sales_month, count(*) AS active_customers,
       count(*) FILTER (WHERE strftime(f.first_date, '%Y-%m') < a.sales_month) AS repeat_customers,
       CAST(count(*) FILTER (WHERE strftime(f.first_date, '%Y-%m') < a.sales_month) AS DOUBLE) / count(*) AS repeat_rate
FROM active a JOIN firsts f USING (customer_id)
GROUP BY a.sales_month
"""

_INFREQUENT_CTE = f"""{ENRICHED_CTE},
as_of_day AS (SELECT max(sales_date) AS d FROM customer_mart),
per AS (
  SELECT customer_id,
         count(DISTINCT sales_date) FILTER (WHERE sales_date > (SELECT d FROM as_of_day) - INTERVAL 365 DAY) AS visits,
         max(sales_date) AS last_purchase_date
  FROM customer_mart WHERE sales_date <= (SELECT d FROM as_of_day)
  GROUP BY customer_id
),
infrequent AS (
  SELECT s.customer_id, coalesce(p.visits, 0) AS visits, p.last_purchase_date,
         CAST(date_diff('day', p.last_purchase_date, (SELECT d FROM as_of_day)) AS INTEGER) AS recency_days
  FROM shoppers s LEFT JOIN per p USING (customer_id)
  WHERE coalesce(p.visits, 0) <= 1
)"""

INFREQUENT_BUYERS_SQL = f"WITH {_INFREQUENT_CTE} SELECT * FROM infrequent"

RETENTION_OFFERS_SQL = f"""
WITH {_INFREQUENT_CTE}
SELECT *,
  CASE WHEN recency_days IS NULL THEN 'welcome' WHEN recency_days < 180 THEN 'reminder'
       WHEN recency_days < 365 THEN 'comeback' ELSE 'win_back' END AS offer,
  CASE WHEN recency_days IS NULL THEN 10 WHEN recency_days < 180 THEN 5
       WHEN recency_days < 365 THEN 10 ELSE 15 END AS discount_pct
FROM infrequent
"""

STORE_ROSTER_SQL = f"""
WITH {ENRICHED_CTE},
pairs AS (
  SELECT store_id, sales_person_id, count(*) AS line_count, min(sales_date) AS first_sales_date,
         max(sales_date) AS last_sales_date
  FROM enriched GROUP BY store_id, sales_person_id
)
SELECT *, count(*) OVER (PARTITION BY sales_person_id) AS store_count FROM pairs
"""

STORE_MONTH_SCORECARD_SQL = f"""
WITH {INCENTIVES_CTE},
base AS (
  SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales,
         count(*) AS line_count, count(DISTINCT customer_id) AS active_customers,
         count(DISTINCT sales_person_id) AS active_sellers
  FROM enriched GROUP BY 1, 2
),
leaders AS (
  SELECT store_id, sales_month, count(*) AS leaders, CAST(sum(incentive) AS DECIMAL(38,2)) AS incentive_paid
  FROM incentives WHERE sales_rank = 1 GROUP BY 1, 2
),
totals AS (SELECT store_id, sales_month, total_sales FROM base)
SELECT b.store_id, b.sales_month, b.total_sales, b.line_count, b.active_customers, b.active_sellers,
       coalesce(l.leaders, 0) AS leaders, l.incentive_paid,
       CASE WHEN p.total_sales <> 0
            THEN (CAST(b.total_sales AS DOUBLE) - CAST(p.total_sales AS DOUBLE)) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM base b
LEFT JOIN leaders l ON l.store_id = b.store_id AND l.sales_month = b.sales_month
LEFT JOIN totals p ON p.store_id = b.store_id
 AND p.sales_month = strftime(CAST(b.sales_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'shoppers' AS table_name, 'customer_id' AS key_column, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys FROM shoppers
UNION ALL
SELECT 'shops', 'id', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM shops WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM shops
UNION ALL
SELECT 'sales_team', 'id', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM sales_team WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM sales_team
UNION ALL
SELECT 'products', 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL),
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) FROM products
"""

ORPHAN_SALES_SQL = f"""
WITH {CLEAN_CTE},
flagged AS (
  SELECT CASE
           WHEN NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = c.customer_id) THEN 'unknown_customer'
           WHEN NOT EXISTS (SELECT 1 FROM shops s WHERE s.id = c.store_id) THEN 'unknown_store'
           WHEN NOT EXISTS (SELECT 1 FROM sales_team t WHERE t.id = c.sales_person_id) THEN 'unknown_seller'
         END AS reason,
         strftime(c.sales_date, '%Y-%m') AS sales_month, c.total_cost
  FROM clean c
)
SELECT reason, sales_month, count(*) AS line_count, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
FROM flagged WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_LINES_SQL = f"""
WITH {CLEAN_CTE}
SELECT bill_no, source_file, product_name, sales_date, total_cost, count(*) AS occurrences
FROM clean
GROUP BY bill_no, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
         total_cost, source_file, landed_at
HAVING count(*) > 1
"""

AMOUNT_MISMATCHES_SQL = f"""
WITH {CLEAN_CTE}
SELECT bill_no, source_file, product_name, price, quantity, total_cost,
       CAST(price * quantity AS DECIMAL(29,2)) AS expected_total,
       CAST(total_cost - price * quantity AS DECIMAL(30,2)) AS difference
FROM clean
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_cost <> price * quantity
"""

UNMATCHED_PRODUCT_NAMES_SQL = f"""
WITH {CLEAN_CTE},
catalogue AS (
  SELECT DISTINCT lower(trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name
  FROM products
)
SELECT product_name, count(*) AS line_count, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM catalogue k WHERE k.name = c.product_name)
GROUP BY product_name
"""

TABLE_COUNTS_SQL = """
SELECT 'pos_sales' AS table_name, (SELECT count(*) FROM pos_sales) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_sales)) AS distinct_row_count
UNION ALL SELECT 'shoppers', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))
UNION ALL SELECT 'shops', (SELECT count(*) FROM shops), (SELECT count(*) FROM (SELECT DISTINCT * FROM shops))
UNION ALL SELECT 'sales_team', (SELECT count(*) FROM sales_team), (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_team))
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'product_staging', (SELECT count(*) FROM product_staging),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM product_staging))
"""

LOAD_DIMENSIONS_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'shops', count(*) FROM shops
UNION ALL SELECT 'sales_team', count(*) FROM sales_team
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_staging', count(*) FROM product_staging
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH {CLASSIFIED_CTE},
distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (
    SELECT DISTINCT bill_no, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
           total_cost, source_file, landed_at FROM pos_sales) GROUP BY source_file
),
per_file AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS line_count,
         count(*) FILTER (WHERE reject_reason IS NULL) AS valid_count,
         count(*) FILTER (WHERE reject_reason = 'bad_key') AS bad_key_count,
         count(*) FILTER (WHERE reject_reason = 'bad_date') AS bad_date_count,
         count(*) FILTER (WHERE reject_reason = 'bad_amount') AS bad_amount_count,
         max(p_sales_date) FILTER (WHERE reject_reason IS NULL) AS max_sales_date
  FROM classified GROUP BY source_file
)
SELECT p.source_file, p.landed_at, p.line_count, p.valid_count, p.bad_key_count, p.bad_date_count,
       p.bad_amount_count, p.line_count - d.n AS duplicate_count, p.max_sales_date,
       CAST(date_diff('day', p.max_sales_date, CAST(timezone('UTC', p.landed_at) AS DATE)) AS INTEGER) AS delay_days
FROM per_file p JOIN distinct_rows d USING (source_file)
"""

LATE_RESTATEMENTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month, count(*) AS late_lines,
       CAST(sum(total_cost) AS DECIMAL(28,2)) AS late_total, min(landed_at) AS first_late_landing
FROM clean
WHERE date_diff('day', last_day(sales_date), CAST(timezone('UTC', landed_at) AS DATE)) > 2
GROUP BY 1, 2
"""

_WALK_CTE = """
walk(start, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM sales_team
  UNION ALL
  SELECT w.start, t.manager_id, w.depth + 1, list_append(w.path, t.manager_id)
  FROM walk w
  JOIN sales_team t ON t.id = w.cur
  JOIN sales_team m ON m.id = t.manager_id
  WHERE NOT list_contains(w.path, t.manager_id)
)"""

SELLER_REPORTING_CHAIN_SQL = f"""
WITH RECURSIVE {_WALK_CTE},
last_step AS (
  SELECT start, cur, depth, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk
)
SELECT l.start AS id,
       CASE WHEN t.manager_id IS NULL OR t.manager_id NOT IN (SELECT id FROM sales_team) THEN l.cur END AS top_manager_id,
       CASE WHEN t.manager_id IS NULL OR t.manager_id NOT IN (SELECT id FROM sales_team)
            THEN CAST(l.depth AS INTEGER) END AS depth
FROM last_step l JOIN sales_team t ON t.id = l.cur
WHERE l.rn = 1
"""

MANAGER_TEAM_SALES_SQL = f"""
WITH RECURSIVE {_WALK_CTE},
{ENRICHED_CTE},
managers AS (
  SELECT DISTINCT id AS manager_id FROM sales_team
  WHERE id IN (SELECT manager_id FROM sales_team WHERE manager_id IS NOT NULL)
),
tree AS (
  SELECT DISTINCT start AS member, cur AS manager_id FROM walk
  WHERE depth >= 1 AND cur IN (SELECT manager_id FROM managers)
  UNION ALL
  SELECT manager_id, manager_id FROM managers
),
sizes AS (SELECT manager_id, count(*) AS team_size FROM tree GROUP BY 1)
SELECT t.manager_id, strftime(e.sales_date, '%Y-%m') AS sales_month, s.team_size,
       CAST(sum(e.total_cost) AS DECIMAL(28,2)) AS team_sales
FROM enriched e JOIN tree t ON t.member = e.sales_person_id JOIN sizes s ON s.manager_id = t.manager_id
GROUP BY 1, 2, 3
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {ENRICHED_CTE},
firsts AS (SELECT customer_id, date_trunc('month', min(sales_date)) AS cohort FROM customer_mart GROUP BY 1),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (
  SELECT cohort, cohort_size, unnest(range(1 + date_diff('month', cohort, (SELECT max(sales_date) FROM customer_mart)))) AS months_later
  FROM cohorts
),
bought AS (
  SELECT cohort, date_diff('month', cohort, sales_date) AS months_later, count(DISTINCT customer_id) AS customers, sum(total_cost) AS sales
  FROM customer_mart JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_later, cohort_size, coalesce(customers, 0) AS active_customers,
       CAST(coalesce(sales, 0) AS DECIMAL(28,2)) AS total_sales, coalesce(customers, 0) / cohort_size AS retention
FROM grid LEFT JOIN bought USING (cohort, months_later)
"""


def _standard(column: str) -> str:
    return f"nullif(trim(regexp_replace(nfc_normalize({column}), '[\\s\\p{{Z}}\\x0B\\x{{85}}]+', ' ', 'g')), '')"


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, {_standard('first_name')} AS first_name, {_standard('last_name')} AS last_name, {_standard('address')} AS address,
       {_standard('pincode')} AS pincode, nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone_number, customer_joining_date
FROM shoppers
"""

MISSING_SALES_FILES_SQL = """
WITH paths AS (
  SELECT DISTINCT regexp_extract(source_file,
    '^landing/(?:pos/([0-9]{4}/[0-9]{2}/[0-9]{2})/store_([0-9]+)[.]csv|erp/([0-9]{4}/[0-9]{2}/[0-9]{2})/store_([0-9]+)[.]json)$',
    ['a', 'b', 'c', 'd']) AS p
  FROM pos_sales
),
landed AS (
  SELECT DISTINCT TRY_CAST(p.b || p.d AS BIGINT) AS store_id, TRY_CAST(replace(p.a || p.c, '/', '-') AS DATE) AS day FROM paths
),
days AS (
  SELECT store_id, CAST(unnest(range(min(day), (SELECT max(day) + 1 FROM landed WHERE store_id IS NOT NULL), INTERVAL 1 DAY)) AS DATE) AS day
  FROM landed WHERE store_id IS NOT NULL AND day IS NOT NULL GROUP BY store_id
),
missing AS (
  SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
  FROM days ANTI JOIN landed USING (store_id, day)
)
SELECT store_id, min(day) AS first_missing_date, max(day) AS last_missing_date, CAST(count(*) AS INTEGER) AS missing_days
FROM missing GROUP BY store_id, run
"""


def _column_profile(table: str, column: str, is_text: bool) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({column}, '[\\s\\p{{Z}}\\x0B\\x{{85}}]*'))" if is_text else "0"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
  {blank} AS blank_count, count(DISTINCT {column}) AS distinct_count,
  coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count FROM {table}"""


SOURCE_PROFILE_SQL = " UNION ALL ".join(
    _column_profile(table, field.name, isinstance(field.dataType, StringType)) for table, schema in SOURCE_TABLES.items() for field in schema
)
