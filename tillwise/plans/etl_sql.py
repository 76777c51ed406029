"""Reference SQL (DuckDB dialect) for the file, ETL and catalogue jobs.
See ``star_sql`` for how tests use these."""

from tillwise.plans.star_sql import CLASSIFIED_CTE, ENRICHED_CTE, INCENTIVES_CTE

PARTITIONED_SCAN_SQL = f"""
WITH {ENRICHED_CTE}
SELECT * FROM team_mart WHERE sales_month BETWEEN '2024-01' AND '2024-03'
"""

RUN_SALES_ETL_SQL = f"""
WITH {INCENTIVES_CTE},
monthly AS (
  SELECT DISTINCT customer_id, store_address, strftime(sales_date, '%Y-%m') AS m FROM customer_mart
)
SELECT 'ingest_sales' AS table_name, (SELECT count(*) FROM pos_sales) AS row_count
UNION ALL SELECT 'clean_sales', (SELECT count(*) FROM classified WHERE reject_reason IS NULL)
UNION ALL SELECT 'rejected_sales', (SELECT count(*) FROM classified WHERE reject_reason IS NOT NULL)
UNION ALL SELECT 'enriched_sales', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'customer_data_mart', (SELECT count(*) FROM customer_mart)
UNION ALL SELECT 'sales_team_data_mart', (SELECT count(*) FROM team_mart)
UNION ALL SELECT 'customer_monthly_sales', (SELECT count(*) FROM monthly)
UNION ALL SELECT 'sales_incentives', (SELECT count(*) FROM incentives)
"""

PUBLISH_MARTS_SQL = f"""
WITH {INCENTIVES_CTE},
monthly AS (
  SELECT DISTINCT customer_id, store_address, strftime(sales_date, '%Y-%m') AS m FROM customer_mart
)
SELECT 'customer_data_mart' AS table_name, (SELECT count(*) FROM customer_mart) AS row_count
UNION ALL SELECT 'sales_team_data_mart', (SELECT count(*) FROM team_mart)
UNION ALL SELECT 'customer_monthly_sales', (SELECT count(*) FROM monthly)
UNION ALL SELECT 'sales_incentives', (SELECT count(*) FROM incentives)
"""

# The change log replayed by position: each product's changes are numbered in
# (updated_at, change_seq) order; a field's value is its last non-null upsert
# after the last delete, else the catalogue's when the product was never deleted.
PRODUCT_STAGING_UPSERT_SQL = """
WITH changes AS (
  SELECT DISTINCT product_id, product_name, category, price, lower(trim(change_type)) AS kind, change_seq, updated_at
  FROM product_staging
  WHERE lower(trim(change_type)) IN ('insert', 'update', 'delete')
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at, change_seq) AS pos FROM changes
),
last_delete AS (
  SELECT product_id, max(pos) FILTER (WHERE kind = 'delete') AS del_pos FROM numbered GROUP BY product_id
),
after AS (
  SELECT n.*, d.del_pos FROM numbered n JOIN last_delete d USING (product_id)
  WHERE n.kind <> 'delete' AND n.pos > coalesce(d.del_pos, 0)
),
folded AS (
  SELECT product_id, any_value(del_pos) AS del_pos,
         arg_max(product_name, pos) FILTER (WHERE product_name IS NOT NULL) AS name,
         arg_max(category, pos) FILTER (WHERE category IS NOT NULL) AS cat,
         arg_max(price, pos) FILTER (WHERE price IS NOT NULL) AS pr,
         arg_max(updated_at, pos) AS at
  FROM after GROUP BY product_id
),
deleted_only AS (
  SELECT d.product_id FROM last_delete d
  WHERE d.del_pos IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM folded)
)
SELECT coalesce(f.product_id, p.product_id) AS product_id,
       CASE WHEN f.product_id IS NULL THEN p.product_name
            WHEN f.del_pos IS NULL THEN coalesce(f.name, p.product_name) ELSE f.name END AS product_name,
       CASE WHEN f.product_id IS NULL THEN p.category
            WHEN f.del_pos IS NULL THEN coalesce(f.cat, p.category) ELSE f.cat END AS category,
       CASE WHEN f.product_id IS NULL THEN p.price
            WHEN f.del_pos IS NULL THEN coalesce(f.pr, p.price) ELSE f.pr END AS price,
       CASE WHEN f.product_id IS NULL THEN p.updated_at ELSE f.at END AS updated_at
FROM folded f FULL OUTER JOIN products p ON f.product_id = p.product_id
WHERE coalesce(f.product_id, p.product_id) NOT IN (SELECT product_id FROM deleted_only)
"""

# Lines of all landed files, cleaned; equal to the clean fact.
INCREMENTAL_SALES_LOAD_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT bill_no, p_customer_id AS customer_id, p_store_id AS store_id, p_product_name AS product_name,
       p_sales_date AS sales_date, p_sales_person_id AS sales_person_id, p_price AS price,
       p_quantity AS quantity, p_total_cost AS total_cost, source_file, landed_at
FROM classified WHERE reject_reason IS NULL
"""
