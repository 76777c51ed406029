"""Reference SQL (DuckDB dialect) for the jobs on products, prices, late and rejected lines."""

from tillwise.plans.analytics_sql import CUSTOMER_PURCHASE_SUMMARY_SQL, RETENTION_OFFERS_SQL
from tillwise.plans.star_sql import CLASSIFIED_CTE, CLEAN_CTE

# Every deletion starts a new life, in which the last value given counts.
_HISTORY_CTE = """
events AS (
  SELECT product_id, product_name, category, price, 'insert' AS kind, NULL::TIMESTAMPTZ AS moment, NULL::BIGINT AS seq FROM products
  UNION
  SELECT product_id, product_name, category, price, lower(trim(change_type)), updated_at, change_seq FROM product_staging
  WHERE lower(trim(change_type)) IN ('insert', 'update', 'delete')
),
lives AS (
  SELECT *, count(*) FILTER (WHERE kind = 'delete') OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST, seq) AS life FROM events
),
states AS (
  SELECT product_id, moment, seq, kind <> 'delete' AS alive,
    last_value(CASE WHEN kind <> 'delete' THEN product_name END IGNORE NULLS) OVER w AS product_name,
    last_value(CASE WHEN kind <> 'delete' THEN category END IGNORE NULLS) OVER w AS category,
    last_value(CASE WHEN kind <> 'delete' THEN price END IGNORE NULLS) OVER w AS price
  FROM lives WINDOW w AS (PARTITION BY product_id, life ORDER BY moment NULLS FIRST, seq)
),
settled AS (
  SELECT *, CASE WHEN alive THEN {'n': product_name, 'c': category, 'p': price} END AS state FROM states
  QUALIFY row_number() OVER (PARTITION BY product_id, moment ORDER BY seq DESC) = 1
),
turns AS (
  SELECT *, lag(state) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) IS DISTINCT FROM state AS turned FROM settled
),
bounded AS (
  SELECT *, lead(moment) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS valid_to FROM turns WHERE turned
),
history AS (
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS INTEGER) AS version,
         product_name, category, price, moment AS valid_from, valid_to
  FROM bounded WHERE alive
)"""

PRODUCT_PRICE_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history"

LIST_PRICE_AUDIT_SQL = f"""
WITH {CLEAN_CTE}, {_HISTORY_CTE},
compared AS (
  SELECT c.store_id, strftime(c.sales_date, '%Y-%m') AS sales_month, c.price, c.quantity, max(h.price) AS list_price
  FROM (SELECT *, row_number() OVER () AS line FROM clean) c
  JOIN history h ON lower(trim(h.product_name)) = c.product_name
    AND (h.valid_from IS NULL OR h.valid_from <= timezone('UTC', CAST(c.sales_date AS TIMESTAMP)))
    AND (h.valid_to IS NULL OR h.valid_to > timezone('UTC', CAST(c.sales_date AS TIMESTAMP)))
  WHERE c.price IS NOT NULL AND c.quantity IS NOT NULL
  GROUP BY c.line, c.store_id, c.sales_date, c.price, c.quantity
  HAVING count(*) = 1 AND max(h.price) IS NOT NULL
)
SELECT store_id, sales_month, count(*) AS compared_lines, count(*) FILTER (WHERE price < list_price) AS below_list_lines,
       CAST(sum(list_price * quantity) AS DECIMAL(38,2)) AS list_value, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS charged_value
FROM compared GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_CTE},
items AS (SELECT DISTINCT store_id, bill_no, product_name FROM clean WHERE product_name IS NOT NULL AND total_cost > 0),
bills AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_id, bill_no FROM items)),
per_product AS (SELECT product_name, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_name, b.product_name AS other_product_name, count(*) AS bill_count
  FROM items a JOIN items b ON a.store_id = b.store_id AND a.bill_no = b.bill_no AND a.product_name <> b.product_name
  GROUP BY 1, 2
)
SELECT p.product_name, p.other_product_name, p.bill_count, p.bill_count / bills.n AS support, p.bill_count / a.n AS confidence,
       (p.bill_count / a.n) / (b.n / bills.n) AS lift
FROM pairs p JOIN per_product a ON a.product_name = p.product_name JOIN per_product b ON b.product_name = p.other_product_name, bills
WHERE 1000 * p.bill_count >= bills.n
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {CLEAN_CTE},
catalogue AS (
  SELECT lower(trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name, category
  FROM products QUALIFY row_number() OVER (PARTITION BY name ORDER BY product_id) = 1
),
totals AS (
  SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month, category, count(*) AS line_count, sum(total_cost) AS total_sales
  FROM clean LEFT JOIN catalogue ON name = product_name GROUP BY ALL
)
SELECT store_id, sales_month, category, line_count, CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
       CAST(total_sales AS DOUBLE) / nullif(CAST(sum(total_sales) OVER (PARTITION BY store_id, sales_month) AS DOUBLE), 0) AS share
FROM totals
"""

RETENTION_PRODUCT_OFFERS_SQL = f"""
WITH {CLEAN_CTE},
bought AS (SELECT DISTINCT customer_id, product_name FROM clean WHERE product_name IS NOT NULL AND total_cost > 0),
best AS (
  SELECT b.customer_id, p.other_product_name, p.product_name, p.confidence
  FROM bought b JOIN ({PRODUCTS_BOUGHT_TOGETHER_SQL}) p USING (product_name)
  WHERE NOT EXISTS (SELECT 1 FROM bought k WHERE k.customer_id = b.customer_id AND k.product_name = p.other_product_name)
  QUALIFY row_number() OVER (PARTITION BY b.customer_id ORDER BY p.confidence DESC, p.other_product_name, p.product_name) = 1
)
SELECT o.customer_id, o.offer, o.discount_pct, best.other_product_name AS offered_product, best.product_name AS bought_product, best.confidence
FROM ({RETENTION_OFFERS_SQL}) o LEFT JOIN best USING (customer_id)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH summary AS ({CUSTOMER_PURCHASE_SUMMARY_SQL}),
lower_values AS (
  SELECT customer_id, count(*) OVER () AS n,
         rank() OVER (ORDER BY last_purchase_date) - 1 AS r, rank() OVER (ORDER BY visit_days) - 1 AS f,
         rank() OVER (ORDER BY lifetime_sales) - 1 AS m
  FROM summary
)
SELECT customer_id, CAST(1 + 5 * r // n AS INTEGER) AS recency_score, CAST(1 + 5 * f // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * m // n AS INTEGER) AS spend_score
FROM lower_values
"""

RECOVER_REJECTED_SALES_SQL = f"""
WITH {CLASSIFIED_CTE},
bill AS (
  SELECT bill_no, CASE WHEN count(DISTINCT p_customer_id) = 1 THEN max(p_customer_id) END AS customer_id,
         CASE WHEN count(DISTINCT p_sales_person_id) = 1 THEN max(p_sales_person_id) END AS sales_person_id,
         CASE WHEN regexp_full_match(bill_no, '[0-9]+-[0-9]{{8}}-[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(bill_no, '-', 2), '(....)(..)(..)', '\\1-\\2-\\3') AS DATE) END AS day
  FROM classified GROUP BY bill_no
),
filled AS (
  SELECT c.bill_no, coalesce(c.p_customer_id, b.customer_id) AS customer_id,
         coalesce(c.p_store_id, CASE WHEN b.day IS NOT NULL THEN TRY_CAST(split_part(c.bill_no, '-', 1) AS BIGINT) END) AS store_id,
         c.p_product_name AS product_name, coalesce(c.p_sales_date, b.day) AS sales_date,
         coalesce(c.p_sales_person_id, b.sales_person_id) AS sales_person_id, c.p_price AS price, c.p_quantity AS quantity,
         c.p_total_cost AS total_cost, c.source_file, c.landed_at
  FROM classified c JOIN bill b USING (bill_no) WHERE c.reject_reason IS NOT NULL
)
SELECT * FROM filled
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sales_person_id IS NOT NULL AND sales_date IS NOT NULL AND total_cost IS NOT NULL
"""

INCENTIVE_TRUE_UP_SQL = f"""
WITH {CLEAN_CTE},
lines AS (
  SELECT c.*, strftime(sales_date, '%Y-%m') AS sales_month,
         date_diff('day', last_day(sales_date), CAST(timezone('UTC', landed_at) AS DATE)) > 2 AS late
  FROM clean c JOIN shoppers USING (customer_id) JOIN shops s ON s.id = store_id JOIN sales_team t ON t.id = sales_person_id
),
report AS (
  SELECT state, store_id, sales_person_id, sales_month, sum(total_cost) AS total
  FROM lines, (VALUES ('paid'), ('due')) AS states(state) WHERE state = 'due' OR NOT late GROUP BY ALL
),
incentives AS (
  SELECT *, CASE WHEN rank() OVER (PARTITION BY state, store_id, sales_month ORDER BY total DESC) = 1
                 THEN round(total * 0.01, 2) ELSE 0 END AS incentive
  FROM report
),
compared AS (
  SELECT store_id, sales_person_id, sales_month,
         CAST(coalesce(sum(incentive) FILTER (WHERE state = 'paid'), 0) AS DECIMAL(28,2)) AS paid_incentive,
         CAST(coalesce(sum(incentive) FILTER (WHERE state = 'due'), 0) AS DECIMAL(28,2)) AS due_incentive
  FROM incentives GROUP BY ALL
)
SELECT *, due_incentive - paid_incentive AS adjustment FROM compared WHERE paid_incentive <> due_incentive
"""
