"""Reference SQL (DuckDB dialect) for the clean fact, the star join, marts and reports.

Each constant states, independently of the DataFrame code, what one job
returns when the source tables are registered as views under their own names.
Tests run both and compare the rows.  The reports are written the long way
(window sums followed by DISTINCT) so they check the grouped DataFrame plans
rather than restate them.
"""

# Characters trimmed from both ends of raw text: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _text(col: str) -> str:
    return f"nullif(trim({col}, {_WS}), '')"


def _bigint(col: str) -> str:
    t = _text(col)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _int(col: str) -> str:
    t = _text(col)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _money(col: str) -> str:
    t = _text(col)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


def _date(col: str) -> str:
    t = _text(col)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


# Raw lines with every field parsed (p_ prefix); no filling, no rejection.
PARSED_CTE = f"""parsed AS (
  SELECT *,
    {_bigint('customer_id')} AS p_customer_id,
    {_bigint('store_id')} AS p_store_id,
    lower({_text('product_name')}) AS p_product_name,
    {_date('sales_date')} AS p_sales_date,
    {_bigint('sales_person_id')} AS p_sales_person_id,
    {_money('price')} AS p_price,
    {_int('quantity')} AS p_quantity,
    {_money('total_cost')} AS p_total_cost_raw
  FROM pos_sales
)"""

# Parsed lines with the total filled and the first failed rule.
CLASSIFIED_CTE = f"""{PARSED_CTE},
classified AS (
  SELECT *,
    coalesce(p_total_cost_raw, TRY_CAST(p_price * p_quantity AS DECIMAL(18,2))) AS p_total_cost,
    CASE
      WHEN p_customer_id IS NULL OR p_store_id IS NULL OR p_sales_person_id IS NULL THEN 'bad_key'
      WHEN p_sales_date IS NULL THEN 'bad_date'
      WHEN coalesce(p_total_cost_raw, TRY_CAST(p_price * p_quantity AS DECIMAL(18,2))) IS NULL THEN 'bad_amount'
    END AS reject_reason
  FROM parsed
)"""

CLEAN_CTE = f"""{CLASSIFIED_CTE},
clean AS (
  SELECT bill_no, p_customer_id AS customer_id, p_store_id AS store_id, p_product_name AS product_name,
         p_sales_date AS sales_date, p_sales_person_id AS sales_person_id, p_price AS price,
         p_quantity AS quantity, p_total_cost AS total_cost, source_file, landed_at
  FROM classified WHERE reject_reason IS NULL
)"""

ENRICHED_CTE = f"""{CLEAN_CTE},
enriched AS (
  SELECT c.customer_id, c.store_id, c.sales_date, c.sales_person_id, c.total_cost,
         sh.first_name AS customer_first_name, sh.last_name AS customer_last_name,
         sh.pincode AS customer_pincode, sh.phone_number,
         st.address AS store_address, st.store_manager_name,
         t.first_name AS sales_first_name, t.last_name AS sales_last_name,
         t.address AS sales_address, t.pincode AS sales_pincode,
         t.manager_id, t.is_manager, t.joining_date
  FROM clean c
  JOIN shoppers sh ON c.customer_id = sh.customer_id
  JOIN shops st ON c.store_id = st.id
  JOIN sales_team t ON c.sales_person_id = t.id
),
customer_mart AS (
  SELECT customer_id, customer_first_name, customer_last_name, store_address, customer_pincode,
         phone_number, sales_date, total_cost
  FROM enriched
),
team_mart AS (
  SELECT store_id, sales_person_id, sales_first_name, sales_last_name, store_manager_name, manager_id,
         is_manager, sales_address, sales_pincode, sales_date, total_cost,
         strftime(sales_date, '%Y-%m') AS sales_month
  FROM enriched
)"""

INCENTIVES_CTE = f"""{ENRICHED_CTE},
seller_lines AS (
  SELECT store_id, sales_person_id, sales_month, sales_first_name, sales_last_name,
         sum(total_cost) OVER (PARTITION BY store_id, sales_person_id, sales_month) AS total_sales
  FROM team_mart
),
seller_months AS (
  SELECT DISTINCT store_id, sales_person_id, sales_month, sales_first_name, sales_last_name,
         CAST(total_sales AS DECIMAL(28,2)) AS total_sales
  FROM seller_lines
),
ranked AS (
  SELECT *, CAST(1 + (SELECT count(*) FROM seller_months o
                      WHERE o.store_id = s.store_id AND o.sales_month = s.sales_month
                        AND o.total_sales > s.total_sales) AS INTEGER) AS sales_rank
  FROM seller_months s
),
incentives AS (
  SELECT store_id, sales_person_id, concat_ws(' ', sales_first_name, sales_last_name) AS full_name,
         sales_month, total_sales,
         CAST(CASE WHEN sales_rank = 1 THEN round(total_sales * 0.01, 2) ELSE 0 END AS DECIMAL(28,2)) AS incentive,
         sales_rank
  FROM ranked
)"""

INGEST_SALES_SQL = """
SELECT *, CASE WHEN starts_with(source_file, 'landing/pos/') THEN 'pos'
               WHEN starts_with(source_file, 'landing/erp/') THEN 'erp'
               ELSE 'other' END AS source_system
FROM pos_sales
"""

CONFORM_SALES_SQL = f"""
WITH {PARSED_CTE}
SELECT bill_no, p_customer_id AS customer_id, p_store_id AS store_id, p_product_name AS product_name,
       p_sales_date AS sales_date, p_sales_person_id AS sales_person_id, p_price AS price,
       p_quantity AS quantity, p_total_cost_raw AS total_cost, source_file, landed_at
FROM parsed
"""

CLEAN_SALES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

REJECTED_SALES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT bill_no, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, source_file, landed_at, reject_reason
FROM classified WHERE reject_reason IS NOT NULL
"""

PREVIEW_SALES_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean
ORDER BY bill_no NULLS FIRST, customer_id NULLS FIRST, store_id NULLS FIRST,
         product_name NULLS FIRST, sales_date NULLS FIRST, sales_person_id NULLS FIRST,
         price NULLS FIRST, quantity NULLS FIRST, total_cost NULLS FIRST,
         source_file NULLS FIRST, landed_at NULLS FIRST
LIMIT 20
"""

SALES_WITH_CUSTOMER_SQL = f"""
WITH {CLEAN_CTE}
SELECT c.customer_id, c.store_id, c.sales_date, c.sales_person_id, c.total_cost,
       sh.first_name, sh.last_name, sh.address, sh.pincode, sh.phone_number
FROM clean c JOIN shoppers sh ON c.customer_id = sh.customer_id
"""

SALES_WITH_STORE_SQL = f"""
WITH {CLEAN_CTE}
SELECT c.customer_id, c.store_id, c.sales_date, c.sales_person_id, c.total_cost,
       sh.first_name, sh.last_name, sh.pincode, sh.phone_number,
       st.address AS store_address, st.store_manager_name
FROM clean c JOIN shoppers sh ON c.customer_id = sh.customer_id JOIN shops st ON c.store_id = st.id
"""

ENRICHED_SALES_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

CUSTOMER_DATA_MART_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM customer_mart"

SALES_TEAM_DATA_MART_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM team_mart"

CUSTOMER_MONTHLY_SALES_SQL = f"""
WITH {ENRICHED_CTE},
lines AS (
  SELECT customer_id, customer_first_name || ' ' || customer_last_name AS full_name, store_address,
         phone_number, strftime(sales_date, '%Y-%m') AS sales_date_month,
         sum(total_cost) OVER (PARTITION BY customer_id, strftime(sales_date, '%Y-%m')) AS total_sales
  FROM customer_mart
)
SELECT DISTINCT customer_id, full_name, store_address, phone_number, sales_date_month,
       CAST(total_sales AS DECIMAL(28,2)) AS total_sales
FROM lines
"""

CUSTOMER_BILLING_SQL = f"""
WITH {ENRICHED_CTE}
SELECT customer_id, any_value(customer_first_name || ' ' || customer_last_name) AS full_name,
       strftime(sales_date, '%Y-%m') AS sales_month, count(*) AS line_count,
       CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
FROM customer_mart GROUP BY customer_id, strftime(sales_date, '%Y-%m')
"""

SALESPERSON_MONTHLY_SALES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT store_id, sales_person_id, sales_month, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales,
       count(*) AS line_count
FROM team_mart GROUP BY store_id, sales_person_id, sales_month
"""

SALESPERSON_RANK_SQL = f"""
WITH {INCENTIVES_CTE}
SELECT store_id, sales_person_id, sales_month, total_sales, sales_rank FROM ranked
"""

SALES_INCENTIVES_SQL = f"""
WITH {INCENTIVES_CTE}
SELECT store_id, sales_person_id, full_name, sales_month, total_sales, incentive FROM incentives
"""

TOP_SALESPEOPLE_SQL = f"""
WITH {ENRICHED_CTE},
totals AS (
  SELECT sales_person_id, any_value(concat_ws(' ', sales_first_name, sales_last_name)) AS full_name,
         CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
  FROM team_mart GROUP BY sales_person_id
),
ranked AS (
  SELECT *, CAST(1 + (SELECT count(*) FROM totals o WHERE o.total_sales > t.total_sales) AS INTEGER) AS sales_rank
  FROM totals t
)
SELECT * FROM ranked WHERE sales_rank <= 10
"""

STORE_MONTHLY_TREND_SQL = f"""
WITH {ENRICHED_CTE},
totals AS (
  SELECT store_id, sales_month, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
  FROM team_mart GROUP BY store_id, sales_month
)
SELECT t.store_id, t.sales_month, t.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales <> 0
            THEN (CAST(t.total_sales AS DOUBLE) - CAST(p.total_sales AS DOUBLE)) / CAST(p.total_sales AS DOUBLE)
       END AS growth
FROM totals t
LEFT JOIN totals p ON p.store_id = t.store_id
 AND p.sales_month = strftime(CAST(t.sales_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

SALES_TEAM_GROWTH_SQL = f"""
WITH {ENRICHED_CTE},
monthly AS (
  SELECT sales_month, count(DISTINCT sales_person_id) AS active_sellers,
         CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
  FROM team_mart GROUP BY sales_month
),
per AS (
  SELECT *, CAST(total_sales AS DOUBLE) / CAST(active_sellers AS DOUBLE) AS sales_per_seller FROM monthly
)
SELECT t.sales_month, t.active_sellers, t.total_sales, t.sales_per_seller,
       CASE WHEN p.sales_per_seller <> 0 THEN (t.sales_per_seller - p.sales_per_seller) / p.sales_per_seller END AS growth
FROM per t
LEFT JOIN per p ON p.sales_month = strftime(CAST(t.sales_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

BUSINESS_SUMMARY_SQL = f"""
WITH {INCENTIVES_CTE}
SELECT CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(incentive) AS DECIMAL(38,2)) AS total_incentives
FROM incentives
"""

SELLER_INCENTIVE_HISTORY_SQL = f"""
WITH {INCENTIVES_CTE}
SELECT sales_person_id, full_name,
       count(*) FILTER (WHERE sales_rank = 1) AS months_led,
       CAST(sum(incentive) AS DECIMAL(38,2)) AS total_incentive,
       min(sales_month) FILTER (WHERE sales_rank = 1) AS first_month_led,
       max(sales_month) FILTER (WHERE sales_rank = 1) AS last_month_led,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM incentives GROUP BY sales_person_id, full_name
"""

STORE_DAILY_ROLLUP_SQL = f"""
WITH {ENRICHED_CTE},
daily AS (
  SELECT store_id, sales_month, sales_date, count(*) AS line_count,
         CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
  FROM team_mart GROUP BY store_id, sales_month, sales_date
)
SELECT d.store_id, d.sales_date, d.line_count, d.total_sales,
       (SELECT sum(o.line_count) FROM daily o WHERE o.store_id = d.store_id AND o.sales_month = d.sales_month
          AND o.sales_date <= d.sales_date) AS month_to_date_lines,
       CAST((SELECT sum(o.total_sales) FROM daily o WHERE o.store_id = d.store_id AND o.sales_month = d.sales_month
          AND o.sales_date <= d.sales_date) AS DECIMAL(38,2)) AS month_to_date_sales
FROM daily d
"""
