"""Reference SQL (DuckDB) for the retail queries, over the topic tables
registered as views under their names.

``RETAIL_ROWS_SQL`` decodes the three topics the way the decoders do (text
fields as their JSON text, integers only from JSON integers, money rounded
half up to two decimals), applies the declared rules and builds the sales
view; each query constant appends its final SELECT.
"""

RETAIL_ROWS_SQL = """
WITH cm AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM customer_topic)
), customers AS (
    SELECT msg_id, "partition", "offset", ts,
           json_extract_string(j, '$.customer_id') AS customer_id,
           json_extract_string(j, '$.customer_name') AS customer_name,
           CASE WHEN json_type(j, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.age') AS INTEGER) END AS age,
           json_extract_string(j, '$.gender') AS gender, json_extract_string(j, '$.email') AS email,
           json_extract_string(j, '$.city') AS city, json_extract_string(j, '$.country') AS country
    FROM cm WHERE j IS NOT NULL
), pm AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM product_topic)
), products AS (
    SELECT msg_id, "partition", "offset", ts,
           json_extract_string(j, '$.product_id') AS product_id,
           json_extract_string(j, '$.product_name') AS product_name,
           json_extract_string(j, '$.category') AS category,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.price') AS DECIMAL(18, 2)) END AS price,
           CASE WHEN json_type(j, '$.cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.cost') AS DECIMAL(18, 2)) END AS cost
    FROM pm WHERE j IS NOT NULL
), sm AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM sale_topic)
), sales AS (
    SELECT msg_id, "partition", "offset", ts,
           json_extract_string(j, '$.sale_id') AS sale_id,
           json_extract_string(j, '$.product_id') AS product_id,
           json_extract_string(j, '$.customer_id') AS customer_id,
           CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.quantity') AS INTEGER) END AS quantity,
           TRY_CAST(json_extract_string(j, '$.sale_date') AS DATE) AS sale_date,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.price') AS DECIMAL(18, 2)) END AS price
    FROM sm WHERE j IS NOT NULL
), checked_customers AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'null_key'
                   WHEN customer_name IS NULL THEN 'null_name'
                   WHEN age < 0 THEN 'age_negative'
                   WHEN gender NOT IN ('Male', 'Female', 'Other') THEN 'bad_gender'
                   WHEN length(customer_id) > 255 OR length(customer_name) > 255 OR length(email) > 255
                        OR length(city) > 255 OR length(country) > 255 OR length(gender) > 10 THEN 'too_long'
              END AS reason
    FROM customers
), checked_products AS (
    SELECT *, CASE WHEN product_id IS NULL THEN 'null_key'
                   WHEN product_name IS NULL THEN 'null_name'
                   WHEN price < 0 THEN 'price_negative'
                   WHEN cost < 0 THEN 'cost_negative'
                   WHEN abs(price) >= 100000000 OR abs(cost) >= 100000000 THEN 'overflow'
                   WHEN length(product_id) > 50 OR length(product_name) > 255 OR length(category) > 100 THEN 'too_long'
              END AS reason
    FROM products
), checked_sales AS (
    SELECT *, CASE WHEN sale_id IS NULL THEN 'null_key'
                   WHEN product_id IS NULL THEN 'null_product'
                   WHEN customer_id IS NULL THEN 'null_customer'
                   WHEN sale_date IS NULL THEN 'null_date'
                   WHEN quantity <= 0 THEN 'quantity_not_positive'
                   WHEN price < 0 THEN 'price_negative'
                   WHEN abs(price) >= 100000000 THEN 'overflow'
              END AS reason
    FROM sales
), accepted_sales AS (
    SELECT * FROM checked_sales WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY "partition", "offset") = 1
), latest_products AS (
    SELECT * FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
), latest_customers AS (
    SELECT * FROM customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
), sales_view AS (
    SELECT s.sale_id, s.sale_date, s.quantity, s.price, s.product_id, p.category, p.price AS list_price, p.cost,
           s.customer_id, c.city, c.country
    FROM accepted_sales s
    JOIN latest_products p ON s.product_id = p.product_id
    JOIN latest_customers c ON s.customer_id = c.customer_id
)
"""

INGEST_CUSTOMERS_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, customer_id, customer_name, age, gender, email, city, country FROM customers
"""

INGEST_PRODUCTS_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, product_id, product_name, category, price, cost FROM products
"""

INGEST_SALES_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
       || substr(h, 21, 12) AS id,
       sale_id, product_id, customer_id, quantity, sale_date, price
FROM (SELECT *, md5('sales:' || msg_id) AS h FROM sales) t
"""

CHECK_CUSTOMER_RULES_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, customer_id, reason IS NULL AS accepted, reason FROM checked_customers
"""

CHECK_PRODUCT_RULES_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, product_id, reason IS NULL AS accepted, reason FROM checked_products
"""

CHECK_SALE_RULES_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, sale_id, reason IS NULL AS accepted, reason FROM checked_sales
"""

CUSTOMER_KEY_CHECK_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, customer_id, msg_id = first_msg_id AS accepted,
       CASE WHEN msg_id <> first_msg_id THEN 'duplicate_key' END AS reason, first_msg_id
FROM (SELECT *, first_value(msg_id) OVER (PARTITION BY customer_id ORDER BY "partition", "offset") AS first_msg_id
      FROM customers WHERE customer_id IS NOT NULL) t
"""

CUSTOMER_EMAIL_UNIQUE_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, customer_id, email, msg_id = first_msg_id AS accepted,
       CASE WHEN msg_id <> first_msg_id THEN 'duplicate_email' END AS reason
FROM (SELECT *, first_value(msg_id) OVER (PARTITION BY email ORDER BY "partition", "offset") AS first_msg_id
      FROM customers WHERE email IS NOT NULL) t
"""

SALE_ORPHANS_SQL = RETAIL_ROWS_SQL + """
SELECT s.msg_id, s.sale_id, p.product_id IS NOT NULL AS product_found, c.customer_id IS NOT NULL AS customer_found,
       CASE WHEN p.product_id IS NULL THEN 'missing_product' WHEN c.customer_id IS NULL THEN 'missing_customer' END AS reason
FROM sales s
LEFT JOIN (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) p ON s.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL) c ON s.customer_id = c.customer_id
"""

SALES_VIEW_SQL = RETAIL_ROWS_SQL + """
SELECT * FROM sales_view
"""

TOP_PRODUCTS_BY_REVENUE_SQL = RETAIL_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS rank, product_id, category, revenue,
       units, sales, CAST(revenue AS DOUBLE) / (SELECT CAST(sum(price) AS DOUBLE) FROM sales_view) AS share
FROM (SELECT product_id, category, sum(price) AS revenue, sum(quantity) AS units, count(*) AS sales
      FROM sales_view GROUP BY 1, 2) t
ORDER BY rank
LIMIT 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = RETAIL_ROWS_SQL + """
SELECT country, rank, customer_id, spend, orders FROM (
    SELECT country, customer_id, spend, orders,
           row_number() OVER (PARTITION BY country ORDER BY spend DESC NULLS LAST, customer_id) AS rank
    FROM (SELECT country, customer_id, sum(price) AS spend, count(*) AS orders FROM sales_view GROUP BY 1, 2) a
) t
WHERE rank <= 5
"""

MARGIN_BY_PRODUCT_SQL = RETAIL_ROWS_SQL + """
SELECT product_id, revenue, cost_total, revenue - cost_total AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost_total AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_rate
FROM (SELECT product_id, sum(price) AS revenue, sum(quantity * cost) AS cost_total
      FROM sales_view WHERE price IS NOT NULL AND quantity IS NOT NULL AND cost IS NOT NULL GROUP BY 1) t
"""

SALE_PRICE_DEVIATION_SQL = RETAIL_ROWS_SQL + """
SELECT sale_id, product_id, unit_price, list_price, deviation FROM (
    SELECT sale_id, product_id, CAST(price AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price, list_price,
           CAST(price AS DOUBLE) / CAST(quantity AS DOUBLE) / CAST(list_price AS DOUBLE) - 1 AS deviation
    FROM sales_view WHERE quantity > 0 AND price IS NOT NULL AND list_price > 0
) t
WHERE abs(deviation) > 0.5
"""

ROLLING_7DAY_PRODUCT_SALES_SQL = RETAIL_ROWS_SQL + """
SELECT product_id, day, day_units,
       sum(day_units) OVER w AS units_7d, sum(day_revenue) OVER w AS revenue_7d
FROM (SELECT product_id, sale_date AS day, sum(quantity) AS day_units, sum(price) AS day_revenue
      FROM sales_view WHERE sale_date IS NOT NULL GROUP BY 1, 2) t
WINDOW w AS (PARTITION BY product_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

CUSTOMER_COHORT_RETENTION_SQL = RETAIL_ROWS_SQL + """
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
             FROM sales_view WHERE sale_date IS NOT NULL)
, cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1)
, sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_after, s.cohort_size,
       count(*) AS active, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_after, s.cohort_size
"""

LATE_PARENT_SALES_SQL = RETAIL_ROWS_SQL + """
, pf AS (SELECT product_id, min(ts) AS product_first_ts FROM products GROUP BY 1)
, cf AS (SELECT customer_id, min(ts) AS customer_first_ts FROM customers GROUP BY 1)
SELECT s.msg_id, s.sale_id, pf.product_first_ts, cf.customer_first_ts,
       CAST(floor((epoch_us(greatest(pf.product_first_ts, cf.customer_first_ts)) - epoch_us(s.ts)) / 1000000) AS BIGINT)
           AS wait_seconds
FROM sales s
LEFT JOIN pf ON s.product_id = pf.product_id
LEFT JOIN cf ON s.customer_id = cf.customer_id
WHERE coalesce(pf.product_first_ts > s.ts, false) OR coalesce(cf.customer_first_ts > s.ts, false)
"""

CONFORM_RETAIL_TYPES_SQL = RETAIL_ROWS_SQL + """
SELECT 'products' AS table_name, msg_id,
       CASE WHEN reason IS NULL THEN CAST(price AS DECIMAL(10, 2)) END AS price,
       CASE WHEN reason IS NULL THEN CAST(cost AS DECIMAL(10, 2)) END AS cost, reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN abs(price) >= 100000000 OR abs(cost) >= 100000000 THEN 'overflow'
                     WHEN length(product_id) > 50 THEN 'too_long' END AS reason FROM products) p
UNION ALL
SELECT 'sales', msg_id, CASE WHEN reason IS NULL THEN CAST(price AS DECIMAL(10, 2)) END, NULL, reason IS NULL, reason
FROM (SELECT *, CASE WHEN abs(price) >= 100000000 THEN 'overflow'
                     WHEN length(sale_id) > 50 OR length(product_id) > 50 OR length(customer_id) > 50 THEN 'too_long'
                END AS reason FROM sales) s
"""

CASCADE_DELETE_PRODUCT_SQL = RETAIL_ROWS_SQL + """
, first_products AS (SELECT * FROM products WHERE product_id IS NOT NULL
                     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY "partition", "offset") = 1)
, gone AS (SELECT product_id FROM first_products WHERE category = 'Garden')
SELECT 'products' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE category = 'Garden') AS rows_deleted,
       count(*) - count(*) FILTER (WHERE category = 'Garden') AS rows_after
FROM first_products
UNION ALL
SELECT 'sales', count(*), count(g.product_id), count(*) - count(g.product_id)
FROM sales s LEFT JOIN gone g ON s.product_id = g.product_id
"""

CUSTOMERS_CURRENT_STATE_SQL = RETAIL_ROWS_SQL + """
SELECT customer_id, l.customer_name, l.age, l.gender, l.email, l.city, l.country, versions, first_seen, last_seen
FROM (SELECT customer_id,
             arg_max({'customer_name': customer_name, 'age': age, 'gender': gender, 'email': email, 'city': city,
                      'country': country}, [epoch_us(ts), "partition", "offset"]) AS l,
             count(*) AS versions, min(ts) AS first_seen, max(ts) AS last_seen
      FROM customers WHERE customer_id IS NOT NULL GROUP BY 1) t
"""

PRODUCTS_CURRENT_STATE_SQL = RETAIL_ROWS_SQL + """
, ordered AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY ts, "partition", "offset") AS prev_price,
           row_number() OVER (PARTITION BY product_id ORDER BY ts, "partition", "offset") AS n
    FROM products WHERE product_id IS NOT NULL
)
SELECT product_id, l.product_name, l.category, l.price, l.cost, changes AS price_changes
FROM (SELECT product_id,
             arg_max({'product_name': product_name, 'category': category, 'price': price, 'cost': cost},
                     [epoch_us(ts), "partition", "offset"]) AS l,
             count(*) FILTER (WHERE n > 1 AND price IS DISTINCT FROM prev_price) AS changes
      FROM ordered GROUP BY 1) t
"""

CUSTOMER_CHANGE_HISTORY_SQL = RETAIL_ROWS_SQL + """
, ordered AS (
    SELECT *, lag({'city': city, 'country': country, 'email': email})
                  OVER (PARTITION BY customer_id ORDER BY ts, "partition", "offset") AS prev,
              row_number() OVER (PARTITION BY customer_id ORDER BY ts, "partition", "offset") AS n
    FROM customers WHERE customer_id IS NOT NULL
), starts AS (
    SELECT * FROM ordered
    WHERE n = 1 OR prev IS DISTINCT FROM {'city': city, 'country': country, 'email': email}
)
SELECT customer_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY customer_id ORDER BY ts, "partition", "offset") AS valid_to,
       city, country, email,
       lead(ts) OVER (PARTITION BY customer_id ORDER BY ts, "partition", "offset") IS NULL AS is_current
FROM starts
"""

SALES_BY_CATEGORY_MONTH_SQL = RETAIL_ROWS_SQL + """
SELECT category, month, sales, revenue,
       CASE WHEN n > 0 THEN CAST(CAST(sign(revenue) * ((2 * CAST(abs(revenue) * 100 AS HUGEINT) + n) // (2 * n))
                                      AS DECIMAL(38, 2)) * 0.01 AS DECIMAL(18, 2)) END AS avg_price,
       min_price, max_price
FROM (SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
             sum(price) AS revenue, count(price) AS n, min(price) AS min_price, max(price) AS max_price
      FROM sales_view GROUP BY 1, 2) t
"""

APPROX_HEAVY_HITTER_PRODUCTS_SQL = RETAIL_ROWS_SQL + """
SELECT product_id, count(*) AS approx_count FROM sales WHERE product_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales WHERE product_id IS NOT NULL)
"""

REJECTS_BY_REASON_SQL = RETAIL_ROWS_SQL + """
SELECT table_name, reason, count(*) AS rejected FROM (
    SELECT 'customers' AS table_name, reason FROM checked_customers WHERE reason IS NOT NULL
    UNION ALL SELECT 'products', reason FROM checked_products WHERE reason IS NOT NULL
    UNION ALL SELECT 'sales', reason FROM checked_sales WHERE reason IS NOT NULL
    UNION ALL SELECT 'customers', 'duplicate_key' FROM (
        SELECT msg_id, first_value(msg_id) OVER (PARTITION BY customer_id ORDER BY "partition", "offset") AS f
        FROM customers WHERE customer_id IS NOT NULL) k WHERE msg_id <> f
    UNION ALL SELECT 'customers', 'duplicate_email' FROM (
        SELECT msg_id, first_value(msg_id) OVER (PARTITION BY email ORDER BY "partition", "offset") AS f
        FROM customers WHERE email IS NOT NULL) e WHERE msg_id <> f
    UNION ALL SELECT 'sales', CASE WHEN p.product_id IS NULL THEN 'missing_product' ELSE 'missing_customer' END
        FROM sales s
        LEFT JOIN (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) p ON s.product_id = p.product_id
        LEFT JOIN (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL) c
               ON s.customer_id = c.customer_id
        WHERE p.product_id IS NULL OR c.customer_id IS NULL
    UNION ALL SELECT 'customers', 'malformed' FROM cm WHERE j IS NULL
    UNION ALL SELECT 'products', 'malformed' FROM pm WHERE j IS NULL
    UNION ALL SELECT 'sales', 'malformed' FROM sm WHERE j IS NULL
) t
GROUP BY 1, 2
"""

PRODUCT_DIMENSION_SQL = RETAIL_ROWS_SQL + """
SELECT product_id, product_name, category, price, cost FROM latest_products
"""

CUSTOMER_DIMENSION_SQL = RETAIL_ROWS_SQL + """
SELECT customer_id, customer_name, age, gender, email, city, country FROM latest_customers
"""

# Connected components by transitive closure over shared addresses: exact and
# simple, and quadratic in a group's size, which is fine for a reference answer.
CUSTOMER_IDENTITY_CLUSTERS_SQL = "WITH RECURSIVE" + RETAIL_ROWS_SQL.replace("WITH", "", 1) + """
, edges AS (
    SELECT DISTINCT customer_id AS id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e
    FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM edges a JOIN edges b ON a.e = b.e
), reach(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
)
SELECT a AS customer_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a
"""
