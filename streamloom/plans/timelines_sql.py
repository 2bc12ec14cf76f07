"""Reference SQL (DuckDB) for the reports in ``timelines``."""

from streamloom.plans.retail_sql import RETAIL_ROWS_SQL
from streamloom.plans.weather import DEDUPE_WEATHER_OBSERVATIONS_SQL

FIRST_SALES_SQL = RETAIL_ROWS_SQL + """
, first_sales AS (
    SELECT * FROM checked_sales WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ts, "partition", "offset") = 1
)
"""

SALE_MARGIN_AT_SALE_TIME_SQL = FIRST_SALES_SQL + """
SELECT s.sale_id, s.product_id, p.msg_id AS product_msg_id, p.price AS list_price, p.cost,
       CAST(s.price - s.quantity * p.cost AS DECIMAL(28, 2)) AS margin
FROM first_sales s JOIN products p ON p.product_id = s.product_id
QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY p.ts > s.ts,
    CASE WHEN p.ts <= s.ts THEN -epoch_us(p.ts) ELSE epoch_us(p.ts) END,
    CASE WHEN p.ts <= s.ts THEN -p."partition" ELSE p."partition" END,
    CASE WHEN p.ts <= s.ts THEN -p."offset" ELSE p."offset" END) = 1
"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = FIRST_SALES_SQL + """
SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY month ORDER BY known_on) AS DECIMAL(28, 2)) AS revenue_so_far
FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(timezone('UTC', ts) AS DATE) AS known_on,
             count(*) AS sales_added, CAST(sum(coalesce(price, 0)) AS DECIMAL(28, 2)) AS revenue_added
      FROM first_sales GROUP BY 1, 2) t
"""

HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH r AS (
    SELECT city, localtime_epoch AS e, CAST(temperature AS DOUBLE) AS t,
           lead(localtime_epoch) OVER w AS e2, CAST(lead(temperature) OVER w AS DOUBLE) AS t2
    FROM ({DEDUPE_WEATHER_OBSERVATIONS_SQL}) WHERE temperature IS NOT NULL
    WINDOW w AS (PARTITION BY city ORDER BY localtime_epoch)
), h AS (
    SELECT *, unnest(generate_series(e // 3600 * 3600, e2, 3600)) AS hour FROM r WHERE e2 - e <= 86400
)
SELECT city, to_timestamp(hour) AS hour, t + (t2 - t) * (hour - e) / (e2 - e) AS temperature, e2 - e AS gap_seconds
FROM h WHERE hour > e AND hour < e2
UNION ALL
SELECT city, to_timestamp(e), t, 0 FROM r WHERE e % 3600 = 0
"""
