"""Reference SQL (DuckDB) for the final results of the stream jobs, over the
topic tables registered as views under their names. A stream run to the end
of its topic, however it was batched, stopped or replayed, must give these."""

from streamloom.plans.retail_sql import RETAIL_ROWS_SQL
from streamloom.plans.weather_sql import WEATHER_CTES

_WELL_FORMED_WEATHER = """
WITH wf AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id
    FROM (SELECT *, decode(value) AS v FROM weather_topic) t
    WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), tables(table_name) AS (
    VALUES ('request'), ('location'), ('current'), ('current_air_quality'), ('current_astro'), ('datas')
)
"""

WEATHER_TOPIC_TO_TABLES_SQL = _WELL_FORMED_WEATHER + """
SELECT table_name, (SELECT count(*) FROM wf) AS rows_written FROM tables
UNION ALL
SELECT 'rejects', (SELECT count(*) FROM weather_topic) - (SELECT count(*) FROM wf)
"""

WEATHER_RESTART_RESUME_SQL = _WELL_FORMED_WEATHER + """
SELECT table_name, msg_id, 1 AS copies FROM tables CROSS JOIN wf
"""

WEATHER_FAILED_WRITE_RECOVERY_SQL = _WELL_FORMED_WEATHER + """
SELECT table_name, (SELECT count(*) FROM wf) AS rows, 0 AS orphans, 0 AS dup_msgs FROM tables
"""

WEATHER_TO_PARQUET_FOLDERS_SQL = _WELL_FORMED_WEATHER + """
SELECT table_name, (SELECT count(*) FROM wf) AS rows, (SELECT count(*) FROM wf) AS distinct_msg_ids FROM tables
"""

RETAIL_RESTART_RESUME_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, 1 AS copies FROM sales
"""

STREAM_EQUALS_BATCH_CUSTOMERS_SQL = RETAIL_ROWS_SQL + """
SELECT msg_id, true AS in_stream, true AS in_batch, true AS same_values FROM customers
"""

STREAM_CITY_HOURLY_WINDOWS_SQL = "WITH " + WEATHER_CTES + """
SELECT name AS city, time_bucket(INTERVAL 1 HOUR, to_timestamp(localtime_epoch)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, to_timestamp(localtime_epoch)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS observations, avg(temperature) AS avg_temp
FROM w WHERE name IS NOT NULL AND localtime_epoch IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_CITY_SESSIONS_SQL = "WITH " + WEATHER_CTES + """
, e AS (
    SELECT name AS city, localtime_epoch AS t,
           CASE WHEN localtime_epoch - lag(localtime_epoch) OVER (PARTITION BY name ORDER BY localtime_epoch) < 7200
                THEN 0 ELSE 1 END AS starts
    FROM w WHERE name IS NOT NULL AND localtime_epoch IS NOT NULL
), s AS (
    SELECT city, t, sum(starts) OVER (PARTITION BY city ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM e
)
SELECT city, to_timestamp(min(t)) AS session_start, to_timestamp(max(t) + 7200) AS session_end, count(*) AS events
FROM s GROUP BY city, session
"""

STREAM_SALES_HOURLY_REVENUE_SQL = RETAIL_ROWS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, sum(price) AS revenue, count(DISTINCT sale_id) AS distinct_sales
FROM sales GROUP BY 1, 2
"""

STREAM_SALES_WITH_LATE_PRODUCTS_SQL = RETAIL_ROWS_SQL + """
SELECT s.msg_id AS sale_msg_id, s.sale_id, s.product_id, p.msg_id AS product_msg_id, p.price AS list_price
FROM sales s JOIN products p ON s.product_id = p.product_id
"""

STREAM_WEATHER_DEDUP_SQL = """
SELECT k.m AS msg_id, k.ts AS broker_ts, decode(value) AS value FROM (
    SELECT value, arg_min({'m': topic || ':' || "partition" || ':' || "offset", 'ts': "timestamp"},
                          [epoch_us("timestamp"), "partition", "offset"]) AS k
    FROM weather_topic WHERE value IS NOT NULL AND octet_length(value) > 0
    GROUP BY value
) t
"""

SALES_VS_WEATHER_DAILY_SQL = RETAIL_ROWS_SQL + ", " + WEATHER_CTES + """
, wd AS (SELECT name, CAST(localtime AS DATE) AS day, avg(temperature) AS avg_temp, count(*) AS observations
         FROM w WHERE name IS NOT NULL AND localtime IS NOT NULL GROUP BY 1, 2)
, sd AS (SELECT city, sale_date AS day, count(*) AS sales, sum(price) AS revenue FROM sales_view GROUP BY 1, 2)
SELECT sd.city, sd.day, sd.sales, sd.revenue, wd.avg_temp, wd.observations
FROM sd JOIN wd ON sd.city = wd.name AND sd.day = wd.day
"""
