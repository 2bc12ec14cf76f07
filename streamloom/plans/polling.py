"""Polling the weather API for the watched cities, with a log of earlier fetches in place of the API."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom import session
from streamloom.plans.common import table
from streamloom.sources.polling import Schedule, due_requests
from streamloom.streaming.polling import REPLIES, polling_handler, polling_tables
from streamloom.streaming.runner import run_available

START = datetime(2026, 3, 1, tzinfo=timezone.utc)

# DuckDB SQL for weather_polling.
WEATHER_POLLING_SQL = """
WITH f AS (
    SELECT fetch_id, any_value(city_id) AS city_id, any_value(requested_at) AS requested_at,
           any_value(CASE WHEN status IS NULL THEN 'fetch_error'
                          WHEN status <> 200 THEN 'bad_status'
                          WHEN body IS NULL OR NOT json_valid(body) THEN 'fetch_error'
                          WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'current') THEN 'ok'
                          ELSE 'invalid_payload' END) AS outcome
    FROM weather_fetches GROUP BY fetch_id
), k AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY requested_at, fetch_id) AS sweep
    FROM f SEMI JOIN watch_cities USING (city_id)
), c AS (
    SELECT city_id, sum(poll_seconds) OVER (ORDER BY city_id) - poll_seconds AS waited, sum(poll_seconds) OVER () + 300 AS round
    FROM watch_cities
)
SELECT s.sweep, c.city_id, TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_seconds((s.sweep - 1) * round + waited) AS due_at,
       k.fetch_id, coalesce(k.outcome, 'fetch_error') AS outcome
FROM c CROSS JOIN (SELECT unnest(generate_series(1, (SELECT max(sweep) FROM k))) AS sweep) s
LEFT JOIN k ON k.city_id = c.city_id AND k.sweep = s.sweep
"""


def logged_replies(log: DataFrame) -> DataFrame:
    """The replies of a fetch log by city and turn: the k-th request for a city gets its k-th logged fetch."""
    once = log.dropDuplicates(["fetch_id"])
    turn = F.row_number().over(Window.partitionBy("city_id").orderBy("requested_at", "fetch_id"))
    return once.select("city_id", turn.cast("long").alias("sweep"), "fetch_id", "status", "body")


def weather_polling(spark: SparkSession, data_dir: str, start: datetime = START) -> DataFrame:
    """Every request of the schedule until the log of fetches is used up, with its outcome.

    The stream is stopped within a sweep and started again from its checkpoint.
    """
    cities = table(spark, data_dir, "watch_cities").orderBy("city_id").collect()  # the list of watched cities
    schedule = Schedule(tuple((c["city_id"], c["poll_seconds"]) for c in cities), start)
    root = session.run_dir(spark, "polling")
    log = table(spark, data_dir, "weather_fetches")
    watched = log.join(F.broadcast(spark.createDataFrame([(c["city_id"],) for c in cities], "city_id int")), "city_id", "left_semi")
    replies = logged_replies(watched).checkpoint()
    sweeps = replies.agg(F.max("sweep")).first()[0] or 0
    tables = polling_tables(spark, f"{root}/tables")
    handler = polling_handler(tables, lambda requests: requests.join(replies, ["city_id", "sweep"], "left"), f"{root}/topic")
    last = sweeps * len(cities) - 1
    for number in (last // 2, last) if sweeps else ():
        run_available(due_requests(spark, schedule, schedule.request(number)[3]), handler, f"{root}/checkpoint")
    return tables.read(spark, REPLIES).select("sweep", "city_id", "due_at", "fetch_id", "outcome")
