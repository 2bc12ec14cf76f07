"""Reports through time and stored deletions, on small made-up messages with literal answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile

from pyspark.sql import functions as F

from streamloom.domains import WEATHER_SPECS
from streamloom.plans import declared, upkeep
from streamloom.plans.weather import decode_weather, split_weather
from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.tables import multi_table_write
from tests.conftest import BASE_TS, messages


def store(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def sale(sale_id, product=7, **fields):
    return json.dumps({"sale_id": sale_id, "product_id": product, "customer_id": 1, "quantity": 2, "sale_date": "2026-01-02",
                       "price": 10.0} | fields)


def hours(*numbers):
    return [BASE_TS + dt.timedelta(hours=h) for h in numbers]


def weather(city, epoch, temperature, **current):
    return json.dumps({"location": {"name": city, "localtime_epoch": epoch}, "current": {"temperature": temperature} | current})


def test_lines_of_sales_files_load_once(spark, tmp_path):
    head = "sale_id,product_id,customer_id,quantity,sale_date,price,channel"
    lines = [("sales_2025_1.csv", 1, head), ("sales_2025_1.csv", 2, "1,7,1,2,2025-01-02,5.00,web"), ("sales_2025_1.csv", 3, ",7,1,2,2025-01-02,5.00,web"),
             ("sales_2026_1.csv", 1, head), ("sales_2026_1.csv", 2, "1,7,1,2,2025-01-02,5.00,web\r"), ("sales_2026_1.csv", 3, "2,9,1,2,2025-01-02,5.00,"),
             ("sales_2026_1.csv", 4, "3,7,5,2,2025-01-02,5.00,"), ("sales_2026_1.csv", 5, "4,7,1,0,2025-01-02,5.00,"), ("sales_2026_1.csv", 6, "")]
    store(spark.createDataFrame(lines, "file string, line_no bigint, line string"), tmp_path, "sale_csv_rows")
    store(messages(spark, ['{"product_id": 7, "product_name": "Pen", "price": 1.5}'], "product-topic"), tmp_path, "product_topic")
    store(messages(spark, ['{"customer_id": 1, "customer_name": "Ann"}'], "customer-topic"), tmp_path, "customer_topic")
    got = {(r["file"][6:10], r["line_no"]): (r["sale_id"], r["outcome"]) for r in declared.sale_files_to_table(spark, str(tmp_path)).collect()}
    assert got == {("2025", 2): ("1", "loaded"), ("2025", 3): (None, "null_key"), ("2026", 2): ("1", "duplicate_key"),
                   ("2026", 3): ("2", "missing_product"), ("2026", 4): ("3", "missing_customer"), ("2026", 5): ("4", "quantity_not_positive")}


def test_deleted_rows_take_those_that_refer_to_them(spark):
    topic = messages(spark, [weather("A", i, i, astro={"moon_illumination": i or None}) for i in range(4)])
    tables = CommittedTables(tempfile.mkdtemp(prefix="cascade-") + "/t")
    rows = split_weather(decode_weather(topic))
    tables.setup(spark, {name: df.schema for name, df in rows.items()})
    for _ in range(2):
        multi_table_write(rows, WEATHER_SPECS, tables, 0)  # the second time as a replay
        upkeep.delete_rows(spark, tables, WEATHER_SPECS, "current_astro", F.col("moon_illumination").isNull())
        now = tables.snapshot(spark)
        assert {name: now.read(name).count() for name in WEATHER_SPECS} == {
            "request": 4, "location": 4, "current_air_quality": 4, "current_astro": 3, "current": 3, "datas": 3}
