"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

from streamloom.plans import files, retail, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_weather_reports_read_only_the_columns_they_use(spark, sf001):
    text = _formatted(weather.weather_by_city_day(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all(s == "struct<value:binary>" for s in schemas)


def test_top_k_per_country_limits_before_the_shuffle(spark, sf001):
    text = _plan(retail.top_customers_by_spend(spark, sf001))
    assert "WindowGroupLimit" in text


def test_episode_windows_are_bucketed(spark, sf001):
    # Readings are ordered per (city, day); only the one-row-per-(city, day)
    # carry table is ordered per city.
    text = _plan(weather.pollution_episodes(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", text)
    assert any("_bucket" in w for w in windows)


def test_no_join_is_forced_to_broadcast(spark, sf001):
    for df in (retail.sales_view(spark, sf001), weather.weather_view(spark, sf001)):
        logical = df._jdf.queryExecution().logical().toString()
        assert "broadcast" not in logical.lower()


def test_weather_view_sends_no_table_to_the_driver(spark, sf001):
    # compressed messages look small enough to broadcast, the keys made from them are not
    assert "Broadcast" not in _plan(weather.weather_view(spark, sf001))


def test_sale_file_rejects_scan_lines_once_without_a_shuffle(spark, sf001):
    df = files.sale_file_rejects(spark, sf001)
    text = _formatted(df)
    assert re.findall(r"ReadSchema: (struct<[^\n]*>)", text) == ["struct<file:string,line_no:bigint,line:string>"]
    assert "Exchange" not in _plan(df)
