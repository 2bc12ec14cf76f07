"""Reports that read sums stored with each batch in place of the rows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamloom.operators.views import merged_summary, partial_summary
from streamloom.plans.streams import Run
from streamloom.plans.weather import CITY_DAY_MEASURES, city_day_columns, decode_weather, decoded_observations
from streamloom.sinks.committed import CommittedTables
from streamloom.sources.topics import BROKER_SCHEMA, topic_source
from streamloom.streaming.jobs import weather_handler
from streamloom.streaming.runner import run_available

CITY_DAYS = "city_day_sums"


def city_day_sums(decoded: DataFrame) -> DataFrame:
    """One batch's sums, counts and extremes for each city and local day: a few rows, however many messages."""
    placed = decoded_observations(decoded).where("name IS NOT NULL AND localtime IS NOT NULL")
    return partial_summary(placed, ["name"], CITY_DAY_MEASURES, time_col="localtime", grain="day", bucket_name="day")


def setup_city_days(spark: SparkSession, tables: CommittedTables) -> None:
    """Declare the table of daily sums beside the weather tables."""
    tables.setup(spark, {CITY_DAYS: city_day_sums(decode_weather(spark.createDataFrame([], BROKER_SCHEMA))).schema})


def stored_city_days(spark: SparkSession, tables: CommittedTables) -> DataFrame:
    """Daily weather summary per city from the stored sums alone.

    A replayed batch replaces its sums as it does its rows. Sums don't follow rows that
    are deleted later: delete the sums of whole days with them, by ``day``.
    """
    return city_day_columns(merged_summary(tables.read(spark, CITY_DAYS), ["name", "day"], CITY_DAY_MEASURES))


def weather_by_city_day_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily weather summary, kept up while the weather topic loads in two deliveries."""
    run = Run(spark, "weather", data_dir)
    setup_city_days(spark, run.tables)
    for phase in ("first", "rest"):
        run.publish(phase=phase)
        run_available(topic_source(spark, run.topic), weather_handler(run.tables, summaries={CITY_DAYS: city_day_sums}),
                      run.checkpoint)
    return stored_city_days(spark, run.tables)
