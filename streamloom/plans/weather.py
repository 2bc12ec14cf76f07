"""The weather pipeline: decode nested API documents, split them into six
linked tables, and the per-city reports read from them.

Each well-formed message (one JSON object) yields exactly one row in each of
``request``, ``location``, ``current``, ``current_astro``,
``current_air_quality`` and ``datas``; the rest go to a rejects table. The
split is a set of projections of one parsed DataFrame: no shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.domains import CURRENT_INTEGERS, POLLUTANTS, WEATHER_DOCUMENT, WEATHER_SPECS
from streamloom.functions.json import envelope_decode, json_decode, json_kind, reject_reason
from streamloom.functions.parsing import (
    parse_clock_text,
    parse_clock_timestamp,
    parse_decimal_text,
    parse_local_timestamp,
)
from streamloom.operators import constraints as C
from streamloom.operators.normalize import Part, split_document
from streamloom.operators.views import weather_view as join_weather_view
from streamloom.plans.common import topic

# Reference SQL (DuckDB) for duplicate_weather_documents.
DUPLICATE_WEATHER_DOCUMENTS_SQL = """
SELECT sha256(value) AS value_hash,
       arg_min(topic || ':' || "partition" || ':' || "offset", [epoch_us("timestamp"), "partition", "offset"]) AS first_msg_id,
       count(*) AS copies,
       CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000) AS BIGINT) AS spread_seconds
FROM weather_topic
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): one row per well-formed weather message with the fields
# the reports read, typed as the decoder types them (integers only from JSON
# integers, pollutants only from decimal-number text). Used as the first CTE of
# the report SQL below.
WEATHER_OBSERVATIONS_SQL = """
WITH raw AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM weather_topic)
), obs AS (
    SELECT msg_id, "partition", "offset", ts,
           json_extract_string(j, '$.location.name') AS name,
           try_strptime(json_extract_string(j, '$.location.localtime'), '%Y-%m-%d %-H:%M') AS lt,
           CASE WHEN json_type(j, '$.location.localtime_epoch') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.location.localtime_epoch') AS BIGINT) END AS localtime_epoch,
           CASE WHEN json_type(j, '$.current.temperature') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.current.temperature') AS INTEGER) END AS temperature,
           CASE WHEN json_type(j, '$.current.humidity') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.current.humidity') AS INTEGER) END AS humidity,
           CASE WHEN json_type(j, '$.current.wind_speed') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.current.wind_speed') AS INTEGER) END AS wind_speed,
           json_extract_string(j, '$.current.wind_dir') AS wind_dir,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.current.air_quality.pm2_5'),
                                       '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                THEN TRY_CAST(trim(json_extract_string(j, '$.current.air_quality.pm2_5')) AS DOUBLE) END AS pm2_5
    FROM raw
    WHERE j IS NOT NULL
)
"""

# Reference SQL (DuckDB) for weather_by_city_day.
WEATHER_BY_CITY_DAY_SQL = WEATHER_OBSERVATIONS_SQL + """
SELECT name, CAST(lt AS DATE) AS day, count(*) AS observations, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(humidity) AS avg_humidity,
       max(pm2_5) AS max_pm2_5
FROM obs
WHERE name IS NOT NULL AND lt IS NOT NULL
GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for late_weather_messages.
LATE_WEATHER_MESSAGES_SQL = WEATHER_OBSERVATIONS_SQL + """
SELECT name AS city, count(*) AS messages, count(*) FILTER (WHERE lag > 600) AS late,
       CAST(count(*) FILTER (WHERE lag > 600) AS DOUBLE) / count(*) AS late_share, max(lag) AS max_lag_seconds
FROM (SELECT name, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) - localtime_epoch AS lag
      FROM obs WHERE name IS NOT NULL AND localtime_epoch IS NOT NULL) t
GROUP BY 1
"""

# Reference SQL (DuckDB) for dedupe_weather_observations.
DEDUPE_WEATHER_OBSERVATIONS_SQL = WEATHER_OBSERVATIONS_SQL + """
SELECT name AS city, localtime_epoch, k.m AS msg_id, copies, k.t AS temperature, k.h AS humidity
FROM (
    SELECT name, localtime_epoch, count(*) AS copies,
           arg_min({'m': msg_id, 't': temperature, 'h': humidity}, [epoch_us(ts), "partition", "offset"]) AS k
    FROM obs WHERE name IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY 1, 2
) t
"""

# Reference SQL (DuckDB) for city_latest_observation.
CITY_LATEST_OBSERVATION_SQL = WEATHER_OBSERVATIONS_SQL + """
SELECT name, k.e AS localtime_epoch, k.m AS msg_id, k.t AS temperature, k.h AS humidity, k.w AS wind_speed,
       k.p AS pm2_5
FROM (
    SELECT name, arg_max({'e': localtime_epoch, 'm': msg_id, 't': temperature, 'h': humidity, 'w': wind_speed,
                          'p': pm2_5}, [localtime_epoch, "partition", "offset"]) AS k
    FROM obs WHERE name IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY 1
) t
"""

# Reference SQL (DuckDB) for wind_direction_counts.
WIND_DIRECTION_COUNTS_SQL = WEATHER_OBSERVATIONS_SQL + """
SELECT name, wind_dir, count(*) AS observations, avg(wind_speed) AS avg_speed
FROM obs WHERE name IS NOT NULL AND wind_dir IS NOT NULL
GROUP BY 1, 2
"""

UNHEALTHY_PM2_5 = 35.4  # US EPA 24-hour pm2.5 breakpoint above which air is unhealthy for sensitive groups


def _doc(path: str) -> Column:
    return F.col("doc." + path)


REQUEST_TEXTS = ("type", "language", "unit")


def _in_doubt(text: Column) -> Column:
    """Whether the payload has to tell if this was a text or another JSON value."""
    return text.rlike(r"^([\[{]|(true|false)$)")


def _text(path: str) -> Column:
    """A text field; other JSON values but numbers become NULL instead of their JSON text."""
    text = _doc(path)
    return F.when(_in_doubt(text), F.when(json_kind("value", path) == "STRING", text)).otherwise(text)


def weather_parts() -> list[Part]:
    """The six-table split of a weather document, as data."""
    loc = "location."
    astro = "current.astro."
    air = "current.air_quality."
    current_fields: dict[str, Column] = {"observation_time": parse_clock_text(_doc("current.observation_time"))}
    for name in ("temperature", "weather_code", "weather_icons", "weather_descriptions", "wind_speed",
                 "wind_degree", "wind_dir", "pressure", "precip", "humidity", "cloudcover", "feelslike",
                 "uv_index", "visibility"):
        current_fields[name] = _doc("current." + name)
    return [
        Part("request", "request_id", {f: _text("request." + f) for f in REQUEST_TEXTS}),
        Part("location", "location_id", {
            "name": _doc(loc + "name"), "country": _doc(loc + "country"), "region": _doc(loc + "region"),
            "lat": _doc(loc + "lat"), "lon": _doc(loc + "lon"), "timezone_id": _doc(loc + "timezone_id"),
            "localtime": parse_local_timestamp(_doc(loc + "localtime")),
            "localtime_epoch": _doc(loc + "localtime_epoch"), "utc_offset": _doc(loc + "utc_offset"),
        }),
        Part("current_astro", "astro_id", {
            **{t: parse_clock_timestamp(_doc(astro + t)) for t in ("sunrise", "sunset", "moonrise", "moonset")},
            "moon_phase": _doc(astro + "moon_phase"), "moon_illumination": _doc(astro + "moon_illumination"),
        }),
        Part("current_air_quality", "quality_id", {p: parse_decimal_text(_doc(air + p)) for p in POLLUTANTS}),
        Part("current", "current_id", current_fields, refs=("current_astro", "current_air_quality")),
        Part("datas", "data_id", {}, refs=("request", "location", "current")),
    ]


def decode_weather(messages: DataFrame) -> DataFrame:
    """Envelope plus nested decode; one row per message with ``doc`` and ``parse_status``."""
    return json_decode(envelope_decode(messages), WEATHER_DOCUMENT, into="doc")


def without_spent_payloads(decoded: DataFrame) -> DataFrame:
    """A decoded frame to be kept: ``value`` stays only where the split or the rejects read it again."""
    again = F.col("parse_status") == "malformed"
    for name in REQUEST_TEXTS:
        again = again | _in_doubt(_doc("request." + name))
    return decoded.withColumn("value", F.when(again, F.col("value")))


def well_formed(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("parse_status") != "malformed")


def split_weather(decoded: DataFrame) -> dict[str, DataFrame]:
    """The six tables of the well-formed messages of a decoded frame."""
    return split_document(well_formed(decoded), weather_parts())


def weather_rejects_of(messages: DataFrame) -> DataFrame:
    """Messages that are not one JSON object, with the reason and the payload."""
    env = envelope_decode(messages)
    return (env.withColumn("reason", reject_reason("value")).where(F.col("reason").isNotNull())
               .select("msg_id", "reason", F.col("value").alias("payload"), "broker_ts"))


def rejects_of_decoded(decoded: DataFrame) -> DataFrame:
    """The same rejects from an already decoded frame: only malformed rows are looked at again."""
    bad = decoded.where(F.col("parse_status") == "malformed")
    return bad.select("msg_id", reject_reason("value").alias("reason"), F.col("value").alias("payload"), "broker_ts")


def weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic(spark, data_dir, "weather_topic")


def weather_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return split_weather(decode_weather(weather_messages(spark, data_dir)))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per well-formed message with the values the reports use.

    These are the same expressions the split applies, read straight from the
    parsed document: rejoining the six tables gives the same values (see
    ``weather_view``), so the reports skip the five joins.
    """
    return decoded_observations(decode_weather(weather_messages(spark, data_dir)))


def decoded_observations(decoded: DataFrame) -> DataFrame:
    """The flat rows of ``observations`` for messages that are decoded already."""
    d = well_formed(decoded)
    parts = {p.table: p for p in weather_parts()}
    cols = {}
    for table, names in (("location", ("name", "country", "localtime", "localtime_epoch")),
                         ("current", ("temperature", "humidity", "wind_speed", "wind_dir", "precip", "feelslike",
                                      "observation_time", "weather_descriptions")),
                         ("current_astro", ("sunrise", "sunset", "moon_phase")),
                         ("current_air_quality", POLLUTANTS)):
        for n in names:
            cols[n] = parts[table].fields[n].alias(n)
    epa = _doc("current.air_quality.us-epa-index").alias("us_epa_index")
    return d.select("msg_id", "partition", "offset", "broker_ts", "parse_status", *cols.values(), epa)


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat weather observations: one row per well-formed message with its place,
    time, conditions, sun times and pollutant readings, for ad-hoc analysis."""
    return observations(spark, data_dir).drop("partition", "offset", "parse_status", "us_epa_index")


# ---------------------------------------------------------------- per-table queries

def _table(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return weather_tables(spark, data_dir)[name]
    query.__name__ = f"ingest_weather_{name}"
    query.__doc__ = f"The ``{name}`` table of the weather split."
    return query


ingest_weather_request = _table("request")
ingest_weather_location = _table("location")
ingest_weather_current = _table("current")
ingest_weather_astro = _table("current_astro")
ingest_weather_air_quality = _table("current_air_quality")
ingest_weather_datas = _table("datas")


def decode_weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message as one flat row with a few leaf fields and its parse status."""
    d = decode_weather(weather_messages(spark, data_dir))
    return d.select("msg_id", "broker_ts", "parse_status",
                    _doc("location.name").alias("city"), _doc("location.localtime_epoch").alias("localtime_epoch"),
                    _doc("current.temperature").alias("temperature"), _doc("current.precip").alias("precip"),
                    _doc("current.humidity").alias("humidity"), _doc("current.air_quality.pm2_5").alias("pm2_5"),
                    _doc("current.astro.moon_phase").alias("moon_phase"))


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_rejects_of(weather_messages(spark, data_dir))


def weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six tables rejoined into one wide row per observation."""
    return join_weather_view(weather_tables(spark, data_dir)).select(
        "msg_id", "name", "country", "localtime", "localtime_epoch", "temperature", "humidity", "wind_speed",
        "precip", "observation_time", "sunrise", "sunset", "moon_phase", "pm2_5", "pm10")


def conform_weather_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of the six tables checked against its declared column types.

    The rules of all six tables are evaluated on one wide row per message (the
    fields they read have distinct names), then spread into one verdict per
    table: one parse of each payload instead of six.
    """
    d = well_formed(decode_weather(weather_messages(spark, data_dir)))
    fields = {}
    for part in weather_parts():
        fields.update({n: c for n, c in part.fields.items()})
    wide = d.select("msg_id", *[c.alias(n) for n, c in fields.items()])
    verdicts = [F.struct(F.lit(name).alias("table_name"), C.first_failing(spec.rules).alias("reason"))
                for name, spec in WEATHER_SPECS.items()]
    out = wide.select("msg_id", F.explode(F.array(*verdicts)).alias("v"))
    return out.select("v.table_name", "msg_id", F.col("v.reason").isNull().alias("accepted"), "v.reason")


def cascade_delete_astro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete astro rows with unknown moon illumination and cascade to current and datas."""
    from streamloom.plans.retail import delete_report
    tables = weather_tables(spark, data_dir)
    return delete_report(C.mark_cascade(tables, WEATHER_SPECS, "current_astro", F.col("moon_illumination").isNull()))


# ---------------------------------------------------------------- reports

def _dedupe(obs: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (name, localtime_epoch): the earliest message by broker time,
    partition, offset; ``copies`` counts the messages of the pair."""
    keep = F.min_by(F.struct(*cols), F.struct("broker_ts", "partition", "offset")).alias("_k")
    return (obs.where("name IS NOT NULL AND localtime_epoch IS NOT NULL")
               .groupBy("name", "localtime_epoch").agg(keep, F.count(F.lit(1)).alias("copies"))
               .select("name", "localtime_epoch", "copies", "_k.*"))


def dedupe_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dedupe(observations(spark, data_dir), ["msg_id", "temperature", "humidity"])
    return d.select(F.col("name").alias("city"), "localtime_epoch", "msg_id", "copies", "temperature", "humidity")


CITY_DAY_MEASURES = {"temperature": ["avg", "min", "max"], "humidity": ["avg"], "pm2_5": ["max"]}


def weather_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation count and temperature, humidity and pm2.5 statistics per city and local day."""
    from streamloom.operators.views import summarize
    o = observations(spark, data_dir).where("name IS NOT NULL AND localtime IS NOT NULL")
    return city_day_columns(summarize(o, ["name"], CITY_DAY_MEASURES, time_col="localtime", grain="day", bucket_name="day"))


def city_day_columns(s: DataFrame) -> DataFrame:
    """The daily summary under the names of its report."""
    return s.select("name", "day", F.col("rows").alias("observations"), F.col("avg_temperature").alias("avg_temp"),
                    F.col("min_temperature").alias("min_temp"), F.col("max_temperature").alias("max_temp"),
                    F.col("avg_humidity"), F.col("max_pm2_5"))


def city_latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest observation per city by observation time, not arrival."""
    o = observations(spark, data_dir).where("name IS NOT NULL AND localtime_epoch IS NOT NULL")
    pick = F.max_by(F.struct("localtime_epoch", "msg_id", "temperature", "humidity", "wind_speed", "pm2_5"),
                    F.struct("localtime_epoch", "partition", "offset")).alias("_c")
    return o.groupBy("name").agg(pick).select("name", "_c.*")


def late_weather_messages(spark: SparkSession, data_dir: str, late_after: int = 600) -> DataFrame:
    """Messages that reached the topic more than ``late_after`` seconds after observation."""
    d = decode_weather_documents(spark, data_dir).where("city IS NOT NULL AND localtime_epoch IS NOT NULL")
    lag = (F.floor(F.unix_micros("broker_ts") / F.lit(1000000)) - F.col("localtime_epoch")).cast("bigint")
    d = d.withColumn("lag", lag)
    return d.groupBy("city").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("lag") > late_after, 1)).alias("late"),
        F.max("lag").alias("max_lag_seconds")).select(
        "city", "messages", "late", (F.col("late") / F.col("messages")).cast("double").alias("late_share"),
        "max_lag_seconds")


def hourly_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pm2.5 and pm10 per city and local hour, and readings above the unhealthy threshold."""
    o = observations(spark, data_dir).where("localtime IS NOT NULL")
    d = _dedupe(o, ["localtime", "pm2_5", "pm10"])
    return d.groupBy("name", F.date_trunc("hour", "localtime").cast("timestamp_ntz").alias("hour")).agg(
        F.count("pm2_5").alias("readings"), F.avg("pm2_5").alias("avg_pm2_5"), F.avg("pm10").alias("avg_pm10"),
        F.count(F.when(F.col("pm2_5") > UNHEALTHY_PM2_5, 1)).alias("over_35"))


def pollution_episodes(spark: SparkSession, data_dir: str, bucket_seconds: int = 86400) -> DataFrame:
    """Maximal runs of consecutive unhealthy pm2.5 readings per city.

    A reading belongs to the run that follows the city's last healthy reading
    before it, so runs are keyed by that reading's time. It is found per
    (city, day) with a carry from earlier days (``last_marked_at_or_before``):
    a city holding most of the readings is still spread over many tasks.
    """
    from streamloom.operators.sequences import last_marked_at_or_before
    d = _dedupe(observations(spark, data_dir), ["pm2_5"]).where(F.col("pm2_5").isNotNull())
    bad = F.col("pm2_5") > UNHEALTHY_PM2_5
    bucket = F.floor(F.col("localtime_epoch") / F.lit(bucket_seconds))
    marked = last_marked_at_or_before(d, ["name"], "localtime_epoch", bucket, ~bad, "_after")
    return (marked.where(bad).groupBy("name", "_after").agg(
        F.min("localtime_epoch").alias("start_epoch"), F.max("localtime_epoch").alias("end_epoch"),
        F.count(F.lit(1)).alias("readings"), F.max("pm2_5").alias("peak_pm2_5")).drop("_after"))


def daylight_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight minutes per city and local day from reported sunrise and sunset."""
    o = observations(spark, data_dir).where("name IS NOT NULL AND localtime IS NOT NULL AND sunrise IS NOT NULL "
                                            "AND sunset IS NOT NULL")
    minutes = ((F.unix_micros(F.col("sunset").cast("timestamp")) - F.unix_micros(F.col("sunrise").cast("timestamp")))
               / F.lit(60000000)).cast("int")
    return o.withColumn("_m", minutes).groupBy("name", F.to_date("localtime").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.min("_m").alias("min_daylight"), F.max("_m").alias("max_daylight"),
        F.date_format(F.min("sunrise"), "HH:mm:ss").alias("earliest_sunrise"))


def wind_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind rose per city: observations and mean speed by reported direction."""
    o = observations(spark, data_dir).where("name IS NOT NULL AND wind_dir IS NOT NULL")
    return o.groupBy("name", "wind_dir").agg(F.count(F.lit(1)).alias("observations"),
                                              F.avg("wind_speed").alias("avg_speed"))


def weather_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each description is reported per city, counting every array element."""
    o = observations(spark, data_dir).select("msg_id", "name", F.explode("weather_descriptions").alias("d"))
    o = o.where(F.col("d").isNotNull()).withColumn("description", F.regexp_replace("d", r"(?U)^\s+|\s+$", ""))
    return o.groupBy("name", "description").agg(F.count(F.lit(1)).alias("mentions"),
                                                 F.countDistinct("msg_id").alias("observations"))


def temperature_anomalies(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Observations at least ``z_limit`` standard deviations from their city's mean
    for that local hour of day."""
    d = _dedupe(observations(spark, data_dir), ["temperature", "localtime"])
    d = d.where("temperature IS NOT NULL AND localtime IS NOT NULL").withColumn("_h", F.hour("localtime"))
    stats = d.groupBy("name", "_h").agg(F.avg("temperature").alias("mean_temp"),
                                        F.stddev_pop("temperature").alias("_sd"), F.count(F.lit(1)).alias("_n"))
    j = d.join(stats, ["name", "_h"]).where((F.col("_n") > 1) & (F.col("_sd") > 0))
    z = (F.col("temperature") - F.col("mean_temp")) / F.col("_sd")
    return j.select("name", "localtime_epoch", "temperature", "mean_temp", z.alias("z")).where(F.abs("z") >= z_limit)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per city (rank error 1e-4)."""
    o = observations(spark, data_dir).where("name IS NOT NULL AND temperature IS NOT NULL")
    q = F.percentile_approx("temperature", [0.5, 0.95], 10000)
    return o.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "name", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))


def duplicate_weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once, byte for byte, and how far apart.

    Grouped by the SHA-256 of the value bytes, so the shuffle carries 32-byte
    keys rather than whole documents.
    """
    m = weather_messages(spark, data_dir).where("value IS NOT NULL AND length(value) > 0")
    m = m.select(F.sha2("value", 256).alias("value_hash"), F.concat_ws(":", "topic", "partition", "offset").alias("msg_id"),
                 F.col("timestamp").alias("ts"), "partition", "offset")
    agg = m.groupBy("value_hash").agg(
        F.min_by("msg_id", F.struct("ts", "partition", "offset")).alias("first_msg_id"),
        F.count(F.lit(1)).alias("copies"), F.min("ts").alias("_a"), F.max("ts").alias("_b"))
    spread = F.floor((F.unix_micros("_b") - F.unix_micros("_a")) / F.lit(1000000)).cast("bigint")
    return agg.where("copies >= 2").select("value_hash", "first_msg_id", "copies", spread.alias("spread_seconds"))
