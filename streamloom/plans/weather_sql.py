"""Reference SQL (DuckDB) for the weather split and the weather reports, over
the topic tables registered as views under their names.

``WEATHER_CTES`` decodes every well-formed weather message the way the
decoder does (integers only from JSON integers, clock text only in 12-hour
``h:mm AM`` form, pollutants only from decimal-number text) and derives the
same message-based keys, so the six tables can be compared row for row.
"""

from __future__ import annotations


def _uuid(h: str) -> str:
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


def _int(path: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(j, '{path}') AS {sql_type}) END")


def _clock(path: str) -> str:
    x = f"json_extract_string(j, '{path}')"
    return (f"CASE WHEN regexp_full_match({x}, '\\s*(0?[1-9]|1[0-2]):[0-5][0-9]\\s+[AaPp][Mm]\\s*') "
            f"THEN make_timestamp(1970, 1, 1, "
            f"CAST(regexp_extract({x}, '([0-9]+):', 1) AS INTEGER) % 12 "
            f"+ CASE WHEN upper(regexp_extract({x}, '([AaPp])[Mm]', 1)) = 'P' THEN 12 ELSE 0 END, "
            f"CAST(regexp_extract({x}, ':([0-9]{{2}})', 1) AS INTEGER), 0) END")


def _measure(path: str) -> str:
    x = f"json_extract_string(j, '{path}')"
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


def _text(path: str) -> str:
    return f"json_extract_string(j, '{path}')"


def _array(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'ARRAY' "
            f"THEN from_json(json_extract(j, '{path}'), '[\"VARCHAR\"]') END")


_CURRENT_INTS = ["temperature", "weather_code", "wind_speed", "wind_degree", "pressure", "precip", "humidity",
                 "cloudcover", "feelslike", "uv_index", "visibility"]
_POLLUTANTS = ["co", "no2", "o3", "so2", "pm2_5", "pm10"]

WEATHER_CTES = f"""
raw AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM weather_topic)
), w AS (
    SELECT msg_id, "partition", "offset", ts,
           {_uuid("md5('request:' || msg_id)")} AS request_id,
           {_uuid("md5('location:' || msg_id)")} AS location_id,
           {_uuid("md5('current_astro:' || msg_id)")} AS astro_id,
           {_uuid("md5('current_air_quality:' || msg_id)")} AS quality_id,
           {_uuid("md5('current:' || msg_id)")} AS current_id,
           {_uuid("md5('datas:' || msg_id)")} AS data_id,
           {_text('$.request.type')} AS type, {_text('$.request.language')} AS language,
           {_text('$.request.unit')} AS unit,
           {_text('$.location.name')} AS name, {_text('$.location.country')} AS country,
           {_text('$.location.region')} AS region, {_text('$.location.lat')} AS lat, {_text('$.location.lon')} AS lon,
           {_text('$.location.timezone_id')} AS timezone_id,
           try_strptime({_text('$.location.localtime')}, '%Y-%m-%d %-H:%M') AS localtime,
           {_int('$.location.localtime_epoch', 'BIGINT')} AS localtime_epoch,
           {_text('$.location.utc_offset')} AS utc_offset,
           strftime({_clock('$.current.observation_time')}, '%H:%M:%S') AS observation_time,
           {", ".join(f"{_int('$.current.' + c)} AS {c}" for c in _CURRENT_INTS)},
           {_array('$.current.weather_icons')} AS weather_icons,
           {_array('$.current.weather_descriptions')} AS weather_descriptions,
           {_text('$.current.wind_dir')} AS wind_dir,
           {", ".join(f"{_clock('$.current.astro.' + c)} AS {c}" for c in ("sunrise", "sunset", "moonrise", "moonset"))},
           {_text('$.current.astro.moon_phase')} AS moon_phase,
           {_int('$.current.astro.moon_illumination')} AS moon_illumination,
           {", ".join(f"{_measure('$.current.air_quality.' + c)} AS {c}" for c in _POLLUTANTS)}
    FROM raw
    WHERE j IS NOT NULL
), kept AS (
    SELECT name, localtime_epoch, count(*) AS copies,
           arg_min({{'msg_id': msg_id, 'temperature': temperature, 'humidity': humidity, 'localtime': localtime,
                     'pm2_5': pm2_5, 'pm10': pm10}}, [epoch_us(ts), "partition", "offset"]) AS k
    FROM w WHERE name IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY 1, 2
)
"""

INGEST_WEATHER_REQUEST_SQL = "WITH " + WEATHER_CTES + "SELECT msg_id, request_id, type, language, unit FROM w"

INGEST_WEATHER_LOCATION_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, location_id, name, country, region, lat, lon, timezone_id, localtime, localtime_epoch, utc_offset FROM w
"""

INGEST_WEATHER_ASTRO_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, astro_id, sunrise, sunset, moonrise, moonset, moon_phase, moon_illumination FROM w
"""

INGEST_WEATHER_AIR_QUALITY_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, quality_id, co, no2, o3, so2, pm2_5, pm10 FROM w
"""

INGEST_WEATHER_CURRENT_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, current_id, observation_time, temperature, weather_code, weather_icons, weather_descriptions,
       wind_speed, wind_degree, wind_dir, pressure, precip, humidity, cloudcover, feelslike, uv_index, visibility,
       astro_id, quality_id
FROM w
"""

INGEST_WEATHER_DATAS_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, data_id, request_id, location_id, current_id FROM w
"""

WEATHER_VIEW_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, name, country, localtime, localtime_epoch, temperature, humidity, wind_speed, precip,
       observation_time, sunrise, sunset, moon_phase, pm2_5, pm10
FROM w
"""

WEATHER_REJECTS_SQL = """
SELECT msg_id, reason, payload, broker_ts FROM (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, decode(value) AS payload, "timestamp" AS broker_ts,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN regexp_full_match(decode(value), '\\s*') THEN 'empty_value'
                WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN NULL
                WHEN json_valid(decode(value)) THEN 'not_object'
                ELSE 'invalid_json' END AS reason
    FROM weather_topic
) t
WHERE reason IS NOT NULL
"""

HOURLY_AIR_QUALITY_SQL = "WITH " + WEATHER_CTES + """
, hk AS (
    SELECT name, localtime_epoch,
           arg_min({'localtime': localtime, 'pm2_5': pm2_5, 'pm10': pm10}, [epoch_us(ts), "partition", "offset"]) AS k
    FROM w WHERE name IS NOT NULL AND localtime IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY 1, 2
)
SELECT name, date_trunc('hour', k.localtime) AS hour, count(k.pm2_5) AS readings, avg(k.pm2_5) AS avg_pm2_5,
       avg(k.pm10) AS avg_pm10, count(*) FILTER (WHERE k.pm2_5 > 35.4) AS over_35
FROM hk
GROUP BY 1, 2
"""

POLLUTION_EPISODES_SQL = "WITH " + WEATHER_CTES + """
, f AS (
    SELECT name, localtime_epoch, k.pm2_5 AS pm,
           sum(CASE WHEN k.pm2_5 > 35.4 THEN 0 ELSE 1 END)
               OVER (PARTITION BY name ORDER BY localtime_epoch ROWS UNBOUNDED PRECEDING) AS run
    FROM kept WHERE k.pm2_5 IS NOT NULL
)
SELECT name, min(localtime_epoch) AS start_epoch, max(localtime_epoch) AS end_epoch, count(*) AS readings,
       max(pm) AS peak_pm2_5
FROM f WHERE pm > 35.4
GROUP BY name, run
"""

DAYLIGHT_BY_CITY_DAY_SQL = "WITH " + WEATHER_CTES + """
SELECT name, CAST(localtime AS DATE) AS day, count(*) AS observations,
       min(CAST((epoch_us(sunset) - epoch_us(sunrise)) / 60000000 AS INTEGER)) AS min_daylight,
       max(CAST((epoch_us(sunset) - epoch_us(sunrise)) / 60000000 AS INTEGER)) AS max_daylight,
       strftime(min(sunrise), '%H:%M:%S') AS earliest_sunrise
FROM w
WHERE name IS NOT NULL AND localtime IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL
GROUP BY 1, 2
"""

TEMPERATURE_ANOMALIES_SQL = "WITH " + WEATHER_CTES + """
, t AS (SELECT name, localtime_epoch, k.temperature AS temperature, hour(k.localtime) AS h
        FROM kept WHERE k.temperature IS NOT NULL AND k.localtime IS NOT NULL)
, s AS (SELECT name, h, avg(temperature) AS mean_temp, stddev_pop(temperature) AS sd, count(*) AS n
        FROM t GROUP BY 1, 2)
SELECT name, localtime_epoch, temperature, mean_temp, z FROM (
    SELECT t.name, t.localtime_epoch, t.temperature, s.mean_temp, (t.temperature - s.mean_temp) / s.sd AS z
    FROM t JOIN s USING (name, h) WHERE s.n > 1 AND s.sd > 0
) x
WHERE abs(z) >= 3
"""

WEATHER_CONDITION_COUNTS_SQL = "WITH " + WEATHER_CTES + """
SELECT name, description, count(*) AS mentions, count(DISTINCT msg_id) AS observations FROM (
    SELECT msg_id, name, regexp_replace(d, '^\\s+|\\s+$', '', 'g') AS description
    FROM (SELECT msg_id, name, unnest(weather_descriptions) AS d FROM w) u
    WHERE d IS NOT NULL
) t
GROUP BY 1, 2
"""

CASCADE_DELETE_ASTRO_SQL = "WITH " + WEATHER_CTES + """
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_deleted,
       count(*) - count(*) FILTER (WHERE gone) AS rows_after
FROM (
    SELECT t.table_name, CASE WHEN t.table_name IN ('current_astro', 'current', 'datas')
                              THEN moon_illumination IS NULL ELSE false END AS gone
    FROM w CROSS JOIN (VALUES ('request'), ('location'), ('current'), ('current_air_quality'),
                              ('current_astro'), ('datas')) t(table_name)
) x
GROUP BY 1
"""


def _mismatch_conditions(schema, prefix: str = "$") -> list[str]:
    """SQL conditions, one per declared leaf or struct, true when the JSON value
    is present, not null, and of a kind the decoder cannot read into the type."""
    from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
    out = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if "-" not in f.name else f'{prefix}."{f.name}"'
        kind = f"json_type(j, '{path}')"
        if isinstance(f.dataType, StructType):
            out.append(f"{kind} NOT IN ('OBJECT', 'NULL')")
            out.extend(_mismatch_conditions(f.dataType, path))
        elif isinstance(f.dataType, (IntegerType, LongType)):
            t = "INTEGER" if isinstance(f.dataType, IntegerType) else "BIGINT"
            out.append(f"({kind} <> 'NULL' AND NOT coalesce({kind} IN ('UBIGINT', 'BIGINT') "
                       f"AND TRY_CAST(json_extract(j, '{path}') AS {t}) IS NOT NULL, false))")
        elif isinstance(f.dataType, ArrayType):
            out.append(f"{kind} NOT IN ('ARRAY', 'NULL')")
    return out


def _decode_status_sql() -> str:
    from streamloom.domains import WEATHER_DOCUMENT
    partial = " OR ".join(f"coalesce({c}, false)" for c in _mismatch_conditions(WEATHER_DOCUMENT))
    return f"""
WITH raw AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, "timestamp" AS broker_ts,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM weather_topic)
)
SELECT msg_id, broker_ts,
       CASE WHEN j IS NULL THEN 'malformed' WHEN {partial} THEN 'partial' ELSE 'ok' END AS parse_status,
       {_text('$.location.name')} AS city, {_int('$.location.localtime_epoch', 'BIGINT')} AS localtime_epoch,
       {_int('$.current.temperature')} AS temperature, {_int('$.current.precip')} AS precip,
       {_int('$.current.humidity')} AS humidity, {_text('$.current.air_quality.pm2_5')} AS pm2_5,
       {_text('$.current.astro.moon_phase')} AS moon_phase
FROM raw
"""


DECODE_WEATHER_DOCUMENTS_SQL = _decode_status_sql()

_NUMBER = "'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'"

CONFORM_WEATHER_TYPES_SQL = "WITH " + WEATHER_CTES + f"""
SELECT table_name, msg_id, reason IS NULL AS accepted, reason FROM (
    SELECT 'request' AS table_name, msg_id, CAST(NULL AS VARCHAR) AS reason FROM w
    UNION ALL
    SELECT 'datas', msg_id, NULL FROM w
    UNION ALL
    SELECT 'location', msg_id,
           CASE WHEN abs(round(TRY_CAST(lat AS DECIMAL(38, 12)), 6)) >= 10000
                     OR abs(round(TRY_CAST(lon AS DECIMAL(38, 12)), 6)) >= 10000
                     OR (regexp_full_match(lat, {_NUMBER}) AND TRY_CAST(lat AS DECIMAL(38, 12)) IS NULL)
                     OR (regexp_full_match(lon, {_NUMBER}) AND TRY_CAST(lon AS DECIMAL(38, 12)) IS NULL)
                THEN 'overflow'
                WHEN (lat IS NOT NULL AND TRY_CAST(lat AS DOUBLE) IS NULL)
                     OR (lon IS NOT NULL AND TRY_CAST(lon AS DOUBLE) IS NULL) THEN 'not_numeric'
                WHEN length(name) > 255 OR length(country) > 255 THEN 'too_long' END
    FROM w
    UNION ALL
    SELECT 'current_air_quality', msg_id,
           CASE WHEN {" OR ".join(f"abs(round({p}, 2)) >= 100000000" for p in _POLLUTANTS)} THEN 'overflow' END
    FROM w
    UNION ALL
    SELECT 'current_astro', msg_id,
           CASE WHEN abs(moon_illumination) >= 1000 THEN 'overflow' WHEN length(moon_phase) > 50 THEN 'too_long' END
    FROM w
    UNION ALL
    SELECT 'current', msg_id, CASE WHEN length(wind_dir) > 10 THEN 'too_long' END FROM w
) t
"""

WEATHER_OBSERVATIONS_SQL = "WITH " + WEATHER_CTES + """
SELECT msg_id, ts AS broker_ts, name, country, localtime, localtime_epoch, temperature, humidity, wind_speed,
       wind_dir, precip, feelslike, observation_time, weather_descriptions, sunrise, sunset, moon_phase,
       co, no2, o3, so2, pm2_5, pm10
FROM w
"""

# Observations from 1 May 2026 on with one value of each of the six tables.
WEATHER_TABLES_UPKEEP_SQL = r"""
WITH raw AS (
    SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM weather_topic)
), obs AS (
    SELECT msg_id, json_extract_string(j, '$.request.language') AS language, json_extract_string(j, '$.location.name') AS name,
           CASE WHEN json_type(j, '$.location.localtime_epoch') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.location.localtime_epoch') AS BIGINT) END AS localtime_epoch,
           CASE WHEN json_type(j, '$.current.temperature') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.current.temperature') AS INTEGER) END AS temperature,
           json_extract_string(j, '$.current.astro.moon_phase') AS moon_phase,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.current.air_quality.pm10'),
                                       '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(json_extract_string(j, '$.current.air_quality.pm10')) AS DOUBLE) END AS pm10
    FROM raw WHERE j IS NOT NULL
)
SELECT * FROM obs WHERE localtime_epoch IS NULL OR localtime_epoch >= epoch(TIMESTAMP '2026-05-01 00:00:00')
"""
