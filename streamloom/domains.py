"""The retail and weather domains: payload schemas and target table specs.

Payload schemas are what the jobs decode on the wire; every field is nullable.
Money is decoded as ``decimal(18,2)`` so a value too large for the declared
``decimal(10,2)`` is rejected by ``conform_types`` instead of silently becoming
NULL. Table specs are the declared targets, including rules that the database
would otherwise enforce.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from streamloom.specs import Col, ForeignKey, Rule, TableSpec


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
MONEY = DecimalType(18, 2)

CUSTOMER_RECORD = _struct(
    ("customer_id", S), ("customer_name", S), ("age", I), ("gender", S),
    ("email", S), ("city", S), ("country", S),
)
PRODUCT_RECORD = _struct(("product_id", S), ("product_name", S), ("category", S), ("price", MONEY), ("cost", MONEY))
SALE_RECORD = _struct(
    ("sale_id", S), ("product_id", S), ("customer_id", S), ("quantity", I), ("sale_date", S), ("price", MONEY),
)
ARCHIVE_RECORD = _struct(
    ("observed_at", S), ("station", S), ("summary", S), ("precip_type", S), ("temperature_c", D),
    ("apparent_temperature_c", D), ("humidity", D), ("wind_speed_kmh", D), ("wind_bearing_deg", D),
    ("visibility_km", D), ("pressure_mb", D), ("daily_summary", S),
)

# The weather API document: three levels, 42 leaf fields.
WEATHER_DOCUMENT = _struct(
    ("request", _struct(("type", S), ("query", S), ("language", S), ("unit", S))),
    ("location", _struct(
        ("name", S), ("country", S), ("region", S), ("lat", S), ("lon", S), ("timezone_id", S),
        ("localtime", S), ("localtime_epoch", L), ("utc_offset", S),
    )),
    ("current", _struct(
        ("observation_time", S), ("temperature", I), ("weather_code", I),
        ("weather_icons", ArrayType(S)), ("weather_descriptions", ArrayType(S)),
        ("astro", _struct(
            ("sunrise", S), ("sunset", S), ("moonrise", S), ("moonset", S), ("moon_phase", S),
            ("moon_illumination", I),
        )),
        ("air_quality", _struct(
            ("co", S), ("no2", S), ("o3", S), ("so2", S), ("pm2_5", S), ("pm10", S),
            ("us-epa-index", S), ("gb-defra-index", S),
        )),
        ("wind_speed", I), ("wind_degree", I), ("wind_dir", S), ("pressure", I), ("precip", I),
        ("humidity", I), ("cloudcover", I), ("feelslike", I), ("uv_index", I), ("visibility", I),
    )),
)

POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")
CURRENT_INTEGERS = (
    "temperature", "weather_code", "wind_speed", "wind_degree", "pressure", "precip",
    "humidity", "cloudcover", "feelslike", "uv_index", "visibility",
)
# The gender values the customers table accepts, exactly as written.
GENDERS = ("Male", "Female", "Other")
# Money columns are declared decimal(10,2): at most 8 integer digits.
MONEY_LIMIT = 100000000

CUSTOMERS = TableSpec(
    "customers",
    (
        Col("customer_id", "string", True, 255), Col("customer_name", "string", True, 255),
        Col("age", "int"), Col("gender", "string", False, 10), Col("email", "string", False, 255),
        Col("city", "string", False, 255), Col("country", "string", False, 255),
    ),
    primary_key=("customer_id",),
    unique=("email",),
    rules=(
        Rule("null_key", "customer_id IS NULL"),
        Rule("null_name", "customer_name IS NULL"),
        Rule("age_negative", "age < 0"),
        Rule("bad_gender", "gender NOT IN (" + ", ".join(f"'{g}'" for g in GENDERS) + ")"),
        Rule("too_long", "char_length(customer_id) > 255 OR char_length(customer_name) > 255 OR "
             "char_length(email) > 255 OR char_length(city) > 255 OR char_length(country) > 255 OR "
             "char_length(gender) > 10"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        Col("product_id", "string", True, 50), Col("product_name", "string", True, 255),
        Col("category", "string", False, 100), Col("price", "decimal(10,2)"), Col("cost", "decimal(10,2)"),
    ),
    primary_key=("product_id",),
    rules=(
        Rule("null_key", "product_id IS NULL"),
        Rule("null_name", "product_name IS NULL"),
        Rule("price_negative", "price < 0"),
        Rule("cost_negative", "cost < 0"),
        Rule("overflow", f"abs(price) >= {MONEY_LIMIT} OR abs(cost) >= {MONEY_LIMIT}"),
        Rule("too_long", "char_length(product_id) > 50 OR char_length(product_name) > 255 OR "
             "char_length(category) > 100"),
    ),
)

SALES = TableSpec(
    "sales",
    (
        Col("id", "string", True), Col("sale_id", "string", True, 50), Col("product_id", "string", True, 50),
        Col("customer_id", "string", True, 255), Col("quantity", "int"), Col("sale_date", "date", True),
        Col("price", "decimal(10,2)"),
    ),
    primary_key=("sale_id",),
    rules=(
        Rule("null_key", "sale_id IS NULL"),
        Rule("null_product", "product_id IS NULL"),
        Rule("null_customer", "customer_id IS NULL"),
        Rule("null_date", "sale_date IS NULL"),
        Rule("quantity_not_positive", "quantity <= 0"),
        Rule("price_negative", "price < 0"),
        Rule("overflow", f"abs(price) >= {MONEY_LIMIT}"),
    ),
    foreign_keys=(ForeignKey("product_id", "products", "product_id"),
                  ForeignKey("customer_id", "customers", "customer_id")),
)

KAFKA_MESSAGES = TableSpec("kafka_messages", (Col("id", "string"), Col("value", "string")))

REQUEST = TableSpec(
    "request",
    (Col("request_id", "string", True, 50), Col("type", "string", False, 50),
     Col("language", "string", False, 10), Col("unit", "string", False, 10)),
    primary_key=("request_id",),
)
LOCATION = TableSpec(
    "location",
    (
        Col("location_id", "string", True, 50), Col("name", "string", False, 255),
        Col("country", "string", False, 255), Col("region", "string"), Col("lat", "string"),
        Col("lon", "string"), Col("timezone_id", "string"), Col("localtime", "timestamp_ntz"),
        Col("localtime_epoch", "bigint"), Col("utc_offset", "string"),
    ),
    primary_key=("location_id",),
    rules=(
        Rule("overflow", "abs(round(try_cast(lat AS decimal(38,12)), 6)) >= 10000 OR "
             "abs(round(try_cast(lon AS decimal(38,12)), 6)) >= 10000 OR "
             "(lat RLIKE '^\\\\s*[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?\\\\s*$' "
             "AND try_cast(lat AS decimal(38,12)) IS NULL) OR "
             "(lon RLIKE '^\\\\s*[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?\\\\s*$' "
             "AND try_cast(lon AS decimal(38,12)) IS NULL)"),
        Rule("not_numeric", "NOT lat RLIKE '^\\\\s*[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?\\\\s*$' OR "
             "NOT lon RLIKE '^\\\\s*[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?\\\\s*$'"),
        Rule("too_long", "char_length(name) > 255 OR char_length(country) > 255"),
    ),
)
CURRENT_ASTRO = TableSpec(
    "current_astro",
    (
        Col("astro_id", "string", True, 50), Col("sunrise", "timestamp_ntz"), Col("sunset", "timestamp_ntz"),
        Col("moonrise", "timestamp_ntz"), Col("moonset", "timestamp_ntz"),
        Col("moon_phase", "string", False, 50), Col("moon_illumination", "int"),
    ),
    primary_key=("astro_id",),
    rules=(
        Rule("overflow", "abs(moon_illumination) >= 1000"),
        Rule("too_long", "char_length(moon_phase) > 50"),
    ),
)
CURRENT_AIR_QUALITY = TableSpec(
    "current_air_quality",
    (Col("quality_id", "string", True, 50),) + tuple(Col(p, "double") for p in POLLUTANTS),
    primary_key=("quality_id",),
    rules=(Rule("overflow", " OR ".join(f"abs(round({p}, 2)) >= {MONEY_LIMIT}" for p in POLLUTANTS)),),
)
CURRENT = TableSpec(
    "current",
    (
        Col("current_id", "string", True, 50), Col("observation_time", "string"), Col("temperature", "int"),
        Col("weather_code", "int"), Col("weather_icons", "array<string>"),
        Col("weather_descriptions", "array<string>"), Col("wind_speed", "int"), Col("wind_degree", "int"),
        Col("wind_dir", "string", False, 10), Col("pressure", "int"), Col("precip", "int"),
        Col("humidity", "int"), Col("cloudcover", "int"), Col("feelslike", "int"), Col("uv_index", "int"),
        Col("visibility", "int"), Col("astro_id", "string"), Col("quality_id", "string"),
    ),
    primary_key=("current_id",),
    rules=(Rule("too_long", "char_length(wind_dir) > 10"),),
    foreign_keys=(ForeignKey("astro_id", "current_astro", "astro_id"),
                  ForeignKey("quality_id", "current_air_quality", "quality_id")),
)
DATAS = TableSpec(
    "datas",
    (Col("data_id", "string", True, 50), Col("request_id", "string", True), Col("location_id", "string", True),
     Col("current_id", "string", True)),
    primary_key=("data_id",),
    foreign_keys=(ForeignKey("request_id", "request", "request_id"),
                  ForeignKey("location_id", "location", "location_id"),
                  ForeignKey("current_id", "current", "current_id")),
)

# Listed in the order the weather split emits them; write order comes from the foreign keys.
WEATHER_SPECS = {
    "request": REQUEST, "location": LOCATION, "current": CURRENT,
    "current_air_quality": CURRENT_AIR_QUALITY, "current_astro": CURRENT_ASTRO, "datas": DATAS,
}
