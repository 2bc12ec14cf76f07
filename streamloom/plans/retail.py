"""The retail pipelines (customers, products, sales) and their reports.

Decoders are plain ``DataFrame -> DataFrame`` functions of a message frame in
broker shape, so they run unchanged on a batch read or a stream. Decoded rows
keep their message coordinates (``partition``, ``offset``, ``broker_ts``) for
ordering rules such as "earliest message wins" or "latest version wins".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from streamloom.domains import CUSTOMER_RECORD, CUSTOMERS, PRODUCT_RECORD, PRODUCTS, SALE_RECORD, SALES
from streamloom.functions.json import envelope_decode, json_decode, json_kind
from streamloom.functions.keys import surrogate_key
from streamloom.functions.parsing import parse_date
from streamloom.operators import constraints as C
from streamloom.operators.views import sales_view as join_sales_view
from streamloom.plans.common import topic

BOOKKEEPING = ["partition", "offset", "broker_ts", "parse_status"]
CUSTOMER_COLUMNS = ["msg_id"] + CUSTOMER_RECORD.fieldNames()
PRODUCT_COLUMNS = ["msg_id"] + PRODUCT_RECORD.fieldNames()
SALE_COLUMNS = ["msg_id", "id", "sale_id", "product_id", "customer_id", "quantity", "sale_date", "price"]
MESSAGE_ORDER = ["partition", "offset"]
VERSION_ORDER = ["broker_ts", "partition", "offset"]


# ---------------------------------------------------------------- decoders

def decode_messages(messages: DataFrame, schema) -> DataFrame:
    """Envelope plus permissive JSON decode; one row per message, malformed included.

    Money must be a JSON number: quoted amounts become NULL and make the row ``partial``.
    """
    rows = json_decode(envelope_decode(messages), schema)
    quoted = {f.name: F.when(F.col("value").rlike(rf'"{f.name}"\s*:\s*"'), F.coalesce(  # perhaps in a nested object only
        json_kind("value", f.name) == "STRING", F.lit(True))).otherwise(F.lit(False))
        for f in schema.fields if isinstance(f.dataType, DecimalType)}
    status = F.col("parse_status")
    for found in quoted.values():
        status = F.when((status == "ok") & found, "partial").otherwise(status)
    return rows.withColumns({"parse_status": status, **{name: F.when(~found, F.col(name)) for name, found in quoted.items()}})


def _payload(wanted: bool) -> list[Column]:
    """The message value, for rows that may have to be corrected and resubmitted."""
    return [F.col("value").alias("payload")] if wanted else []


def decoded_customers(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, CUSTOMER_RECORD)


def decoded_products(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, PRODUCT_RECORD)


def decoded_sales(messages: DataFrame) -> DataFrame:
    """Sale messages with a generated ``id`` each and the date typed by cast rules."""
    d = decode_messages(messages, SALE_RECORD)
    return d.withColumn("id", surrogate_key("sales")).withColumn("sale_date", parse_date("sale_date"))


def _well_formed(decoded: DataFrame, columns: list[str], payload: bool) -> DataFrame:
    return decoded.where(F.col("parse_status") != "malformed").select(*columns, *BOOKKEEPING, *_payload(payload))


def customer_rows(messages: DataFrame, payload: bool = False) -> DataFrame:
    """Decoded customers: one row per message that is one JSON object."""
    return _well_formed(decoded_customers(messages), CUSTOMER_COLUMNS, payload)


def product_rows(messages: DataFrame, payload: bool = False) -> DataFrame:
    return _well_formed(decoded_products(messages), PRODUCT_COLUMNS, payload)


def sale_rows(messages: DataFrame, payload: bool = False) -> DataFrame:
    return _well_formed(decoded_sales(messages), SALE_COLUMNS, payload)


def quarantined(malformed: DataFrame, table_name: str) -> DataFrame:
    """Malformed messages, each with the ``detail`` of why, as rows of the rejects table."""
    return malformed.select(F.lit(table_name).alias("table_name"), "msg_id", "detail", F.lit("malformed").alias("reason"),
                            F.col("value").alias("payload"), "broker_ts")


def malformed_rows(messages: DataFrame, table_name: str) -> DataFrame:
    """Messages that are not one JSON object, with their payload, for the rejects table."""
    from streamloom.functions.json import is_json_object, reject_reason
    found = envelope_decode(messages).where(~is_json_object("value"))
    return quarantined(found.withColumn("detail", reject_reason("value")), table_name)


def customers(spark: SparkSession, data_dir: str, payload: bool = False) -> DataFrame:
    return customer_rows(topic(spark, data_dir, "customer_topic"), payload)


def products(spark: SparkSession, data_dir: str, payload: bool = False) -> DataFrame:
    return product_rows(topic(spark, data_dir, "product_topic"), payload)


def sales(spark: SparkSession, data_dir: str, payload: bool = False) -> DataFrame:
    return sale_rows(topic(spark, data_dir, "sale_topic"), payload)


# ---------------------------------------------------------------- rules

def load_with_quarantine(checked: DataFrame, table: str, verdict: list[str], job: str) -> DataFrame:
    """Load checked rows in one write: accepted ones into folder ``table=<table>``,
    rejected ones with their reason and their message (``payload``) into
    ``table=quarantine``, so they can be corrected and resubmitted.
    Returns the ``verdict`` columns of both, read back from what was written."""
    from streamloom import session
    spark = checked.sparkSession
    root = session.run_dir(spark, job) + "/tables"
    dest = F.when(F.col("accepted"), F.lit(table)).otherwise(F.lit("quarantine"))
    payload = F.when(~F.col("accepted"), F.col("payload"))
    out = checked.withColumn("payload", payload).withColumn("table", dest)
    out.write.partitionBy("table").parquet(root)
    # The schema is given: an empty input writes no partition to infer it from.
    return spark.read.schema(out.schema).parquet(root).select(*verdict)


def checked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_predicates(customers(spark, data_dir, payload=True), CUSTOMERS)


def checked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_predicates(products(spark, data_dir, payload=True), PRODUCTS)


def checked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_predicates(sales(spark, data_dir, payload=True), SALES)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with ``product_found``, ``customer_found`` and the first missing reference."""
    return C.check_foreign_keys(sales(spark, data_dir, payload=True), [
        ("product_id", products(spark, data_dir), "product_id", "missing_product"),
        ("customer_id", customers(spark, data_dir), "customer_id", "missing_customer"),
    ]).withColumnsRenamed({"product_id_found": "product_found", "customer_id_found": "customer_found"})


def check_customer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared customers rules; the first failing rule is the reason. Accepted
    rows load, rejected rows go to quarantine."""
    return load_with_quarantine(checked_customers(spark, data_dir), "customers",
                                ["msg_id", "customer_id", "accepted", "reason"], "customer_rules")


def check_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_quarantine(checked_products(spark, data_dir), "products",
                                ["msg_id", "product_id", "accepted", "reason"], "product_rules")


def check_sale_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_quarantine(checked_sales(spark, data_dir), "sales",
                                ["msg_id", "sale_id", "accepted", "reason"], "sale_rules")


def customer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary key over the whole topic: earliest message per id wins."""
    checked = C.check_primary_key(customers(spark, data_dir), ["customer_id"], MESSAGE_ORDER)
    return checked.select("msg_id", "customer_id", "accepted", "reason", "first_msg_id")


def customer_email_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique e-mail: earliest row per exact address wins; NULL addresses never clash."""
    checked = C.check_unique(customers(spark, data_dir), "email", MESSAGE_ORDER, reason="duplicate_email")
    return checked.select("msg_id", "customer_id", "email", "accepted", "reason")


def sale_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's product and customer reference checked against the whole topics;
    orphans are kept with their payload in quarantine for resubmission."""
    return load_with_quarantine(orphan_check(spark, data_dir), "sales", ["msg_id", "sale_id", "product_found", "customer_found", "reason"],
                                "sale_orphans")


def conform_retail_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow money to decimal(10,2) (rounded half up) and check id lengths.

    A value of 100000000 or more is rejected as ``overflow`` instead of turning
    into a NULL that would pass every other rule.
    """
    limit = 100000000

    def narrow(df: DataFrame, table_name: str, money: list[str], ids: list[str]) -> DataFrame:
        over = F.lit(False)
        for m in money:
            over = over | F.coalesce(F.abs(F.col(m)) >= limit, F.lit(False))
        long_id = F.lit(False)
        for i in ids:
            long_id = long_id | F.coalesce(F.char_length(F.col(i)) > 50, F.lit(False))
        reason = F.when(over, "overflow").when(long_id, "too_long")
        cast = {m: F.when(reason.isNull(), F.round(F.col(m), 2).try_cast("decimal(10,2)")) for m in money}
        return df.select(
            F.lit(table_name).alias("table_name"), "msg_id",
            cast.get("price", F.lit(None)).cast("decimal(10,2)").alias("price"),
            cast.get("cost", F.lit(None)).cast("decimal(10,2)").alias("cost"),
            reason.isNull().alias("accepted"), reason.alias("reason"))

    prods = narrow(products(spark, data_dir), "products", ["price", "cost"], ["product_id"])
    sale = narrow(sales(spark, data_dir), "sales", ["price"], ["sale_id", "product_id", "customer_id"])
    return prods.unionByName(sale)


def cascade_delete_product(spark: SparkSession, data_dir: str, category: str = "Garden") -> DataFrame:
    """Delete one category's products and, through the foreign key, their sales."""
    prods = products(spark, data_dir).where(F.col("product_id").isNotNull())
    first = C.earliest_per_key(prods, ["product_id"], MESSAGE_ORDER, "msg_id")
    prods = prods.join(first.withColumnRenamed("first_msg_id", "msg_id"), ["product_id", "msg_id"], "left_semi")
    tables = {"products": prods, "sales": sales(spark, data_dir)}
    specs = {"products": PRODUCTS, "sales": SALES}
    return delete_report(C.mark_cascade(tables, specs, "products", F.col("category") == F.lit(category)))


def delete_report(marked: dict[str, DataFrame]) -> DataFrame:
    """rows_before / rows_deleted / rows_after per table whose rows are marked ``deleted``."""
    out = None
    for name, rows in marked.items():
        part = rows.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("deleted").alias("rows_deleted")).select(
            F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("rows_after", F.col("rows_before") - F.col("rows_deleted"))


def _rule_and_malformed_reasons(messages: DataFrame, schema, spec, table_name: str, prepare=None) -> DataFrame:
    """One decode of a topic: ``malformed`` for messages that are not one JSON
    object, else the first failing declared rule (NULL when none)."""
    d = decode_messages(messages, schema)
    if prepare is not None:
        d = prepare(d)
    reason = F.when(F.col("parse_status") == "malformed", F.lit("malformed")).otherwise(C.first_failing(spec.rules))
    return d.select(F.lit(table_name).alias("table_name"), reason.alias("reason"))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each rule rejected, per table, across the retail loads.

    Declared rules and malformed messages come from one decode per topic; the
    key, e-mail and foreign-key checks add their own rejections.
    """
    def sale_types(d: DataFrame) -> DataFrame:
        return d.withColumn("sale_date", parse_date("sale_date"))

    def rejected(df: DataFrame, table_name: str) -> DataFrame:
        return df.where(~F.col("accepted")).select(F.lit(table_name).alias("table_name"), "reason")

    parts = [
        _rule_and_malformed_reasons(topic(spark, data_dir, "customer_topic"), CUSTOMER_RECORD, CUSTOMERS, "customers"),
        _rule_and_malformed_reasons(topic(spark, data_dir, "product_topic"), PRODUCT_RECORD, PRODUCTS, "products"),
        _rule_and_malformed_reasons(topic(spark, data_dir, "sale_topic"), SALE_RECORD, SALES, "sales", sale_types),
        rejected(customer_key_check(spark, data_dir), "customers"),
        rejected(customer_email_unique(spark, data_dir), "customers"),
        rejected(orphan_check(spark, data_dir), "sales"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull()).groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))


# ---------------------------------------------------------------- views and reports

def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest version by broker time, then partition, then offset."""
    cols = ["product_name", "category", "price", "cost"]
    rows = products(spark, data_dir).where(F.col("product_id").isNotNull())
    return C.latest_per_key(rows, ["product_id"], VERSION_ORDER, cols)


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["customer_name", "age", "gender", "email", "city", "country"]
    rows = customers(spark, data_dir).where(F.col("customer_id").isNotNull())
    return C.latest_per_key(rows, ["customer_id"], VERSION_ORDER, cols)


def accepted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales passing the declared rules, once per sale_id (earliest message wins)."""
    checked = C.check_predicates(sales(spark, data_dir), SALES).where("accepted")
    cols = ["msg_id", "id", "product_id", "customer_id", "quantity", "sale_date", "price", "broker_ts"]
    first = F.min_by(F.struct(*cols), F.struct(*MESSAGE_ORDER)).alias("_s")
    return checked.groupBy("sale_id").agg(first).select("sale_id", "_s.*")


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with their product and customer attributes, for reporting."""
    return join_sales_view(accepted_sales(spark, data_dir), latest_products(spark, data_dir),
                           latest_customers(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, with units and share of all revenue."""
    view = sales_view(spark, data_dir)
    # category is one value per product (latest version), so it can be a grouping key.
    per = view.groupBy("product_id", "category").agg(
        F.sum("price").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sales"))
    # The total of the per-product revenues is the total revenue; computing it from
    # the same aggregate lets Spark reuse that aggregate's shuffle for the subquery.
    total = per.agg(F.sum("revenue")).scalar()
    top = per.orderBy(F.col("revenue").desc_nulls_last(), "product_id").limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), "product_id")
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "category",
                      F.col("revenue").cast("decimal(28,2)").alias("revenue"), "units", "sales",
                      (F.col("revenue").cast("double") / total.cast("double")).alias("share"))


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per country, the k customers with the highest total spend.

    The rank filter lets Spark keep only the top rows of each country in every
    task before the shuffle (window group limit), so a large country does not
    move all its customers.
    """
    per = sales_view(spark, data_dir).groupBy("country", "customer_id").agg(
        F.sum("price").alias("spend"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("country").orderBy(F.col("spend").desc_nulls_last(), "customer_id")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("country", "rank", "customer_id", F.col("spend").cast("decimal(28,2)").alias("spend"), "orders"))


def margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus quantity times the product's latest cost."""
    v = sales_view(spark, data_dir).where("price IS NOT NULL AND quantity IS NOT NULL AND cost IS NOT NULL")
    agg = v.groupBy("product_id").agg(F.sum("price").alias("revenue"),
                                      F.sum(F.col("quantity") * F.col("cost")).alias("cost_total"))
    margin = F.col("revenue") - F.col("cost_total")
    return agg.select(
        "product_id", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.col("cost_total").cast("decimal(28,2)").alias("cost_total"), margin.cast("decimal(28,2)").alias("margin"),
        F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double")).alias("margin_rate"))


def sale_price_deviation(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Sales whose unit price is more than ``threshold`` away from the list price."""
    v = sales_view(spark, data_dir).where("quantity > 0 AND price IS NOT NULL AND list_price > 0")
    unit = F.col("price").cast("double") / F.col("quantity").cast("double")
    dev = unit / F.col("list_price").cast("double") - 1
    return (v.select("sale_id", "product_id", unit.alias("unit_price"), "list_price", dev.alias("deviation"))
             .where(F.abs("deviation") > threshold))


def rolling_7day_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and sale day: that day's units and the trailing 7-day units and revenue.

    Rows are reduced to one per (product, day) before the window, so the window
    sorts at most one row per product per day whatever the sales volume.
    """
    daily = (sales_view(spark, data_dir).where(F.col("sale_date").isNotNull())
             .groupBy("product_id", F.col("sale_date").alias("day"))
             .agg(F.sum("quantity").cast("bigint").alias("day_units"), F.sum("price").alias("day_revenue")))
    w = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "product_id", "day", "day_units",
        F.sum("day_units").over(w).cast("bigint").alias("units_7d"),
        F.sum("day_revenue").over(w).cast("decimal(28,2)").alias("revenue_7d"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase month and how many buy again later."""
    v = sales_view(spark, data_dir).where(F.col("sale_date").isNotNull())
    active = v.select("customer_id", F.trunc("sale_date", "month").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between("month", "cohort").cast("int")
    per = (active.join(cohort, "customer_id").groupBy("cohort", months_after.alias("months_after"))
                 .agg(F.count(F.lit(1)).alias("active")))
    return per.join(sizes, "cohort").select(
        "cohort", "months_after", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, revenue, average, minimum and maximum sale amount by category and month."""
    from streamloom.operators.views import summarize
    agg = summarize(sales_view(spark, data_dir), ["category"], {"price": ["sum", "count", "min", "max"]},
                    time_col="sale_date", grain="month", bucket_name="month")
    avg = F.round(F.col("sum_price") / F.col("count_price"), 2)
    return agg.select("category", "month", F.col("rows").alias("sales"),
                      F.col("sum_price").cast("decimal(28,2)").alias("revenue"),
                      F.when(F.col("count_price") > 0, avg).cast("decimal(18,2)").alias("avg_price"),
                      F.col("min_price").cast("decimal(18,2)"), F.col("max_price").cast("decimal(18,2)"))


def approx_distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per sale month (1% standard error)."""
    s = sales(spark, data_dir).where("sale_date IS NOT NULL AND customer_id IS NOT NULL")
    return s.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", 0.01).alias("approx_customers"))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Products in at least ``support`` of all sale messages.

    Counts are combined per task before the shuffle, so the hot product costs
    one row per task; the total is a scalar subquery over the same scan.
    """
    s = sales(spark, data_dir).where(F.col("product_id").isNotNull())
    counts = s.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_count"))
    n = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= n * F.lit(support))


def late_parents(sales_rows: DataFrame, product_rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Sales published before their product or customer record, with the parents'
    first broker times and the wait in whole seconds."""
    pf = product_rows.groupBy("product_id").agg(F.min("broker_ts").alias("product_first_ts"))
    cf = customer_rows.groupBy("customer_id").agg(F.min("broker_ts").alias("customer_first_ts"))
    j = sales_rows.join(pf, "product_id", "left").join(cf, "customer_id", "left")
    late_p = F.coalesce(F.col("product_first_ts") > F.col("broker_ts"), F.lit(False))
    late_c = F.coalesce(F.col("customer_first_ts") > F.col("broker_ts"), F.lit(False))
    parent_ts = F.greatest("product_first_ts", "customer_first_ts")
    wait = (F.unix_micros(parent_ts) - F.unix_micros("broker_ts"))
    return j.where(late_p | late_c).select(
        "msg_id", "sale_id", "product_first_ts", "customer_first_ts",
        F.floor(wait / F.lit(1000000)).cast("bigint").alias("wait_seconds"))


def parked_load(spark: SparkSession, data_dir: str, max_per_trigger: int | None = None):
    """Load sales, products and customers as one stream, in any order; each sale waits until both its parents have arrived.
    Returns the tables: ``sales`` (with ``parked_at``/``loaded_at`` batch ids), ``product_keys``,
    ``customer_keys`` and the sales that ``still_parked`` finds."""
    from streamloom import session
    from streamloom.plans.common import table_path
    from streamloom.sinks.committed import CommittedTables
    from streamloom.sources.topics import BROKER_SCHEMA, concat_sources, topic_source
    from streamloom.streaming.parking import parking_handler, setup_parking
    from streamloom.streaming.runner import run_available
    session.prepare(spark)
    root = session.run_dir(spark, "parked_load")
    tables = CommittedTables(root + "/tables")
    setup_parking(spark, tables, sale_rows(spark.createDataFrame([], BROKER_SCHEMA)).schema)
    stream = concat_sources(*[
        topic_source(spark, table_path(data_dir, f"{record}_topic"), max_per_trigger=max_per_trigger)
        .withColumn("record", F.lit(record)) for record in ("sale", "product", "customer")])
    run_available(stream, parking_handler(tables, sale_rows, product_rows, customer_rows), root + "/checkpoint")
    return tables


def late_parent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that arrived before their product or customer record, and how long
    they waited.

    The three topics are loaded as one stream (``parked_load``):
    sales whose parents are not there yet are held and loaded once both have
    arrived. The waits are computed from what that load stored: every sale it
    saw and the broker times of the parent records it saw.
    """
    from streamloom.streaming.parking import still_parked
    tables = parked_load(spark, data_dir)
    seen = tables.read(spark, "sales").drop("loaded_at").unionByName(still_parked(spark, tables))
    return late_parents(seen, tables.read(spark, "product_keys"), tables.read(spark, "customer_keys"))


def sales_vs_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per customer city beside that city's daily weather."""
    from streamloom.plans.weather import weather_by_city_day
    daily = sales_view(spark, data_dir).groupBy("city", F.col("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(28,2)").alias("revenue"))
    wx = weather_by_city_day(spark, data_dir).select(F.col("name").alias("city"), "day", "avg_temp", "observations")
    return daily.join(wx, ["city", "day"], "inner").select("city", "day", "sales", "revenue", "avg_temp", "observations")


def customer_change_history(spark: SparkSession, data_dir: str, bucket_seconds: int = 86400) -> DataFrame:
    """Validity intervals of each customer's (city, country, email) as versions arrive.

    A message starts a version when its tracked values differ (NULL-safe) from
    the previous message of the same id; identical resends start nothing. The
    previous message is found per (id, day) with a carry from earlier days
    (``previous_row``), so one very active id does not sort in one task.
    """
    from streamloom.operators.sequences import previous_row
    rows = customers(spark, data_dir).where(F.col("customer_id").isNotNull())
    bucket = F.floor(F.unix_micros("broker_ts") / F.lit(bucket_seconds * 1_000_000))
    with_prev = previous_row(rows, ["customer_id"], VERSION_ORDER, bucket, ["city", "country", "email"])
    tracked = F.struct("city", "country", "email")
    starts = with_prev.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(tracked))
    # Versions are few per id (one per change), so ordering them per id is cheap.
    wv = Window.partitionBy("customer_id").orderBy(*VERSION_ORDER)
    nxt = F.lead("broker_ts").over(wv)
    return starts.select("customer_id", F.col("broker_ts").alias("valid_from"), nxt.alias("valid_to"),
                         "city", "country", "email", nxt.isNull().alias("is_current"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through shared e-mail addresses (trimmed, lower-cased),
    grouped into connected components; the cluster id is the smallest id as text."""
    from streamloom.operators.graph import bipartite_components
    rows = customers(spark, data_dir).where("customer_id IS NOT NULL AND email IS NOT NULL")
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    edges = rows.select("customer_id", email.alias("email_key")).distinct()
    labels = bipartite_components(edges, "customer_id", "email_key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select("customer_id", F.col("component").alias("cluster_id"), "cluster_size")
