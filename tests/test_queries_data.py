"""Queries on the sf0.01 tables checked against brute-force Python, reference SQL
and the laws each query promises."""

from __future__ import annotations

import csv
import io
import json
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd
import pytest

from streamloom.plans import (
     files, polling, retail, retail_sql, running_totals, streams_sql, uniqueness,
    upkeep, weather, weather_sql,
)


def _pdf(sf001, name):
    return pd.read_parquet(os.path.join(sf001, f"{name}.parquet"))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(rows):
    def n(v):
        if isinstance(v, (list, tuple)):
            return tuple(n(x) for x in v)
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, Decimal):
            return round(float(v), 6)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(n(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("fn,sql", [
    (weather.duplicate_weather_documents, weather.DUPLICATE_WEATHER_DOCUMENTS_SQL),
    (weather.weather_by_city_day, weather.WEATHER_BY_CITY_DAY_SQL),
    (running_totals.weather_by_city_day_running, weather.WEATHER_BY_CITY_DAY_SQL),
    (uniqueness.customers_in_two_deliveries, uniqueness.CUSTOMERS_IN_TWO_DELIVERIES_SQL),
    (weather.late_weather_messages, weather.LATE_WEATHER_MESSAGES_SQL),
    (weather.dedupe_weather_observations, weather.DEDUPE_WEATHER_OBSERVATIONS_SQL),
    (weather.city_latest_observation, weather.CITY_LATEST_OBSERVATION_SQL),
    (weather.wind_direction_counts, weather.WIND_DIRECTION_COUNTS_SQL),
    (polling.weather_polling, polling.WEATHER_POLLING_SQL),
    (upkeep.weather_tables_upkeep, weather_sql.WEATHER_TABLES_UPKEEP_SQL),
    (retail.check_customer_rules, retail_sql.CHECK_CUSTOMER_RULES_SQL),
    (retail.check_product_rules, retail_sql.CHECK_PRODUCT_RULES_SQL),
    (retail.check_sale_rules, retail_sql.CHECK_SALE_RULES_SQL),
    (retail.customer_key_check, retail_sql.CUSTOMER_KEY_CHECK_SQL),
    (retail.customer_email_unique, retail_sql.CUSTOMER_EMAIL_UNIQUE_SQL),
    (retail.sale_orphans, retail_sql.SALE_ORPHANS_SQL),
    (retail.sales_view, retail_sql.SALES_VIEW_SQL),
    (retail.top_products_by_revenue, retail_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (retail.top_customers_by_spend, retail_sql.TOP_CUSTOMERS_BY_SPEND_SQL),
    (retail.margin_by_product, retail_sql.MARGIN_BY_PRODUCT_SQL),
    (retail.sale_price_deviation, retail_sql.SALE_PRICE_DEVIATION_SQL),
    (retail.rolling_7day_product_sales, retail_sql.ROLLING_7DAY_PRODUCT_SALES_SQL),
    (retail.customer_cohort_retention, retail_sql.CUSTOMER_COHORT_RETENTION_SQL),
    (retail.late_parent_sales, retail_sql.LATE_PARENT_SALES_SQL),
    (retail.conform_retail_types, retail_sql.CONFORM_RETAIL_TYPES_SQL),
    (retail.cascade_delete_product, retail_sql.CASCADE_DELETE_PRODUCT_SQL),
    (retail.customer_change_history, retail_sql.CUSTOMER_CHANGE_HISTORY_SQL),
    (weather.ingest_weather_request, weather_sql.INGEST_WEATHER_REQUEST_SQL),
    (weather.ingest_weather_location, weather_sql.INGEST_WEATHER_LOCATION_SQL),
    (weather.ingest_weather_astro, weather_sql.INGEST_WEATHER_ASTRO_SQL),
    (weather.ingest_weather_air_quality, weather_sql.INGEST_WEATHER_AIR_QUALITY_SQL),
    (weather.ingest_weather_current, weather_sql.INGEST_WEATHER_CURRENT_SQL),
    (weather.ingest_weather_datas, weather_sql.INGEST_WEATHER_DATAS_SQL),
    (weather.weather_view, weather_sql.WEATHER_VIEW_SQL),
    (weather.weather_rejects, weather_sql.WEATHER_REJECTS_SQL),
    (weather.hourly_air_quality, weather_sql.HOURLY_AIR_QUALITY_SQL),
    (weather.pollution_episodes, weather_sql.POLLUTION_EPISODES_SQL),
    (weather.daylight_by_city_day, weather_sql.DAYLIGHT_BY_CITY_DAY_SQL),
    (weather.temperature_anomalies, weather_sql.TEMPERATURE_ANOMALIES_SQL),
    (weather.weather_condition_counts, weather_sql.WEATHER_CONDITION_COUNTS_SQL),
    (weather.cascade_delete_astro, weather_sql.CASCADE_DELETE_ASTRO_SQL),
    (weather.decode_weather_documents, weather_sql.DECODE_WEATHER_DOCUMENTS_SQL),
    (weather.conform_weather_types, weather_sql.CONFORM_WEATHER_TYPES_SQL),
    (retail.sales_by_category_month, retail_sql.SALES_BY_CATEGORY_MONTH_SQL),
    (retail.approx_heavy_hitter_products, retail_sql.APPROX_HEAVY_HITTER_PRODUCTS_SQL),
    (retail.rejects_by_reason, retail_sql.REJECTS_BY_REASON_SQL),
    (retail.sales_vs_weather_daily, streams_sql.SALES_VS_WEATHER_DAILY_SQL),
])
def test_matches_reference_sql(spark, sf001, duck, fn, sql):
    assert _norm(fn(spark, sf001).collect()) == _norm(duck.sql(sql).fetchall())


def test_read_sale_csv_matches_python_csv(spark, sf001):
    lines = _pdf(sf001, "sale_csv_rows").sort_values(["file", "line_no"])
    exp = {}
    for (file, no, line) in lines[["file", "line_no", "line"]].itertuples(index=False):
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text == "":
            continue
        f = next(csv.reader(io.StringIO(text)))
        f += [""] * (7 - len(f))

        def integer(x, bits=64):
            try:
                v = int(x)
            except ValueError:
                return None
            return v if -2 ** (bits - 1) <= v < 2 ** (bits - 1) else None

        def money(x):
            try:
                return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)
            except Exception:
                return None

        exp[(file, no)] = (integer(f[0]), integer(f[1]), integer(f[2]), integer(f[3], 32), f[4] or None,
                           money(f[5]) if f[5] else None, f[6] or None)
    got = {(r.file, r.line_no): (r.sale_id, r.product_id, r.customer_id, r.quantity, r.sale_date, r.price, r.channel)
           for r in files.read_sale_csv(spark, sf001).collect()}
    assert got == exp


def _brute_sale_rejects(lines):
    """Reject rows from Python's csv module and plain integer/decimal parsing."""
    bits = {"sale_id": 64, "product_id": 64, "customer_id": 64, "quantity": 32}
    out = set()
    for (file, no, line) in lines:
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text == "":
            continue
        f = next(csv.reader(io.StringIO(text)))
        for i, name in enumerate(files.SALE_FILE_FIELDS):
            raw = f[i] if i < len(f) and f[i] != "" else None
            if raw is None:
                continue
            if name in bits:
                try:
                    v = int(raw)
                    ok = -2 ** (bits[name] - 1) <= v < 2 ** (bits[name] - 1)
                except ValueError:
                    ok = False
                if not ok:
                    out.add((file, no, name, "int" if bits[name] == 32 else "bigint", raw, line))
            elif name == "price":
                try:
                    Decimal(raw)
                except Exception:
                    out.add((file, no, name, "decimal(18,2)", raw, line))
        if len(f) > 7 and f[7] != "":
            out.add((file, no, "(surplus)", None, f[7], line))
    return out


def test_sale_file_rejects_match_python(spark, sf001, tmp_path):
    # Made-up sales lines for the test: bad numbers, an overflowing quantity,
    # quoted commas, a surplus field, blank fields and a carriage return.
    made_up = [
        "sale_id,product_id,customer_id,quantity,sale_date,price,channel",
        "1,10,100,2,2024-01-05,9.99,online",
        "2x,10,100,2,2024-01-05,9.99,online",
        "3,10,100,3000000000,2024-01-05,abc,\"store, main\"",
        "4,,100,,2024-01-06,,online,extra",
        "",
        "5,1.5,100,1,2024-01-07,1.00,\"say \"\"hi\"\"\"\r",
        "6,11,100,1,2024-01-07,12.50,online\r",
    ]
    rows = [("sales_2024_1.csv", i + 1, line) for i, line in enumerate(made_up)]
    spark.createDataFrame(rows, "file string, line_no bigint, line string") \
        .write.parquet(str(tmp_path / "sale_csv_rows.parquet"))
    got = {tuple(r) for r in files.sale_file_rejects(spark, str(tmp_path)).collect()}
    exp = _brute_sale_rejects(rows)
    assert {(r[1], r[2]) for r in exp} == {(3, "sale_id"), (4, "quantity"), (4, "price"), (5, "(surplus)"),
                                           (7, "product_id")}
    assert got == exp
    real = _pdf(sf001, "sale_csv_rows")[["file", "line_no", "line"]].itertuples(index=False)
    assert {tuple(r) for r in files.sale_file_rejects(spark, sf001).collect()} == _brute_sale_rejects(real)


def test_encode_round_trips(spark, sf001):
    rows = files.encode_sales_json(spark, sf001).collect()
    assert rows and all(r.roundtrip_ok for r in rows)
    assert all(list(json.loads(r.json)) == files.SALE_FILE_FIELDS for r in rows[:50])


def test_key_and_unique_laws(spark, sf001):
    pk = retail.customer_key_check(spark, sf001).collect()
    ids = {r.customer_id for r in pk}
    assert sum(r.accepted for r in pk) == len(ids)
    assert all((r.reason is None) == r.accepted for r in pk)
    uq = retail.customer_email_unique(spark, sf001).collect()
    accepted = [r.email for r in uq if r.accepted]
    assert len(accepted) == len(set(accepted)) == len({r.email for r in uq})


def test_identity_clusters_match_union_find(spark, sf001):
    rows = retail.customers(spark, sf001).where("customer_id IS NOT NULL AND email IS NOT NULL") \
        .select("customer_id", "email").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(("id", r.customer_id)), find(("mail", r.email.strip().lower()))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for r in rows:
        groups[find(("id", r.customer_id))].add(r.customer_id)
    exp = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in retail.customer_identity_clusters(spark, sf001).collect()}
    assert got == exp


def test_change_history_laws(spark, sf001):
    rows = retail.customer_change_history(spark, sf001).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.customer_id].append(r)
    for versions in per.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(v.is_current for v in versions) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from


def test_heavy_hitters_and_distinct_estimates(spark, sf001):
    s = retail.sales(spark, sf001)
    exact = Counter(r.product_id for r in s.where("product_id IS NOT NULL").collect())
    n = sum(exact.values())
    got = {r.product_id: r.approx_count for r in retail.approx_heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())
    months = defaultdict(set)
    for r in s.where("sale_date IS NOT NULL AND customer_id IS NOT NULL").collect():
        months[r.sale_date.replace(day=1)].add(r.customer_id)
    for r in retail.approx_distinct_customers_per_month(spark, sf001).collect():
        assert abs(r.approx_customers - len(months[r.month])) <= 0.05 * len(months[r.month])


def test_temperature_quantile_ranks(spark, sf001):
    obs = weather.observations(spark, sf001).where("name IS NOT NULL AND temperature IS NOT NULL") \
        .select("name", "temperature").collect()
    per = defaultdict(list)
    for r in obs:
        per[r.name].append(r.temperature)
    for r in weather.approx_temperature_quantiles(spark, sf001).collect():
        vals = sorted(per[r.name])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_weather_view_equals_observations(spark, sf001):
    cols = ["msg_id", "name", "localtime", "temperature", "pm2_5", "sunrise"]
    view = weather.weather_view(spark, sf001).select(*cols)
    flat = weather.observations(spark, sf001).select(*cols)
    assert view.exceptAll(flat).count() == 0 and flat.exceptAll(view).count() == 0


def test_current_state_matches_batch(spark, sf001):
    from streamloom.plans import streams
    latest = {r.customer_id: (r.city, r.email) for r in retail.latest_customers(spark, sf001).collect()}
    merged = {r.customer_id: (r.city, r.email) for r in streams.customers_current_state(spark, sf001).collect()}
    assert merged == latest
    prods = retail.products(spark, sf001).where("product_id IS NOT NULL").toPandas()
    prods = prods.sort_values(["broker_ts", "partition", "offset"])
    exp = {}
    for pid, g in prods.groupby("product_id"):
        prices = list(g["price"])
        exp[pid] = sum(1 for a, b in zip(prices, prices[1:]) if not (a == b or (pd.isna(a) and pd.isna(b))))
    got = {r.product_id: r.price_changes for r in streams.products_current_state(spark, sf001).collect()}
    assert got == exp


def test_pollution_episodes_match_python(spark, sf001):
    kept = weather.dedupe_weather_observations(spark, sf001).select("city", "localtime_epoch", "msg_id").collect()
    pm = {r.msg_id: r.pm2_5 for r in weather.observations(spark, sf001).select("msg_id", "pm2_5").collect()}
    per = defaultdict(list)
    for r in kept:
        if pm[r.msg_id] is not None:
            per[r.city].append((r.localtime_epoch, pm[r.msg_id]))
    exp = set()
    for city, seq in per.items():
        run = []
        for t, v in sorted(seq) + [(None, 0.0)]:
            if t is not None and v > weather.UNHEALTHY_PM2_5:
                run.append((t, v))
            elif run:
                exp.add((city, run[0][0], run[-1][0], len(run), max(x[1] for x in run)))
                run = []
    got = {tuple(r) for r in weather.pollution_episodes(spark, sf001, bucket_seconds=3600).collect()}
    assert got == exp


def test_publish_sales_files_matches_typed_rows(spark, sf001):
    typed = {(r.file, r.line_no): r for r in files.read_sale_csv(spark, sf001).collect()}
    msgs = files.publish_sales_files(spark, sf001).collect()
    assert len(msgs) == len(typed)
    for m in msgs:
        row, doc = typed[(m.file, m.line_no)], json.loads(m.value)
        assert list(doc) == files.SALE_FILE_FIELDS
        assert doc["sale_id"] == row.sale_id and doc["quantity"] == row.quantity and doc["channel"] == row.channel
        assert (doc["price"] is None and row.price is None) or Decimal(str(doc["price"])) == row.price
        if row.sale_id is not None:
            assert m.key == str(row.sale_id)


def test_batch_audit_counts_every_message(spark, sf001):
    from streamloom.plans import streams
    audit = streams.batch_audit(spark, sf001).collect()
    per_job = defaultdict(int)
    for r in audit:
        per_job[r.job] += r.rows
        assert r.written == (r.rows > 0) and r.preview_rows == min(r.rows, 20)
    sizes = {"sales": "sale_topic", "customers": "customer_topic", "products": "product_topic",
             "raw_archive": "archive_topic"}
    assert dict(per_job) == {job: len(_pdf(sf001, t)) for job, t in sizes.items()}
