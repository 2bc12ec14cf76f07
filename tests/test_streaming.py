"""The stream jobs on small made-up topics: restart, replay, failure recovery,
and streaming aggregates against brute-force answers."""

from __future__ import annotations

import copy
import datetime as dt
import json
import os
import random
import tempfile
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamloom.plans import streams
from tests.conftest import BASE_TS, messages
from tests.test_weather import DOC

CITIES = ["Velmora", "Kestrel Bay", "São Tirel"]


def _weather_values(n: int = 60, seed: int = 3):
    """Made-up weather documents: three cities, observation times that go back
    and forth, resent copies, and a few malformed messages."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if i % 17 == 5:
            out.append('{"current": ')
            continue
        if i % 11 == 7 and out and out[-1] and out[-1].startswith("{\"request"):
            out.append(out[-1])  # a byte-identical resend
            continue
        d = copy.deepcopy(DOC)
        d["location"]["name"] = CITIES[i % 3]
        d["location"]["localtime_epoch"] = 1772355900 + rnd.randrange(0, 40) * 1800
        d["current"]["temperature"] = rnd.randrange(-5, 30)
        out.append(json.dumps(d, ensure_ascii=False))
    return out


@pytest.fixture(scope="module")
def small_dir(spark):
    root = tempfile.mkdtemp(prefix="streamloom-small-")
    wx = _weather_values()
    times = [BASE_TS + dt.timedelta(minutes=(i * 7) % 50) for i in range(len(wx))]
    messages(spark, wx, topic="weather-topic", partitions=3, times=times).write.parquet(f"{root}/weather_topic.parquet")
    # Made-up customers: re-published versions, resends and a malformed message.
    cust = []
    for i in range(40):
        cid = i % 15
        cust.append(json.dumps({"customer_id": cid, "customer_name": f"N{cid}", "age": 20 + cid, "gender": "Male",
                                "email": f"c{cid % 12}@x.org", "city": f"C{i // 15}", "country": "K"}))
    cust[7] = "{broken"
    messages(spark, cust, topic="customer-topic", partitions=2).write.parquet(f"{root}/customer_topic.parquet")
    sales = [json.dumps({"sale_id": i, "product_id": i % 4, "customer_id": i % 5, "quantity": 1 + i % 3,
                         "sale_date": "2025-01-0%d" % (1 + i % 9), "price": 1.5 * i}) for i in range(30)]
    messages(spark, sales, topic="sales-topic", partitions=2).write.parquet(f"{root}/sale_topic.parquet")
    prods = [json.dumps({"product_id": p, "product_name": f"P{p}", "category": "Toys", "price": 10 + i, "cost": 1})
             for i, p in enumerate((0, 1, 2, 0))]
    times = [BASE_TS + dt.timedelta(hours=h) for h in (5, 0, 9, 20)]  # some products arrive after their sales
    messages(spark, prods, topic="product-topic", times=times).write.parquet(f"{root}/product_topic.parquet")
    return root


def _well_formed(values):
    n = 0
    for v in values:
        try:
            n += isinstance(json.loads(v), dict)
        except (TypeError, ValueError):
            pass
    return n


def test_weather_job_counts(spark, small_dir):
    wx = _weather_values()
    got = {r.table_name: r.rows_written for r in streams.weather_topic_to_tables(spark, small_dir).collect()}
    ok = _well_formed(wx)
    assert got == {**{t: ok for t in streams.WEATHER_TABLES}, "rejects": len(wx) - ok}


def test_weather_restart_and_replay(spark, small_dir):
    ok = _well_formed(_weather_values())
    copies = streams.weather_restart_resume(spark, small_dir)
    assert copies.where("copies != 1").count() == 0
    assert copies.groupBy("table_name").count().where(f"count != {ok}").count() == 0
    rec = {r.table_name: (r.rows, r.orphans, r.dup_msgs) for r in streams.weather_failed_write_recovery(spark, small_dir).collect()}
    assert rec == {t: (ok, 0, 0) for t in streams.WEATHER_TABLES}
    run = streams.Run(spark, "weather", small_dir)
    assert streams._run_interrupted(run, batch_id=0, after=3) is not None
    incidents = run.incidents().collect()
    assert len(incidents) == 1 and "simulated storage outage" in incidents[0].error
    folders = {r.table_name: (r.rows, r.distinct_msg_ids) for r in streams.weather_to_parquet_folders(spark, small_dir).collect()}
    assert folders == {t: (ok, ok) for t in streams.WEATHER_TABLES}


def test_no_task_counts_the_copies_of_all_tables(spark, tmp_path):
    run = streams.Run(spark, "weather", str(tmp_path))
    for name in streams.WEATHER_TABLES:
        run.tables.setup(spark, {name: "msg_id string"})
        run.tables.write(spark.range(0, 1000, 1, 4).selectExpr("CAST(id AS STRING) AS msg_id"), name, 0)
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1b")  # few rows are dealt out like many
    try:
        tasks = Counter(r["task"] for r in streams._copies(run).withColumn("task", F.spark_partition_id()).collect())
    finally:
        spark.conf.unset(smallest)
    total = 1000 * len(streams.WEATHER_TABLES)
    assert tasks.total() == total and max(tasks.values()) < total / 2


def test_stream_equals_batch_and_restart(spark, small_dir):
    rows = streams.stream_equals_batch_customers(spark, small_dir).collect()
    assert len(rows) == 39 and all(r.in_stream and r.in_batch and r.same_values for r in rows)
    resumed = streams.retail_restart_resume(spark, small_dir)
    assert resumed.count() == 30 and resumed.where("copies != 1").count() == 0


def test_shares_of_a_topic_load_side_by_side(spark, small_dir):
    run = streams.Run(spark, "customers", small_dir).publish(records_per_file=5, shares=2)
    both, sizes, load = threading.Barrier(2, timeout=120), {}, run.handler()

    def handle(batch, batch_id):
        if batch_id < 2:  # the first batch of each stream waits for that of the other
            both.wait()
        load(batch, batch_id)
        sizes[batch_id] = batch.count()

    run.handler = lambda sink, aside: handle
    run.run(files_per_batch=1)
    assert sum(sizes.values()) == 40 and max(sizes.values()) <= 5
    assert {r.batch_id: r.rows for r in run.read("audit").collect()} == sizes
    assert run.read("customers").select("msg_id").distinct().count() == run.read("customers").count() == 39
    assert [(r.detail, r.payload) for r in run.read("rejects").collect()] == [("invalid_json", "{broken")]


def _brute_events():
    events = []
    for i, v in enumerate(_weather_values()):
        try:
            d = json.loads(v)
        except ValueError:
            continue
        events.append((d["location"]["name"], d["location"]["localtime_epoch"], d["current"]["temperature"]))
    return events


def test_hourly_windows_match_brute_force(spark, small_dir):
    exp = defaultdict(list)
    for city, epoch, temp in _brute_events():
        exp[(city, epoch - epoch % 3600)].append(temp)
    got = {(r.city, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.observations, r.avg_temp)
           for r in streams.stream_city_hourly_windows(spark, small_dir).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in exp.items()}


def test_sessions_match_brute_force(spark, small_dir):
    per_city = defaultdict(list)
    for city, epoch, _ in _brute_events():
        per_city[city].append(epoch)
    exp = set()
    for city, times in per_city.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last < 7200:
                last, n = t, n + 1
            else:
                exp.add((city, start, last + 7200, n))
                start, last, n = t, t, 1
        exp.add((city, start, last + 7200, n))
    got = {(r.city, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
            int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.events)
           for r in streams.stream_city_sessions(spark, small_dir).collect()}
    assert got == exp


def test_dedup_keeps_earliest_copy(spark, small_dir):
    src = spark.read.parquet(os.path.join(small_dir, "weather_topic.parquet")).collect()
    best = {}
    for r in src:
        if r.value is None or len(r.value) == 0:
            continue
        k = (r.timestamp, r.partition, r.offset)
        if r.value not in best or k < best[r.value][0]:
            best[r.value] = (k, f"{r.topic}:{r.partition}:{r.offset}")
    got = {r.msg_id for r in streams.stream_weather_dedup(spark, small_dir).collect()}
    assert got == {v[1] for v in best.values()}


def test_late_products_join_and_hourly_revenue(spark, small_dir):
    joined = streams.stream_sales_with_late_products(spark, small_dir)
    # sales on products 0, 1, 2 match (product 0 twice); product 3 never arrives
    exp = sum(2 if i % 4 == 0 else 1 for i in range(30) if i % 4 != 3)
    assert joined.count() == exp
    hourly = streams.stream_sales_hourly_revenue(spark, small_dir)
    assert hourly.agg(F.sum("messages")).first()[0] == 30
    assert float(hourly.agg(F.sum("revenue")).first()[0]) == pytest.approx(sum(1.5 * i for i in range(30)))


def test_current_state_merge(spark, small_dir):
    state = {r.customer_id: r for r in streams.customers_current_state(spark, small_dir).collect()}
    assert len(state) == 15
    assert state["0"].versions == 3 and state["0"].city == "C2"


def test_current_state_is_the_same_for_any_batch_size(spark, small_dir):
    for query in (streams.customers_current_state, streams.products_current_state):
        assert sorted(query(spark, small_dir).collect()) == sorted(query(spark, small_dir, files_per_batch=1).collect())
    changes = {r.product_id: r.price_changes for r in streams.products_current_state(spark, small_dir).collect()}
    assert changes == {"0": 1, "1": 0, "2": 0}


def test_rows_of_a_refused_table_are_kept_and_loaded_later(spark, small_dir):
    ok = _well_formed(_weather_values())
    got = {r.table_name: tuple(r)[1:] for r in streams.weather_write_error_continue(spark, small_dir).collect()}
    held = {"current_astro", "current", "datas"}
    assert got == {t: (0, ok, ok) if t in held else (ok, 0, ok) for t in streams.WEATHER_TABLES}


def test_repaired_messages_load_once(spark):
    root = tempfile.mkdtemp(prefix="streamloom-repairs-")
    good = json.dumps(DOC)
    # made-up messages: the second, third and fourth are broken on purpose
    messages(spark, [good, "{broken", "[1]", None], topic="w").write.parquet(f"{root}/weather_topic.parquet")
    at = lambda minute: BASE_TS + dt.timedelta(minutes=minute)
    log = [(1, "w", 0, 1, at(5), good), (2, "w", 0, 1, at(3), good), (3, "w", 0, 1, at(1), "{still broken"),
           (4, "w", 0, 0, at(1), good), (5, "w", 0, 9, at(1), good), (6, "w", 0, 2, at(1), None),
           (7, "w", 0, 2, at(2), good + " x"), (8, "w", 0, 3, at(2), good), (9, "w", 0, 3, at(2), good)]
    schema = "repair_id bigint, topic string, partition int, offset bigint, repaired_at timestamp, value string"
    spark.createDataFrame(log, schema).write.parquet(f"{root}/weather_repairs.parquet")
    got = {r.repair_id: (r.outcome, r.rows_loaded) for r in streams.weather_quarantine_resubmit(spark, root).collect()}
    assert got == {1: ("already_loaded", 0), 2: ("loaded", 6), 3: ("invalid", 0), 4: ("not_quarantined", 0),
                   5: ("not_quarantined", 0), 6: ("invalid", 0), 7: ("invalid", 0), 8: ("loaded", 6),
                   9: ("already_loaded", 0)}


def test_parked_sales_load_once_their_parents_arrive(spark, small_dir):
    from streamloom.plans import retail
    from streamloom.streaming.parking import still_parked
    tables = retail.parked_load(spark, small_dir, max_per_trigger=1)
    loaded = tables.read(spark, "sales").collect()
    parked = still_parked(spark, tables).collect()
    # every sale is either loaded exactly once or still waiting; product 3 never arrives
    assert len(loaded) + len(parked) == 30 and len({r.msg_id for r in loaded}) == len(loaded)
    assert {r.product_id for r in parked} == {"3"}
    assert any(r.loaded_at > r.parked_at for r in loaded)  # some sales waited for a later batch
    late = retail.late_parent_sales(spark, small_dir).collect()
    assert late and all(r.wait_seconds > 0 for r in late)


def test_closed_plus_open_windows_cover_everything_once(spark):
    from streamloom.sources.topics import topic_publish, topic_source
    from streamloom.streaming.aggregations import open_state, windowed_counts
    root = tempfile.mkdtemp(prefix="windows-")
    # made-up events over 30 hours, published as several files so the stream runs several batches
    times = [BASE_TS + dt.timedelta(minutes=37 * i) for i in range(50)]
    msgs = messages(spark, [str(i % 7) for i in range(50)], times=times)
    for k in range(5):  # published one slice after another, so the stream reads them in time order
        topic_publish(msgs.where(f"offset >= {10 * k} AND offset < {10 * (k + 1)}").coalesce(1), root + "/topic")
    events = topic_source(spark, root + "/topic", max_per_trigger=1).select(
        F.col("timestamp").alias("t"), F.lit("k").alias("key"), F.col("value").cast("string").cast("int").alias("v"))
    agg = windowed_counts(events, ["key"], "t", "1 hour", "2 hours", [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")])
    q = (agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", root + "/ck")
            .trigger(availableNow=True).start(root + "/out"))
    q.awaitTermination()
    closed = {(r.window_start, r.n, r.s) for r in spark.read.parquet(root + "/out").collect()}
    state = open_state(spark, root + "/ck", ["key", "window"], ["n", "s"])
    pending = {(r.key.window.start, r.value.n, r.value.s) for r in state.collect()}
    assert closed and pending and not ({c[0] for c in closed} & {p[0] for p in pending})
    exp = defaultdict(lambda: [0, 0])
    for i, t in enumerate(times):
        h = t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        exp[h][0] += 1
        exp[h][1] += i % 7
    got = {(ws.replace(tzinfo=None) if ws.tzinfo else ws): (n, s) for ws, n, s in closed | pending}
    assert got == {k: tuple(v) for k, v in exp.items()}
