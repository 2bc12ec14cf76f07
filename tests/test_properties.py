"""Laws the library promises, checked on generated rows."""

from __future__ import annotations

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamloom.domains import CUSTOMERS
from streamloom.functions.json import json_encode
from streamloom.functions.keys import msg_id, surrogate_key
from streamloom.operators import constraints as C
from streamloom.plans.retail import customer_rows
from tests.conftest import messages

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(max_size=12))
sale_row = st.tuples(
    st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)), st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    text, st.one_of(st.none(), st.decimals(min_value=-10**15, max_value=10**15, places=2, allow_nan=False)),
)


@SETTINGS
@given(st.lists(sale_row, min_size=1, max_size=20))
def test_encode_then_decode_is_identity(spark, rows):
    schema = "a bigint, b int, c string, d decimal(18,2)"
    df = spark.createDataFrame(rows, schema)
    back = df.select(F.from_json(json_encode(["a", "b", "c", "d"]), schema).alias("r")).select("r.*")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


customer = st.fixed_dictionaries({
    "customer_id": st.one_of(st.none(), st.integers(0, 50)),
    "customer_name": st.one_of(st.none(), st.text(max_size=5)),
    "age": st.one_of(st.none(), st.integers(-3, 90), st.floats(0, 90, allow_nan=False)),
    "gender": st.sampled_from([None, "Male", "Female", "Other", "male", " Male"]),
    "email": st.one_of(st.none(), st.sampled_from(["a@x", "b@x", "A@x"])),
})


@SETTINGS
@given(st.lists(customer, min_size=1, max_size=25))
def test_checks_partition_their_input(spark, docs):
    rows = customer_rows(messages(spark, [json.dumps(d) for d in docs], partitions=3))
    n = rows.count()
    checked = C.check_predicates(rows, CUSTOMERS)
    accepted, rejected = C.split(checked)
    assert accepted.count() + rejected.count() == n
    pk = C.check_primary_key(rows, ["customer_id"])
    ids = {d["customer_id"] for d in docs if d["customer_id"] is not None}
    assert pk.where("accepted").count() == len(ids)
    assert pk.count() == sum(1 for d in docs if d["customer_id"] is not None)


@SETTINGS
@given(st.integers(1, 6), st.integers(1, 40))
def test_keys_do_not_depend_on_partitioning(spark, parts, n):
    df = messages(spark, [f"v{i}" for i in range(n)], partitions=3).select(msg_id().alias("msg_id"))
    a = {r.msg_id: r.k for r in df.select("msg_id", surrogate_key("x").alias("k")).collect()}
    b = {r.msg_id: r.k for r in df.repartition(parts).select("msg_id", surrogate_key("x").alias("k")).collect()}
    assert a == b


def test_decimal_round_trip_keeps_scale(spark):
    df = spark.createDataFrame([(Decimal("1.50"),)], "d decimal(18,2)")
    assert df.select(json_encode(["d"])).first()[0] == '{"d":1.50}'
