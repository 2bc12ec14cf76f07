"""Retail decoding and table rules on small made-up messages, including dirty rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from streamloom.domains import CUSTOMERS, PRODUCTS, SALES
from streamloom.operators import constraints as C
from streamloom.plans.retail import customer_rows, product_rows, sale_rows
from tests.conftest import messages

# Made-up customer records for the tests.
CUSTOMER_VALUES = [
    '{"customer_id": 1, "customer_name": "Ana", "age": 30, "gender": "Female", "email": "a@x.org", "city": "C1", "country": "K"}',
    '{"customer_id": 2, "customer_name": null, "age": 40, "gender": "Male", "email": "b@x.org", "city": "C1", "country": "K"}',
    '{"customer_id": 3, "customer_name": "Cy", "age": -1, "gender": "Other", "email": null, "city": "C2", "country": "K"}',
    '{"customer_id": 4, "customer_name": "Di", "age": null, "gender": "male", "email": null, "city": "C2", "country": "K"}',
    '{"customer_id": 5, "customer_name": "Ed", "age": 25.0, "gender": " Male ", "email": "a@x.org", "city": "C3", "country": "K"}',
    '{"customer_id": null, "customer_name": "Fa", "age": 20, "gender": "Male", "email": "f@x.org"}',
    '{"customer_id": 1, "customer_name": "Ana", "age": 30, "gender": "Female", "email": "a2@x.org", "city": "C9", "country": "K"}',
    '{"customer_id": 6, "customer_name": "' + "N" * 256 + '", "gender": "Female"}',
    '{"customer_id": 7, "customer_name": "Gi", "gender": "Female", "age": "25"}',
    'not json', None,
]


def test_customer_rows_decode(spark):
    rows = {r.msg_id: r for r in customer_rows(messages(spark, CUSTOMER_VALUES)).collect()}
    assert len(rows) == 9  # the two malformed messages are not rows
    assert rows["t:0:0"].customer_id == "1" and rows["t:0:0"].age == 30
    assert rows["t:0:4"].age is None and rows["t:0:4"].parse_status == "partial"
    assert rows["t:0:8"].age is None
    assert rows["t:0:5"].customer_id is None


def test_customer_rules_first_failing_reason(spark):
    checked = C.check_predicates(customer_rows(messages(spark, CUSTOMER_VALUES)), CUSTOMERS)
    got = {r.msg_id: r.reason for r in checked.collect()}
    assert got == {"t:0:0": None, "t:0:1": "null_name", "t:0:2": "age_negative", "t:0:3": "bad_gender",
                   "t:0:4": "bad_gender", "t:0:5": "null_key", "t:0:6": None, "t:0:7": "too_long", "t:0:8": None}


def test_primary_key_and_unique_email(spark):
    rows = customer_rows(messages(spark, CUSTOMER_VALUES, partitions=1))
    pk = {r.msg_id: (r.accepted, r.reason, r.first_msg_id)
          for r in C.check_primary_key(rows, ["customer_id"]).collect()}
    assert pk["t:0:0"] == (True, None, "t:0:0")
    assert pk["t:0:6"] == (False, "duplicate_key", "t:0:0")
    assert "t:0:5" not in pk  # NULL id is the not-null rule's business
    assert sum(1 for v in pk.values() if v[0]) == 7  # seven distinct ids among eight rows
    uq = {r.msg_id: r.reason for r in C.check_unique(rows, "email", reason="duplicate_email").collect()}
    assert uq == {"t:0:0": None, "t:0:1": None, "t:0:4": "duplicate_email", "t:0:5": None, "t:0:6": None}


# Made-up product records for the tests, with dirty prices and categories.
PRODUCT_VALUES = [
    '{"product_id": 100, "product_name": "P", "category": "Garden", "price": 10.005, "cost": 4.0}',
    '{"product_id": 101, "product_name": "Q", "category": " Garden", "price": -1, "cost": 4}',
    '{"product_id": 102, "product_name": "R", "category": "garden", "price": 123456789.1, "cost": null}',
    '{"product_id": 103, "product_name": "S", "category": null, "price": 5, "cost": -2}',
    '{"product_id": 104, "product_name": "T", "category": "Toys", "price": 5, "cost": 9}',
]


def test_product_money_and_rules(spark):
    rows = product_rows(messages(spark, PRODUCT_VALUES))
    got = {r.product_id: (r.price, r.reason) for r in C.check_predicates(rows, PRODUCTS).collect()}
    assert got == {"100": (Decimal("10.01"), None), "101": (Decimal("-1.00"), "price_negative"),
                   "102": (Decimal("123456789.10"), "overflow"), "103": (Decimal("5.00"), "cost_negative"),
                   "104": (Decimal("5.00"), None)}


# Made-up sale records for the tests, with dirty dates, ids and quantities.
SALE_VALUES = [
    '{"sale_id": 1, "product_id": 100, "customer_id": 1, "quantity": 2, "sale_date": "2025-3-7", "price": 20.0}',
    '{"sale_id": 2, "product_id": 999, "customer_id": 1, "quantity": 0, "sale_date": "03/07/2025", "price": 5}',
    '{"sale_id": 3, "product_id": 100, "customer_id": 1.0, "quantity": 2.0, "sale_date": "2026-02-30", "price": 1}',
    '{"sale_id": 4, "product_id": 104, "customer_id": 2, "quantity": 1, "sale_date": "2025-01-02 10:00:00", "price": -3}',
    '{"sale_id": 1, "product_id": 100, "customer_id": 1, "quantity": 2, "sale_date": "2025-3-7", "price": 20.0}',
]


def test_sale_rows_dates_ids_and_rules(spark):
    rows = sale_rows(messages(spark, SALE_VALUES))
    got = {r.msg_id: r for r in rows.collect()}
    assert got["t:0:0"].sale_date == dt.date(2025, 3, 7) and got["t:0:1"].sale_date is None
    assert got["t:0:3"].sale_date == dt.date(2025, 1, 2)
    assert got["t:0:2"].customer_id == "1.0" and got["t:0:2"].quantity is None
    assert got["t:0:0"].id != got["t:0:4"].id and len(got["t:0:0"].id) == 36
    reasons = {r.msg_id: r.reason for r in C.check_predicates(rows, SALES).collect()}
    assert reasons == {"t:0:0": None, "t:0:1": "null_date", "t:0:2": "null_date", "t:0:3": "price_negative",
                       "t:0:4": None}


def test_foreign_keys_and_cascade(spark):
    sales = sale_rows(messages(spark, SALE_VALUES, topic="s"))
    prods = product_rows(messages(spark, PRODUCT_VALUES, topic="p"))
    custs = customer_rows(messages(spark, CUSTOMER_VALUES, topic="c"))
    fk = C.check_foreign_keys(sales, [("product_id", prods, "product_id", "missing_product"),
                                      ("customer_id", custs, "customer_id", "missing_customer")])
    got = {r.msg_id: r.reason for r in fk.collect()}
    assert got == {"s:0:0": None, "s:0:1": "missing_product", "s:0:2": "missing_customer",
                   "s:0:3": None, "s:0:4": None}
    tables = {"products": prods, "sales": sales}
    surviving, deleted = C.cascade_delete(tables, {"products": PRODUCTS, "sales": SALES}, "products",
                                          F.col("category") == "Garden")
    assert sorted(r.product_id for r in surviving["products"].collect()) == ["101", "102", "103", "104"]
    assert sorted(r.msg_id for r in surviving["sales"].collect()) == ["s:0:1", "s:0:3"]


def test_latest_per_key_by_broker_time(spark):
    values = ['{"product_id": 1, "price": 1}', '{"product_id": 1, "price": 2}', '{"product_id": 2, "price": 3}']
    rows = product_rows(messages(spark, values, partitions=2))
    latest = {r.product_id: r.price for r in
              C.latest_per_key(rows, ["product_id"], ["broker_ts", "partition", "offset"], ["price"]).collect()}
    assert latest == {"1": Decimal("2.00"), "2": Decimal("3.00")}


def test_not_null_rules_from_spec(spark):
    rows = sale_rows(messages(spark, SALE_VALUES + ['{"sale_id": 9, "product_id": null, "customer_id": 1}']))
    got = {r.msg_id: r.reason for r in C.check_not_null(rows, SALES).collect()}
    assert got["t:0:5"] == "null_product_id" and got["t:0:1"] == "null_sale_date" and got["t:0:0"] is None
