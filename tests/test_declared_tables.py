"""Loads under all declared rules, field drift and delivery, on small made-up messages with literal answers."""

from __future__ import annotations

import json

import pytest

from streamloom.domains import WEATHER_DOCUMENT
from streamloom.plans import declared, drift, retail
from tests.conftest import messages


def _store(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _customer(**fields):
    return json.dumps({"customer_id": 1, "customer_name": "Ann", "age": 30, "gender": "Female", "email": None} | fields)


def _sale(**fields):
    return json.dumps({"sale_id": 1, "product_id": 7, "customer_id": 1, "quantity": 1, "sale_date": "2026-01-02", "price": 5.0} | fields)


def test_retail_rules_apply_in_turn(spark, tmp_path):
    _store(messages(spark, [
        _customer(age=-1, email="a@x"),  # breaks its own rule, so it takes neither id nor e-mail
        _customer(email="a@x"), _customer(email="b@x"),
        _customer(customer_id=2, email="a@x"), _customer(customer_id=3, email="b@x"), "{} {}", None,
    ], "customer-topic"), tmp_path, "customer_topic")
    _store(messages(spark, ['{"product_id": 7, "product_name": "Pen", "price": 1.5}',
                            '{"product_id": 8, "product_name": null}'], "product-topic"), tmp_path, "product_topic")
    _store(messages(spark, [
        _sale(), _sale(), _sale(sale_id=2, product_id=8), _sale(sale_id=3, customer_id=2), _sale(sale_id="4" * 51),
        _sale(sale_id=5, sale_date=None), _sale(sale_id=6, product_id=8, customer_id=2),
    ], "sales-topic"), tmp_path, "sale_topic")
    found = {(r.table_name, int(r.msg_id.split(":")[-1])): r.outcome for r in declared.retail_declared_tables(spark, str(tmp_path)).collect()}
    outcomes = lambda table: [found[k] for k in sorted(found) if k[0] == table]
    assert outcomes("customers") == ["age_negative", "loaded", "duplicate_key", "duplicate_email", "loaded", "malformed", "malformed"]
    assert outcomes("products") == ["loaded", "null_name"]
    assert outcomes("sales") == ["loaded", "duplicate_key", "missing_product", "missing_customer", "too_long", "null_date", "missing_product"]


@pytest.mark.parametrize(("lat", "fits"), [
    ("12.5", True), ("9999.9999994", True), ("9999.9999995", False), ("12.5d", False), ("NaN", False), (None, True)])
def test_an_unfit_location_orphans_its_bridge_row(spark, tmp_path, lat, fits):
    _store(messages(spark, [json.dumps({"location": {"lat": lat}, "current": {}}), "[]"], "weather-topic"), tmp_path, "weather_topic")
    found = {r.table_name: (r.loaded, r.unfit, r.orphaned) for r in declared.weather_declared_tables(spark, str(tmp_path)).collect()}
    rest = dict.fromkeys(("request", "current", "current_astro", "current_air_quality"), (1, 0, 0))
    assert found == rest | ({"location": (1, 0, 0), "datas": (1, 0, 0)} if fits else {"location": (0, 1, 0), "datas": (0, 0, 1)})


def test_long_text_in_a_parent_orphans_two_levels(spark, tmp_path):
    _store(messages(spark, [json.dumps({"request": {"unit": "m" * 11}, "current": {"astro": {"moon_phase": "x" * 51}}})],
                    "weather-topic"), tmp_path, "weather_topic")
    found = {r.table_name: (r.loaded, r.unfit, r.orphaned) for r in declared.weather_declared_tables(spark, str(tmp_path)).collect()}
    assert found == {"request": (0, 1, 0), "current_astro": (0, 1, 0), "current": (0, 0, 1), "datas": (0, 0, 1),
                     "location": (1, 0, 0), "current_air_quality": (1, 0, 0)}


def test_field_usage(spark):
    values = ['{"current": {"humidity": 5, "humidity": "5", "weather_icons": ["a", 1, true, null], "new": {"x": 1e2}}}',
              '{"Current": 1.0}', '{"current": null}', "{} x", None]
    found = {(r.path, r.json_type): (r.status, r.messages, r.first_seen) for r in
             drift.field_usage(messages(spark, values), WEATHER_DOCUMENT).collect()}
    assert {k[:2]: v[:2] for k, v in found.items() if v[0] != "missing"} == {
        ("current", "object"): ("ok", 1), ("current", "null"): ("ok", 1), ("Current", "decimal"): ("undeclared", 1),
        ("current.humidity", "integer"): ("ok", 1), ("current.humidity", "string"): ("wrong_type", 1),
        ("current.weather_icons", "array"): ("ok", 1), ("current.weather_icons[]", "string"): ("ok", 1),
        ("current.weather_icons[]", "integer"): ("ok", 1), ("current.weather_icons[]", "boolean"): ("wrong_type", 1),
        ("current.weather_icons[]", "null"): ("ok", 1),
        ("current.new", "object"): ("undeclared", 1), ("current.new.x", "decimal"): ("undeclared", 1)}
    missing = {k[0]: v[1] for k, v in found.items() if v[0] == "missing"}
    assert (missing["current"], missing["current.humidity"], missing["location.name"]) == (1, 2, 3)
    assert not any("[]" in path for path in missing)


def test_quoted_money_is_no_number(spark):
    rows = retail.product_rows(messages(spark, [
        '{"product_id": 1, "price": "12.5", "cost": 2}', r'{"product_id": 2, "product_name": "\"price\": \"", "price": 3.5}'])).collect()
    assert [(r.price and float(r.price), r.cost and float(r.cost), r.parse_status) for r in rows] == [
        (None, 2.0, "partial"), (3.5, None, "ok")]


def test_rejected_rows_keep_their_message(spark):
    value = '{"customer_id": 1, "age": "x", "extra": [1]}'
    checked = retail.C.check_predicates(retail.customer_rows(messages(spark, [value]), payload=True), retail.CUSTOMERS)
    found = retail.load_with_quarantine(checked, "customers", ["reason", "payload"], "test")
    assert [tuple(r) for r in found.collect()] == [("null_name", value)]
