"""Sales that wait for their parents, batch by batch, on small made-up records."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from streamloom.plans.retail import customer_rows, product_rows, sale_rows
from streamloom.sinks.committed import CommittedTables
from streamloom.streaming.parking import parking_handler, setup_parking, still_parked
from tests.conftest import messages


def test_sales_wait_for_one_parent_after_the_other(spark):
    tables = CommittedTables(tempfile.mkdtemp(prefix="parking-") + "/t")
    setup_parking(spark, tables, sale_rows(messages(spark, [])).schema)
    handle = parking_handler(tables, sale_rows, product_rows, customer_rows)

    def batch(number, **records):
        found = None
        for kind, values in records.items():
            rows = messages(spark, [json.dumps(v) for v in values], f"{kind}{number}").withColumn("record", F.lit(kind))
            found = rows if found is None else found.unionByName(rows)
        return found

    sale = lambda i, product, customer: {"sale_id": i, "product_id": product, "customer_id": customer}
    deliveries = [
        batch(0, sale=[sale(1, 1, 1), sale(2, 2, 1), sale(3, None, 1), sale(4, 1, 9)], product=[{"product_id": 2}, {"product_id": 2}]),
        batch(1, product=[{"product_id": 1}], sale=[sale(5, 2, 2)]),
        batch(2, customer=[{"customer_id": 1}, {"customer_id": None}], product=[{"product_id": 1}]),
        batch(3, customer=[{"customer_id": 1}, {"customer_id": 2}], sale=[sale(6, 2, 1), sale(6, 2, 1)]),
    ]
    expected = [({}, "1234"), ({}, "12345"), ({"1": (0, 2), "2": (0, 2)}, "345"),
                ({"1": (0, 2), "2": (0, 2), "5": (1, 3), "6": (3, 3)}, "34")]
    for number, (delivery, (loaded, waiting)) in enumerate(zip(deliveries, expected, strict=True)):
        for _ in range(1 + (number > 1)):  # later batches are replayed
            handle(delivery, number)
        sales = tables.read(spark, "sales").collect()
        assert {r["sale_id"]: (r["parked_at"], r["loaded_at"]) for r in sales} == loaded
        assert len(sales) == len({r["msg_id"] for r in sales}) == len(loaded) + (number == 3)
        assert sorted(r["sale_id"] for r in still_parked(spark, tables).collect()) == list(waiting)
