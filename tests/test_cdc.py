"""Change data capture laws on orders built here, plus laws over the stored tables.

Order rows and change events are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import bag
from wirefeed import catalog
from wirefeed.plans import orders
from wirefeed.schemas import ORDER, ORDER_COLUMNS

T = dt.datetime(2025, 8, 1)
CHANGE = "seq bigint, op string, changed_at timestamp_ntz, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in ORDER.fields
)


def order(i, status="paid", amount=1.0):
    return (i, 10 + i, status, "usd", amount, 1, T, T)


def event(seq, op, i, status="paid", amount=2.0):
    image = order(i, status, amount)[1:] if op != "D" else (None,) * 7
    return (seq, op, T + dt.timedelta(minutes=seq), i, *image)


def test_as_of_late_equals_full_apply(spark, tables):
    late = dt.datetime(2030, 1, 1)
    assert bag(orders.orders_as_of(spark, tables, late).collect()) == bag(orders.replica(spark, tables).collect())


def test_history_current_versions_are_the_replica(spark, tables):
    history = orders.order_history_versions(spark, tables)
    current = history.where("is_current").select(*ORDER_COLUMNS)
    # Keys whose last event is a delete have no current version.
    assert bag(current.collect()) == bag(orders.replica(spark, tables).collect())


def test_invalid_events(spark):
    rows = [event(1, "X", 1), event(2, "U", 1, None), (None, "U", T, 3, *order(3)[1:]), event(4, "I", 4)]
    df = spark.createDataFrame(rows, CHANGE).withColumn("source_file", F.lit("f1"))
    got = sorted((r["seq"] or 0, r["reason"]) for r in orders.invalid_events(df).collect())
    assert got == [(0, "no_seq"), (1, "bad_op"), (2, "no_image")]
