"""Replication from a transaction log equals an independent replay, however the log arrives."""

from __future__ import annotations

import pytest

from tests.conftest import bag
from wirefeed import catalog
from wirefeed.schemas import ORDER_COLUMNS
from wirefeed.streaming import capture


def replay(snapshot, log):
    """Apply whole transactions one after another, as they commit."""
    orders = {r.order_id: tuple(r[c] for c in ORDER_COLUMNS) for r in snapshot}
    last, waiting = {}, {}
    for row in sorted(log, key=lambda r: r.lsn):
        if row.action == "C":
            for change in waiting.pop(row.xid, []):
                if change.lsn < last.get(change.order_id, 0) or change.order_id is None:
                    continue
                last[change.order_id] = change.lsn
                orders.pop(change.order_id, None)
                if change.action != "D":
                    orders[change.order_id] = tuple(change[c] for c in ORDER_COLUMNS)
        elif row.action == "R":
            waiting.pop(row.xid, None)
        elif row.table_name == "orders":
            waiting.setdefault(row.xid, []).append(row)
    return orders.values()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replica_equals_replay_after_every_run(spark, data_dir, scratch, folder):
    source, root, home = f"{data_dir}/{folder}", f"{scratch}/tables", f"{scratch}/home"
    snapshot = catalog.order_snapshot(spark, source)
    snapshot.write.parquet(f"{root}/order_snapshot.parquet")
    log = sorted(catalog.order_log(spark, source).collect(), key=lambda r: r.lsn)
    before = None
    # The cuts fall within transactions.
    for end in (len(log) // 3, len(log) // 3 + 1, len(log)):
        start = before or 0
        part = spark.createDataFrame(log[start:end], catalog.order_log(spark, source).schema)
        part.coalesce(1).write.mode("append").parquet(f"{root}/order_log.parquet")
        before = end
        got = capture.replicate_orders_from_log(spark, root, home)
        assert bag(got.collect()) == bag(replay(snapshot.collect(), log[:end]))
    assert bag(capture.replicate_orders_from_log(spark, root, home).collect()) == bag(got.collect())


def test_a_failed_capture_is_repeated(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/odd"
    with monkeypatch.context() as broken:
        broken.setattr(capture, "write_version", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            capture.replicate_orders_from_log(spark, root, scratch)
    got = capture.replicate_orders_from_log(spark, root, scratch)
    assert bag(got.collect()) == bag(capture.replicate_orders_from_log(spark, root).collect())
