"""Capture order changes from the transaction log of their database, and replicate them.

The log interleaves transactions; whether a change counts is known only once
its transaction commits.  The capture reads the log as a stream and keeps the
changes of open transactions between runs.  When a transaction commits, all its
changes go to the change files together; when it is rolled back they are
forgotten.  An hourly run then applies the change files it has not read yet.

Transaction numbers are never used twice.  A change is numbered by its log
position, so a change file written twice after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.schemas import ORDER_CHANGE, ORDER_CHANGE_COLUMNS, ORDER_COLUMNS, ORDER_IMAGE_COLUMNS, ORDER_LOG
from wirefeed.session import new_run_dir
from wirefeed.sinks.files import sink_json
from wirefeed.sinks.versions import committed_versions, latest_version, stream_checkpoint, version_path, write_version
from wirefeed.sources.files import scan_json_schema
from wirefeed.streaming.orders import KEYS, catch_up_changes
from wirefeed.streaming.replica import full_load, read_replica
from wirefeed.streaming.sources import table_stream


def settle(log: DataFrame) -> DataFrame:
    """The order changes in ``log`` with the ``outcome`` of their transaction: C, R, or NULL while it is open."""
    ends = log.where(F.col("action").isin("C", "R")).groupBy("xid").agg(
        F.min_by("action", "lsn").alias("outcome"), F.min_by("logged_at", "lsn").alias("ended_at")
    )
    changes = log.where((F.col("table_name") == "orders") & F.col("action").isin("I", "U", "D"))
    return changes.join(ends, "xid", "left")


def change_events(settled: DataFrame) -> DataFrame:
    """Committed changes as change events; they arrive when their transaction ends, in the file of that hour."""
    return settled.where(F.col("outcome") == "C").select(
        F.col("lsn").alias("seq"), F.col("action").alias("op"), F.col("logged_at").alias("changed_at"), *ORDER_COLUMNS,
        F.substring(F.col("ended_at").cast("string"), 1, 13).alias("source_file"), F.col("ended_at").alias("arrived_at"),
    ).select(*ORDER_CHANGE_COLUMNS)


def capture_changes(log: DataFrame, changes_dir: str, checkpoint: str | None = None) -> None:
    """Write the changes of transactions that committed since the last run to ``changes_dir`` as JSON Lines.

    ``log`` is a stream of log rows in log order.  Its position is kept in
    ``checkpoint``, and the changes of open transactions in
    ``<changes_dir>_open``, a table with a version per micro-batch.
    """
    spark, waiting = log.sparkSession, f"{changes_dir.rstrip('/')}_open"
    checkpoint = stream_checkpoint(spark, waiting, checkpoint)

    def capture(batch: DataFrame, batch_id: int) -> None:
        versions = committed_versions(spark, waiting)
        if batch_id + 1 in versions:
            return
        before = [version_path(waiting, v) for v in versions if v <= batch_id][-1:]
        held = spark.read.schema(ORDER_LOG).parquet(*before) if before else spark.createDataFrame([], ORDER_LOG)
        settled = settle(held.unionByName(batch.select(*ORDER_LOG.names)))
        sink_json(change_events(settled), changes_dir, mode="append")
        write_version(settled.where(F.col("outcome").isNull()).select(*ORDER_LOG.names), waiting, version=batch_id + 1)

    query = log.writeStream.foreachBatch(capture).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def capture_order_changes(spark: SparkSession, root: str, changes_dir: str | None = None) -> DataFrame:
    """The committed changes to orders in the stored transaction log, written as change files and read back."""
    changes_dir = changes_dir or f"{new_run_dir(spark, 'order_capture')}/changes"
    capture_changes(table_stream(spark, root, "order_log", ORDER_LOG), changes_dir)
    return scan_json_schema(spark, changes_dir, ORDER_CHANGE)


def replicate_orders_from_log(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """One hourly run of the orders replication; the first one starts with the full load.

    New log rows are captured as change files, then the files not applied so far
    are merged into the replica in ``home``.  Returns the replica.
    """
    home = home or new_run_dir(spark, "orders_from_log")
    replica, changes = f"{home}/replica", f"{home}/changes"
    if latest_version(spark, replica) is None:
        full_load(catalog.order_snapshot(spark, root).select(*ORDER_COLUMNS), replica, KEYS)
    capture_changes(table_stream(spark, root, "order_log", ORDER_LOG), changes)
    catch_up_changes(spark, changes, replica, f"{home}/replica_checkpoint")
    return read_replica(spark, replica, ORDER_COLUMNS)


# SQL statements of the same results over the stored tables (DuckDB dialect).
CAPTURE_ORDER_CHANGES_SQL = """
SELECT l.lsn AS seq, l.action AS op, l.logged_at AS changed_at, l.order_id, l.customer_id, l.order_status, l.currency,
       l.total_amount, l.item_count, l.created_at, l.updated_at,
       left(CAST(e.logged_at AS VARCHAR), 13) AS source_file, e.logged_at AS arrived_at
FROM order_log l JOIN order_log e ON e.xid = l.xid AND e.action = 'C'
WHERE l.table_name = 'orders'
"""

REPLICATE_ORDERS_FROM_LOG_SQL = f"""
WITH last AS (
    SELECT * FROM ({CAPTURE_ORDER_CHANGES_SQL}) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
)
SELECT s.* FROM order_snapshot s WHERE s.order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, {", ".join(ORDER_IMAGE_COLUMNS)} FROM last WHERE op <> 'D'
"""
