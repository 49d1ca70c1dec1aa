"""Jobs on the replicated orders table: applying the change feed, history,
point-in-time views, reconciliation and feed health reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.operators.cdc import (
    apply_changes,
    compare_tables,
    extract_since,
    key_anomalies,
    snapshot_changelog,
    unique_events,
    version_history,
)
from wirefeed.functions.times import micros_between, ntz, truncate_hour
from wirefeed.schemas import ORDER_COLUMNS, ORDER_IMAGE_COLUMNS
from wirefeed.session import new_run_dir
from wirefeed.sinks.versions import latest_version, read_latest, write_version

# The full load of the orders table was taken at this moment.
FULL_LOAD_AT = dt.datetime(2025, 7, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.datetime(2025, 10, 1, 0, 0, 0)
DEFAULT_SINCE = dt.datetime(2025, 9, 1, 0, 0, 0)
DEFAULT_UNTIL = dt.datetime(2025, 10, 1, 0, 0, 0)
KEYS = ["order_id"]


def applicable_events(changes: DataFrame) -> DataFrame:
    """Events that can be applied at all: a known operation, a key and a sequence number."""
    return changes.where(F.col("op").isin("I", "U", "D") & F.col("order_id").isNotNull() & F.col("seq").isNotNull())


def replica(spark: SparkSession, root: str, keep_seq: bool = False) -> DataFrame:
    """The orders replica: the full load with every change event applied."""
    base = catalog.order_snapshot(spark, root).select(*ORDER_COLUMNS)
    changes = applicable_events(catalog.order_changes(spark, root))
    return apply_changes(base, changes, KEYS, keep_seq=keep_seq)


def apply_order_changes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply the change feed to the full load and write the replica as a new version.

    The written version keeps ``seq``, the last applied event per key, so a
    later incremental run can tell which events are already in.  Returns the
    replica's order columns as read back.
    """
    table = table or new_run_dir(spark, "orders_replica")
    write_version(replica(spark, root, keep_seq=True), table)
    return read_latest(spark, table).select(*ORDER_COLUMNS)


def order_status_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replica orders and their total amount per status."""
    return replica(spark, root).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_amount")
    )


def customer_totals_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and upper-cased currency: current orders, amount and last update.

    Guest orders (NULL customer) form their own group.  Partial aggregation
    keeps customers with many orders cheap.
    """
    return replica(spark, root).groupBy("customer_id", F.upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("total_amount"),
        F.max("updated_at").alias("last_update"),
    )


def orders_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood at ``as_of``: events changed after it are ignored."""
    if as_of < FULL_LOAD_AT:
        raise ValueError("as_of must not precede the full load")
    base = catalog.order_snapshot(spark, root).select(*ORDER_COLUMNS)
    changes = applicable_events(catalog.order_changes(spark, root)).where(F.col("changed_at") <= ntz(as_of))
    return apply_changes(base, changes, KEYS)


def order_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order with its validity interval."""
    base = catalog.order_snapshot(spark, root).select(*ORDER_COLUMNS)
    changes = applicable_events(catalog.order_changes(spark, root))
    return version_history(base, changes, KEYS, FULL_LOAD_AT)


def snapshot_changelog_orders(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete events turning the July snapshot into the December export."""
    before = catalog.order_snapshot(spark, root).select(*ORDER_COLUMNS)
    after = catalog.order_export(spark, root).select(*ORDER_COLUMNS)
    return snapshot_changelog(before, after, KEYS).select("op", *ORDER_COLUMNS)


def reconcile_replica_with_export(spark: SparkSession, root: str) -> DataFrame:
    """Every disagreement between the replica and an independent full export."""
    export = catalog.order_export(spark, root).select(*ORDER_COLUMNS)
    diff = compare_tables(replica(spark, root), export, KEYS, ORDER_IMAGE_COLUMNS)
    status = (
        F.when(F.col("status") == "only_left", F.lit("only_replica"))
        .when(F.col("status") == "only_right", F.lit("only_export"))
        .otherwise(F.col("status"))
    )
    return diff.select("order_id", status.alias("status"), "differing")


def cdc_key_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deletes and updates of unknown orders, inserts of existing ones, in replay order."""
    base = catalog.order_snapshot(spark, root).select("order_id")
    changes = applicable_events(catalog.order_changes(spark, root))
    return key_anomalies(base, changes, KEYS)


def duplicate_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Events stored more than once, with the files that carried them."""
    return (
        catalog.order_changes(spark, root)
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("source_file")).alias("source_files"))
        .where(F.col("copies") > 1)
    )


def change_volume_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct orders per hour of change time and operation."""
    events = unique_events(catalog.order_changes(spark, root).select("seq", "op", "changed_at", "order_id"))
    return events.groupBy(
        truncate_hour(F.col("changed_at")).alias("hour"), "op"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("order_id").alias("orders"))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per change file: events, late arrivals (over an hour) and the worst delay."""
    delay_us = micros_between(F.col("arrived_at"), F.col("changed_at"))
    return (
        catalog.order_changes(spark, root)
        .withColumn("_delay_us", delay_us)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_delay_us") > F.lit(3_600_000_000), F.lit(1))).alias("late_events"),
            F.max("_delay_us").alias("_max_us"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(
            "source_file",
            "events",
            "late_events",
            F.expr("_max_us div 1000000").alias("max_delay_seconds"),
            "first_arrival",
            "last_arrival",
        )
    )


def invalid_events(changes: DataFrame) -> DataFrame:
    """Stored change rows that cannot be applied, with the first failing check."""
    reason = (
        F.when(F.col("op").isNull() | ~F.col("op").isin("I", "U", "D"), F.lit("bad_op"))
        .when(F.col("order_id").isNull(), F.lit("no_key"))
        .when(F.col("seq").isNull(), F.lit("no_seq"))
        .when(F.col("op").isin("I", "U") & F.col("order_status").isNull(), F.lit("no_image"))
    )
    return changes.select("seq", "op", "order_id", "source_file", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validate_change_events(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Change rows set aside before applying, each with its file and reason.

    They are stored as a new version of the table ``quarantine`` and read back from it.
    """
    quarantine = quarantine or new_run_dir(spark, "order_changes_quarantine")
    write_version(invalid_events(catalog.order_changes(spark, root)), quarantine)
    return read_latest(spark, quarantine)


def incremental_extract_orders(
    spark: SparkSession,
    root: str,
    since: dt.datetime = DEFAULT_SINCE,
    until: dt.datetime = DEFAULT_UNTIL,
    target: str | None = None,
) -> DataFrame:
    """Orders of the export modified in ``(since, until]``.

    The rows are stored as a new version of ``<target>/rows`` before ``until``
    becomes the next mark in ``<target>/mark``.  A load that fails later finds
    its window there, though the next run starts behind it.
    """
    if until < since:
        raise ValueError("until must not precede since")
    rows = extract_since(catalog.order_export(spark, root), "updated_at", since, until)
    target = target or new_run_dir(spark, "orders_extract")
    write_version(rows, f"{target}/rows")
    extracted = read_latest(spark, f"{target}/rows")
    store_mark(spark, f"{target}/mark", until)
    return extracted


def store_mark(spark: SparkSession, table: str, until: dt.datetime) -> None:
    """Store a high-water mark as a new version of a one-row table."""
    mark = spark.createDataFrame([(until,)], "high_water_mark timestamp_ntz")
    write_version(mark, table)


def read_mark(spark: SparkSession, table: str) -> dt.datetime | None:
    """The latest stored high-water mark, or None before the first run."""
    if latest_version(spark, table) is None:
        return None
    return read_latest(spark, table).first()["high_water_mark"]


# SQL statements of the same results over the stored tables (DuckDB dialect).
_EVENTS = """
SELECT * FROM order_changes
WHERE op IN ('I', 'U', 'D') AND order_id IS NOT NULL AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1
"""

REPLICA_SQL = f"""
WITH last AS (
    SELECT * FROM ({_EVENTS}) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
)
SELECT * FROM order_snapshot WHERE order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, customer_id, order_status, currency, total_amount, item_count, created_at, updated_at
FROM last WHERE op IN ('I', 'U')
"""

ORDER_STATUS_AFTER_CHANGES_SQL = f"""
WITH r AS ({REPLICA_SQL})
SELECT order_status, count(*) AS orders, sum(total_amount) AS total_amount FROM r GROUP BY order_status
"""

CUSTOMER_TOTALS_AFTER_CHANGES_SQL = f"""
WITH r AS ({REPLICA_SQL})
SELECT customer_id, upper(currency) AS currency, count(*) AS orders,
       sum(total_amount) AS total_amount, max(updated_at) AS last_update
FROM r GROUP BY 1, 2
"""

ORDERS_AS_OF_SQL = f"""
WITH last AS (
    SELECT * FROM ({_EVENTS}) WHERE changed_at <= TIMESTAMP '2025-10-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
)
SELECT * FROM order_snapshot WHERE order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, customer_id, order_status, currency, total_amount, item_count, created_at, updated_at
FROM last WHERE op IN ('I', 'U')
"""

ORDER_HISTORY_VERSIONS_SQL = f"""
WITH t AS (
    SELECT order_id, NULL::BIGINT AS seq, 'B' AS op, TIMESTAMP '2025-07-01 00:00:00' AS changed_at,
           customer_id, order_status, currency, total_amount, item_count, created_at, updated_at
    FROM order_snapshot
    UNION ALL
    SELECT order_id, seq, op, changed_at,
           customer_id, order_status, currency, total_amount, item_count, created_at, updated_at
    FROM ({_EVENTS})
),
n AS (
    SELECT *,
           lead(changed_at) OVER (PARTITION BY order_id ORDER BY seq ASC NULLS FIRST) AS valid_to,
           sum(CASE WHEN op IN ('B', 'I', 'U') THEN 1 ELSE 0 END)
               OVER (PARTITION BY order_id ORDER BY seq ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k,
           max(CASE WHEN op = 'B' THEN 1 ELSE 0 END) OVER (PARTITION BY order_id) AS has_base
    FROM t
)
SELECT order_id, CAST(k - has_base AS INTEGER) AS version, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current,
       customer_id, order_status, currency, total_amount, item_count, created_at, updated_at
FROM n WHERE op IN ('B', 'I', 'U')
"""

_ORDER_IMAGE_DIFF = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in ORDER_IMAGE_COLUMNS)

SNAPSHOT_CHANGELOG_ORDERS_SQL = f"""
SELECT CASE WHEN b.order_id IS NULL THEN 'I' WHEN a.order_id IS NULL THEN 'D' ELSE 'U' END AS op,
       coalesce(a.order_id, b.order_id) AS order_id,
       a.customer_id, a.order_status, a.currency, a.total_amount, a.item_count, a.created_at, a.updated_at
FROM order_snapshot b FULL OUTER JOIN order_export a ON a.order_id = b.order_id
WHERE b.order_id IS NULL OR a.order_id IS NULL OR {_ORDER_IMAGE_DIFF}
"""

_DIFF_LIST = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in ORDER_IMAGE_COLUMNS)

RECONCILE_REPLICA_WITH_EXPORT_SQL = f"""
WITH b AS ({REPLICA_SQL})
SELECT coalesce(b.order_id, a.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'only_replica' WHEN b.order_id IS NULL THEN 'only_export'
            ELSE 'different' END AS status,
       CASE WHEN a.order_id IS NULL OR b.order_id IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{_DIFF_LIST}], lambda x: x IS NOT NULL) END AS differing
FROM b FULL OUTER JOIN order_export a ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL OR {_ORDER_IMAGE_DIFF}
"""

CDC_KEY_ANOMALIES_SQL = f"""
WITH e AS (
    SELECT seq, order_id, op,
           lag(op) OVER (PARTITION BY order_id ORDER BY seq) AS prev,
           order_id IN (SELECT order_id FROM order_snapshot) AS in_base
    FROM ({_EVENTS})
),
p AS (SELECT *, CASE WHEN prev IS NULL THEN in_base ELSE prev IN ('I', 'U') END AS present FROM e)
SELECT seq, order_id, op,
       CASE WHEN op = 'D' AND NOT present THEN 'delete_unknown'
            WHEN op = 'U' AND NOT present THEN 'update_unknown'
            WHEN op = 'I' AND present THEN 'insert_existing' END AS anomaly
FROM p
WHERE (op IN ('D', 'U') AND NOT present) OR (op = 'I' AND present)
"""

DUPLICATE_CHANGE_EVENTS_SQL = """
SELECT seq, count(*) AS copies, list_sort(list(DISTINCT source_file)) AS source_files
FROM order_changes GROUP BY seq HAVING count(*) > 1
"""

CHANGE_VOLUME_PER_HOUR_SQL = """
WITH e AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1)
SELECT date_trunc('hour', changed_at) AS hour, op, count(*) AS events, count(DISTINCT order_id) AS orders
FROM e GROUP BY 1, 2
"""

LATE_CHANGE_REPORT_SQL = """
SELECT source_file, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000) AS late_events,
       CAST(trunc(max(epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6) AS BIGINT) AS max_delay_seconds,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM order_changes GROUP BY source_file
"""

VALIDATE_CHANGE_EVENTS_SQL = """
SELECT * FROM (
    SELECT seq, op, order_id, source_file,
           CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
                WHEN order_id IS NULL THEN 'no_key'
                WHEN seq IS NULL THEN 'no_seq'
                WHEN op IN ('I', 'U') AND order_status IS NULL THEN 'no_image' END AS reason
    FROM order_changes
) WHERE reason IS NOT NULL
"""

INCREMENTAL_EXTRACT_ORDERS_SQL = """
SELECT * FROM order_export
WHERE updated_at > TIMESTAMP '2025-09-01 00:00:00' AND updated_at <= TIMESTAMP '2025-10-01 00:00:00'
"""
