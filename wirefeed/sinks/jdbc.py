"""Keyed upserts into relational databases over JDBC.

Rows are staged in parallel with Spark's JDBC writer into a staging table,
then one ``MERGE`` (or ``DELETE`` plus ``MERGE`` for change feeds) runs in a
single transaction on the driver's connection: it commits as a whole or not
at all.  Credentials come from the ``properties`` mapping, which Spark keeps
out of plans (``password`` is redacted), and from nowhere else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefeed.functions.times import ntz


def quote(name: str) -> str:
    """A quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def merge_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    stamp: str | None = None,
) -> str:
    """Standard SQL ``MERGE`` of ``staging`` into ``target`` by ``keys``.

    Matched rows get every non-key column from the staged row (NULLs
    included); new keys are inserted with every column exactly once.  With
    ``stamp`` the staged column of that name carries the audit time.
    """
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    values = [c for c in columns if c not in keys]
    sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in values)
    inserted = list(columns)
    if stamp and stamp not in inserted:
        inserted.append(stamp)
        sets = f"{sets}, {quote(stamp)} = s.{quote(stamp)}"
    names = ", ".join(quote(c) for c in inserted)
    staged = ", ".join(f"s.{quote(c)}" for c in inserted)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({staged})"
    )


def delete_statement(target: str, staging: str, keys: Sequence[str], flag: str = "deleted") -> str:
    """Delete target rows whose key is staged with ``flag`` true."""
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    return f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on} AND s.{quote(flag)})"


def _run_in_transaction(df: DataFrame, url: str, properties: Mapping[str, str], statements: Sequence[str]) -> None:
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str],
    run_time: dt.datetime | None = None,
    stamp: str = "updated",
    staging: str | None = None,
    partitions: int = 8,
) -> None:
    """Upsert ``df`` into ``table`` by ``keys`` with one transactional ``MERGE``.

    The rows are staged with ``partitions`` parallel JDBC connections; a
    failure of the merge leaves the target unchanged.  Values too long for a
    target column make the merge fail: nothing is truncated.
    """
    staging = staging or f"{table}_staging"
    stamped = df.withColumn(stamp, ntz(run_time) if run_time else F.localtimestamp())
    stamped.repartition(partitions).write.mode("overwrite").jdbc(url, staging, properties=dict(properties))
    _run_in_transaction(df, url, properties, [merge_statement(table, staging, df.columns, keys, stamp)])


def jdbc_apply_changes(
    state_changes: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str],
    staging: str | None = None,
    partitions: int = 8,
) -> None:
    """Apply winning change rows (row image plus a ``deleted`` flag) in one transaction.

    Deletes and upserts run together: a failure leaves the table unchanged.
    """
    staging = staging or f"{table}_changes"
    state_changes.repartition(partitions).write.mode("overwrite").jdbc(url, staging, properties=dict(properties))
    columns = [c for c in state_changes.columns if c not in ("deleted", "seq")]
    upserts = f"(SELECT * FROM {staging} WHERE NOT {quote('deleted')})"
    _run_in_transaction(
        state_changes,
        url,
        properties,
        [delete_statement(table, staging, keys), merge_statement(table, upserts, columns, keys)],
    )
