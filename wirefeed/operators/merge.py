"""Keyed upserts, row comparison and change classification."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefeed.functions.times import ntz


def differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any column differs between two aliased sides; NULL equals NULL."""
    checks = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """The names of the differing columns, in the given order."""
    names = [
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns
    ]
    return F.filter(F.array(*names), lambda n: n.isNotNull())


def stamp_updated(run_time: dt.datetime | None = None) -> Column:
    """The audit time of a write: ``run_time`` when given, else the current time."""
    if run_time is None:
        return F.localtimestamp()
    return ntz(run_time)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run_time: dt.datetime | None = None,
    stamp: str = "updated",
) -> DataFrame:
    """The meaning of a keyed ``MERGE``: update matched rows, insert new keys.

    Matched rows are overwritten in every non-key column (even by NULL);
    target-only rows stay as they are; nothing is deleted.  Every source row
    gets ``stamp = run_time``.  ``source`` must be unique by ``keys``.

    Planned as a left-anti join of the target against the source keys plus a
    union, so there is one shuffle of the target and of the source keys.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    written = source.withColumn(stamp, stamp_updated(run_time))
    return kept.unionByName(written.select(*target.columns))


def classify_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join of source and target on ``keys`` with an ``action`` column.

    Actions: ``insert`` (key only in the source), ``update`` (some column
    differs, NULL equal to NULL), ``unchanged`` and ``untouched`` (key only in
    the target).  Columns of each side stay reachable as ``s.<c>`` and ``t.<c>``.
    """
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    cond = reduce(lambda a, b: a & b, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys])
    joined = s.join(t, cond, "full_outer")
    in_s = F.col("s._in_source").isNotNull()
    in_t = F.col("t._in_target").isNotNull()
    action = (
        F.when(in_s & ~in_t, F.lit("insert"))
        .when(~in_s & in_t, F.lit("untouched"))
        .when(differs("s", "t", columns), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("action", action)
