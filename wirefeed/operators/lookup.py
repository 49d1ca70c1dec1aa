"""Dimension lookups with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; larger ones take a shuffle join.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


class DuplicateLookupKeys(ValueError):
    """Two lookup rows share a key ignoring case, so a join would multiply rows."""


def check_lookup(dim: DataFrame, key: str) -> int:
    """Validate a lookup before it is joined and return its row count.

    Raises :class:`DuplicateLookupKeys` when two rows share a key ignoring case, since
    such a join would multiply fact rows.  One small aggregation job.
    """
    stats = dim.agg(
        F.count(F.col(key)).alias("keys"),
        F.count_distinct(F.lower(F.col(key))).alias("distinct_keys"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    if stats["keys"] != stats["distinct_keys"]:
        raise DuplicateLookupKeys(f"lookup column {key!r} has duplicate values ignoring case")
    return int(stats["rows"])


def join_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    value: str,
    out: str,
    default: str | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``fact`` to ``dim`` on lower-cased keys and add ``dim.value`` as ``out``.

    The dimension is checked first (:func:`check_lookup`): duplicate keys are
    refused, and it is broadcast only when its row count is at most
    ``max_broadcast_rows``; a larger dimension takes a shuffle join.  A
    broadcast also sidesteps skew on hot fact keys.  Fact rows without a match
    get ``default``.  Every fact row appears exactly once.
    """
    rows = check_lookup(dim, dim_key)
    right = dim.select(F.lower(F.col(dim_key)).alias("_lookup_key"), F.col(value).alias("_lookup_value"))
    if rows <= max_broadcast_rows:
        right = F.broadcast(right)
    joined = fact.join(right, F.lower(fact[fact_key]) == right["_lookup_key"], "left")
    looked_up = F.col("_lookup_value")
    if default is not None:
        looked_up = F.coalesce(looked_up, F.lit(default))
    return joined.select(*[fact[c] for c in fact.columns], looked_up.alias(out))
