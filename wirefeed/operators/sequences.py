"""Per-key ordered context (previous row, next row, running count) that stays
balanced when one key holds a large share of the rows.

A window partitioned by key sends every row of a key to one task.  Here each
key is cut into pieces by ``order div width``; since the order column is
unique within a key, a piece holds at most ``width`` rows, so a hot key is
spread over many tasks.  The pieces are a pure function of the row, so a
recomputed task sees the same pieces.  Each piece computes its own lag, lead
and running count; a summary of one row per piece then supplies what crosses
piece boundaries: the last row of the previous piece, the first row of the
next piece and the count before the piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    flag: Column | None = None,
    width: int = 1 << 20,
) -> DataFrame:
    """Add, for every row in ``order`` within its key:

    * ``prev_<c>`` for each ``c`` in ``previous``: ``c`` of the previous row
      of the key (NULL for the first row);
    * ``next_<c>`` for each ``c`` in ``following``: ``c`` of the next row
      (NULL for the last row);
    * ``running`` when ``flag`` is given: the sum of the 0/1 ``flag`` over the
      key's rows up to and including this one.

    ``order`` must be an integral column unique within a key; NULL sorts first.
    """
    base = df.withColumn("_flag", (flag if flag is not None else F.lit(0)).cast("long"))
    pieces = base.withColumn("_piece", F.floor(F.col(order) / F.lit(width)))

    w = Window.partitionBy("_piece", *keys).orderBy(F.col(order).asc_nulls_first())
    local = pieces.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_last", F.lead(F.lit(1)).over(w).isNull()
    ).withColumn("_run", F.sum("_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    for c in previous:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(w))
    for c in following:
        local = local.withColumn(f"_ln_{c}", F.lead(c).over(w))

    last_vals = F.struct(*[F.col(c) for c in previous]) if previous else F.lit(None)
    first_vals = F.struct(*[F.col(c) for c in following]) if following else F.lit(None)
    # max_by and min_by skip NULL orderings, so NULL (first) maps to the least long.
    rank = F.coalesce(F.col(order).cast("long"), F.lit(-(2**63)).cast("long"))
    summary = local.groupBy("_piece", *keys).agg(
        F.max_by(last_vals, rank).alias("_tail"),
        F.min_by(first_vals, rank).alias("_head"),
        F.sum("_flag").alias("_piece_flags"),
    )
    ws = Window.partitionBy(*keys).orderBy(F.col("_piece").asc_nulls_first())
    bridges = summary.select(
        F.col("_piece").alias("_b__piece"),
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.lag("_tail").over(ws).alias("_prev_tail"),
        F.lead("_head").over(ws).alias("_next_head"),
        F.coalesce(F.sum("_piece_flags").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before"
        ),
    )
    # The base row of a key has no order value, so its piece is NULL: match null-safely.
    on = [local[c].eqNullSafe(bridges[f"_b_{c}"]) for c in ["_piece", *keys]]
    joined = local.join(bridges, on)
    first = F.col("_pos") == 1
    out = joined
    for c in previous:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_prev_tail.{c}")).otherwise(F.col(f"_lp_{c}")))
    for c in following:
        out = out.withColumn(f"next_{c}", F.when(F.col("_last"), F.col(f"_next_head.{c}")).otherwise(F.col(f"_ln_{c}")))
    if flag is not None:
        out = out.withColumn("running", F.col("_before") + F.col("_run"))
    added = [f"prev_{c}" for c in previous] + [f"next_{c}" for c in following] + (["running"] if flag is not None else [])
    return out.select(*df.columns, *added)
