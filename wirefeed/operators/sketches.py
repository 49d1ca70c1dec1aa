"""Mergeable sketches for large-scale estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Distinct-count estimate from a DataSketches HLL sketch.

    The sketch keeps exact coupons while the group is small, so small counts
    come out exact; large ones are within a few tenths of a percent.  Sketches
    combine map-side, so a hot group costs one sketch per task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(col: Column, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Quantile estimates that are actual values of the group (Greenwald-Khanna)."""
    return F.percentile_approx(col, list(probabilities), accuracy)


# Accuracy of the sketch that brackets an exact median: about 6 / MEDIAN_ACCURACY
# of a group's values lie inside the bracket.
MEDIAN_ACCURACY = 100_000


def exact_median(df: DataFrame, group: Sequence[str], value: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Two passes instead of one aggregation buffer holding every value of a
    group.  The first pass builds a quantile sketch per group and takes a
    value bracket around the middle rank that is wider than the sketch's rank
    error, so the middle values surely lie inside it.  The second pass counts
    the rows below the bracket and those of each distinct value inside it; a
    running count over these few values finds the middle ranks.  Ties of any
    number are one count, and no buffer grows with the group.  The per-group
    bracket table is small, so adaptive execution broadcasts it into the
    second pass instead of shuffling the rows by group.
    Returns ``group`` columns, ``n`` and ``median``.
    """
    eps = 1.0 / accuracy
    probs = [max(0.0, 0.5 - 3 * eps), min(1.0, 0.5 + 3 * eps)]
    v = F.col(value)
    stats = (
        df.where(v.isNotNull())
        .groupBy(*group)
        .agg(F.count(v).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_q"))
        .select(*group, "n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    )
    # All rows below the bracket count as one NULL value, which sorts first.
    counts = (
        df.join(stats, list(group))
        .where(v <= F.col("_hi"))
        .groupBy(*group, "n", F.when(v >= F.col("_lo"), v).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    in_order = Window.partitionBy(*group).orderBy(F.col("_value").asc_nulls_first())
    ranked = counts.withColumn("_upto", F.sum("_rows").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    def value_at(rank: Column) -> Column:
        here = (F.col("_upto") - F.col("_rows") < rank) & (rank <= F.col("_upto"))
        return F.max(F.when(here, F.col("_value")))

    median = (value_at(F.floor((F.col("n") + 1) / 2)) + value_at(F.floor(F.col("n") / 2) + 1)) / F.lit(2.0)
    return ranked.groupBy(*group, "n").agg(median.alias("median"))
