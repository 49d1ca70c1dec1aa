"""Row filters and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_valid_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep rows whose id is not the invalid marker -1; NULL ids go too."""
    return df.where(F.col(key) != F.lit(-1))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    ordered: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the first row in ``order_by`` order.

    The remaining columns (other than the keys and the ``ordered`` columns
    already in ``order_by``) break any tie, so the survivor is deterministic.
    Planned as one hash shuffle on the keys with a map-side
    ``WindowGroupLimit``: each task forwards at most one row per key, so a key
    holding a large share of the rows does not overload the reducer.
    """
    tie_break = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c not in ordered]
    window = Window.partitionBy(*keys).orderBy(*order_by, *tie_break)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed; rows differing in any column all stay.

    A hash aggregate on every column with map-side combine, so repeated
    copies collapse before the shuffle.
    """
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key.

    Without ``order_by`` any row of the key may survive (``dropDuplicates``,
    combined map-side); with it, the first row in that order survives.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, keys, order_by)


def union_batches(new: DataFrame, old: DataFrame) -> DataFrame:
    """Bag union of two crawl batches, duplicates kept; columns are matched by name."""
    return new.unionByName(old, allowMissingColumns=True)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def register_view(df: DataFrame, name: str = "source_table") -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df
