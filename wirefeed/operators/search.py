"""Search, language filter, sort and paging: what the news API does remotely."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefeed.functions.text import lower_text, search_text
from wirefeed.session import shared_dir


def filter_keyword(df: DataFrame, q: str, columns: Sequence[str] = ("title", "summary")) -> DataFrame:
    """Rows where the lower-cased ``q`` occurs in the lower-cased value of any listed column.

    ``q`` must be 3 to 100 characters long (``ValueError`` otherwise).  NULL
    values never match; accents are not folded and white space is kept.
    """
    needle = F.lit(search_text(q).lower())
    hits = [F.coalesce(lower_text(F.col(c)).contains(needle), F.lit(False)) for c in columns]
    return df.where(reduce(lambda a, b: a | b, hits))


def filter_language(df: DataFrame, language: str = "en", column: str = "language") -> DataFrame:
    """Rows of one language; an equality filter that reaches the scan."""
    return df.where(F.col(column) == F.lit(language))


def sort_key(by: str, direction: str = "ASC", tie: str = "id") -> list[Column]:
    """Total order of the search API: ``by`` in ``direction`` with NULLs last, then ``tie``."""
    d = direction.upper()
    if d not in ("ASC", "DESC"):
        raise ValueError("direction must be ASC or DESC")
    first = F.col(by).asc_nulls_last() if d == "ASC" else F.col(by).desc_nulls_last()
    return [first, F.col(tie).asc()]


def sort_articles(df: DataFrame, by: str = "publish_time", direction: str = "ASC") -> DataFrame:
    """Order rows as the search API does."""
    return df.orderBy(*sort_key(by, direction))


# Pages ending beyond this position are cut from a range-partitioned sort
# instead of a bounded top-k, whose per-task buffer grows with the offset.
DEEP_PAGE_ROWS = 1_000_000


def numbered(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``position``: the 0-based place of each row in ``order`` (a total order).

    The rows are range-partitioned and sorted within partitions; the rows
    per partition (one small number per partition) give each partition's
    first position, so no task ever holds more than its own range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Range bounds are sampled anew in every evaluation, so counting and numbering must read one result.
    shared_dir(spark)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, ["_start"])
    return ranged.join(F.broadcast(starts), "_part").select(
        (F.col("_start") + F.col("_in_part")).alias("position"), *df.columns
    )


def page_offset_limit(
    df: DataFrame, by: str = "publish_time", direction: str = "ASC", offset: int = 0, number: int = 10
) -> DataFrame:
    """Rows at positions ``offset .. offset+number-1`` of the API order, with ``position``.

    A shallow page is a bounded top-k (``TakeOrderedAndProject``): every task
    keeps only ``offset + number`` rows.  A deep page is cut from
    :func:`numbered`, which never needs more than one range per task.
    """
    if offset < 0 or number < 0:
        raise ValueError("offset and number must not be negative")
    order = sort_key(by, direction)
    if offset + number > DEEP_PAGE_ROWS:
        rows = numbered(df, order)
        return rows.where((F.col("position") >= offset) & (F.col("position") < offset + number))
    page = df.orderBy(*order).offset(offset).limit(number) if offset else df.orderBy(*order).limit(number)
    # The page holds at most ``number`` rows, so numbering it in one task is cheap.
    position = F.lit(offset).cast("bigint") + F.row_number().over(Window.orderBy(*order)) - 1
    return page.select(position.alias("position"), *df.columns)
