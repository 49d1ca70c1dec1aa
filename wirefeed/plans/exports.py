"""Delivery jobs: snapshots, partitioned exports and lossless file round trips.

Each job writes under a folder given by the caller, or else under a fresh
folder in the session's shared folder, and returns the rows read back from
what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirefeed.plans.articles import CURATED_ARTICLES_SQL, curated
from wirefeed.schemas import CURATED, CURATED_COLUMNS
from wirefeed.session import new_run_dir
from wirefeed.sinks.files import LOSSLESS_CSV, sink_csv, sink_json, sink_snapshot, write_partitioned
from wirefeed.sources.files import scan_csv_schema, scan_json_schema

# Default run time of export jobs, so reruns are reproducible.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 5, 0, 0)
DEFAULT_EXTRACT_DATE = dt.date(2025, 12, 1)

EXPORTED = T.StructType(CURATED.fields + [T.StructField("date_extract", T.DateType())])
EXPORTED_COLUMNS = [f.name for f in EXPORTED.fields]
PARTITION_COLUMNS = ["source_country", "date_extract"]


def export_snapshot(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    prefix: str = "news_data",
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Curate and export a timestamped CSV + Parquet snapshot; return the exported rows."""
    out_root = out_root or new_run_dir(spark, "snapshots")
    folder = sink_snapshot(curated(spark, root), out_root, run_time, prefix=prefix, formats=("parquet", "csv"))
    return spark.read.schema(CURATED).parquet(f"{folder}/parquet")


def read_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the headerless CSV of a snapshot with the curated schema."""
    return scan_csv_schema(spark, f"{folder}/csv", CURATED)


def export_partitioned(articles: DataFrame, path: str, extract_date: dt.date) -> None:
    """Write curated rows as Parquet partitioned by country code and extract date.

    A rerun for the same date replaces exactly the partitions it writes.
    """
    rows = articles.select(*CURATED_COLUMNS, F.lit(extract_date).cast("date").alias("date_extract"))
    write_partitioned(rows, path, PARTITION_COLUMNS)


def read_partitioned(
    spark: SparkSession,
    path: str,
    countries: Iterable[str] | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Read a partitioned export, pruning to the chosen codes and date range.

    The filters are on partition columns only, so Spark lists and reads just
    the matching folders.  Partition columns keep their declared types.  An
    empty set of codes gives no rows.
    """
    df = spark.read.schema(EXPORTED).parquet(path)
    if countries is not None:
        codes = sorted(set(countries))
        chosen = F.col("source_country").isin(codes) if codes else F.lit(False)
        df = df.where(chosen | F.col("source_country").isNull() if "" in codes else chosen)
    if date_from is not None:
        df = df.where(F.col("date_extract") >= F.lit(date_from))
    if date_to is not None:
        df = df.where(F.col("date_extract") <= F.lit(date_to))
    # Folder names can't hold an empty text: Spark stores it as NULL, which a curated code never is.
    return df.withColumn("source_country", F.coalesce("source_country", F.lit(""))).select(*EXPORTED_COLUMNS)


def partitioned_article_export(
    spark: SparkSession, root: str, extract_date: dt.date = DEFAULT_EXTRACT_DATE, out: str | None = None
) -> DataFrame:
    """Curate and write the partitioned export for ``extract_date``; return that date's rows."""
    out = out or new_run_dir(spark, "partitioned_articles")
    export_partitioned(curated(spark, root), out, extract_date)
    return read_partitioned(spark, out, date_from=extract_date, date_to=extract_date)


def csv_lossless_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export curated articles as CSV and read them back unchanged."""
    out = out or new_run_dir(spark, "curated_csv")
    sink_csv(curated(spark, root), out)
    return scan_csv_schema(spark, out, CURATED, **LOSSLESS_CSV)


def json_lines_export(spark: SparkSession, root: str, out: str | None = None, mode: str = "error") -> DataFrame:
    """Export curated articles as JSON Lines with NULLs kept and read them back."""
    out = out or new_run_dir(spark, "curated_json")
    sink_json(curated(spark, root), out, mode=mode)
    return scan_json_schema(spark, out, CURATED).select(*CURATED_COLUMNS)


PARTITIONED_ARTICLE_EXPORT_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL})
SELECT *, DATE '2025-12-01' AS date_extract FROM curated
"""
