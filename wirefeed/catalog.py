"""Access to a folder of stored tables, one Parquet dataset per table.

A *tables root* is a folder (any Hadoop file-system URI) that holds
``<name>.parquet`` for each table.  Reads are lazy, so Catalyst prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))


def landed_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_articles")


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_codes")


def warehouse_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warehouse_articles")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_archive")


def order_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_log")


def order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_snapshot")


def order_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_changes")


def order_export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_export")
