"""Jobs that bring curated articles into the keyed warehouse table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.operators.dedup import filter_valid_id
from wirefeed.operators.merge import classify_changes, merge_upsert
from wirefeed.plans.articles import CURATED_ARTICLES_SQL, curated
from wirefeed.schemas import CURATED, CURATED_COLUMNS, CURATED_VALUE_COLUMNS, WAREHOUSE, WAREHOUSE_COLUMNS
from wirefeed.session import new_run_dir
from wirefeed.sinks.files import sink_csv, sink_parquet
from wirefeed.sinks.jdbc import merge_statement
from wirefeed.sinks.versions import read_latest, write_version
from wirefeed.sources.files import scan_csv_schema

# Default audit time of upsert jobs, so reruns are reproducible.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 5, 0, 0)
ACTIONS = ("insert", "update", "unchanged", "untouched")


def upsert_articles(target: DataFrame, articles: DataFrame, run_time: dt.datetime | None) -> DataFrame:
    """The warehouse after upserting curated ``articles`` by id, stamped with ``run_time``."""
    return merge_upsert(target.select(*WAREHOUSE_COLUMNS), articles.select(*CURATED_COLUMNS), ["id"], run_time)


def upsert_warehouse_articles(
    spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME, table: str | None = None
) -> DataFrame:
    """Curate the landing store and upsert it into the warehouse by id.

    The result is written as a new complete version of the warehouse table
    (``table``, a versioned folder); the stored input table is only read.
    Returns the new version as read back.
    """
    table = table or new_run_dir(spark, "warehouse_articles")
    merged = upsert_articles(catalog.warehouse_articles(spark, root), curated(spark, root), run_time)
    write_version(merged, table)
    return read_latest(spark, table, WAREHOUSE).select(*WAREHOUSE_COLUMNS)


def upsert_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many ids an upsert would insert, really update, rewrite unchanged or leave untouched."""
    classified = classify_changes(
        curated(spark, root), catalog.warehouse_articles(spark, root), ["id"], CURATED_VALUE_COLUMNS
    )
    counts = classified.groupBy("action").agg(F.count(F.lit(1)).alias("ids"))
    every = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    return F.broadcast(every).join(counts, "action", "left").select(
        "action", F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids")
    )


def article_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Row-level changes of an upsert: ``I`` for new ids, ``U`` for changed ones, with the source row."""
    classified = classify_changes(
        curated(spark, root), catalog.warehouse_articles(spark, root), ["id"], CURATED_VALUE_COLUMNS
    )
    op = F.when(F.col("action") == "insert", F.lit("I")).otherwise(F.lit("U"))
    return classified.where(F.col("action").isin("insert", "update")).select(
        op.alias("op"), *[F.col(f"s.{c}").alias(c) for c in CURATED_COLUMNS]
    )


def warehouse_only_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows whose id no longer comes out of curation."""
    curated_ids = filter_valid_id(catalog.landed_articles(spark, root)).select("id")
    return catalog.warehouse_articles(spark, root).join(curated_ids, "id", "left_anti").select(*WAREHOUSE_COLUMNS)


# The greatest lengths, in characters, that the relational articles table declares.
TARGET_LENGTHS = {
    "authors": 100, "source_country": 2, "summary": 50_000, "title": 2000, "url": 500, "source_country_name": 100
}


def prepare_database_upsert(spark: SparkSession, root: str, out: str | None = None, table: str = "articles") -> DataFrame:
    """Everything a relational upsert of curated articles needs, without a database.

    ``<out>/load`` gets the rows that the target can hold as lossless CSV,
    ``<out>/quarantine`` the others with the columns at fault, and
    ``<out>/statement`` the upsert statement, which reads the loaded rows from a
    staging table.  Returns all rows as written, with ``too_long``.
    """
    out = out or new_run_dir(spark, "database_upsert")
    names = [F.when(F.length(c) > n, F.lit(c)) for c, n in TARGET_LENGTHS.items()]
    checked = curated(spark, root).withColumn("too_long", F.filter(F.array(*names), lambda n: n.isNotNull()))
    sink_parquet(checked, f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    sink_csv(checked.where(F.size("too_long") == 0).select(*CURATED_COLUMNS), f"{out}/load")
    sink_parquet(checked.where(F.size("too_long") > 0), f"{out}/quarantine")
    statement = merge_statement(table, f"{table}_staging", CURATED_COLUMNS, ["id"], "updated")
    spark.createDataFrame([(statement,)], "value string").coalesce(1).write.text(f"{out}/statement")
    loaded = scan_csv_schema(spark, f"{out}/load", CURATED).withColumn("too_long", F.array().cast("array<string>"))
    return loaded.unionByName(spark.read.schema(checked.schema).parquet(f"{out}/quarantine"))


_CHANGED = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in CURATED_VALUE_COLUMNS)

UPSERT_WAREHOUSE_ARTICLES_SQL = f"""
WITH s AS ({CURATED_ARTICLES_SQL})
SELECT t.* FROM warehouse_articles t WHERE t.id NOT IN (SELECT id FROM s)
UNION ALL
SELECT s.*, TIMESTAMP '2026-01-01 05:00:00' AS updated FROM s
"""

UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH s AS ({CURATED_ARTICLES_SQL}),
j AS (
    SELECT CASE WHEN t.id IS NULL THEN 'insert'
                WHEN s.id IS NULL THEN 'untouched'
                WHEN {_CHANGED} THEN 'update'
                ELSE 'unchanged' END AS action
    FROM s FULL OUTER JOIN warehouse_articles t ON s.id = t.id
)
SELECT a.action, count(j.action) AS ids
FROM (VALUES ('insert'), ('update'), ('unchanged'), ('untouched')) a(action)
LEFT JOIN j ON j.action = a.action
GROUP BY a.action
"""

ARTICLE_CHANGELOG_SQL = f"""
WITH s AS ({CURATED_ARTICLES_SQL})
SELECT CASE WHEN t.id IS NULL THEN 'I' ELSE 'U' END AS op, s.*
FROM s LEFT JOIN warehouse_articles t ON s.id = t.id
WHERE t.id IS NULL OR {_CHANGED}
"""

WAREHOUSE_ONLY_ROWS_SQL = """
SELECT * FROM warehouse_articles
WHERE id NOT IN (SELECT id FROM landed_articles WHERE id <> -1)
"""

PREPARE_DATABASE_UPSERT_SQL = f"""
SELECT *, list_filter([{", ".join(f"CASE WHEN length({c}) > {n} THEN '{c}' END" for c, n in TARGET_LENGTHS.items())}],
                      lambda c: c IS NOT NULL) AS too_long
FROM ({CURATED_ARTICLES_SQL})
"""
