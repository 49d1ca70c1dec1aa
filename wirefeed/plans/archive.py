"""A sorted and indexed copy of articles that answers searches and deep result pages from few files.

Each build writes three tables under one version number: the articles in result
order, which three-character sequences each of their files holds, and where in
the order each file begins.  The last of them makes the version visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed.functions.text import lower_text, search_text
from wirefeed.operators.search import filter_keyword, sort_key
from wirefeed.plans.articles import CURATED_ARTICLES_SQL, curated
from wirefeed.session import new_run_dir
from wirefeed.sinks.versions import latest_version, version_path, write_version

#: Columns whose texts are indexed.
TEXTS = ("title", "summary")


def build_archive(articles: DataFrame, archive: str, by: str = "publish_time", direction: str = "ASC", files: int | None = None) -> None:
    """Store ``articles`` in the order of :func:`wirefeed.operators.search.sort_key`, with their indexes.

    ``files`` is the number of files to aim at, by default that of shuffle
    partitions.  Readers see the previous build until this one is complete.
    """
    spark = articles.sparkSession
    order = sort_key(by, direction)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = write_version(articles.repartitionByRange(files, *order).sortWithinPartitions(*order), f"{archive}/articles")
    stored = spark.read.parquet(version_path(f"{archive}/articles", version))

    # A lookahead finds overlapping sequences in one pass over the text.
    found = F.flatten(F.array(*(F.regexp_extract_all(F.coalesce(lower_text(F.col(c)), F.lit("")), F.lit("(?s)(?=(...))")) for c in TEXTS)))
    held = stored.select("_metadata.file_name", F.explode(F.array_distinct(found)).alias("sequence")).distinct()
    write_version(held.repartitionByRange("sequence").sortWithinPartitions("sequence"), f"{archive}/sequences", version)

    rows = stored.select("_metadata.file_name").groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    # One row per file; a file's name begins with the number of its range.
    earlier = Window.orderBy(F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("long"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    write_version(rows.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), f"{archive}/files", version)


def _version(spark: SparkSession, archive: str) -> int:
    version = latest_version(spark, f"{archive}/files")
    if version is None:
        raise FileNotFoundError(f"archive {archive} has no complete build")
    return version


def _read_files(spark: SparkSession, archive: str, version: int, names: list[str]) -> DataFrame:
    folder = version_path(f"{archive}/articles", version)
    if not names:
        return spark.read.parquet(folder).limit(0)
    return spark.read.parquet(*(f"{folder}/{name}" for name in names))


def search_archive(spark: SparkSession, archive: str, q: str, columns: tuple[str, ...] = TEXTS) -> DataFrame:
    """Rows as :func:`wirefeed.operators.search.filter_keyword` finds them, read only from files that can hold ``q``.

    A search text has at least three characters, so it has a sequence to look up.
    """
    if not set(columns) <= set(TEXTS):
        raise ValueError(f"only {', '.join(TEXTS)} are indexed")
    needle = search_text(q).lower()
    wanted = {needle[i : i + 3] for i in range(len(needle) - 2)}
    version = _version(spark, archive)
    held = spark.read.parquet(version_path(f"{archive}/sequences", version)).where(F.col("sequence").isin(*wanted))
    files = held.groupBy("file_name").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") == len(wanted))
    return filter_keyword(_read_files(spark, archive, version, [r.file_name for r in files.collect()]), q, columns)


def read_archive_page(spark: SparkSession, archive: str, offset: int = 0, number: int = 10) -> DataFrame:
    """Rows at positions ``offset .. offset+number-1`` of the stored order, with ``position``.

    However deep the page, only the files that hold its rows are read.
    """
    if offset < 0 or number < 0:
        raise ValueError("offset and number must not be negative")
    version = _version(spark, archive)
    files = spark.read.parquet(version_path(f"{archive}/files", version))
    files = files.where((F.col("start") < offset + number) & (F.col("start") + F.col("rows") > offset))
    rows = _read_files(spark, archive, version, [r.file_name for r in files.collect()])
    placed = rows.select("_metadata.file_name", F.col("_metadata.row_index").alias("_row"), *rows.columns).join(files, "file_name")
    placed = placed.select((F.col("start") + F.col("_row")).alias("position"), *rows.columns)
    return placed.where(F.col("position").between(offset, offset + number - 1))


def search_stored_articles(spark: SparkSession, root: str, q: str = "tion", archive: str | None = None) -> DataFrame:
    """Archive the curated articles, then search the archive for ``q``, ignoring case."""
    archive = archive or new_run_dir(spark, "archive")
    build_archive(curated(spark, root), archive)
    return search_archive(spark, archive, q)


def deep_result_page(spark: SparkSession, root: str, offset: int = 100, number: int = 50, archive: str | None = None) -> DataFrame:
    """Archive the curated articles by publish time, then read one page far down the results."""
    archive = archive or new_run_dir(spark, "archive")
    build_archive(curated(spark, root), archive)
    return read_archive_page(spark, archive, offset, number)


# The same page over the stored tables (DuckDB dialect).
DEEP_RESULT_PAGE_SQL = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY publish_time ASC NULLS LAST, id ASC) - 1 AS position, *
    FROM ({CURATED_ARTICLES_SQL})
) WHERE position BETWEEN 100 AND 149
"""
