"""Jobs over the landing store: compaction, quality and arrival reports,
author statistics and large-scale estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.text import NOT_GIVEN
from wirefeed.functions.times import cast_publish_time, seconds_between, valid_iso_time
from wirefeed.operators.curation import add_country_name, latest_landed
from wirefeed.operators.dedup import distinct_rows, filter_valid_id, latest_per_key
from wirefeed.operators.sampling import bernoulli_sample
from wirefeed.operators.sketches import approx_distinct, approx_quantiles, exact_median
from wirefeed.schemas import CURATED_COLUMNS, LANDED, LANDED_COLUMNS
from wirefeed.session import new_run_dir
from wirefeed.sinks.versions import read_latest, write_version


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return catalog.landed_articles(spark, root)


def compact_landing_store(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Rewrite the landing store without exact repeated rows, partitioned by ``batch``, and read it back.

    The result is a new version of ``table``: readers see the earlier version
    until the new one is complete, never a half-written batch.
    """
    table = table or new_run_dir(spark, "compact_landing_store")
    rows = distinct_rows(_landed(spark, root).select(*LANDED_COLUMNS))
    write_version(rows.hint("rebalance", "batch"), table, partition_by=["batch"])
    return read_latest(spark, table, LANDED).select(*LANDED_COLUMNS)


def landing_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl batch: repeats, invalid ids, missing times, default summaries, empty author lists.

    Rows are first grouped by every column (map-side combine collapses
    repeated copies), so the per-batch measures come from one small second
    aggregation.
    """
    grouped = _landed(spark, root).groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    invalid = F.col("id").isNull() | (F.col("id") == -1)

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    return grouped.groupBy("batch").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        weighted(invalid).alias("invalid_id_rows"),
        weighted(~valid_iso_time(F.col("publish_time"))).alias("null_time_rows"),
        weighted(F.col("summary") == F.lit(NOT_GIVEN)).alias("default_summary_rows"),
        weighted(F.size("authors") == 0).alias("empty_author_rows"),
        F.count_distinct(F.when(~invalid, F.col("id"))).alias("distinct_ids"),
    )


def new_ids_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: ids seen for the first time and ids landed again from earlier batches."""
    pairs = filter_valid_id(_landed(spark, root)).select("id", "batch").distinct()
    first = pairs.withColumn("_first", F.min("batch").over(Window.partitionBy("id")))
    return first.groupBy("batch").agg(
        F.count(F.when(F.col("batch") == F.col("_first"), F.lit(1))).alias("new_ids"),
        F.count(F.when(F.col("batch") > F.col("_first"), F.lit(1))).alias("returning_ids"),
    )


def batch_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """For ids landed in several batches: did title, summary or time change from first to last batch?"""
    per_batch = latest_per_key(
        filter_valid_id(_landed(spark, root)).select("id", "batch", "landed_at", "title", "summary", "publish_time"),
        ["id", "batch"],
        [F.col("landed_at").desc_nulls_last()],
    )
    image = F.struct("title", "summary", "publish_time")
    agg = per_batch.groupBy("id").agg(
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        F.count(F.lit(1)).cast("int").alias("batches"),
        F.min_by(image, "batch").alias("_first"),
        F.max_by(image, "batch").alias("_last"),
    )
    return agg.where(F.col("batches") >= 2).select(
        "id",
        "first_batch",
        "last_batch",
        "batches",
        (~F.col("_first.title").eqNullSafe(F.col("_last.title"))).alias("title_changed"),
        (~F.col("_first.summary").eqNullSafe(F.col("_last.summary"))).alias("summary_changed"),
        (~F.col("_first.publish_time").eqNullSafe(F.col("_last.publish_time"))).alias("time_changed"),
    )


def _lags(spark: SparkSession, root: str) -> DataFrame:
    landed = filter_valid_id(_landed(spark, root))
    published = cast_publish_time(F.col("publish_time"))
    return landed.where(published.isNotNull()).select(
        "batch",
        "source_country",
        seconds_between(F.col("landed_at"), published).alias("lag"),
    )


def publish_to_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows with a valid time, exact median lag and largest lag in seconds.

    The median is exact but computed in two passes (sketch bracket, then an
    exact pick among the few values inside it), so no task ever holds all
    lags of a batch.
    """
    lags = _lags(spark, root)
    medians = exact_median(lags, ["batch"], "lag")
    largest = lags.groupBy("batch").agg(F.max("lag").alias("max_lag_seconds"))
    return medians.join(largest, "batch").select(
        "batch", F.col("n").alias("rows"), F.col("median").alias("median_lag_seconds"), "max_lag_seconds"
    )


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased country code: lag quantiles p50, p90, p99 from a quantile sketch."""
    q = approx_quantiles(F.col("lag"), [0.5, 0.9, 0.99])
    return (
        _lags(spark, root)
        .groupBy(F.lower("source_country").alias("source_country"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("source_country", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_articles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased country code: estimated number of distinct valid ids."""
    return (
        filter_valid_id(_landed(spark, root))
        .groupBy(F.lower("source_country").alias("source_country"))
        .agg(approx_distinct(F.col("id")).alias("approx_ids"))
    )


def _credits(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct non-empty author of each row's list."""
    return rows.select(*keep, F.explode(F.array_distinct("authors")).alias("author")).where(F.col("author") != F.lit(""))


def approx_top_authors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most credited authors over all landed rows.

    Counts are exact: a distributed hash aggregate whose partial step
    combines counts map-side, so memory per task stays bounded and a hot
    author costs one row per task; the top ``k`` is a bounded top-k.
    """
    counts = _credits(_landed(spark, root)).groupBy("author").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("author").asc()).limit(k)


def author_article_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per author: distinct curated articles crediting them (names with commas stay whole)."""
    kept = latest_landed(_landed(spark, root))
    return _credits(kept, "id").groupBy("author").agg(F.count(F.lit(1)).alias("articles"))


def top_authors_per_country(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Per country name: the ``top`` authors credited on the most curated articles."""
    kept = latest_landed(_landed(spark, root))
    with_name = add_country_name(
        kept.select("id", F.lower("source_country").alias("source_country"), "authors"),
        catalog.country_codes(spark, root),
    )
    counts = (
        _credits(with_name, "source_country_name")
        .groupBy("source_country_name", "author")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    rank = F.row_number().over(
        Window.partitionBy("source_country_name").orderBy(F.col("articles").desc(), F.col("author").asc())
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("source_country_name", F.col("rank").cast("int"), "author", "articles")
    )


def stratified_article_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of curated articles in every country."""
    from wirefeed.plans.articles import curated

    return bernoulli_sample(curated(spark, root), fraction, seed, key="id").select(*CURATED_COLUMNS)


# SQL statements of the same results over the stored tables, used to check
# the jobs above (DuckDB dialect).
_VALID_TIME = r"regexp_matches(publish_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') AND TRY_CAST(publish_time AS TIMESTAMP) IS NOT NULL"

_KEPT = """
SELECT * FROM landed_articles WHERE id <> -1
QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY batch DESC, landed_at DESC, title, url, summary, source_country, authors, publish_time NULLS LAST
    ) = 1
"""

COMPACT_LANDING_STORE_SQL = "SELECT DISTINCT * FROM landed_articles"

LANDING_BATCH_QUALITY_SQL = f"""
WITH g AS (
    SELECT id, title, url, summary, source_country, authors, publish_time, batch, landed_at, count(*) AS c
    FROM landed_articles GROUP BY ALL
)
SELECT batch,
       sum(c) AS rows,
       sum(c) - count(*) AS repeated_rows,
       sum(CASE WHEN id IS NULL OR id = -1 THEN c ELSE 0 END) AS invalid_id_rows,
       sum(CASE WHEN publish_time IS NOT NULL AND {_VALID_TIME} THEN 0 ELSE c END) AS null_time_rows,
       sum(CASE WHEN summary = 'Not Given' THEN c ELSE 0 END) AS default_summary_rows,
       sum(CASE WHEN len(authors) = 0 THEN c ELSE 0 END) AS empty_author_rows,
       count(DISTINCT CASE WHEN id <> -1 THEN id END) AS distinct_ids
FROM g GROUP BY batch
"""

NEW_IDS_PER_BATCH_SQL = """
WITH p AS (SELECT DISTINCT id, batch FROM landed_articles WHERE id <> -1),
f AS (SELECT id, batch, min(batch) OVER (PARTITION BY id) AS first FROM p)
SELECT batch,
       count(*) FILTER (WHERE batch = first) AS new_ids,
       count(*) FILTER (WHERE batch > first) AS returning_ids
FROM f GROUP BY batch
"""

BATCH_REVISION_DIFF_SQL = """
WITH pb AS (
    SELECT * FROM landed_articles WHERE id <> -1
    QUALIFY row_number() OVER (PARTITION BY id, batch ORDER BY landed_at DESC) = 1
),
a AS (SELECT id, min(batch) AS fb, max(batch) AS lb, count(*) AS n FROM pb GROUP BY id HAVING count(*) >= 2)
SELECT a.id, a.fb AS first_batch, a.lb AS last_batch, CAST(a.n AS INTEGER) AS batches,
       f.title IS DISTINCT FROM l.title AS title_changed,
       f.summary IS DISTINCT FROM l.summary AS summary_changed,
       f.publish_time IS DISTINCT FROM l.publish_time AS time_changed
FROM a
JOIN pb f ON f.id = a.id AND f.batch = a.fb
JOIN pb l ON l.id = a.id AND l.batch = a.lb
"""

PUBLISH_TO_LANDING_LAG_SQL = f"""
WITH r AS (
    SELECT batch, (epoch_us(landed_at) - epoch_us(TRY_CAST(publish_time AS TIMESTAMP))) / 1e6 AS lag
    FROM landed_articles WHERE id <> -1 AND {_VALID_TIME}
)
SELECT batch, count(*) AS rows, median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM r GROUP BY batch
"""

APPROX_TOP_AUTHORS_SQL = """
WITH c AS (
    SELECT author, count(*) AS approx_rows
    FROM (SELECT unnest(list_distinct(authors)) AS author FROM landed_articles)
    WHERE author <> '' GROUP BY author
)
SELECT * FROM c ORDER BY approx_rows DESC, author ASC LIMIT 20
"""

AUTHOR_ARTICLE_COUNTS_SQL = f"""
WITH k AS ({_KEPT})
SELECT author, count(*) AS articles
FROM (SELECT DISTINCT id, unnest(authors) AS author FROM k)
WHERE author <> '' GROUP BY author
"""

TOP_AUTHORS_PER_COUNTRY_SQL = f"""
WITH k AS ({_KEPT}),
n AS (
    SELECT k.id, k.authors, coalesce(c.Name, 'Not Given') AS source_country_name
    FROM k LEFT JOIN country_codes c ON lower(k.source_country) = lower(c.Code)
),
a AS (
    SELECT source_country_name, author, count(*) AS articles
    FROM (SELECT DISTINCT id, source_country_name, unnest(authors) AS author FROM n)
    WHERE author <> '' GROUP BY ALL
)
SELECT source_country_name, CAST(rank AS INTEGER) AS rank, author, articles FROM (
    SELECT *, row_number() OVER (PARTITION BY source_country_name ORDER BY articles DESC, author ASC) AS rank FROM a
) WHERE rank <= 3
"""
