"""Jobs that start from searches: land what they find, and run the whole daily load."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.times import ntz
from wirefeed.operators.curation import add_country_name, shape_curated
from wirefeed.operators.dedup import filter_valid_id, latest_per_key
from wirefeed.plans.crawl import (
    CRAWL_PAGES_TO_LANDING_SQL,
    DEFAULT_DIRECTION,
    DEFAULT_LANGUAGE,
    DEFAULT_SORT,
    MAX_PAGE_SIZE,
    PAGES_WITH_FAULTS_SQL,
    PLAN_SEARCH_PAGES_SQL,
    QUERY,
    plan_pages,
    valid_keywords,
)
from wirefeed.plans.warehouse import UPSERT_WAREHOUSE_ARTICLES_SQL, upsert_articles
from wirefeed.schemas import CURATED, CURATED_COLUMNS, SEARCHED, SEARCHED_COLUMNS, WAREHOUSE, WAREHOUSE_COLUMNS
from wirefeed.session import new_run_dir
from wirefeed.sinks.files import path_exists, sink_landing, sink_snapshot
from wirefeed.sinks.versions import read_increments, version_path, write_version
from wirefeed.sources.api_pages import clean_article, unnest_response, with_page_state
from wirefeed.sources.files import read_landing_store
from wirefeed.sources.search_api import FETCHED, Service, recorded_service

DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 5, 0, 0)

# What a crawl run could not land: requests never sent, and pages that brought no articles.
PROBLEM_COLUMNS = ["request_id", "page_no", "reason", "http_status", "error"]


def land_searches(
    requests: DataFrame, service: Service, crawl_run: int, run_time: dt.datetime, store: str
) -> None:
    """Send all valid searches and append the articles found to the landing store as batch ``crawl_run``.

    The answers are kept in ``<store>_pages``, so a run that failed and is
    repeated with the same number and time asks for no page twice.  What could
    not be landed is recorded in ``<store>_problems`` with the reason: a request
    that is invalid, a page that failed after all retries, or a body without
    articles.  Other batches of the store stay untouched.
    """
    spark = requests.sparkSession
    run = f"{run_time:%Y%m%d_%H%M%S_%f}"
    version = write_version(service(plan_pages(requests)), f"{store}_pages/{run}", version=crawl_run)
    pages = spark.read.schema(FETCHED).parquet(version_path(f"{store}_pages/{run}", version))
    invalid = requests.where(~F.coalesce(valid_keywords(F.col("keywords")), F.lit(False))).select(
        "request_id", F.lit(None).cast("int").alias("page_no"), F.lit("keywords_length").alias("reason"),
        F.lit(None).cast("int").alias("http_status"), F.lit(None).cast("string").alias("error"),
    )
    faulty = with_page_state(pages).where(F.col("fault").isNotNull()).withColumnRenamed("fault", "reason")
    write_version(invalid.unionByName(faulty.select(*PROBLEM_COLUMNS)), f"{store}_problems/{run}", version=crawl_run)
    articles = unnest_response(pages, keep=("request_id", "page_no"), spelled=True).select(
        "request_id", "page_no", "position", *clean_article(F.col("article")),
        F.lit(crawl_run).cast("int").alias("batch"), ntz(run_time).alias("landed_at"),
    )
    sink_landing(articles, store, mode="overwrite")


def read_searched(spark: SparkSession, store: str) -> DataFrame:
    """The landing store of :func:`land_searches`; a store without articles gives no rows."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], SEARCHED)
    return read_landing_store(spark, store, SEARCHED)


def crawl_searches_to_landing(
    spark: SparkSession,
    root: str,
    crawl_run: int = 1,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    retries: int = 3,
    store: str | None = None,
) -> DataFrame:
    """Land the articles that all valid searches find, as one crawl run; recorded responses give the answers.

    ``retries`` is how often a call is repeated in this run when it fails.
    """
    store = store or f"{new_run_dir(spark, 'searches')}/landing"
    service = recorded_service(catalog.page_archive(spark, root), retries)
    land_searches(catalog.search_requests(spark, root), service, crawl_run, run_time, store)
    return read_searched(spark, store).where(F.col("batch") == crawl_run)


# One finished daily run.  Only what such a record names is part of the news data.
RUN = "run_time timestamp_ntz, batch int, snapshot string, warehouse int"


def load_news(spark: SparkSession, root: str, service: Service, home: str, run_time: dt.datetime) -> None:
    """One daily run: crawl, land, curate everything landed, export a snapshot and upsert the warehouse.

    The landing store and the warehouse start as the stored tables in ``root``;
    what runs add lies in ``home``.  A run counts once its record is written, as
    the last step, which makes its landed batch, its snapshot and the new
    warehouse version visible together.  After a failure at any step the old
    state is still what readers see, and the run can be repeated.  Repeating a
    finished run changes nothing.
    """
    runs = read_increments(spark, f"{home}/runs", RUN).collect()  # one row per day
    if any(r.run_time == run_time for r in runs):
        return
    stored = catalog.landed_articles(spark, root)
    greatest = stored.agg(F.max("batch")).first()[0] or 0
    batch = 1 + max([greatest, *(r.batch for r in runs)])
    store = f"{home}/landing"
    land_searches(catalog.search_requests(spark, root), service, batch, run_time, store)

    times = [ntz(t) for t in [*(r.run_time for r in runs), run_time]]
    # Rows that a failed run left in the store carry its time.
    added = read_searched(spark, store).where(F.col("batch").isin([*(r.batch for r in runs), batch]) & F.col("landed_at").isin(times))
    order = ["batch", "landed_at", "request_id", "page_no", "position"]
    landed = filter_valid_id(stored.unionByName(added, allowMissingColumns=True))
    latest = latest_per_key(landed, ["id"], [F.col(c).desc_nulls_last() for c in order], ordered=order)
    articles = add_country_name(shape_curated(latest), catalog.country_codes(spark, root)).select(*CURATED_COLUMNS)

    snapshot = sink_snapshot(articles, f"{home}/snapshots/{uuid.uuid4().hex}", run_time, formats=("parquet", "csv"))
    exported = spark.read.schema(CURATED).parquet(f"{snapshot}/parquet")
    warehouse = write_version(upsert_articles(read_warehouse(spark, root, home), exported, run_time), f"{home}/warehouse")
    record = spark.createDataFrame([(run_time, batch, snapshot, warehouse)], RUN)
    write_version(record, f"{home}/runs")


def read_warehouse(spark: SparkSession, root: str, home: str) -> DataFrame:
    """The warehouse as the last finished run left it; before the first run, the stored table."""
    runs = read_increments(spark, f"{home}/runs", RUN).orderBy(F.col("batch").desc()).head(1)
    if not runs:
        return catalog.warehouse_articles(spark, root).select(*WAREHOUSE_COLUMNS)
    return spark.read.schema(WAREHOUSE).parquet(version_path(f"{home}/warehouse", runs[0].warehouse))


def daily_news_load(
    spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME, retries: int = 3, home: str | None = None
) -> DataFrame:
    """The warehouse after one daily run at ``run_time``; recorded responses answer the searches."""
    home = home or new_run_dir(spark, "daily_news")
    load_news(spark, root, recorded_service(catalog.page_archive(spark, root), retries), home, run_time)
    return read_warehouse(spark, root, home)


def plan_incremental_crawl(spark: SparkSession, root: str, max_page_size: int = MAX_PAGE_SIZE) -> DataFrame:
    """The page calls that fetch what some request wants and no fetched page has delivered, each result once.

    Requests and pages of a search are ranges of result positions.  The starts
    and ends of these ranges are added up per position, so repeated requests and
    pages cost nothing further; a running count then tells where a position is
    wanted and not held.
    """
    requests = catalog.search_requests(spark, root).where(valid_keywords(F.col("keywords")) & (F.col("req_number") > 0))
    defaults = {"language": DEFAULT_LANGUAGE, "sort": DEFAULT_SORT, "direction": DEFAULT_DIRECTION}
    search = ["keywords", *(F.coalesce(c, F.lit(value)).alias(c) for c, value in defaults.items())]
    wanted = requests.select(*search, F.col("req_offset").alias("low"), F.col("req_number").alias("size"), F.lit(1).alias("wanted"), F.lit(0).alias("held"))
    pages = with_page_state(catalog.api_pages(spark, root)).where(F.col("fault").isNull())
    held = pages.select(*QUERY, F.col("page_offset").alias("low"), F.col("page_size").cast("long").alias("size"), F.lit(0).alias("wanted"), F.lit(1).alias("held"))
    # Pages of searches that nobody asks for don't matter.
    held = held.join(wanted.select(*QUERY).distinct(), QUERY, "left_semi")
    edges = wanted.unionByName(held).select(
        *QUERY, "wanted", "held", F.explode(F.array(F.struct("low", F.lit(1).alias("step")), F.struct((F.col("low") + F.col("size")).alias("low"), F.lit(-1).alias("step")))).alias("edge")
    )
    changes = edges.groupBy(*QUERY, F.col("edge.low").alias("low")).agg(
        F.sum(F.col("wanted") * F.col("edge.step")).alias("wanted"), F.sum(F.col("held") * F.col("edge.step")).alias("held")
    )
    order = Window.partitionBy(*QUERY).orderBy("low")
    missing = (F.sum("wanted").over(order) > 0) & (F.sum("held").over(order) == 0)
    states = changes.select(*QUERY, "low", missing.alias("missing"))
    # Only where it changes whether positions are missing does a run begin or end.
    turns = states.withColumn("before", F.lag("missing", 1, False).over(order)).where(F.col("missing") != F.col("before"))
    runs = turns.withColumn("end", F.lead("low").over(order)).where("missing")
    calls = runs.select(*QUERY, "end", F.explode(F.sequence("low", F.col("end") - 1, F.lit(max_page_size).cast("long"))).alias("page_offset"))
    return calls.select(*QUERY, "page_offset", F.least(F.lit(max_page_size), F.col("end") - F.col("page_offset")).cast("int").alias("page_size"))


# SQL statements of the same results over the stored tables (DuckDB dialect).
_FOUND = f"""
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_offset ORDER BY response_id) AS n FROM page_archive
),
api_pages AS (
    SELECT {{'request': p.request_id, 'page': p.page_no}} AS page_id, 1 AS crawl_run, 200 AS http_status,
           p.keywords, p.language,
           arg_min({{'body': a.body}}, a.n).body AS body
    FROM ({PLAN_SEARCH_PAGES_SQL}) p
    JOIN answers a ON a.request_id = p.request_id AND a.page_offset = p.page_offset AND a.http_status = 200 AND a.n <= 4
    GROUP BY p.request_id, p.page_no, p.keywords, p.language
)
SELECT page_id.request AS request_id, page_id.page AS page_no, * EXCLUDE (page_id) FROM ({CRAWL_PAGES_TO_LANDING_SQL})
"""

CRAWL_SEARCHES_TO_LANDING_SQL = f"""
SELECT *, TIMESTAMP '2026-01-01 05:00:00' AS landed_at FROM ({_FOUND})
"""

DAILY_NEWS_LOAD_SQL = f"""
WITH found AS ({_FOUND}),
fresh AS (
    SELECT * EXCLUDE (request_id, page_no, position, batch),
           (SELECT coalesce(max(batch), 0) + 1 FROM main.landed_articles) AS batch, TIMESTAMP '2026-01-01 05:00:00' AS landed_at
    FROM found
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC, page_no DESC, position DESC) = 1
),
landed_articles AS (SELECT * FROM main.landed_articles UNION ALL BY NAME SELECT * FROM fresh)
{UPSERT_WAREHOUSE_ARTICLES_SQL.replace("WITH s", ", s", 1)}
"""

PLAN_INCREMENTAL_CRAWL_SQL = f"""
WITH w AS (
    SELECT keywords, coalesce(language, 'en') AS language, coalesce(sort, 'publish-time') AS sort,
           coalesce(direction, 'ASC') AS direction, req_offset AS low, req_offset + req_number AS high
    FROM search_requests WHERE length(keywords) BETWEEN 3 AND 100 AND req_number > 0
),
h AS (
    SELECT keywords, language, sort, direction, page_offset AS low, page_offset + page_size AS high
    FROM ({PAGES_WITH_FAULTS_SQL}) WHERE fault IS NULL
),
points AS (
    SELECT keywords, language, sort, direction, unnest([low, high]) AS low
    FROM (SELECT * FROM w UNION ALL SELECT * FROM h)
),
parts AS (
    SELECT *, lead(low) OVER (PARTITION BY keywords, language, sort, direction ORDER BY low) AS high
    FROM (SELECT DISTINCT * FROM points)
),
gaps AS (
    SELECT * FROM parts p
    WHERE high IS NOT NULL
      AND EXISTS (SELECT 1 FROM w WHERE (w.keywords, w.language, w.sort, w.direction) = (p.keywords, p.language, p.sort, p.direction)
                  AND w.low <= p.low AND w.high >= p.high)
      AND NOT EXISTS (SELECT 1 FROM h WHERE (h.keywords, h.language, h.sort, h.direction) = (p.keywords, p.language, p.sort, p.direction)
                      AND h.low <= p.low AND h.high >= p.high)
),
marked AS (
    SELECT *, coalesce(lag(high) OVER q <> low, true) AS begins FROM gaps
    WINDOW q AS (PARTITION BY keywords, language, sort, direction ORDER BY low)
),
runs AS (
    SELECT keywords, language, sort, direction, min(low) AS low, max(high) AS high
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY keywords, language, sort, direction ORDER BY low) AS run FROM marked)
    GROUP BY keywords, language, sort, direction, run
)
SELECT keywords, language, sort, direction, page_offset, CAST(least(100000, high - page_offset) AS INTEGER) AS page_size
FROM (SELECT *, unnest(range(low, high, 100000)) AS page_offset FROM runs)
"""
