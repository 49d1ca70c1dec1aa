"""Jobs on the crawl side: search requests, fetched API pages and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.json_values import id_kind, member, sanitize_id
from wirefeed.operators.curation import add_country_name, shape_curated
from wirefeed.operators.dedup import filter_valid_id, latest_per_key
from wirefeed.schemas import CRAWLED, CRAWLED_COLUMNS, CURATED_COLUMNS, LANDED_PAGES
from wirefeed.session import new_run_dir
from wirefeed.sinks.files import path_exists, sink_landing, sink_parquet
from wirefeed.sinks.versions import committed_versions, read_increments, read_latest, version_path, write_version
from wirefeed.sources.api_pages import (
    clean_elements,
    crawl_to_landing_rows,
    string_member_equals,
    unnest_response,
    with_page_state,
)
from wirefeed.sources.files import read_landing_store

# The API returns at most this many articles per request.
MAX_PAGE_SIZE = 100_000
# Defaults the API applies to missing request parameters.
DEFAULT_LANGUAGE = "en"
DEFAULT_SORT = "publish-time"
DEFAULT_DIRECTION = "ASC"
QUERY = ["keywords", "language", "sort", "direction"]
PAGE_IDS = "page_id long"


def valid_keywords(col) -> F.Column:
    """Search text of 3 to 100 characters, counted as stored (spaces count)."""
    return col.isNotNull() & F.length(col).between(3, 100)


def validate_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Check every search request before it is sent; invalid ones get a reason."""
    valid = valid_keywords(F.col("keywords"))
    return catalog.search_requests(spark, root).select(
        "request_id",
        valid.alias("valid"),
        F.when(~valid, F.lit("keywords_length")).alias("reason"),
    )


def plan_pages(requests: DataFrame, max_page_size: int = MAX_PAGE_SIZE) -> DataFrame:
    """Split valid requests into API page calls of at most ``max_page_size`` articles.

    The last page is shortened so sizes add up to the requested number; a
    request for zero or fewer articles plans no page.  Missing language, sort
    and direction take the API defaults.
    """
    n = F.col("req_number")
    p = F.least(n, F.lit(max_page_size).cast("bigint"))
    pages = F.expr(f"ceil(req_number / least(req_number, {max_page_size}))").cast("int")
    planned = requests.where(valid_keywords(F.col("keywords")) & (n > 0)).select(
        "*", F.explode(F.sequence(F.lit(0), pages - 1)).alias("page_no")
    )
    return planned.select(
        "request_id",
        F.col("page_no").cast("int"),
        (F.col("req_offset") + F.col("page_no") * p).alias("page_offset"),
        F.least(p, n - F.col("page_no") * p).cast("int").alias("page_size"),
        "keywords",
        F.coalesce("language", F.lit(DEFAULT_LANGUAGE)).alias("language"),
        F.coalesce("sort", F.lit(DEFAULT_SORT)).alias("sort"),
        F.coalesce("direction", F.lit(DEFAULT_DIRECTION)).alias("direction"),
    )


def plan_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """The API page calls that fetch every valid search request."""
    return plan_pages(catalog.search_requests(spark, root))


def unnest_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """One raw article element per row, untouched, for every good page."""
    return unnest_response(catalog.api_pages(spark, root))


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that cannot yield articles, with the reason."""
    staged = with_page_state(catalog.api_pages(spark, root))
    return staged.where(F.col("fault").isNotNull()).select(
        "page_id", "crawl_run", "keywords", "language", "page_offset", "http_status",
        F.col("fault").alias("reason"), "error",
    )


def _stored_page_ids(spark: SparkSession, store: str, quarantine: str) -> DataFrame:
    """Ids of all pages whose articles are in the landing store, or that are in quarantine."""
    ids = spark.createDataFrame([], PAGE_IDS)
    if path_exists(spark, store):
        ids = ids.union(read_landing_store(spark, store, LANDED_PAGES).select("page_id"))
    if path_exists(spark, quarantine):
        ids = ids.union(spark.read.parquet(quarantine).select("page_id"))
    return ids.distinct()


def land_pages(pages: DataFrame, store: str, quarantine: str | None = None) -> None:
    """Append the articles of fetched pages to the landing store, one batch per crawl run.

    Pages that were landed or put into ``quarantine`` before are skipped, so
    landing the same pages again, or later pages of a landed run, gives every
    page exactly once.  Pages that yield no articles because of a fault are
    written to ``quarantine`` (next to the store unless given).

    The ids of landed pages are kept in ``<store>_pages``, so landing a page
    doesn't read the stored articles.  Only for a store without such a table, or
    after a call that stopped midway, does the next call look into the store.
    """
    spark = pages.sparkSession
    store = store.rstrip("/")
    quarantine = quarantine or f"{store}_quarantine"
    started, landed = f"{store}_pages/started", f"{store}_pages/landed"
    begun, done = committed_versions(spark, started), committed_versions(spark, landed)
    stopped = set(begun) - set(done)
    if stopped or not done and (path_exists(spark, store) or path_exists(spark, quarantine)):
        found = _stored_page_ids(spark, store, quarantine).join(read_increments(spark, landed, PAGE_IDS), "page_id", "left_anti")
        write_version(found, landed, version=max(stopped, default=1))
    fresh = pages.join(read_increments(spark, landed, PAGE_IDS), "page_id", "left_anti")
    call = 1 + max([1, *begun, *done])
    write_version(fresh.select("page_id"), started, version=call)
    sink_landing(crawl_to_landing_rows(fresh), store, mode="append")
    bad = with_page_state(fresh).where(F.col("fault").isNotNull()).drop("_news")
    sink_parquet(bad, quarantine, mode="append")
    write_version(spark.read.schema(PAGE_IDS).parquet(version_path(started, call)), landed, version=call)


def crawl_pages_to_landing(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land the articles of all fetched pages and read the landing store back."""
    store = store or f"{new_run_dir(spark, 'crawl')}/landing"
    land_pages(catalog.api_pages(spark, root), store)
    return read_landing_store(spark, store, CRAWLED).select(*CRAWLED_COLUMNS)


def curate_crawled_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """From fetched pages to curated articles: land every page, then curate what was landed.

    An article that several pages carry is taken whole from the last one: by
    crawl run, then fetch time, page number and place in the page.
    """
    store = store or f"{new_run_dir(spark, 'crawl')}/landing"
    land_pages(catalog.api_pages(spark, root), store)
    order = ["batch", "landed_at", "page_id", "position"]
    landed = filter_valid_id(read_landing_store(spark, store, LANDED_PAGES))
    latest = latest_per_key(landed, ["id"], [F.col(c).desc_nulls_last() for c in order], ordered=order)
    return add_country_name(shape_curated(latest), catalog.country_codes(spark, root)).select(*CURATED_COLUMNS)


def filter_raw_language(spark: SparkSession, root: str, language: str = "en") -> DataFrame:
    """Landed rows of elements whose ``language`` member is exactly ``language``.

    The filter runs on the raw element, before cleaning drops the member.
    """
    elements = unnest_response(catalog.api_pages(spark, root), spelled=True)
    return clean_elements(elements.where(string_member_equals(F.col("article"), "language", language)))


def raw_id_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw article ids per crawl run by kind; only ``positive`` survives landing."""
    elements = unnest_response(catalog.api_pages(spark, root))
    return elements.groupBy("crawl_run", id_kind(member(F.col("article"), "id")).alias("id_kind")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def crawl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: pages, failures, bad bodies, empty pages, articles, fetch span."""
    staged = with_page_state(catalog.api_pages(spark, root))
    return staged.groupBy("crawl_run").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("failed_pages"),
        F.count(F.when(F.col("fault").isin("invalid_json", "no_news_list"), F.lit(1))).alias("bad_body_pages"),
        F.count(F.when(F.col("fault").isNull() & (F.size("_news") == 0), F.lit(1))).alias("empty_pages"),
        F.coalesce(F.sum(F.when(F.col("fault").isNull(), F.size("_news"))), F.lit(0)).cast("bigint").alias("articles"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def crawl_offsets(pages: DataFrame) -> DataFrame:
    """Per search query: where the next crawl continues and which offsets need a refetch."""
    staged = with_page_state(pages).withColumn("_good", F.col("fault").isNull())
    per_offset = staged.groupBy(*QUERY, "page_offset").agg(
        F.max(F.col("_good").cast("int")).alias("_any_good"),
        F.min(F.col("_good").cast("int")).alias("_all_good"),
        F.max(F.when(F.col("_good"), F.col("page_offset") + F.col("page_size"))).alias("_end"),
        F.count(F.when(F.col("_good"), F.lit(1))).alias("_good_pages"),
        F.count(F.when(~F.col("_good"), F.lit(1))).alias("_failed_pages"),
        F.max("fetched_at").alias("_last"),
    )
    refetch = F.when((F.col("_any_good") == 0) & (F.col("_all_good") == 0), F.col("page_offset"))
    return per_offset.groupBy(*QUERY).agg(
        F.coalesce(F.max("_end"), F.lit(0)).cast("bigint").alias("next_offset"),
        F.sort_array(F.collect_set(refetch)).alias("refetch_offsets"),
        F.sum("_good_pages").cast("bigint").alias("good_pages"),
        F.sum("_failed_pages").cast("bigint").alias("failed_pages"),
        F.max("_last").alias("last_fetched_at"),
    )


def resume_crawl_offsets(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Crawl offsets per query, stored as a new version of the crawl state table."""
    state = state or new_run_dir(spark, "crawl_offsets")
    write_version(crawl_offsets(catalog.api_pages(spark, root)), state)
    return read_latest(spark, state)


def crawl_yield_per_query(spark: SparkSession, root: str) -> DataFrame:
    """Per (keywords, language): pages, articles returned, valid ids and ids new to the landing store."""
    pages = catalog.api_pages(spark, root)
    page_counts = pages.groupBy("keywords", "language").agg(F.count(F.lit(1)).alias("pages"))
    elements = unnest_response(pages, keep=("keywords", "language"))
    ids = elements.select("keywords", "language", sanitize_id(member(F.col("article"), "id")).alias("id"))
    article_counts = ids.groupBy("keywords", "language").agg(F.count(F.lit(1)).alias("articles"))
    valid = ids.where(F.col("id") > 0).distinct()
    landed_ids = catalog.landed_articles(spark, root).select("id").where(F.col("id").isNotNull()).distinct()
    new = valid.join(landed_ids, "id", "left_anti")
    id_counts = valid.groupBy("keywords", "language").agg(F.count(F.lit(1)).alias("valid_ids"))
    new_counts = new.groupBy("keywords", "language").agg(F.count(F.lit(1)).alias("new_ids"))
    # Join on null-safe keys: a NULL language forms its own query.
    keys = ["keywords", "language"]
    out = page_counts
    for part in (article_counts, id_counts, new_counts):
        cond = [out[k].eqNullSafe(part[k]) for k in keys]
        out = out.join(part, cond, "left").select(*[out[c] for c in out.columns], *[part[c] for c in part.columns if c not in keys])
    return out.select(
        *keys,
        "pages",
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        F.coalesce("valid_ids", F.lit(0)).cast("bigint").alias("valid_ids"),
        F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
    )


# SQL statements of the same results over the stored tables (DuckDB dialect).
PAGES_WITH_FAULTS_SQL = """
SELECT *,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.news') IS DISTINCT FROM 'ARRAY' THEN 'no_news_list'
       END AS fault,
       CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.news') = 'ARRAY'
            THEN json_array_length(body, '$.news') END AS n_news
FROM api_pages
"""

VALIDATE_SEARCH_REQUESTS_SQL = """
SELECT request_id,
       coalesce(length(keywords) BETWEEN 3 AND 100, false) AS valid,
       CASE WHEN coalesce(length(keywords) BETWEEN 3 AND 100, false) THEN NULL ELSE 'keywords_length' END AS reason
FROM search_requests
"""

PLAN_SEARCH_PAGES_SQL = """
WITH r AS (
    SELECT *, least(req_number, 100000) AS p FROM search_requests
    WHERE keywords IS NOT NULL AND length(keywords) BETWEEN 3 AND 100 AND req_number > 0
)
SELECT request_id, CAST(page_no AS INTEGER) AS page_no, req_offset + page_no * p AS page_offset,
       CAST(least(p, req_number - page_no * p) AS INTEGER) AS page_size, keywords,
       coalesce(language, 'en') AS language, coalesce(sort, 'publish-time') AS sort,
       coalesce(direction, 'ASC') AS direction
FROM r, range(0, CAST(ceil(req_number / p) AS BIGINT)) t(page_no)
"""

QUARANTINE_BAD_PAGES_SQL = f"""
SELECT page_id, crawl_run, keywords, language, page_offset, http_status, fault AS reason, error
FROM ({PAGES_WITH_FAULTS_SQL}) WHERE fault IS NOT NULL
"""

CRAWL_RUN_SUMMARY_SQL = f"""
SELECT crawl_run, count(*) AS pages,
       count(*) FILTER (WHERE http_status <> 200) AS failed_pages,
       count(*) FILTER (WHERE fault IN ('invalid_json', 'no_news_list')) AS bad_body_pages,
       count(*) FILTER (WHERE n_news = 0) AS empty_pages,
       coalesce(sum(n_news), 0) AS articles,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM ({PAGES_WITH_FAULTS_SQL}) GROUP BY crawl_run
"""

RESUME_CRAWL_OFFSETS_SQL = f"""
WITH p AS ({PAGES_WITH_FAULTS_SQL}),
o AS (
    SELECT keywords, language, sort, direction, page_offset,
           bool_or(fault IS NULL) AS any_good, bool_or(fault IS NOT NULL) AS any_bad
    FROM p GROUP BY ALL
)
SELECT q.keywords, q.language, q.sort, q.direction, q.next_offset,
       coalesce((SELECT list_sort(list(DISTINCT o.page_offset)) FROM o
                 WHERE o.keywords IS NOT DISTINCT FROM q.keywords AND o.language IS NOT DISTINCT FROM q.language
                   AND o.sort IS NOT DISTINCT FROM q.sort AND o.direction IS NOT DISTINCT FROM q.direction
                   AND o.any_bad AND NOT o.any_good), []::BIGINT[]) AS refetch_offsets,
       q.good_pages, q.failed_pages, q.last_fetched_at
FROM (
    SELECT keywords, language, sort, direction,
           coalesce(max(page_offset + page_size) FILTER (WHERE fault IS NULL), 0) AS next_offset,
           count(*) FILTER (WHERE fault IS NULL) AS good_pages,
           count(*) FILTER (WHERE fault IS NOT NULL) AS failed_pages,
           max(fetched_at) AS last_fetched_at
    FROM p GROUP BY ALL
) q
"""

_ELEMENTS = f"""
SELECT p.page_id, p.crawl_run, p.keywords, p.language, e.key::INTEGER AS position, e.value AS article
FROM ({PAGES_WITH_FAULTS_SQL}) p, json_each(p.body, '$.news') e
WHERE p.fault IS NULL
"""

RAW_ID_TYPE_PROFILE_SQL = f"""
SELECT crawl_run,
       CASE WHEN json_type(article) <> 'OBJECT' OR json_type(article, '$.id') IS NULL THEN 'absent'
            WHEN json_type(article, '$.id') = 'NULL' THEN 'null'
            WHEN json_type(article, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(article, '$.id') AS BIGINT) > 0 THEN 'positive'
            WHEN json_type(article, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(article, '$.id') AS BIGINT) = 0 THEN 'non_positive'
            WHEN json_type(article, '$.id') = 'UBIGINT' THEN 'too_large'
            WHEN json_type(article, '$.id') = 'BIGINT' THEN 'non_positive'
            WHEN json_type(article, '$.id') = 'DOUBLE' AND regexp_matches(json_extract(article, '$.id')::VARCHAR, '^-?[0-9]+$') THEN
                 CASE WHEN json_extract(article, '$.id')::VARCHAR LIKE '-%' THEN 'non_positive' ELSE 'too_large' END
            WHEN json_type(article, '$.id') IN ('DOUBLE', 'HUGEINT') THEN 'float'
            WHEN json_type(article, '$.id') = 'VARCHAR' THEN 'string'
            WHEN json_type(article, '$.id') = 'BOOLEAN' THEN 'boolean'
            ELSE 'other' END AS id_kind,
       count(*) AS articles
FROM ({_ELEMENTS}) GROUP BY ALL
"""

CRAWL_YIELD_PER_QUERY_SQL = f"""
WITH e AS (
    SELECT keywords, language,
           CASE WHEN json_type(article) = 'OBJECT' AND json_type(article, '$.id') = 'UBIGINT'
                THEN TRY_CAST(json_extract_string(article, '$.id') AS BIGINT) END AS id
    FROM ({_ELEMENTS})
),
v AS (SELECT DISTINCT keywords, language, id FROM e WHERE id > 0),
pq AS (SELECT keywords, language, count(*) AS pages FROM api_pages GROUP BY ALL),
aq AS (SELECT keywords, language, count(*) AS articles FROM e GROUP BY ALL),
vq AS (SELECT keywords, language, count(*) AS valid_ids,
              count(*) FILTER (WHERE id NOT IN (SELECT id FROM landed_articles WHERE id IS NOT NULL)) AS new_ids
       FROM v GROUP BY ALL)
SELECT pq.keywords, pq.language, pq.pages, coalesce(aq.articles, 0) AS articles,
       coalesce(vq.valid_ids, 0) AS valid_ids, coalesce(vq.new_ids, 0) AS new_ids
FROM pq
LEFT JOIN aq ON aq.keywords IS NOT DISTINCT FROM pq.keywords AND aq.language IS NOT DISTINCT FROM pq.language
LEFT JOIN vq ON vq.keywords IS NOT DISTINCT FROM pq.keywords AND vq.language IS NOT DISTINCT FROM pq.language
"""


def planned_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per valid search request: planned page calls, how many have a good fetched page, and which are missing.

    A planned page is covered when some fetched page of the same query
    (keywords, language, sort, direction, compared exactly) at the same offset
    is good.  ``missing_offsets`` lists uncovered offsets ascending; it is
    bounded by the request's own page count.
    """
    planned = plan_search_pages(spark, root)
    fetched = (
        with_page_state(catalog.api_pages(spark, root))
        .where(F.col("fault").isNull())
        .select(*QUERY, "page_offset")
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    joined = planned.join(fetched, [*QUERY, "page_offset"], "left")
    return joined.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("planned_pages"),
        F.count("_covered").alias("covered_pages"),
        F.sort_array(F.collect_list(F.when(F.col("_covered").isNull(), F.col("page_offset")))).alias("missing_offsets"),
    )


PLANNED_PAGE_COVERAGE_SQL = f"""
WITH plan AS ({PLAN_SEARCH_PAGES_SQL}),
good AS (SELECT DISTINCT keywords, language, sort, direction, page_offset FROM ({PAGES_WITH_FAULTS_SQL}) WHERE fault IS NULL)
SELECT p.request_id, count(*) AS planned_pages, count(g.page_offset) AS covered_pages,
       coalesce(list_sort(list(p.page_offset) FILTER (WHERE g.page_offset IS NULL)), []::BIGINT[]) AS missing_offsets
FROM plan p
LEFT JOIN good g ON g.keywords = p.keywords AND g.language = p.language AND g.sort = p.sort
                AND g.direction = p.direction AND g.page_offset = p.page_offset
GROUP BY p.request_id
"""

_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _clean_sql(member: str) -> str:
    value = f"json_extract(article, '$.{member}')"
    text = (
        f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string(article, '$.{member}') "
        f"ELSE CAST({value} AS VARCHAR) END"
    )
    return (
        f"CASE WHEN {value} IS NULL OR json_type({value}) = 'NULL' OR "
        f"(json_type({value}) = 'VARCHAR' AND json_extract_string(article, '$.{member}') = '') THEN 'Not Given' "
        f"ELSE array_to_string(list_filter(list_transform(string_split({text}, chr(10)), "
        f"lambda l: regexp_replace(l, '^{_WS}+|{_WS}+$', '', 'g')), lambda l: l <> ''), chr(10)) END"
    )


def _strip_sql(value: str) -> str:
    return f"regexp_replace({value}, '^{_WS}+|{_WS}+$', '', 'g')"


_AUTHORS_SQL = f"""
CASE
    WHEN json_extract(article, '$.authors') IS NULL OR json_type(article, '$.authors') = 'NULL' THEN []::VARCHAR[]
    WHEN json_type(article, '$.authors') = 'VARCHAR' THEN
        CASE WHEN json_extract_string(article, '$.authors') = '' THEN []::VARCHAR[]
             ELSE [{_strip_sql("json_extract_string(article, '$.authors')")}] END
    WHEN json_type(article, '$.authors') = 'ARRAY' THEN
        list_transform(
            list_filter(json_extract(article, '$.authors[*]'), lambda e: json_type(e) <> 'NULL'),
            lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN {_strip_sql("json_extract_string(e, '$')")}
                           ELSE CAST(e AS VARCHAR) END)
    WHEN json_type(article, '$.authors') = 'BOOLEAN' THEN
        CASE WHEN json_extract_string(article, '$.authors') = 'true' THEN ['true'] ELSE []::VARCHAR[] END
    WHEN json_type(article, '$.authors') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN
        CASE WHEN TRY_CAST(json_extract_string(article, '$.authors') AS DOUBLE) = 0 THEN []::VARCHAR[]
             ELSE [CAST(json_extract(article, '$.authors') AS VARCHAR)] END
    WHEN json_type(article, '$.authors') = 'OBJECT' AND CAST(json_extract(article, '$.authors') AS VARCHAR) = '{{}}' THEN []::VARCHAR[]
    ELSE [CAST(json_extract(article, '$.authors') AS VARCHAR)]
END
"""

_TIME_SQL = r"""
CASE WHEN json_type(article, '$.publish_date') = 'VARCHAR'
      AND regexp_matches(json_extract_string(article, '$.publish_date'), '^\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}$')
THEN strftime(TRY_CAST(printf('%s-%02d-%02d %02d:%02d:%02d',
        regexp_extract(json_extract_string(article, '$.publish_date'), '^(\d{4})', 1),
        CAST(regexp_extract(json_extract_string(article, '$.publish_date'), '^\d{4}-(\d{1,2})', 1) AS INTEGER),
        CAST(regexp_extract(json_extract_string(article, '$.publish_date'), '^\d{4}-\d{1,2}-(\d{1,2})', 1) AS INTEGER),
        CAST(regexp_extract(json_extract_string(article, '$.publish_date'), '\s(\d{1,2}):', 1) AS INTEGER),
        CAST(regexp_extract(json_extract_string(article, '$.publish_date'), ':(\d{1,2}):', 1) AS INTEGER),
        CAST(regexp_extract(json_extract_string(article, '$.publish_date'), ':(\d{1,2})$', 1) AS INTEGER)) AS TIMESTAMP),
    '%Y-%m-%dT%H:%M:%S') END
"""

_CLEANED = f"""
SELECT page_id, position,
       CASE WHEN json_type(article, '$.id') = 'UBIGINT' AND TRY_CAST(json_extract_string(article, '$.id') AS BIGINT) > 0
            THEN TRY_CAST(json_extract_string(article, '$.id') AS BIGINT) ELSE -1 END AS id,
       {_clean_sql("title")} AS title,
       {_clean_sql("url")} AS url,
       {_clean_sql("summary")} AS summary,
       {_clean_sql("source_country")} AS source_country,
       {_AUTHORS_SQL} AS authors,
       {_TIME_SQL} AS publish_time,
       crawl_run AS batch,
       article
FROM ({_ELEMENTS})
"""

CRAWL_PAGES_TO_LANDING_SQL = f"""
SELECT * EXCLUDE (article) FROM ({_CLEANED})
"""

FILTER_RAW_LANGUAGE_SQL = f"""
SELECT * EXCLUDE (article) FROM ({_CLEANED})
WHERE json_type(article, '$.language') = 'VARCHAR' AND json_extract_string(article, '$.language') = 'en'
"""
