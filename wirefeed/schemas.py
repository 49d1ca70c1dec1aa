"""Declared schemas of every stage, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

# One cleaned article in the landing store, with its crawl batch and landing time.
LANDED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("source_country", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("publish_time", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED.fields]

# A cleaned article as produced from one API page element.
CRAWLED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("source_country", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("publish_time", T.StringType()),
        T.StructField("batch", T.IntegerType()),
    ]
)
CRAWLED_COLUMNS = [f.name for f in CRAWLED.fields]

# The landing store as crawls write it: each row landed when its page was fetched.
LANDED_PAGES = T.StructType(CRAWLED.fields + [T.StructField("landed_at", T.TimestampNTZType())])

# The landing store as a crawl of searches writes it: articles named by request, page and place in the page.
SEARCHED = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("page_no", T.IntegerType())] + LANDED_PAGES.fields[1:]
)
SEARCHED_COLUMNS = [f.name for f in SEARCHED.fields]

# The country lookup.
COUNTRY = T.StructType([T.StructField("Name", T.StringType()), T.StructField("Code", T.StringType())])

# A curated article.  The order matters: CSV exports carry no header.
CURATED = T.StructType(
    [
        T.StructField("authors", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("source_country", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source_country_name", T.StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED.fields]
CURATED_VALUE_COLUMNS = [c for c in CURATED_COLUMNS if c != "id"]

# The keyed warehouse table: curated columns plus the audit time of the last write.
WAREHOUSE = T.StructType(CURATED.fields + [T.StructField("updated", T.TimestampNTZType())])
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE.fields]

# One row of the replicated orders table.
ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("item_count", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDER.fields]
ORDER_IMAGE_COLUMNS = ORDER_COLUMNS[1:]

# One change event of the orders feed, as landed from change files.
ORDER_CHANGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
    + ORDER.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)
ORDER_CHANGE_COLUMNS = [f.name for f in ORDER_CHANGE.fields]

# One row of the decoded transaction log of the orders database.
ORDER_LOG = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("xid", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
    ]
    + ORDER.fields
)

# One requested search.
SEARCH_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("sort", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("req_offset", T.LongType()),
        T.StructField("req_number", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# One fetched page of the search API.
API_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_run", T.IntegerType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("sort", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# The members of a raw article the cleaning step reads; every member is a
# VARIANT because the API does not keep types stable.
RAW_ARTICLE_MEMBERS = ("id", "title", "url", "summary", "source_country", "authors", "publish_date", "language")

# The declared shape of a response body: an object whose ``news`` member is a
# list of raw articles.
RESPONSE_BODY = T.StructType([T.StructField("news", T.ArrayType(T.VariantType()))])
