"""The executor-side API fetcher with an injected fetch function, and JDBC statement text."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

from wirefeed.plans.crawl import plan_pages
from wirefeed.sinks.jdbc import delete_statement, merge_statement, quote
from wirefeed.sources.api_pages import crawl_to_landing_rows
from wirefeed.sources.search_api import fetch_pages, response_json


class FlakyFetch:
    """A stand-in for the remote API: page offsets divisible by 3 fail once with 503.

    The articles it returns are made up for the test.
    """

    def __init__(self):
        self.calls = {}

    def __call__(self, params):
        key = (params["text"], params["offset"])
        self.calls[key] = self.calls.get(key, 0) + 1
        if params["offset"] % 3 == 0 and self.calls[key] == 1:
            return 503, ""
        if params["text"] == "broken":
            return 200, '{"news": [1'
        news = [{"id": params["offset"] + i + 1, "title": f"t{i}", "publish_date": "2025-1-2 3:4:5"} for i in range(params["number"])]
        return 200, response_json(params["offset"], params["number"], 1000, news)


# Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_fetch_pages_retries_and_lands(spark):
    requests = spark.createDataFrame(
        [(1, "alpha", "en", "publish-time", "ASC", 0, 5), (2, "broken", "en", "publish-time", "ASC", 7, 2)],
        "request_id bigint, keywords string, language string, sort string, direction string, req_offset bigint, req_number bigint",
    )
    fetched = fetch_pages(plan_pages(requests, max_page_size=2), FlakyFetch(), concurrency=3, backoff=0.0)
    rows = {(r["request_id"], r["page_no"]): r for r in fetched.collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert all(r["http_status"] == 200 for r in rows.values())
    assert json.loads(rows[(1, 2)]["body"])["number"] == 1
    pages = fetched.withColumnRenamed("request_id", "page_id").withColumnRenamed("page_no", "crawl_run")
    landed = crawl_to_landing_rows(pages).collect()
    assert sorted(r["id"] for r in landed) == [1, 2, 3, 4, 5]
    assert {r["publish_time"] for r in landed} == {"2025-01-02T03:04:05"}


def test_fetch_pages_records_failures(spark):
    def down(params):
        raise OSError("connection refused")

    plan = spark.createDataFrame(
        [(1, 0, "alpha", "en", "publish-time", "ASC", 0, 10)],
        "request_id bigint, page_no int, keywords string, language string, sort string, direction string, page_offset bigint, page_size int",
    )
    row = fetch_pages(plan, down, retries=1, backoff=0.0).first()
    assert row["http_status"] == 0 and row["body"] is None and "OSError" in row["error"]


def test_merge_statement_lists_every_column_once():
    sql = merge_statement("warehouse", "staging", ["authors", "id", "publish_time", "title"], ["id"], "updated")
    assert sql.startswith('MERGE INTO warehouse t USING staging s ON t."id" = s."id"')
    insert = sql.split("INSERT (")[1].split(")")[0]
    assert insert == '"authors", "id", "publish_time", "title", "updated"'
    assert '"updated" = s."updated"' in sql and 'SET "id"' not in sql and ', "id" = ' not in sql
    assert quote('we"ird') == '"we""ird"'


def test_delete_statement():
    assert delete_statement("orders", "changes", ["order_id"]) == (
        'DELETE FROM orders t WHERE EXISTS (SELECT 1 FROM changes s WHERE t."order_id" = s."order_id" AND s."deleted")'
    )


def test_crawl_stream_resumes_from_stored_offset(spark, scratch):
    from wirefeed.schemas import SEARCH_REQUEST
    from wirefeed.sources.search_api import live_service
    from wirefeed.streaming.crawl import continue_crawl, fetched_pages
    from wirefeed.streaming.sources import file_stream

    def fake_api(params):
        # A stand-in for the remote API with made-up articles.
        news = [{"id": params["offset"] + i + 1, "title": "t"} for i in range(params["number"])]
        return 200, response_json(params["offset"], params["number"], 100, news)

    wanted, home = f"{scratch}/requests", f"{scratch}/crawl"
    for pages in ([0, 4, 8], [12, 16]):
        rows = [(o, "alpha", None, None, None, o, 4, None) for o in pages]
        spark.createDataFrame(rows, SEARCH_REQUEST).write.mode("append").parquet(wanted)
        continue_crawl(file_stream(spark, wanted, SEARCH_REQUEST), live_service(fake_api, backoff=0.0), home)
        assert fetched_pages(spark, home).count() == pages[-1] // 4 + 1
    rows = fetched_pages(spark, home).collect()
    assert sorted(r["page_offset"] for r in rows) == [0, 4, 8, 12, 16]
    ids = sorted(article["id"] for r in rows for article in json.loads(r["body"])["news"])
    assert ids == list(range(1, 21))
