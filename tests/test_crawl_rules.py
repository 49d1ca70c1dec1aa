"""Page unnesting and article cleaning against a plain-Python reading of the rules.

The Python version parses each body with ``json`` and applies the cleaning
rules with ``str`` methods, one element at a time; the Spark jobs must land
exactly the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import bag
from wirefeed.plans import crawl

# Text cleaning has cases of its own below.
TEXTS = ("title", "url", "summary", "source_country")

_TIME = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})")


def _id(v):
    return v if type(v) is int and 0 < v < 2**63 else -1


def _json_text(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _authors(v):
    if not v and not (isinstance(v, str) and v != ""):
        return []
    if isinstance(v, list):
        return [e.strip() if isinstance(e, str) else _json_text(e) for e in v if e is not None]
    return [v.strip() if isinstance(v, str) else _json_text(v)]


def _time(v):
    if not isinstance(v, str):
        return None
    m = _TIME.fullmatch(v)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups())).strftime("%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def expected_rows(folder, language=None):
    pages = pq.read_table(os.path.join(folder, "api_pages.parquet")).to_pylist()
    rows = []
    for p in pages:
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("news"), list):
            continue
        for pos, a in enumerate(body["news"]):
            a = a if isinstance(a, dict) else {}
            if language is not None and a.get("language") != language:
                continue
            rows.append(
                (
                    p["page_id"], pos, _id(a.get("id")), tuple(_authors(a.get("authors"))), _time(a.get("publish_date")),
                    p["crawl_run"],
                )
            )
    return rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_crawl_pages_to_landing_matches_python(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    got = crawl.crawl_pages_to_landing(spark, folder).drop(*TEXTS).collect()
    assert bag(got) == bag(expected_rows(folder))


def test_filter_raw_language_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = crawl.filter_raw_language(spark, folder, "fr").drop(*TEXTS).collect()
    assert bag(got) == bag(expected_rows(folder, language="fr"))


def test_unnest_keeps_elements(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {(r["page_id"], r["position"]): json.loads(r["article"].toJson()) for r in crawl.unnest_api_pages(spark, folder).collect()}
    want = {}
    for p in pq.read_table(os.path.join(folder, "api_pages.parquet")).to_pylist():
        try:
            body = json.loads(p["body"]) if p["http_status"] == 200 and p["body"] else None
        except ValueError:
            body = None
        if isinstance(body, dict) and isinstance(body.get("news"), list):
            for pos, a in enumerate(body["news"]):
                want[(p["page_id"], pos)] = a
    assert got.keys() == want.keys()
    assert all(_json_text(got[k]) == _json_text(want[k]) or got[k] == want[k] for k in want)


def page(page_id, body, run=1, status=200):
    return (page_id, run, dt.datetime(2025, 1, 1, 0, page_id % 60), status, body)


PAGES = "page_id long, crawl_run int, fetched_at timestamp_ntz, http_status int, body string"


@pytest.mark.parametrize(
    ("title", "expected"),
    [
        (None, "Not Given"), ("", "Not Given"), (" \n\t", ""), ("one", "one"), ("  one \r\n\n\u00a0two  three\u3000", "one\ntwo  three"),
        (0, "0"), (True, "true"),
    ],
)
def test_landed_titles(spark, title, expected):
    pages = spark.createDataFrame([page(1, json.dumps({"news": [{"title": title}]}))], PAGES)
    assert crawl.crawl_to_landing_rows(pages).first().title == expected


def test_numbers_keep_their_spelling(spark):
    """Numbers that land as text do so as the page writes them; strings that look like JSON stay as they are."""
    # Articles made up for this test.
    body = r'''{"news": [
        {"id": 7, "title": 7.0, "url": 1e3, "summary": "costs: 7.0, \"1e3\", 2.50]", "source_country": -0.50,
         "authors": [2.50, 12345678901234567890123, 3, "a 1.0", {"x": [1.10, "2.0"]}, null]},
        {"id": 7.0, "title": 12, "authors": 0.00}, {"id": 1e0, "authors": 1.50, "publish_date": 2025.0},
        {"id": 12345678901234567890, "authors": {"n": 1.0}}, {"id": 1234567890123456789, "authors": -0.0e5}
    ]}'''
    rows = crawl.crawl_to_landing_rows(spark.createDataFrame([page(1, body)], PAGES)).orderBy("position").collect()
    first = rows[0]
    assert (first.title, first.url, first.source_country) == ("7.0", "1e3", "-0.50")
    assert first.summary == 'costs: 7.0, "1e3", 2.50]'
    assert first.authors == ["2.50", "12345678901234567890123", "3", "a 1.0", '{"x":[1.10,"2.0"]}']
    assert [r.authors for r in rows[1:]] == [[], ["1.50"], ['{"n":1.0}'], []]
    assert [r.id for r in rows] == [7, -1, -1, -1, 1234567890123456789]
    assert rows[1].title == "12" and rows[2].publish_time is None
    broken = ['{"news": [{7.0: 1}]}', '{"news": [07.5]}', '{"news": [7.0.0]}', '{"news": [7.]}', '{"news": [1.5 2.5]}']
    assert crawl.crawl_to_landing_rows(spark.createDataFrame([page(1, b) for b in broken], PAGES)).count() == 0


def test_page_faults(spark):
    # Bodies made up for this test, some broken on purpose.
    bodies = {
        '{"news": []}': None, '{"news": [{"id": 1, "id": 2}]}': None, ' {"news": [1, null, "x"]} ': None, '{"news": [{}]} x': "invalid_json",
        '{"news": [{}]}, {}': "invalid_json", "{'news': []}": "invalid_json", '{"news": [{"id": 1}': "invalid_json", "": "invalid_json",
        None: "invalid_json", "{}": "no_news_list", '{"news": null}': "no_news_list", '{"news": {"a": 1}}': "no_news_list",
        '{"news": "[]"}': "no_news_list", "[1]": "no_news_list", "5": "no_news_list", "null": "no_news_list", '"x"': "no_news_list",
    }
    pages = spark.createDataFrame([page(i, b) for i, b in enumerate(bodies)], PAGES)
    got = {r.body: r.fault for r in crawl.with_page_state(pages).select("body", "fault").collect()}
    assert got == bodies


def test_a_full_page_lands_whole(spark):
    from pyspark.sql import functions as F

    article = F.concat(F.lit('{"id": 7, "summary": "'), F.repeat(F.lit("word "), 270 * F.col("page_id").cast("int")), F.lit('"}'))
    body = F.concat(F.lit('{"news": ['), F.array_join(F.array_repeat(article, 100_000), ","), F.lit("]}"))
    pages = spark.createDataFrame([page(1, None)], PAGES).withColumn("body", body)
    assert crawl.crawl_to_landing_rows(pages).groupBy("id").count().collect() == [(7, 100_000)]


def test_pages_land_once(spark, tables, scratch):
    from wirefeed import catalog
    from wirefeed.streaming.articles import stream_pages_to_landing

    pages = catalog.api_pages(spark, tables)
    store = f"{scratch}/landing"
    crawl.land_pages(pages.where("page_id % 3 = 0"), store)
    crawl.land_pages(pages.where("page_id % 3 < 2"), store)
    stream_pages_to_landing(spark, tables, store)
    got = crawl.crawl_pages_to_landing(spark, tables, store).collect()
    assert bag(got) == bag(crawl.crawl_pages_to_landing(spark, tables).collect())
    quarantined = [r.page_id for r in spark.read.parquet(f"{store}_quarantine").select("page_id").collect()]
    assert sorted(quarantined) == sorted(r.page_id for r in crawl.quarantine_bad_pages(spark, tables).collect())


def test_landing_goes_on_after_a_stop(spark, scratch, monkeypatch):
    """A page lands once, whether a call stopped before, between or after its writes, or the store has no page table yet."""
    pages = spark.createDataFrame([page(i, '{"news": [{"id": %d}]}' % i if i % 3 else "broken") for i in range(1, 10)], PAGES)
    pages = pages.selectExpr("*", "'news' AS keywords")
    store = f"{scratch}/landing"
    crawl.sink_landing(crawl.crawl_to_landing_rows(pages.where("page_id = 1")), store)

    def stop(*args, **kwargs):
        raise OSError("stopped for this test")

    crawl.land_pages(pages.where("page_id < 4"), store)
    for step, upto in (("sink_landing", 6), ("sink_parquet", 8)):
        with monkeypatch.context() as patched:
            patched.setattr(crawl, step, stop)
            with pytest.raises(OSError):
                crawl.land_pages(pages.where(f"page_id < {upto}"), store)
    crawl.land_pages(pages, store)
    with monkeypatch.context() as patched:
        patched.setattr(crawl, "read_landing_store", stop)  # the stored articles aren't needed any more
        crawl.land_pages(pages, store)
    assert sorted(r.id for r in spark.read.json(store).select("id").collect()) == [1, 2, 4, 5, 7, 8]
    assert sorted(r.page_id for r in spark.read.parquet(f"{store}_quarantine").collect()) == [3, 6, 9]


def test_crawled_pages_are_curated(spark, tables):
    rows = crawl.curate_crawled_pages(spark, tables).collect()
    fetched = {p["page_id"]: p["fetched_at"] for p in pq.read_table(os.path.join(tables, "api_pages.parquet"), columns=["page_id", "fetched_at"]).to_pylist()}
    last = {}
    for r in crawl.crawl_pages_to_landing(spark, tables).collect():
        rank = (r.batch, fetched[r.page_id], r.page_id, r.position)
        if r.id > 0 and (r.id not in last or rank > last[r.id][0]):
            last[r.id] = (rank, r)
    assert len(rows) == len(last)
    for r in rows:
        landed = last[r.id][1]
        assert (r.authors, r.url, r.summary, r.source_country) == (",".join(landed.authors), landed.url, landed.summary, landed.source_country.lower())
