"""Crawls of searches: retries, stops at any point, later runs, and the daily load after failures."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.conftest import bag
from wirefeed import catalog
from wirefeed.plans import searches
from wirefeed.plans.crawl import plan_pages
from wirefeed.schemas import SEARCH_REQUEST
from wirefeed.sources.search_api import live_service, recorded_pages, recorded_service
from wirefeed.streaming.crawl import continue_crawl, crawl_progress, fetched_pages, stream_resume_crawl
from wirefeed.streaming.sources import file_stream

T0 = dt.datetime(2026, 1, 2, 3, 4, 5)
ARCHIVE = "response_id long, request_id long, page_offset long, received_at timestamp_ntz, http_status int, body string, error string"


def request(number, keywords="alpha", offset=0, wanted=10):
    return (number, keywords, None, None, None, offset, wanted, T0)


def answers(spark, calls):
    """Recorded answers, in order, from (request, offset, status) with made-up bodies."""
    rows = [
        (i, r, o, T0 + dt.timedelta(seconds=i), s, json.dumps({"news": [{"id": i}]}) if s == 200 else None, None)
        for i, (r, o, s) in enumerate(calls, 1)
    ]
    return spark.createDataFrame(rows, ARCHIVE)


def test_retries_stop_at_the_first_lasting_answer(spark):
    requests = spark.createDataFrame([request(i) for i in range(1, 6)], SEARCH_REQUEST)
    calls = [(1, 0, 500), (1, 0, 200), (1, 0, 200), (2, 0, 503), (2, 0, None), (2, 0, 429), (2, 0, 200)]
    calls += [(3, 0, 404), (3, 0, 200), (4, 7, 200)]
    got = {r.request_id: r for r in recorded_pages(plan_pages(requests), answers(spark, calls), retries=2).collect()}
    assert {k: (r.http_status, r.tries) for k, r in got.items()} == {1: (200, 2), 2: (429, 3), 3: (404, 1), 4: (0, 0), 5: (0, 0)}
    assert json.loads(got[1].body) == {"news": [{"id": 2}]} and got[2].body is None and got[4].fetched_at is None


def test_crawl_goes_on_after_stops_and_failures(spark, scratch):
    folder, home = f"{scratch}/requests", f"{scratch}/crawl"
    spark.createDataFrame([request(1), request(2), request(3, "no")], SEARCH_REQUEST).write.parquet(folder)
    recorded = answers(spark, [(1, 0, 500)] * 5 + [(1, 0, 200), (1, 0, 200), (2, 0, 200), (3, 0, 200), (4, 0, 502), (4, 0, 200)])
    asked = []

    def service(stop):
        def ask(calls):
            if stop:
                raise RuntimeError("the crawl is stopped here")
            asked.append([(r.request_id, r.tries) for r in calls.collect()])
            return recorded_pages(calls, recorded, retries=1)

        return ask

    def run(stop=False):
        return continue_crawl(file_stream(spark, folder, SEARCH_REQUEST), service(stop), home)

    def pages():
        return sorted((r.request_id, json.loads(r.body)["news"][0]["id"]) for r in fetched_pages(spark, home).collect())

    with pytest.raises(Exception, match="stopped here"):
        run(stop=True)
    assert run() == 2 and pages() == [(2, 8)]
    progress = {r.request_id: (r.fetched_pages, r.due_pages, r.next_offset) for r in crawl_progress(spark, home).collect()}
    assert progress == {1: (0, 1, 0), 2: (1, 0, 10)}
    spark.createDataFrame([request(4)], SEARCH_REQUEST).write.mode("append").parquet(folder)
    with pytest.raises(Exception, match="stopped here"):
        run(stop=True)
    while run():
        pass
    # Failed pages were asked for again from where they stood, fetched ones never.
    assert pages() == [(1, 6), (2, 8), (4, 11)]
    assert sorted(x for batch in asked for x in batch if x[0] == 1) == [(1, 0), (1, 2), (1, 4)]
    assert [x for batch in asked for x in batch if x[0] == 2] == [(2, 0)]


def test_split_and_few_retries_do_not_change_the_crawl(spark, tables, scratch):
    want = bag(stream_resume_crawl(spark, tables).collect())
    assert want == bag(stream_resume_crawl(spark, tables, f"{scratch}/slow", retries=0).collect())


def test_live_answers_are_landed_and_problems_recorded(spark, scratch):
    def fetch(params):
        # A stand-in for the remote API with made-up articles.
        if params["text"] == "broken":
            return 200, '{"news": [1'
        if params["text"] == "denied":
            return 403, ""
        return 200, json.dumps({"news": [{"id": params["offset"] + i + 1} for i in range(params["number"])]})

    texts = ["alpha", "broken", "denied", "no", None]
    requests = spark.createDataFrame([request(i, t, wanted=3) for i, t in enumerate(texts)], SEARCH_REQUEST)
    store = f"{scratch}/landing"
    for run in (7, 8, 7):
        searches.land_searches(requests, live_service(fetch, backoff=0.0), run, T0, store)
    rows = searches.read_searched(spark, store).collect()
    assert sorted((r.batch, r.request_id, r.page_no, r.position, r.id) for r in rows) == [(b, 0, 0, i, i + 1) for b in (7, 8) for i in range(3)]
    problems = spark.read.parquet(f"{store}_problems/*/v=*7").collect()
    assert {(r.request_id, r.reason) for r in problems} == {
        (1, "invalid_json"), (2, "http_error"), (3, "keywords_length"), (4, "keywords_length")
    }


@pytest.mark.parametrize("step", ["land_searches", "sink_landing", "sink_snapshot", "upsert_articles", "last write"])
def test_failed_daily_run_changes_nothing_and_can_be_repeated(spark, data_dir, scratch, monkeypatch, step):
    root = f"{data_dir}/odd"
    service = recorded_service(catalog.page_archive(spark, root))
    before = bag(searches.read_warehouse(spark, root, scratch).collect())
    write = searches.write_version

    def fail(*args, **kwargs):
        if step != "last write" or args[1].endswith("/runs"):
            raise RuntimeError("made to fail")
        return write(*args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(searches, "write_version" if step == "last write" else step, fail)
        with pytest.raises(RuntimeError, match="made to fail"):
            searches.load_news(spark, root, service, scratch, T0)
    assert bag(searches.read_warehouse(spark, root, scratch).collect()) == before
    # Another day's run comes first; rows of the failed run must not slip in.
    searches.load_news(spark, root, lambda calls: recorded_pages(calls, catalog.page_archive(spark, root).limit(0)), scratch, T0 + dt.timedelta(days=1))
    clean = searches.daily_news_load(spark, root, T0 + dt.timedelta(days=1), home=f"{scratch}/none")
    stored = {r.id for r in searches.read_warehouse(spark, root, scratch).collect()}
    assert stored == {r.id for r in catalog.warehouse_articles(spark, root).select("id").collect()} | {
        r.id for r in catalog.landed_articles(spark, root).where("id <> -1").select("id").collect()
    }
    searches.load_news(spark, root, service, scratch, T0)
    searches.load_news(spark, root, service, scratch, T0)
    got = searches.read_warehouse(spark, root, scratch).drop("updated").collect()
    assert bag(got) == bag(clean.drop("updated").collect())
