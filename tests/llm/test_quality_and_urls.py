"""Importance resampling by held-out accuracy, url rules against rule-by-rule matching."""

from __future__ import annotations

import re

import duckdb
import pytest
from conftest import bag
from pyspark.sql import functions as F

from wirefeed.llm import quality, url_rules


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.keep_good_documents(docs, labels.where("doc_id % 2 = 0"))
    assert kept.columns == docs.columns
    judged = labels.where("doc_id % 2 = 1").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    shares = dict(judged.groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0)))).collect())
    assert shares[1] > 0.98
    assert shares[0] < 0.05


@pytest.mark.parametrize("text", ["", " ", "a", "one two,one  (two)", "«Né» – x_1\u00a0%%% 漢字。😀 né", "word " * 50_000 + "word"])
def test_tokens_are_runs_of_letters_or_symbols(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    hashes = quality.token_hashes(text).tolist()
    assert len(hashes) == len(tokens)
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_odd_rows_are_scored(spark):
    rows = [(1, "good plain words"), (1, "good plain words"), (None, None), (2, ""), (3, "bad!!! " * 5000), (4, "plain good words")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, log_ratio double")
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (9, None), (None, 1)], "doc_id long, quality int")
    scores, _, least = quality.importance_resampling(docs, labels)
    found = {(r.doc_id, r.log_ratio, r.importance >= least) for r in scores.collect()}
    assert scores.count() == 6 and (3, True) not in {(i, k) for i, _, k in found}
    assert {r for i, r, _ in found if i in (2, None)} == {0.0}
    for none in (docs.limit(0), docs):
        quality.keep_good_documents(none, labels.limit(0)).collect()


@pytest.mark.parametrize("k", [1, 7, 50, 100])
def test_kth_largest(spark, k):
    values = spark.range(100).select(F.when(F.col("id") < 60, F.col("id") / 7).otherwise(3.0).alias("x"))
    assert quality._kth_largest(values, "x", k) == sorted((r.x for r in values.collect()), reverse=True)[k - 1]


def test_stored_pages_match_sql(spark, data_dir):
    for folder in ("sf0.01", "sf0.001"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_dir}/{folder}/pages.parquet')")
        got = url_rules.page_verdicts(spark, f"{data_dir}/{folder}").collect()
        assert bag(got) == bag(con.sql(url_rules.PAGE_VERDICTS_SQL).fetchall())


URLS = [
    None, "", "no scheme/path", "http://", "HTTP://Example.ORG/es/x?q#f", "http://example.org/es", "x://a.b.example.org/en/12",
    "http://notexample.org/es/", "http://org/", "http://org", "a://b://c.org/x", "http://com/fr/", "http://x.com/fr/#/de/",
    "http://x.com/de/?/fr/", "http://x.com", "http://.org/", "http://example.org./es/", "http://example.org:80/es/",
    "http://a.b.c.d.e.f.org/" + "long/" * 2000, "http://example.org/en/1", "http://example.org/en/2", "http://a\nb.org/\nx",
]

NESTED = [
    ("allow", "a.org", "/"), ("block", "a.org", "/x"), ("allow", "a.org", "/x/y"), ("block", "b.a.org", "/x"),
    ("block", "org", "/x/y/z/long"), ("allow", "a.org", "/x/yy"), ("block", "a.org", "/x"), ("allow", "a.org", "/w"),
]


@pytest.mark.parametrize("rules", [url_rules.PAGE_RULES, NESTED])
def test_odd_urls_match_rule_by_rule(spark, rules):
    urls = URLS + [f"http://{h}/{p}" for h in ("org", "a.org", "b.a.org", "c.b.a.org", "ba.org") for p in ("", "x", "x/y", "x/y/z/longer", "x/yy", "v", "z")]
    urls += urls[:8]
    pages = spark.createDataFrame([(i % 50, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    expected = []
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host) :]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "block"))
        expected.append((i % 50, url, host, path, best[1], best[2]))
    got = url_rules.match_url_rules(pages, url_rules.rule_table(spark, rules), default="block")
    assert bag(got.select("page_id", "url", "host", "path", "rule", "verdict").collect()) == bag(expected)


def test_no_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    rules = url_rules.rule_table(spark, url_rules.PAGE_RULES)
    assert url_rules.match_url_rules(pages.limit(0), rules).count() == 0
    assert url_rules.match_url_rules(pages, rules.limit(0)).first().verdict == "allow"
