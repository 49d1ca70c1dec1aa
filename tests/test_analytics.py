"""Jobs without an exact SQL statement, checked against brute force, error bounds or accuracy."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest

from wirefeed.operators.components import connected_components
from wirefeed.operators.similarity import near_duplicates
from wirefeed.plans import articles, crawl, graphs, landing, lookups


def union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    size = collections.Counter(comp.values())
    return {n: (c, size[c]) for n, c in comp.items()}


def test_components_on_a_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    nodes = spark.createDataFrame([(n,) for n in set(sum(([a, b] for a, b in edges), [])) | {300}], "node bigint")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(nodes, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    want = union_find([r["node"] for r in nodes.collect()], [list(e) for e in edges])
    assert got == want


def test_story_clusters_match_union_find(spark, tables):
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in graphs.story_clusters(spark, tables).collect()}
    la = pq.read_table(f"{tables}/landed_articles.parquet").to_pandas()
    la = la[la.id.notna() & (la.id != -1)]
    groups = [g.id.astype(int).tolist() for _, g in la[la.url != "Not Given"].groupby("url")]
    text = la[(la.title != "Not Given") & (la.summary != "Not Given")]
    groups += [g.id.astype(int).tolist() for _, g in text.groupby(["title", "summary"])]
    assert got == union_find(la.id.astype(int).unique().tolist(), groups)


def test_coauthor_components_match_union_find(spark, tables):
    got = {r["author"]: (r["component"], r["size"]) for r in graphs.coauthor_components(spark, tables).collect()}
    kept = landing.latest_landed(landing.catalog.landed_articles(spark, tables)).select("authors").collect()
    lists = [[a for a in set(r["authors"]) if a != ""] for r in kept]
    want = union_find({a for lst in lists for a in lst}, [lst for lst in lists if lst])
    assert got == want


def _shingles(text):
    w = text.lower().split()
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {" ".join(w)}


def test_near_duplicates_on_built_texts(spark):
    # Invented texts: exact copies, one-word edits, short texts and unrelated prose.
    base = "the quick brown fox jumps over the lazy dog near the quiet river bank today " * 3
    docs = [
        (1, base),
        (2, base.replace("lazy", "sleepy", 1)),
        (3, base),
        (4, "completely different words about markets and rates and prices " * 4),
        (5, "two words"),
        (6, "Two   WORDS"),
        (7, ""),
    ]
    got = {(r["key_a"], r["key_b"]): r["similarity"] for r in near_duplicates(spark.createDataFrame(docs, "id bigint, t string"), "id", "t", 0.6).collect()}
    sets = {i: _shingles(t) for i, t in docs}
    for (a, b), sim in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(sim - exact) < 1e-9 and exact >= 0.6
    assert {(1, 3), (5, 6)} <= set(got)


def test_near_duplicate_summaries_recall(spark, tables):
    got = {(r["id_a"], r["id_b"]) for r in graphs.near_duplicate_summaries(spark, tables).collect()}
    docs = [(r["id"], _shingles(r["summary"])) for r in articles.curate_articles(spark, tables).where("summary <> 'Not Given'").collect()]
    high = set()
    for i in range(len(docs)):
        for j in range(i + 1, len(docs)):
            a, b = docs[i], docs[j]
            if a[1] & b[1] and len(a[1] & b[1]) / len(a[1] | b[1]) >= 0.9:
                high.add((min(a[0], b[0]), max(a[0], b[0])))
    assert len(high & got) >= 0.95 * len(high)


def test_approx_distinct_bounds(spark, tables):
    from wirefeed import catalog
    from pyspark.sql import functions as F

    exact = {
        r[0]: r[1]
        for r in catalog.landed_articles(spark, tables).where("id <> -1").groupBy(F.lower("source_country")).agg(F.count_distinct("id")).collect()
    }
    got = {r["source_country"]: r["approx_ids"] for r in landing.approx_distinct_articles_per_country(spark, tables).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert got[code] == n if n < 100 else abs(got[code] - n) <= 0.05 * n


def test_approx_lag_quantiles_bounds(spark, tables):
    lags = collections.defaultdict(list)
    for r in landing._lags(spark, tables).collect():
        lags[r["source_country"].lower()].append(r["lag"])
    for r in landing.approx_lag_quantiles(spark, tables).collect():
        values = sorted(lags[r["source_country"]])
        n = len(values)
        assert r["rows"] == n
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= max(1, 0.01 * n) + 1


def _bound(n, f):
    return 4 * math.sqrt(n * f * (1 - f)) + 1


def test_stratified_sample_bounds_and_reproducible(spark, tables):
    sample = landing.stratified_article_sample(spark, tables)
    again = landing.stratified_article_sample(spark, tables)
    assert sorted(r["id"] for r in sample.collect()) == sorted(r["id"] for r in again.collect())
    cur = articles.curate_articles(spark, tables)
    sizes = collections.Counter(r["source_country_name"] for r in cur.collect())
    taken = collections.Counter(r["source_country_name"] for r in sample.collect())
    for name, n in sizes.items():
        assert abs(taken[name] - 0.01 * n) <= _bound(n, 0.01)
    total = sum(sizes.values())
    assert abs(sum(taken.values()) - 0.01 * total) <= _bound(total, 0.01)
    assert sample.count() == sample.select("id").distinct().count()
    for seed in (1, 2, 3):
        k = landing.stratified_article_sample(spark, tables, 0.1, seed=seed).count()
        assert abs(k - 0.1 * total) <= _bound(total, 0.1)


def test_country_model_predicts_known_codes(spark, data_dir, scratch):
    # At sf0.1 outlets repeat enough for a url-based model; see the notes for sf0.01.
    tables = f"{data_dir}/sf0.1"
    out = lookups.infer_missing_country(spark, tables, model_path=f"{scratch}/model")
    codes = {r[0].lower() for r in lookups.catalog.country_codes(spark, tables).select("Code").collect()}
    rows = out.collect()
    unmatched = articles.curate_articles(spark, tables).where("source_country_name = 'Not Given'").count()
    assert len(rows) == unmatched
    assert all(r["predicted_code"] in codes and 0.0 <= r["confidence"] <= 1.0 for r in rows)
    accuracy = spark.read.json(f"{scratch}/model/held_out_accuracy").first()["accuracy"]
    assert accuracy >= 0.80
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{scratch}/model/model") is not None


def test_lookup_validation_flags(spark):
    # Made-up lookup rows with every kind of problem.
    rows = [("Alpha", "AA"), ("Beta", "aa"), ("Alpha", "AB"), (" Gamma", "AC"), ("Delta", "A1"), ("Nadia", "NA"), ("Eps", None)]
    df = spark.createDataFrame(rows, "Name string, Code string")
    got = sorted((r["Name"], r["Code"] or "", r["problem"]) for r in lookups.lookup_problems(df).collect())
    assert got == sorted(
        [
            ("Alpha", "AA", "duplicate_code"),
            ("Beta", "aa", "duplicate_code"),
            ("Alpha", "AA", "duplicate_name"),
            ("Alpha", "AB", "duplicate_name"),
            (" Gamma", "AC", "padded"),
            ("Delta", "A1", "bad_code"),
            ("Eps", "", "bad_code"),
        ]
    )


def test_plan_pages_splits_and_shortens(spark):
    requests = spark.createDataFrame(
        [(1, "abc", None, None, None, 10, 250_000), (2, "ab", "en", "x", "ASC", 0, 5), (3, "abcd", "fr", "s", "DESC", 0, 0)],
        "request_id bigint, keywords string, language string, sort string, direction string, req_offset bigint, req_number bigint",
    )
    got = [tuple(r) for r in crawl.plan_pages(requests).orderBy("page_no").collect()]
    assert got == [
        (1, 0, 10, 100_000, "abc", "en", "publish-time", "ASC"),
        (1, 1, 100_010, 100_000, "abc", "en", "publish-time", "ASC"),
        (1, 2, 200_010, 50_000, "abc", "en", "publish-time", "ASC"),
    ]


def test_keyword_search_ignores_case_and_rejects_bad_queries(spark, tables):
    a = {r["id"] for r in articles.search_articles_keyword(spark, tables, "TION").collect()}
    b = {r["id"] for r in articles.search_articles_keyword(spark, tables, "tion").collect()}
    assert a == b and a
    with pytest.raises(ValueError):
        articles.search_articles_keyword(spark, tables, "ab")


def test_paging_positions(spark, tables):
    full = [r["id"] for r in articles.sort_and_page_articles(spark, tables, "desc", 0, 100_000).orderBy("position").collect()]
    page = articles.sort_and_page_articles(spark, tables, "DESC", 5, 7).orderBy("position").collect()
    assert [r["id"] for r in page] == full[5:12]
    assert [r["position"] for r in page] == list(range(5, 12))
    assert articles.sort_and_page_articles(spark, tables, "ASC", len(full) + 3, 10).count() == 0


def test_exact_median_matches_sorting(spark):
    import random

    from wirefeed.operators.sketches import exact_median

    rng = random.Random(11)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(5001)]
    rows += [("b", rng.gauss(0, 1)) for _ in range(4000)]
    rows += [("c", 3.0), ("d", 1.0), ("d", 2.0), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v", accuracy=100).collect()}
    for g in "abcd":
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        want = (values[(n - 1) // 2] + values[n // 2]) / 2
        assert got[g][0] == n and got[g][1] == pytest.approx(want, abs=1e-12)
    assert "e" not in got


def test_deep_paging_matches_top_k(spark, tables, monkeypatch):
    from wirefeed.operators import search

    shallow = [tuple(r) for r in articles.sort_and_page_articles(spark, tables, "DESC", 40, 25).collect()]
    monkeypatch.setattr(search, "DEEP_PAGE_ROWS", 10)
    deep = [tuple(r) for r in articles.sort_and_page_articles(spark, tables, "DESC", 40, 25).orderBy("position").collect()]
    assert sorted(shallow) == deep
    every = search.numbered(articles.curate_articles(spark, tables), search.sort_key("publish_time"), 5)
    positions = sorted(r["position"] for r in every.select("position").collect())
    assert positions == list(range(len(positions)))


def test_exact_median_counts_ties(spark):
    from wirefeed.operators.sketches import exact_median

    df = spark.range(40_000).selectExpr("id % 2 AS g", "IF(id % 2 = 0, 7, id div 20000) AS v")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v").collect()}
    assert got == {0: (20_000, 7.0), 1: (20_000, 0.5)}
