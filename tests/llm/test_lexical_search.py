"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from wirefeed import catalog
from wirefeed.llm import lexical_search
from wirefeed.llm.lexical_search import benchmark_matches, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in set(terms(text))}
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total if total else 10
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def rows(found):
    return sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs, items = ([tuple(r)[:2] for r in catalog.read_table(spark, root, t).collect()] for t in ("documents", "benchmark"))
    assert rows(benchmark_matches(spark, root)) == plain(docs, items)


@pytest.mark.parametrize("block", [2_000_000, 40])
def test_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TOKENS", block)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    texts = ["a b c", "A-B c", "a " * 500 + "rare", None, "", "...", "ß Ünï ünï", "a b c", "x1 1x", "b b b b a", "c" * 5000, "a`b{c"]
    docs = [(i * 3 % 11 if i else None, t, "other") for i, t in enumerate(texts)]
    items = [(1, "a b", 0), (2, "RARE ünï", 0), (3, None, 0), (4, "unknown", 0), (5, "b, a a?", 0), (6, "c" * 5000, 0), (7, "", 0)]
    stored = spark.createDataFrame(docs, "doc_id long, text string, item string").repartition(2)
    asked = spark.createDataFrame(items, "item_id long, text string, score int")
    got = rows(search_documents(stored, asked, k=3))
    assert got == plain([d[:2] for d in docs], [i[:2] for i in items], k=3) and len(got) > 8
    assert search_documents(stored.limit(0), asked).count() == 0
    assert search_documents(stored, asked.limit(0)).count() == 0
