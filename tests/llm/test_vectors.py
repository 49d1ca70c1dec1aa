"""Vector links and searches against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import bag

from wirefeed.llm import vector_search, vectors


def good(v, zero=False):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))


def odd_rows():
    draw = np.random.default_rng(6)
    rows = []
    for label, (n, size) in enumerate(((60, 64), (30, 8), (20, 2))):
        centres = draw.normal(size=(6, size))
        for i in range(n):
            v = centres[i % 6] + draw.normal(size=size) * 0.1 * draw.choice([0.2, 1, 1.5]) * np.abs(centres).mean()
            rows.append((len(rows) + 7, [float(np.float32(x)) for x in v], label))
    own = rows[0][1]
    rows += [(500, own, 0), (501, own, 0), (500, own, 0), (502, own, None), (503, None, 0), (504, [], 0), (505, [0.0] * 64, 0)]
    rows += [(506, [None, *own[1:]], 0), (507, [math.inf, *own[1:]], 0), (508, [math.nan, *own[1:]], 0), (None, own, 0)]
    rows += [(509, [x * 1e-3 for x in own], 0), (510, [-x for x in own], 0), (9, rows[40][1], 0), (550, rows[3][1], 0)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int").repartition(3)


@pytest.mark.parametrize("block", [2048, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rows = odd_rows()
    unit = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if good(v) else None for _, v, _ in rows]
    label, count = {r[0]: r[0] for r in rows}, [0] * len(rows)
    links = []
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            able = i != j and None not in (a[0], b[0], a[2]) and a[2] == b[2] and unit[i] is not None and unit[j] is not None
            if able and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98:
                count[i] += 1
                links.append((a[0], b[0]))
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert len(links) > 100
    got = vectors.near_duplicate_vectors(table(spark, rows)).collect()
    assert bag((r.vec_id, r.n_links, r.component_id) for r in got) == bag((r[0], n, label[r[0]]) for r, n in zip(rows, count))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def top(rows, every, k):
    whole = [[math.floor(float(np.float32(x)) * 256) for x in v] if good(v, True) else None for _, v, _ in rows]
    out = []
    for i, a in enumerate(rows):
        if a[0] is None or a[0] % every or not whole[i]:
            continue
        scores = sorted(
            (-sum(x * y for x, y in zip(whole[i], whole[j])), b[0])
            for j, b in enumerate(rows) if j != i and b[0] is not None and whole[j] and len(whole[j]) == len(whole[i])
        )
        out += [(a[0], n + 1, key, -s) for n, (s, key) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("shard", [8192, 10])
def test_search_equals_all_scores(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 4)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    rows = odd_rows()
    assert bag(vector_search.top_inner_products(table(spark, rows), 5, 4).collect()) == bag(top(rows, 5, 4))


def test_stored_embeddings(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert bag(vector_search.nearest_embeddings(spark, tables).collect()) == bag(top(rows, 50, 5))


def test_empty_tables(spark):
    none = table(spark, odd_rows()).limit(0)
    assert vectors.near_duplicate_vectors(none).count() == 0
    assert vector_search.top_inner_products(none, 5, 4).count() == 0
