"""Whitened vectors against a plain computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wirefeed import catalog
from wirefeed.llm.whitening import whiten_embeddings, whitened_embeddings


def plain(rows, components=4, count_copies=False):
    """Ids and x-vectors of usable rows, the fit list, its sums, eigenvalues and eigenvectors."""
    good = [(i, tuple(math.floor(float(np.float32(c)) * 256) for c in v)) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = [x for _, x in good] if count_copies else sorted({x for _, x in good})
    sums = [sum(c) for c in zip(*fit)]
    centred = np.array(fit) - np.array(sums) / len(fit)
    covariance = centred.T @ centred / len(fit)
    values, vectors = np.linalg.eigh(covariance)
    return good, len(fit), sums, values[::-1][:components], vectors[:, ::-1][:, :components], np.trace(covariance)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_embeddings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    stored = [(r.vec_id, r.embedding) for r in catalog.read_table(spark, root, "embeddings").collect()]
    good, n, sums, values, vectors, trace = plain(stored)
    got = whitened_embeddings(spark, root).collect()
    assert len(got) == 4 * len(good)
    by_row = {}
    for r in got:
        by_row.setdefault((r.vec_id, r.deviation), {})[r.component] = r
    signs = {}
    for i, x in good:
        found = by_row[i, sum((n * a - s) ** 2 for a, s in zip(x, sums))]
        for k in range(4):
            want = (np.array(x) - np.array(sums) / n) @ vectors[:, k] / math.sqrt(values[k])
            if abs(want) > 1e-3:
                signs.setdefault(k, np.sign(want * found[k + 1].whitened))
            assert found[k + 1].whitened == pytest.approx(want * signs.get(k, 1), abs=1e-7)
            assert found[k + 1].explained == pytest.approx(values[k] / trace, rel=1e-9)
            assert found[k + 1].n == n and found[k + 1].identity_error < 1e-9


def test_copies_may_count(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(40, 3)).tolist()
    rows = [(i % 7 or None, v, "other") for i, v in enumerate(vectors + vectors[:5] * 30)]
    rows += [(1, None, ""), (2, [], ""), (3, [1.0, None, 2.0], ""), (4, [math.inf, 0.0, 0.0], ""), (5, [1.0], ""), (6, [-0.0, 0.0, 0.0], "")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")
    good, n, _, values, *_ = plain([r[:2] for r in rows if r[1] != [1.0]], count_copies=True)
    found, model, error = whiten_embeddings(docs, count_copies=True)
    assert found.count() == len(good) and model.total == n and error < 1e-9
    assert model.variances == pytest.approx(values[:3])


def test_vectors_that_do_not_differ_have_no_components(spark):
    docs = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    for rows in (docs, docs.limit(0)):
        found, model, error = whiten_embeddings(rows)
        assert found.count() == 0 and not len(model.variances) and error == 0
    line = spark.createDataFrame([(i, [i / 8, i / 4]) for i in range(9)], "vec_id long, embedding array<float>")
    assert len(whiten_embeddings(line)[1].variances) == 1
