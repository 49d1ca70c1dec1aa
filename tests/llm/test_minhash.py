"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from wirefeed.llm import minhash, repeats


def brute_force(rows, words, percent):
    """Smallest reachable id and set size by row, from all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    label = {key: key for key, _ in rows if key is not None}
    links = [
        (a[0], b[0])
        for i, a in enumerate(rows) for j, b in enumerate(rows[:i])
        if None not in (a[0], b[0]) and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return [(key, len(s), label.get(key)) for (key, _), s in zip(rows, sets)]


def made_up_rows():
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6))) for _ in range(500)]
    texts = []
    for copies, length in ((40, 120), (5, 60), (3, 9), (2, 300)):
        base = [draw.choice(vocabulary) for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, max(1, length // 25))):
                own[draw.randrange(length)] = draw.choice(vocabulary)
            texts.append(" ".join(own))
    texts += ["", None, " \t\n", "One", "one", "ONE two", "one  two\n", "É", "é", texts[0].upper(), "a b c a b c a b c a b c"]
    draw.shuffle(texts)
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[5], (rows[1][0], rows[-1][1]), (None, texts[0]), (None, None)]


@pytest.mark.parametrize("block", [1024, 10])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    got = minhash.near_duplicate_groups(docs, words=4).collect()
    expected = brute_force(rows, 4, 80)
    assert len({c for _, _, c in expected}) < len(rows) - 40
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(expected, key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_loosely_related_texts_are_compared_by_band_only(spark, monkeypatch):
    """Texts that share half their words form one large group without links."""
    draw = random.Random(4)
    shared = " ".join(f"w{i}" for i in range(100))
    texts = [f"{shared} " + " ".join(f"x{draw.random()}" for _ in range(100)) for _ in range(1000)]
    compared = []
    confirmed = minhash._confirmed

    def counting(rows, percent):
        blocks = rows.groupBy("block").agg(F.count_if("first").alias("a"), F.count_if(~F.col("first")).alias("b"))
        compared.append(blocks.selectExpr("sum(if(b = 0, a * (a - 1) / 2, a * b)) AS pairs").first().pairs or 0)
        return confirmed(rows, percent)

    monkeypatch.setattr(minhash, "BLOCK_DOCS", 100)
    monkeypatch.setattr(minhash, "_confirmed", counting)
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3] + " end"])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(docs).collect()}
    assert got == {i: i for i in range(1000)} | {1000: 3}
    assert 1000 < sum(compared) < 0.15 * 1000 * 999 / 2


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(6)
    first, second, third = ("".join(draw.choice("abcdef ") for _ in range(900)) for _ in range(3))
    rows = [(7, first), (7, first), (7, second), (None, second), (None, third), (None, third), (3, first), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = minhash.drop_near_duplicates(docs)
    expected = {(3, first), (7, second), (None, third), (9, None)}
    for found in (kept.collect(), repeats.drop_repeats(kept).collect()):
        assert len(found) == len(expected)
        assert set(map(tuple, found)) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicate_groups(docs).count() == 0


def test_stored_documents(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicate_documents(spark, tables).collect())
    assert got == sorted(brute_force(rows, 4, 80))
