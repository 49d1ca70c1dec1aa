"""Repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wirefeed.llm import repeats, suffixes

L = repeats.PASSAGE_BYTES


def brute_force(texts):
    """Removed ranges of each text, by counting every window of every text."""
    seen = Counter(t[i : i + L] for t in texts for i in range(len(t) - L + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - L + 1):
            if seen[t[i : i + L]] > 1:
                gone[i : i + L] = b"\1" * L
        edges = np.flatnonzero(np.diff(np.r_[0, np.frombuffer(bytes(gone), np.uint8).astype(int), 0]))
        out.append([tuple(x) for x in edges.reshape(-1, 2).tolist()])
    return out


def made_up_texts():
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choice("abcdefgh äß") for _ in range(n))
    passage, page = prose(700), prose(3000)
    texts = [prose(900) + passage[: 360 + 20 * i] + prose(500) for i in range(12)]
    texts += [prose(300) + passage[i * 7 :] + prose(100) for i in range(12)]
    texts += [page, page, page[:1500] + "x" + page[1500:], page[:399], "", None, "ab " * 700, prose(500) + "é" * 450]
    texts += [page[a:b] + prose(50) for a, b in ((0, 450), (100, 600), (500, 930), (520, 905))]
    return texts


@pytest.mark.parametrize("group_runs", [256, 3])
def test_removal_equals_brute_force(spark, monkeypatch, group_runs):
    monkeypatch.setattr(repeats, "GROUP_RUNS", group_runs)
    texts = made_up_texts()
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    data = [(t or "").encode() for t in texts]
    expected = brute_force(data)
    assert sum(map(bool, expected)) > 20
    for i, (text, spans) in enumerate(zip(data, expected)):
        row = got[i if i != 3 else None]
        assert [tuple(s) for s in row.removed] == spans, i
        assert row.found == "clash"
        gone = {x for a, b in spans for x in range(a, b)}
        assert bytes(row.kept) == bytes(c for x, c in enumerate(text) if x not in gone)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(1).choice("abcdef ") for _ in range(500))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other")], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeats.remove_repeats(docs).collect()) == [0, 0, 5]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_slices_of_a_long_text_do_not_hide_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1000)
    draw = random.Random(2)
    prose = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = prose(900)
    texts = [prose(700) + passage + prose(1800), prose(150) + passage + prose(30)]
    assert [len([s]) and s for s in brute_force([t.encode() for t in texts])] == [
        [(s["start"], s["end"]) for s in r.removed]
        for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    ]


def test_passages_of_over_fifty_words_go_and_shorter_ones_stay(spark):
    draw = random.Random(7)
    prose = lambda n: ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5))) + str(i) for i in range(n)]
    own = lambda name, n: [f"{name}{i}" for i in range(n)]
    long, short, wide = prose(51), prose(50), "ü" * 420
    texts = [
        " ".join(own("a", 30) + long + own("b", 9)), " ".join(own("c", 5)) + "\n" + "\n".join(long) + "\u3000" + " ".join(own("d", 70)),
        " ".join(own("e", 30) + short + own("f", 9)), " ".join(own("g", 3) + short + own("h", 60)), f"i {wide}", f"j {wide}",
    ]
    assert len(" ".join(long).encode()) < L
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text.split() for r in repeats.drop_repeats(docs, words=51).orderBy("doc_id").collect()]
    assert got == [own("a", 30) + own("b", 9), own("c", 5) + own("d", 70), texts[2].split(), texts[3].split(), ["i"], ["j"]]


def test_only_cut_characters_go_with_a_passage(spark):
    # Made-up texts: é and Щ share their last byte, é and è their first, so the passage begins and ends inside characters.
    draw = random.Random(8)
    passage = "".join(draw.choice("abcdef ") for _ in range(450))
    texts = [f"one \ufffd é{passage}é \ufffd", f"two Щ{passage}è"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in repeats.drop_repeats(docs).orderBy("doc_id").collect()] == ["one \ufffd  \ufffd", "two "]


def test_suffix_order():
    text = np.frombuffer(b"banana bandana cabana banana bandana", np.uint8)
    starts = np.arange(len(text) - 8)
    order = suffixes._sorted(text, suffixes.PrefixHashes(text), starts, np.zeros(len(starts), int), 8)
    raw = text.tobytes()
    assert [raw[i : i + 8] for i in order] == sorted(raw[i : i + 8] for i in starts)


def test_stored_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    data = [(r.text or "").encode() for r in rows]
    expected = {}
    for row, text, spans in zip(rows, data, brute_force(data)):
        kept, at = b"", 0
        for a, b in spans:
            kept, at = kept + text[at:a], b
        kept += text[at:]
        expected[row.doc_id] = (len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in repeats.repeat_removal_digests(spark, root).collect()}
    assert got == expected


def test_sorting_small_groups_takes_little_memory():
    draw = np.random.default_rng(3)
    shared = [draw.bytes(2 * L) for _ in range(2000)]
    parts = [text[:-1] + bytes([last]) for text in shared for last in (0, 1)]
    n, size = len(parts), {"start": 0, "windows": L + 1, "anchor": L // 2}
    rows = pa.table(
        {"doc": pa.array(range(n), pa.int64()), "text_hash": pa.array([0] * n, pa.int64())}
        | {name: pa.array([x] * n, pa.int32()) for name, x in size.items()}
        | {"gram": pa.array([i // 2 for i in range(n)], pa.int64()), "crowd": pa.array([2] * n, pa.int64()), "part": pa.array(parts, pa.binary())}
    )
    tracemalloc.start()
    try:
        found = sum(spans.num_rows for spans in repeats._sort_groups(L, iter(rows.to_batches(max_chunksize=1000))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == n
    assert peak < 100_000_000
