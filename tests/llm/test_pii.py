"""Personal data: patterns against plain regular expressions, the tagger on held-out lines.

All addresses, numbers and keys in these tests are made up.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from wirefeed.llm import crf, pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(digits[::-1]):
        d = int(d) * (2 if i % 2 else 1)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_expressions():
    draw = random.Random(4)
    parts = ["a@b.c", "@", ".", "x_y%", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (202) 555-0100", " ", "-", "+", "12", "a", "é", "_", "0001.2.3.4", "\n"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert [(k, *s) for k, own in pii.pattern_spans(text).items() for s in own] == plain_spans(text), text


def test_long_runs_take_linear_time():
    pii.pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + "+1" + " (" * 100_000)


def test_decoding_finds_the_best_path():
    draw = np.random.default_rng(0)
    model = crf.ChainModel({}, np.zeros((1, 3)), draw.normal(size=(3, 3)))
    scores, lengths = draw.normal(size=(20, 5, 3)), draw.integers(1, 6, 20)
    for own, length, got in zip(scores, lengths, model.decode(scores, lengths)):
        paths = itertools.product(range(3), repeat=length)
        value = lambda p: sum(own[t, k] for t, k in enumerate(p)) + sum(model.moves[a, b] for a, b in zip(p, p[1:]))
        assert tuple(got[:length]) == max(paths, key=value)


def test_tagger_on_held_out_lines():
    lines = pii.labelled_words()
    right = total = 0
    for fold in range(4):
        model = crf.train([x for i, x in enumerate(lines) if i % 4 != fold], len(pii.KINDS) + 1, steps=150)
        for words, tags in lines[fold::4]:
            scores = np.array([[model.scores(w) for w in words]])
            right += int((model.decode(scores, np.array([len(words)]))[0] == tags).sum())
            total += len(tags)
    assert right / total > 0.93


def test_spans_and_masks(spark):
    texts = [
        "write to jane@example.com or +1 (202) 555-0143, please", None, "", "nothing here",
        'é token = "ffc3105535f423f352535e4ac53b5fefe0761b2c"', "card 4111111111111111\nip 192.0.2.1 end", "word " * 20000,
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern] for r in pii.find_personal_data(docs).collect()}
    assert found == {i: plain_spans(t or "") for i, t in enumerate(texts)}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "write to [EMAIL] or [PHONE], please"
    assert masked[4] == 'é token = "[SECRET]"'
    assert masked[5] == "card [CARD]\nip [IP] end"
    assert [masked[i] for i in (1, 2, 3, 6)] == [texts[i] for i in (1, 2, 3, 6)]
    assert pii.mask_personal_data(docs).columns == docs.columns
    assert pii.mask_personal_data(docs.limit(0)).count() == 0


def test_long_text_without_white_space(spark):
    key, mail = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "bob(at)example.com"
    texts = [
        "{" + '"name":"value",' * 40 + f'"api_key":"{key}","mail":"{mail}",' + '"name":"value",' * 40 + '"n":1}',
        "http://example.com/find?" + "word=some&" * 40 + f"token={key}&page=next",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked == {0: texts[0].replace(key, "[SECRET]").replace(mail, "[EMAIL]"), 1: texts[1].replace(key, "[SECRET]")}


def test_stored_documents(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    rows = pii.personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts)
    added = 0
    for r in rows:
        expected = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in expected) for kind in PATTERNS]
        base = ",".join(":".join(map(str, s)) for s in expected)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        spans = r.spans.split(",") if r.spans else []
        assert set(filter(None, base.split(","))) <= set(spans)
        added += len(spans) - len(expected)
    assert 0 < added < len(rows)
