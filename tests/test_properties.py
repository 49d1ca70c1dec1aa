"""Property tests: random inputs against plain-Python models of the rules.

All generated values are made up by Hypothesis.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wirefeed.functions.text import clean_text
from wirefeed.operators.merge import merge_upsert
from wirefeed.schemas import ORDER

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T = dt.datetime(2025, 8, 1)
CHANGE = "seq bigint, op string, changed_at timestamp_ntz, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in ORDER.fields
)

events = st.lists(
    st.tuples(st.sampled_from("IUD"), st.integers(0, 8), st.sampled_from(["paid", "shipped", None])),
    max_size=25,
)


def _row(i, status):
    return (i, i, status, "usd", 1.0, 1, T, T)


texts = st.text(alphabet=st.sampled_from(list("ab \t\n\r  　\x85é")), max_size=20)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=10))
def test_clean_text_keeps_words_and_drops_edges(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r["c"] for r in df.select("i", clean_text(F.col("v")).alias("c")).orderBy("i").collect()]
    for before, after in zip(values, got):
        if not before:
            assert after == "Not Given"
            continue
        assert after.split() == before.split()
        lines = after.split("\n")
        assert after == "" or all(lines)
        assert not any(line[:1].isspace() or line[-1:].isspace() for line in lines)


@SETTINGS
@given(target=st.sets(st.integers(0, 9), max_size=6), source=st.sets(st.integers(0, 9), max_size=6))
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, target, source):
    schema = "id bigint, v string, updated timestamp_ntz"
    t = spark.createDataFrame([(k, "old", T) for k in target] or [], schema)
    s = spark.createDataFrame([(k, "new") for k in source] or [], "id bigint, v string")
    run = dt.datetime(2026, 1, 1)
    once = merge_upsert(t, s, ["id"], run)
    twice = merge_upsert(once, s, ["id"], run)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert sorted(r[0] for r in a) == sorted(target | source)
    assert all(v == "new" for k, v, _ in a if k in source)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.sampled_from("IUD")), max_size=40), width=st.integers(1, 5))
def test_sequence_context_across_pieces(spark, rows, width):
    from wirefeed.operators.sequences import sequence_context

    data = [(k, seq, op) for seq, (k, op) in enumerate(rows)] + [(k, None, "B") for k in {k for k, _ in rows}]
    df = spark.createDataFrame(data or [], "k bigint, seq bigint, op string")
    got = sequence_context(df, ["k"], "seq", previous=["op"], following=["seq"], flag=(F.col("op") != "D").cast("int"), width=width)
    want = []
    for key in {k for k, _, _ in data}:
        ordered = sorted((r for r in data if r[0] == key), key=lambda r: -1 if r[1] is None else r[1])
        running = 0
        for i, (k, seq, op) in enumerate(ordered):
            running += op != "D"
            prev = ordered[i - 1][2] if i else None
            nxt = ordered[i + 1][1] if i + 1 < len(ordered) else None
            want.append((k, seq, op, prev, nxt, running))
    key = lambda r: (r[0], -1 if r[1] is None else r[1])
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)
