"""Encoding, decoding and packing against the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wirefeed.llm import bpe, packing, words

TEXTS = [
    "plain words, and more words.", "", None, " leads and trails ", "two  spaces\n\n and\tlines \n", "it's we'll don't",
    "a b 　c  d", "Straße цена 100 \U0001f600 é", "\x00\x1f \x1c x", "<|endoftext|> as text", "one <|endoftext|><|endoftext|> two\n<|endoftext|>", "word " * 3000,
    "x" * 5000, "plain words, and more words.",
    # White space that first stands alone and later beside other white space.
    " ", " \n", " \nfoo", "foo\n", "a \n \n c", "foo\n \nfoo", "a  b",
]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def tokenizer_as_loaded():
    """Gives added tokens in a text their own ids, as packing does."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def table(spark, texts):
    rows = [(i if i else None, t, f"s{i % 3}" if i % 4 else None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string")


def test_words_join_to_the_text():
    for text in filter(None, TEXTS):
        for cut in (words.quick_words, words.safe_words):
            assert "".join(map(words.piece_of, cut(text))) == text


@pytest.mark.parametrize("block_chars", [60, bpe.BLOCK_CHARS])
def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark, tokenizer, monkeypatch, block_chars):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block_chars)
    encoded = bpe.encode_documents(table(spark, TEXTS).repartition(2))
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in bpe.decode_documents(encoded).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids, decoded = got[i or None]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "").encode()


def test_empty_table(spark):
    none = table(spark, TEXTS).limit(0)
    assert bpe.decode_documents(bpe.encode_documents(none)).count() == 0
    assert packing.pack_documents(none).count() == 0


def check_packing(rows, expected):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.length > 0
    assert set(by_doc) == set(expected)
    for key, found in by_doc.items():
        found.sort(key=lambda r: r.start)
        ids = expected[key]
        at = 0
        for r in found:
            assert (r.start, r.doc_tokens) == (at, len(ids))
            own = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(own)
            at += r.length
        assert at == len(ids)
    last = max(by_sequence)
    assert set(by_sequence) == set(range(last + 1))
    for sequence, found in by_sequence.items():
        found.sort(key=lambda r: r.offset)
        at = 0
        for r in found:
            assert r.offset == at
            at += r.length
        assert at == 2048 or sequence == last and at < 2048


def test_every_token_is_packed_once(spark, tables, tokenizer_as_loaded):
    texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: tokenizer_as_loaded.encode(r.text or "", add_special_tokens=False).ids + [1] for r in texts}
    check_packing(packing.packed_pieces(spark, tables).collect(), expected)


def test_tokens_are_moved_once(spark, capsys):
    docs = spark.createDataFrame([(i, f"text {i}", f"s{i}") for i in range(70)], "doc_id long, text string, source string")
    packing.pack_documents(docs).explain("formatted")
    moves = [step for step in capsys.readouterr().out.split("\n\n") if "Exchange\n" in step and "packed" in step]
    assert len(moves) == 1


def test_odd_rows_are_packed(spark, tokenizer_as_loaded):
    from pyspark.sql import functions as F

    expected = {i or None: tokenizer_as_loaded.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    packed = packing.pack_documents(table(spark, TEXTS), {"s1": 3, "s2": 1, "absent": 2})
    check_packing(packed.withColumn("ids_crc32", F.crc32("ids")).collect(), expected)


def test_sequences_follow_the_mixture(spark):
    rows = [(i, "word " * 400, "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    source = {i: s for i, _, s in rows}
    held = defaultdict(lambda: defaultdict(int))
    for r in packing.pack_documents(docs, {"a": 3, "b": 1}).collect():
        held[r.sequence_id][source[r.doc_id]] += r.length
    # Queue a runs dry after two thirds of all tokens.
    early = [held[s] for s in range(int(len(held) * 0.6))]
    assert all(abs(x["a"] - 1536) <= 512 for x in early)
    assert sum(x["a"] for x in early) == pytest.approx(1536 * len(early), abs=512)


def test_documents_are_cut_only_where_a_sequence_ends(spark, tables):
    pieces = defaultdict(list)
    for r in packing.packed_pieces(spark, tables).collect():
        pieces[r.doc_id].append(r)
    for found in pieces.values():
        found.sort(key=lambda r: r.start)
        if found[0].doc_tokens <= 2048:
            assert len(found) <= 2
            assert all(r.offset + r.length == 2048 for r in found[:-1])
        assert len(found) <= 2 * (found[0].doc_tokens // 2048 + 1)


def early_tokens(packed, source, part):
    """Tokens of each source in the first ``part`` of all sequences."""
    rows = packed.select("doc_id", "sequence_id", "length").collect()
    last, held = max(r.sequence_id for r in rows), defaultdict(int)
    for r in rows:
        held[source[r.doc_id]] += r.length * (r.sequence_id < part * last)
    return held


def test_every_name_of_a_large_mixture_counts(spark):
    source = {i: f"s{i % 100:03}" for i in range(1500)}
    docs = spark.createDataFrame([(i, "word " * 400, s) for i, s in source.items()], "doc_id long, text string, source string")
    held = early_tokens(packing.pack_documents(docs, {s: 1 + 2 * (int(s[1:]) % 2) for s in source.values()}), source, 0.5)
    for names in (range(64), range(64, 100)):
        even, odd = (sum(held[f"s{i:03}"] for i in names if i % 2 == k) for k in (0, 1))
        assert 2.5 < odd / even < 4


def test_small_sources_are_spread_over_all_sequences(spark):
    source = {i: f"s{i % 600:03}" for i in range(4800)}
    docs = spark.createDataFrame([(i, "word " * 100, s) for i, s in source.items()], "doc_id long, text string, source string")
    held = early_tokens(packing.pack_documents(docs), source, 0.5)
    assert len(held) == 600
    assert all(200 < n < 620 for n in held.values())


def test_digests_of_stored_documents(spark, tables, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    found = bpe.encoding_digests(spark, tables).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
