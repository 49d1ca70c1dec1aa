"""Byte-level BPE encoding and decoding of a corpus through its distinct words.

Texts are exploded into words with their positions.  A block of documents sends
each distinct word once to the task that owns the word; there every distinct
word of the corpus is encoded once, and its ids travel back to the block, where
the positions put the documents together again.  Frequent words therefore cost
one row per block, however often they occur.

The texts are read twice, once for the words and once for the positions, so that
the positions, the bulk of the data, are shuffled only once.  Both readings cut
the rows of a partition into the same blocks, so ``docs`` must yield them in a
stable order, as stored tables do.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import pack, shuffle_width, unpack, whole_texts
from wirefeed.llm.words import EncodedWords, beside_space, quick_words, read_ranks, safe_words, share_ranks

#: Characters of text whose words are exploded together.
BLOCK_CHARS = 12_000_000

_ROWS = "block long, part int, payload binary"
_SEQUENCE = -1


class _Vocabulary:
    """Numbers the words of a block, text by text, in an order that a second reading repeats."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self._beside_space: set[str] = set()

    def read(self, text: str) -> list[str]:
        """The words of a text, each of them in ``codes``."""
        found = quick_words(text)
        distinct = set(found)
        new = distinct.difference(self.codes)
        if any(map(beside_space, new)) or not self._beside_space.isdisjoint(distinct):
            found = safe_words(text)
            new = set(found).difference(self.codes)
            self._beside_space.update(filter(beside_space, new))
        for word in sorted(new):
            self.codes[word] = len(self.codes)
        return found

    def parts(self, parts: int) -> np.ndarray:
        """Which part of the corpus's vocabulary each word belongs to."""
        return np.fromiter((zlib.crc32(w.encode()) % parts for w in self.codes), np.int32, len(self.codes))


def _explode(parts: int, positions: bool):
    """Rows of each block: either its distinct words by part, or the sequence of its words."""

    def rows(number: int, keys: list, codes: list[np.ndarray], words: _Vocabulary) -> pa.RecordBatch:
        part = words.parts(parts)
        if positions:
            sequence = np.concatenate(codes)
            # Four planes of bytes compress better than whole numbers.
            planes = np.ascontiguousarray(sequence.view(np.uint8).reshape(-1, 4).T).ravel()
            counts = np.fromiter(map(len, codes), np.int64)
            out = [(number, _SEQUENCE, pack(keys=pa.array(keys, pa.int64()), counts=counts, planes=planes, part=part))]
        else:
            order, own, out = np.argsort(part, kind="stable"), list(words.codes), []
            for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(some):
                    out.append((number, int(part[some[0]]), pack(words=pa.array([own[i] for i in some], pa.large_string()))))
        types = (pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), types)], names=["block", "part", "payload"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, codes, words, size = [], [], _Vocabulary(), 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                keys.append(key)
                found = words.read(text)
                if positions:
                    codes.append(np.fromiter(map(words.codes.__getitem__, found), np.uint32, len(found)))
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield rows(number, keys, codes, words)
                    number += 1
                    keys, codes, words, size = [], [], _Vocabulary(), 0
        if keys:
            yield rows(number, keys, codes, words)

    return run


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = EncodedWords(ranks.value)
        for batch in batches:
            payloads = []
            for payload in batch.column(2):
                words = unpack(payload.as_py())["words"].to_pylist()
                ids = [encoded.encode(w) if beside_space(w) else encoded[w] for w in words]
                payloads.append(pack(
                    lengths=np.fromiter(map(len, ids), np.int32, len(ids)) // 4, ids=np.frombuffer(b"".join(ids), "<u4")
                ))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(payloads, pa.binary())], names=batch.schema.names)

    return run


def _assemble(block: pa.Table) -> pa.Table:
    """Put the ids of a block's words back in the places of the words."""
    rows = dict(zip(block["part"].to_pylist(), block["payload"].to_pylist()))
    sequence = unpack(rows.pop(_SEQUENCE))
    found = [unpack(rows[p]) for p in sorted(rows)]
    order = np.argsort(sequence["part"].to_numpy(), kind="stable")
    flat = np.concatenate([x["ids"].to_numpy() for x in found]).astype(np.int32)
    by_part = np.concatenate([x["lengths"].to_numpy() for x in found]).astype(np.int64)
    lengths, starts = np.empty_like(by_part), np.empty_like(by_part)
    lengths[order] = by_part
    starts[order] = np.cumsum(by_part) - by_part
    codes = np.ascontiguousarray(sequence["planes"].to_numpy().reshape(4, -1).T).view(np.uint32).ravel()
    ids, offsets = [], [0]
    at = 0
    for count in sequence["counts"].to_pylist():
        own = codes[at : at + count]
        at += count
        n = lengths[own]
        total = int(n.sum())
        ids.append(flat[np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(total)])
        offsets.append(offsets[-1] + total)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
    return pa.table({"doc_id": sequence["keys"], "ids": lists})


def encoded_blocks(docs: DataFrame, folder: str | None = None) -> GroupedData:
    """The rows of each block of documents: the sequence of its words, and the ids of its distinct words."""
    spark = docs.sparkSession
    parts, texts = 2 * shuffle_width(spark), whole_texts(docs)
    words = texts.mapInArrow(_explode(parts, positions=False), _ROWS).repartition(shuffle_width(spark), "part")
    ids = words.mapInArrow(_encode(share_ranks(spark, folder)), _ROWS)
    sequences = texts.mapInArrow(_explode(parts, positions=True), _ROWS)
    return sequences.unionByName(ids).groupBy("block")


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: the token ids of its whole text.

    A null or empty text gives no ids; repeated rows and null ``doc_id`` are
    encoded like any other row.  Only ``doc_id`` and ``text`` are read.
    ``folder`` holds the tokenizer's files (TOKENIZER_DIR when not given).
    """
    return encoded_blocks(docs, folder).applyInArrow(_assemble, "doc_id long, ids array<int>")


class TokenTable:
    """The bytes of every token, which ids are joined with."""

    def __init__(self, content: bytes):
        by_id = {rank: token for token, rank in read_ranks(content).items()}
        size = max(by_id) + 1
        self._bytes = pa.array(map(by_id.get, range(size)), pa.large_binary())
        self._numbers = pa.array((f"{i} ".encode() for i in range(size)), pa.large_binary())

    @staticmethod
    def _joined(table: pa.Array, ids: pa.Array) -> pa.Buffer:
        found = table.take(ids)
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        return found.buffers()[2] or pa.py_buffer(b"")

    def decode(self, ids: pa.Array) -> pa.Buffer:
        """The bytes of a text from its ids."""
        return self._joined(self._bytes, ids)

    def digests(self, ids: pa.Array) -> tuple[str, str]:
        """Hashes of the ids, written as numbers with a space between, and of the decoded bytes."""
        numbers = self._joined(self._numbers, ids)
        return hashlib.sha256(numbers[: max(0, numbers.size - 1)]).hexdigest(), hashlib.sha256(self.decode(ids)).hexdigest()


def decode_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``, from the token-byte table; null ids give null.

    Every id must be in the vocabulary, else the job fails.
    """
    ranks = share_ranks(encoded.sparkSession, folder)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = TokenTable(ranks.value)
        for batch in batches:
            yield pa.array([None if ids.as_py() is None else table.decode(ids.values).to_pybytes() for ids in batch], pa.binary())

    return encoded.drop("decoded").select("*", decode("ids").alias("decoded"))


def encoding_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every stored document.

    The documents of a block are put together, decoded and hashed in one step, so
    no ids or texts leave it.
    """
    ranks = share_ranks(spark, folder)

    def digest(block: pa.Table) -> pa.Table:
        table, encoded = TokenTable(ranks.value), _assemble(block)
        ids = [i.values for i in encoded["ids"]]
        of_ids, of_bytes = zip(*map(table.digests, ids))
        return pa.table({
            "doc_id": encoded["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64()), "ids_sha256": of_ids, "decoded_sha256": of_bytes
        })

    blocks = encoded_blocks(catalog.read_table(spark, root, "documents"), folder)
    return blocks.applyInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
