"""Exact ranked search by words through bit-sliced Bloom signatures.

Every document has a signature, a row of bits of which each of its terms sets a
few.  Signatures of documents of similar size are stored together and by bit: one
bitmap per bit tells which documents have it set.  Joining the bitmaps of a
term's bits with AND gives all documents that may hold the term, and a few more.
Terms that occur at least 2, 4, 8... times set further bits, so the bitmaps also
bound how often a term occurs.  Summed by the weights of the terms, they give a
score that a document can't exceed.

The documents with the highest bounds are scored first.  The k-th best of these
scores excludes every document whose bound is lower; all others are scored
exactly from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace
from wirefeed.llm.tokens import mixed, token_hashes

#: Tokens that are indexed together, and search items that are answered together.
BLOCK_TOKENS, BLOCK_ITEMS = 2_000_000, 1000

#: Bits of a signature that each term sets, and signature bits per term of the largest document of a group.
_PROBES, _BITS = 3, 12

_INDEX = "ids array<long>, lengths array<long>, width long, slices binary, terms array<long>, holders array<long>, n_docs long, n_terms long"

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _probes(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits, one row per term, that say a term occurs at least ``2 ** level`` times."""
    x = mixed(terms + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    return np.stack([(x >> np.uint64(21 * i)) % np.uint64(width) for i in range(_PROBES)], axis=1).astype(np.int64)


def _signatures(ids: list, tokens: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    """Index rows of a block: documents of similar size together; the block's terms are in the first row."""
    terms, codes = np.unique(tokens, return_inverse=True)
    pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(len(terms), 1) + codes, return_counts=True)
    doc, code = np.divmod(pairs, max(len(terms), 1))
    # A term that occurs t times counts for each power of two up to t.
    sizes = np.bincount(doc, weights=np.floor(np.log2(times)) + 1, minlength=len(lengths)).astype(np.int64)
    classes = np.ceil(np.log2(np.maximum(sizes, 8))).astype(np.int64)
    own = (terms.view(np.int64), np.bincount(code, minlength=len(terms)))
    for size in np.unique(classes):
        members = np.flatnonzero(classes == size)
        width = _BITS << int(size)
        place = np.full(len(lengths), -1)
        place[members] = np.arange(len(members))
        bits = np.zeros((width, -(-len(members) // 8) * 8), bool)
        level, mine = 0, place[doc] >= 0
        at, which, often = place[doc[mine]], terms[code[mine]], times[mine]
        while len(at):
            bits[_probes(which, level, width), at[:, None]] = True
            level += 1
            more = often >= 2**level
            at, which, often = at[more], which[more], often[more]
        n = lengths[members]
        yield ([ids[i] for i in members], n, width, np.packbits(bits, axis=1).tobytes(), *own, int((n > 0).sum()), int(n.sum()))
        own = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _INDEX.split(", ")]
    lists, whole = pa.list_(pa.int64()), pa.int64()
    types = [lists, lists, whole, pa.binary(), lists, lists, whole, whole]

    def rows(ids: list, tokens: list, lengths: list) -> Iterator[pa.RecordBatch]:
        for row in _signatures(ids, np.concatenate(tokens), np.concatenate(lengths)):
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    ids, tokens, lengths, size = [], [], [], 0
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for a, b, found, counts in token_hashes(batch.column(1), _APART):
            ids += keys[a:b]
            tokens.append(found)
            lengths.append(counts)
            size += len(found) + b - a
            if size >= BLOCK_TOKENS:
                yield from rows(ids, tokens, lengths)
                ids, tokens, lengths, size = [], [], [], 0
    if ids:
        yield from rows(ids, tokens, lengths)


def _bytes_of(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(key, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def index_documents(docs: DataFrame) -> DataFrame:
    """The signature index of ``(doc_id, text)``; store it before searching."""
    return _bytes_of(docs, "doc_id").mapInArrow(_index, _INDEX)


@dataclass
class Queries:
    """A block of search items: which distinct terms each has, and the weight of every term."""

    items: list
    terms: np.ndarray
    rows: list[np.ndarray]
    weights: np.ndarray
    documents: int
    tokens: int

    def length_weight(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + (90 * lengths * self.documents) // max(self.tokens, 1)


def _part_score(times: np.ndarray, length_weight: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to a score, before its weight; it grows with ``times``."""
    return (1_000_000_000 * times) // (1000 * times + 8 * length_weight)


def _bounds(row: dict, queries: Queries) -> np.ndarray:
    """For each item, a score that no document of an index row exceeds."""
    lengths, width = np.array(row["lengths"], np.int64), row["width"]
    slices = np.frombuffer(row["slices"], np.uint8).reshape(width, -1)
    weight, before = queries.length_weight(lengths), 0
    bounds = np.zeros((len(queries.items), len(lengths)))
    present, level = np.full((len(queries.terms), slices.shape[1]), 255, np.uint8), 0
    while present.any():
        present &= np.bitwise_and.reduce(slices[_probes(queries.terms, level, width)], axis=1)
        most = _part_score(np.minimum(2 ** (level + 1) - 1, np.maximum(lengths, 1)), weight)
        there = np.flatnonzero(present.any(axis=1))
        held = np.zeros((len(present), len(lengths)), np.float32)
        held[there] = np.unpackbits(present[there], axis=1, count=len(lengths))
        for i, rows in enumerate(queries.rows):
            # Sums of weights are small whole numbers, exact even in single precision.
            bounds[i] += (queries.weights[rows].astype(np.float32) @ held[rows]) * (most - before)
        before, level = most, level + 1
    return bounds


def _best_bounds(queries: Broadcast, k: int):
    """Each item's ``k`` highest bounds of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        best = [(np.zeros(0), np.zeros(0, object)) for _ in q.items]
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = np.array(row["ids"], object)
            for i, found in enumerate(_bounds(row, q)):
                top = np.argpartition(-found, min(k, len(found)) - 1)[:k]
                values, own = np.r_[best[i][0], found[top]], np.r_[best[i][1], ids[top]]
                order = np.argsort(-values, kind="stable")[:k]
                best[i] = values[order], own[order]
        yield _pairs([(i, d) for i, (values, ids) in enumerate(best) for v, d in zip(values, ids) if v > 0])

    return run


def _possible(queries: Broadcast, least: np.ndarray):
    """All documents whose bound reaches the least score of an item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            items, docs = np.nonzero(_bounds(row, queries.value) >= least[:, None])
            yield _pairs([(i, row["ids"][d]) for i, d in zip(items.tolist(), docs.tolist())])

    return run


def _pairs(pairs: list[tuple]) -> pa.RecordBatch:
    items, docs = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(docs, pa.int64())], names=["item", "doc_id"])


def _scores(queries: Broadcast):
    """Exact scores of documents for the items listed beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        for batch in batches:
            ids, items, out = batch.column(0).to_pylist(), batch.column(2).to_pylist(), []
            for a, _, tokens, lengths in token_hashes(batch.column(1), _APART):
                for row, own in enumerate(np.split(tokens, np.cumsum(lengths)[:-1]), a):
                    terms, times = np.unique(own, return_counts=True)
                    if not len(terms):
                        continue
                    at = np.minimum(np.searchsorted(terms, q.terms), len(terms) - 1)
                    found = np.where(terms[at] == q.terms, times[at], 0)
                    parts = q.weights * _part_score(found, q.length_weight(np.array(len(own))))
                    out += [(item, ids[row], int(parts[q.rows[item]].sum())) for item in items[row]]
            columns = zip(*out) if out else ((), (), ())
            types = (pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["item", "doc_id", "score"])

    return run


def _holders(terms: np.ndarray):
    """How many documents of a task hold each of the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in batches:
            own = batch.column(0).flatten().to_numpy().view(np.uint64)
            where = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
            hit = terms[where] == own
            counts += np.bincount(where[hit], weights=batch.column(1).flatten().to_numpy()[hit], minlength=len(terms)).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["term", "holders"])

    return run


def _queries(index: DataFrame, items: list) -> Queries:
    """The distinct terms of some items with their weights over the whole index."""
    texts = pa.array([(text or "").encode() for _, text in items], pa.large_binary())
    own = [np.unique(x) for _, _, tokens, n in token_hashes(texts, _APART) for x in np.split(tokens, np.cumsum(n)[:-1])]
    terms = np.unique(np.concatenate(own))
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    holders = np.zeros(len(terms), np.int64)
    if len(terms):
        counted = index.select("terms", "holders").mapInArrow(_holders(terms), "term int, holders long")
        for row in counted.groupBy("term").agg(F.sum("holders").alias("n")).collect():  # the terms of one block of items
            holders[row.term] = row.n
    documents = total.docs or 0
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    rows = [np.searchsorted(terms, x) for x in own]
    return Queries([i for i, _ in items], terms, rows, np.array(weights, np.int64), documents, total.terms or 0)


def _search(docs: DataFrame, index: DataFrame, items: list, k: int, tables: Workspace, block: int) -> DataFrame:
    """The best documents of one block of items."""
    spark = docs.sparkSession
    found = _queries(index, items)
    queries, stored = spark.sparkContext.broadcast(found), index.select("ids", "lengths", "width", "slices")

    def exact(pairs: DataFrame, name: str) -> DataFrame:
        wanted = pairs.distinct().groupBy("doc_id").agg(F.collect_list("item").alias("items")).withColumnRenamed("doc_id", "own")
        texts = _bytes_of(docs, "doc_id").join(wanted, F.col("doc_id").eqNullSafe(F.col("own"))).drop("own")
        return tables.store(texts.mapInArrow(_scores(queries), "item int, doc_id long, score long").where("score > 0"), f"{name}-{block}")

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    first = exact(stored.mapInArrow(_best_bounds(queries, k), "item int, doc_id long"), "first")
    # Every item's k-th best score so far; with fewer, any score above zero counts.
    least = np.ones(len(items))
    for row in first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("item", "score").collect():
        least[row.item] = row.score
    every = exact(stored.mapInArrow(_possible(queries, least), "item int, doc_id long"), "all")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, i) for n, i in enumerate(found.items)], "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for the text of every item.

    Only scores above zero count; ties go to the smaller ``doc_id``, null last.
    Terms are runs of letters and digits, with A to Z lower-cased; those that
    more documents hold weigh less, and repeats add less and less.  Null and
    empty texts have no terms.  Repeated rows and items are ranked on their own.
    """
    tables = Workspace(docs.sparkSession, "lexical-search")
    index = tables.store(index_documents(docs), "index")
    blocks, held = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        held.append((row.item_id, row.text))
        if len(held) == BLOCK_ITEMS:
            blocks.append(_search(docs, index, held, k, tables, len(blocks)))
            held = []
    if held or not blocks:
        blocks.append(_search(docs, index, held or [(None, None)], k, tables, len(blocks)))
    return reduce(DataFrame.unionByName, blocks)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return search_documents(*(catalog.read_table(spark, root, t) for t in ("documents", "benchmark")))
