"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

A signature needs hundreds of random orders of all shingles.  Here two
permutations are enough: the first scatters the shingles over 2**32 places, and
the second, shifted around the circle by one more place for every coordinate,
ranks them.  Coordinates are joined into bands; documents that agree in a band
are candidates and may lie in one group.

Links are confirmed on full shingle sets.  A task compares the documents of one
small group and returns only the links that connect what was not yet connected,
so thousands of near copies never become pairs.  In a large group each document
first meets the one that it shares most bands with.  After that only documents
that share a band and are still apart are compared, so a chain of loosely
related texts costs no more than its bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace, shuffle_width, whole_groups, whole_texts
from wirefeed.llm.tokens import WHITE_SPACE, token_hashes
from wirefeed.operators.components import component_labels
from wirefeed.operators.sparse import join_few

#: 40 bands of 6 coordinates miss a pair of similarity 0.8 with a probability below 1 in 100,000.
BANDS, ROWS = 40, 6

#: Documents that a task compares with each other.
BLOCK_DOCS = 1024

#: By this much a signature may underrate a pair that is still compared in full (over six standard deviations).
MARGIN = 0.17

_FACTORS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, sorted hashes of its distinct runs of ``words`` words; a shorter text is one run.

    Letters A to Z count as lower case; words end at ASCII white space.
    """
    for _, _, hashes, lengths in token_hashes(texts, WHITE_SPACE):
        for own in np.split(hashes, np.cumsum(lengths)[:-1]):
            size = min(words, len(own))
            runs = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
            for i in range(size):
                runs += own[i : len(own) - size + 1 + i] * _FACTORS[i]
            runs ^= runs >> np.uint64(31)
            yield np.unique(runs * _FACTORS[-1])


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of all 32-bit numbers, in place; the odd factors tell which."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank of the shingles under every shift of the second permutation."""
    places = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    least = np.full(len(_SHIFTS), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(places), 512):
        np.minimum(least, _permuted(places[i : i + 512] + _SHIFTS, 0x21F0AAAD, 0x735A2D97).min(axis=1), out=least)
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """One hash per band of a signature, different for each band."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    mixed = (rows * _FACTORS[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _FACTORS[-2]
    mixed ^= mixed >> np.uint64(32)
    return (mixed * _FACTORS[-1]).view(np.int64)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(_bands(signature(shingles)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return run


def _wanted_sets(words: int):
    """The shingle sets of documents in candidate groups; other texts under the same id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sets take more room than texts.
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            sets = []
            for digest, shingles in zip(batch.column(1).to_pylist(), shingle_sets(batch.column(2), words)):
                shingles = shingles.tobytes()
                sets.append(shingles if xxhash.xxh3_128_digest(shingles) == digest else None)
            kept = pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(sets, pa.binary())], names=["node", "cluster", "shingles"])
            yield kept.filter(kept.column(2).is_valid())

    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of shingles that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _links(percent: int):
    """Links that join the documents of each block of rows, found on their full sets.

    Rows of one ``component`` are joined already.  Where ``first`` differs within
    a block, only rows with different values of it are compared.
    """

    def join(nodes: np.ndarray, sets: list[np.ndarray], first: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
        _, start, place = np.unique(component, return_index=True, return_inverse=True)
        parent = start[place].tolist()

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        def partners(i: int) -> np.ndarray:
            apart = component[i + 1 :] != component[i]
            if not first.all():
                apart &= first[i + 1 :] != first[i]
            return np.flatnonzero(apart) + i + 1

        if (min(first.sum(), (~first).sum()) or len(sets)) > 8:
            marks = np.stack([signature(s) for s in sets])
            pairs, agree = [], []
            for i in range(len(sets) - 1):
                others = partners(i)
                same = (marks[others] == marks[i]).mean(axis=1)
                near = same >= percent / 100 - MARGIN
                pairs.append(np.c_[np.full(near.sum(), i), others[near]].astype(np.int32))
                agree.append(same[near].astype(np.float32))
            order = np.argsort(-np.concatenate(agree), kind="stable")
            near_pairs = np.concatenate(pairs)
            # As Python numbers half a million pairs would take 70 MB.
            pairs = (pair for at in range(0, len(order), 4096) for pair in near_pairs[order[at : at + 4096]].tolist())
        else:
            pairs = ((i, j) for i in range(len(sets)) for j in partners(i).tolist())
        links = []
        for i, j in pairs:
            a, b = root(i), root(j)
            if a == b or 100 * min(len(sets[i]), len(sets[j])) < percent * max(len(sets[i]), len(sets[j])):
                continue
            common = _common(sets[i], sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                parent[a] = b
                links.append((int(nodes[i]), int(nodes[j])))
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for group in whole_groups(batches, "block"):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            links += join(group["node"].to_numpy(), sets, group["first"].to_numpy(), group["component"].to_numpy())
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["src", "dst"])

    return run


def _confirmed(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``(src, dst)`` within each block of ``rows`` (``block``, ``node``, ``first``, ``component``, ``shingles``)."""
    rows = rows.select("block", "node", "first", "component", "shingles").repartition(shuffle_width(rows.sparkSession), "block")
    return rows.sortWithinPartitions("block").mapInArrow(_links(percent), "src long, dst long")


def _blocks(members: Column) -> Column:
    return F.ceil(members / BLOCK_DOCS)


def _stars(candidates: DataFrame) -> DataFrame:
    """Each ``src`` in one block with the ``dst`` that it shares most bands with; popular ones have several blocks."""
    shared = candidates.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("bands"))
    closest = shared.groupBy("src").agg(F.max(F.struct("bands", "dst")).alias("closest")).select("src", "closest.dst")
    blocks = closest.groupBy("dst").agg(_blocks(F.count(F.lit(1))).alias("blocks"))
    around = closest.join(blocks, "dst").select("dst", F.pmod(F.xxhash64("src"), "blocks").alias("slot"), F.col("src").alias("node"), F.lit(False).alias("first"))
    centers = blocks.select("dst", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("slot"), F.col("dst").alias("node"), F.lit(True).alias("first"))
    return around.unionByName(centers).select(F.xxhash64("dst", "slot").alias("block"), "node", "first", F.col("node").alias("component"))


def _still_apart(in_buckets: DataFrame, tables: Workspace) -> DataFrame:
    """Blocks of the documents (``node``, ``component``) of each ``bucket`` that holds several components.

    Two documents of a large bucket meet in the block of their two parts.
    Buckets with the same documents are compared once.
    """
    buckets = in_buckets.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("members"), _blocks(F.count(F.lit(1))).alias("blocks"),
    )
    buckets = buckets.where("low < high").groupBy("members", "blocks").agg(F.min("bucket").alias("bucket"))
    placed = in_buckets.join(tables.store(buckets.select("bucket", "blocks"), "mixed-buckets"), "bucket")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return placed.select(F.xxhash64("bucket", low, high).alias("block"), "node", (F.col("own") == low).alias("first"), "component")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  ``component_id`` is
    the smallest ``doc_id`` that links lead to, and ``kept`` marks the document
    of that id.  Null texts and texts without words have an empty set and no
    links.  Rows that share a ``doc_id`` are one document with several texts.
    Rows without a ``doc_id`` are linked with nothing and kept, with a null
    component.
    """
    spark = docs.sparkSession
    tables = Workspace(spark, "near-duplicates")
    store = tables.store

    texts = whole_texts(docs)
    sketches = store(
        texts.mapInArrow(_sketch(words), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches"
    )
    known = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    sets = store(known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "sets")
    # The bands are the bulk of the sketches; only the sizes are needed in the end.
    results = store(sketches.select("doc_id", "n_shingles"), "results")
    copies = known.select("digest", "doc_id").join(sets.select("digest", "node"), "digest").where("doc_id <> node")

    in_buckets = sets.select("node", F.explode("bands").alias("bucket"))
    buckets = in_buckets.groupBy("bucket").agg(F.min("node").alias("center"), F.max("node").alias("last"))
    buckets = store(buckets.where("center < last").select("bucket", "center"), "buckets")
    candidates = in_buckets.join(buckets, "bucket").where("node <> center")
    candidates = store(candidates.select(F.col("node").alias("src"), F.col("center").alias("dst")), "candidates")
    clusters = component_labels(candidates).withColumnRenamed("component", "cluster")
    sizes = store(clusters.groupBy("cluster").agg((F.count(F.lit(1)) > BLOCK_DOCS).alias("large")), "sizes")

    wanted = store(clusters.join(sets.select("node", "digest"), "node"), "wanted")
    full = store(
        join_few(texts.withColumnRenamed("doc_id", "node"), wanted, ["node"]).select("node", "digest", "text", "cluster")
        .mapInArrow(_wanted_sets(words), "node long, cluster long, shingles binary"),
        "full-sets",
    )
    small = full.join(sizes.where("NOT large"), "cluster")
    links = _confirmed(small.select(F.col("cluster").alias("block"), "node", F.lit(True).alias("first"), F.col("node").alias("component"), "shingles"), percent)
    if not sizes.where("large").isEmpty():
        large = store(full.join(sizes.where("large"), "cluster").select("node", "shingles"), "large-groups")
        nodes = large.select("node")
        stars = _stars(candidates.join(nodes, F.col("src") == F.col("node")))
        closest = store(_confirmed(stars.join(large, "node"), percent), "closest-links")
        joined = nodes.join(component_labels(closest), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        # Joined before the bands become rows, so each document is moved once.
        placed = sets.join(store(joined, "joined"), "node").select("node", "component", F.explode("bands").alias("bucket"))
        apart = _still_apart(placed, tables)
        links = links.unionByName(closest).unionByName(_confirmed(apart.join(large, "node"), percent))
    edges = links.unionByName(copies.select(F.col("doc_id").alias("src"), F.col("node").alias("dst")))
    labels = component_labels(edges)
    tables.drop("sketches", "sets", "buckets", "candidates", "sizes", "wanted", "full-sets", "large-groups", "closest-links", "joined", "mixed-buckets")
    return (
        results.join(labels, F.col("doc_id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest ``doc_id``.

    Rows are compared one by one, so copies that share a ``doc_id`` or have none
    go too, and different texts under one ``doc_id`` stay.
    """
    tables = Workspace(docs.sparkSession, "distinct-documents")
    # Written once, so that every later step sees the same numbers.
    rows = tables.store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = tables.store(groups.select(F.col("doc_id").alias("_row"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    gone = tables.store(groups.select("_row").join(first.select("first._row"), "_row", "left_anti"), "gone")
    return join_few(rows, gone, ["_row"], "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(catalog.read_table(spark, root, "documents"), words=4)
