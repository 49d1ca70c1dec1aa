"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of length one whose cosine is at least ``c`` lie within ``sqrt(2 - 2c)``
of each other.  Along perpendicular directions the squared differences add up
to no more than that distance squared, so only a few directions can separate
them by more than a window.  Sorting each projection, centring a window on each
query and counting in how many windows a partner falls therefore misses no
pair when the count asked for allows for those few directions.  Pairs that
reach it are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace, shuffle_width, whole_groups
from wirefeed.operators.components import component_labels

#: Directions onto which vectors are projected, and half the width of a window.
PROJECTIONS, WINDOW = 24, 0.08

#: Vectors of one label that a task compares with those of another block.
BLOCK_VECTORS = 2048

#: Queries whose counts are held at a time.
_QUERIES = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    huge = F.lit(float("inf"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == huge))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def least_collisions(cosine: float, projections: int) -> int:
    """Windows that a pair of at least this cosine always shares."""
    separating = int((2 - 2 * cosine + 1e-9) / WINDOW**2)
    return max(0, projections - separating)


def linked(queries: np.ndarray, others: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of pairs of unit vectors with at least this cosine, by blocks of queries."""
    size = queries.shape[1]
    directions = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0][:, :PROJECTIONS]
    least = least_collisions(cosine, directions.shape[1])
    marks, own = others @ directions, queries @ directions
    order = marks.argsort(axis=0)
    ranks = order.argsort(axis=0).astype(np.uint16)
    in_order = np.take_along_axis(marks, order, axis=0)
    for start in range(0, len(queries), _QUERIES):
        part = own[start : start + _QUERIES]
        counts = np.zeros((len(part), len(others)), np.uint8)
        for j in range(directions.shape[1]):
            low = np.searchsorted(in_order[:, j], part[:, j] - WINDOW).astype(np.uint16)
            high = np.searchsorted(in_order[:, j], part[:, j] + WINDOW, side="right").astype(np.uint16)
            # Ranks below the window wrap around to large numbers.
            counts += (ranks[:, j] - low[:, None]) < (high - low)[:, None]
        a, b = np.nonzero(counts >= least)
        for i in range(0, len(a), 100_000):
            x, y = a[i : i + 100_000] + start, b[i : i + 100_000]
            close = np.einsum("ij,ij->i", queries[x], others[y]) >= cosine
            yield x[close], y[close]


def _compare(cosine: float):
    """Links of each vector within its group of rows, and the smallest id that they lead to there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            vectors = np.stack(group["embedding"].combine_chunks().to_numpy(zero_copy_only=False)).astype(float)
            # Scaled first, so that squares neither overflow nor vanish.
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            first, copies = group["first"].to_numpy(), group["copies"].to_numpy()
            ids = group["least"].to_numpy()
            one_block = first.all()
            queries = np.flatnonzero(first)
            others = queries if one_block else np.flatnonzero(~first)
            links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in linked(vectors[queries], vectors[others], cosine) if len(others) else ():
                a, b = queries[a], others[b]
                a, b = a[a != b], b[a != b]
                np.add.at(links, a, copies[b])
                if not one_block:
                    np.add.at(links, b, copies[a])
                _union(parent, a, b)
            roots = _roots(parent)
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, roots, ids)
            yield pa.RecordBatch.from_arrays(
                [group["node"].combine_chunks(), pa.array(ids), pa.array(least[roots]), pa.array(links)],
                names=["node", "src", "dst", "links"],
            )

    return run


def _roots(parent: np.ndarray) -> np.ndarray:
    while (parent[parent] != parent).any():
        parent[:] = parent[parent]
    return parent


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of all pairs: every root moves to the smallest root it is linked with, until none moves."""
    while len(a):
        roots = _roots(parent)
        x, y = np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(parent, x[apart], y[apart])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows of one ``label`` are linked when their cosine is at least ``cosine``.
    Rows with a null label or id, and vectors that are null, zero, or hold null
    or non-finite components, have no links; so do vectors of different length.
    Equal rows are copies that link with each other.  ``component_id`` is the
    smallest id that links lead to.
    """
    spark = vectors.sparkSession
    tables = Workspace(spark, "near-vectors")
    store = tables.store

    good = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    linkable = good & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.when(linkable, F.col("label")).alias("label"), F.when(linkable, F.col("embedding")).alias("embedding"))
    copies = rows.where("label IS NOT NULL").groupBy("label", "embedding").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")
    )
    distinct = store(copies.withColumn("node", F.monotonically_increasing_id()), "distinct")

    kind = F.struct("label", F.size("embedding").alias("size"))
    sizes = distinct.groupBy(kind.alias("kind")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    sizes = store(sizes, "sizes")
    placed = distinct.withColumn("kind", kind).join(sizes, "kind").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    pairs = placed.select(
        F.xxhash64("kind", low, high).alias("block"), "node", "least", "copies", (F.col("own") == low).alias("first"), "embedding"
    )
    compared = store(
        pairs.repartition(shuffle_width(spark), "block").sortWithinPartitions("block")
        .mapInArrow(_compare(cosine), "node long, src long, dst long, links long"),
        "compared",
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = store(distinct.join(links, "node").select("label", "embedding", "least", (F.col("links") + F.col("copies") - 1).alias("n")), "links")
    found = store(rows.join(known, ["label", "embedding"], "left").select("vec_id", "least", "n"), "found")
    labels = component_labels(compared.select("src", "dst").unionByName(found.select(F.col("vec_id").alias("src"), F.col("least").alias("dst"))))
    return (
        found.join(labels, F.col("vec_id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "vec_id"))
        .select(
            "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id",
            F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly parallel stored embeddings with equal labels."""
    return near_duplicate_vectors(catalog.read_table(spark, root, "embeddings"))
