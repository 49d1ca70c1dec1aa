"""Exact top-k search by inner product with ball trees.

Candidates are dealt out to shards.  Each shard builds a ball tree; the inner
product of a query with anything in a ball is at most that with its centre plus
the query's length times the radius.  Balls are visited in the order of this
bound until it falls below the query's k-th best score.  One shard is searched
first, and its k-th scores are shared with all others, which then skip most of
what can't win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace, shuffle_width, whole_groups
from wirefeed.llm.vectors import usable

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
LEAF_VECTORS = 64

#: The score that any candidate beats.
_NONE = np.iinfo(np.int64).min + 1  # its negative is a number too


class BallTree:
    """A balanced tree over whole-number vectors; ``order`` lists them leaf by leaf."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # first rows, centres, radii
        edges = np.array([0, len(vectors)])
        while True:
            centres, radii = [], []
            for low, high in zip(edges[:-1], edges[1:]):
                own = vectors[self.order[low:high]]
                centres.append(own.mean(axis=0))
                radii.append(np.sqrt(((own - centres[-1]) ** 2).sum(axis=1).max()))
            self.levels.append((edges, np.array(centres), np.array(radii)))
            if np.diff(edges).max() <= LEAF_VECTORS:
                return
            for low, high in zip(edges[:-1], edges[1:]):  # halve along the widest direction
                own = self.order[low:high]
                widest = np.ptp(vectors[own], axis=0).argmax()
                self.order[low:high] = own[np.argpartition(vectors[own, widest], (high - low) // 2)]
            edges = np.unique(np.r_[edges, (edges[:-1] + edges[1:]) // 2])

    def bounds(self, level: int, queries: np.ndarray, lengths: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Greatest possible inner products of the queries with the nodes of a level, with room for rounding."""
        _, centres, radii = self.levels[level]
        reach = lengths[:, None] * radii[nodes]
        return (queries @ centres[nodes].T + reach) * 1.0 + 1e-6 * (1 + reach)


def search(tree: BallTree, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
    """Top ``k`` ``(score, id)`` of each query with a score of at least its ``floor``; a row never finds itself."""
    lengths = np.sqrt((queries**2).sum(axis=1))
    scores = np.full((len(queries), k), _NONE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    least = floor.copy()
    # Level by level, balls that no query of the block needs are left out with all they hold.
    nodes = np.array([0])
    for level in range(len(tree.levels)):
        edges = tree.levels[level][0]
        if level:
            above = tree.levels[level - 1][0]
            starts = np.isin(np.searchsorted(above, edges[:-1], side="right") - 1, nodes)
            nodes = np.flatnonzero(starts)
        bounds = tree.bounds(level, queries, lengths, nodes)
        needed = (bounds >= least[:, None]).any(axis=0)
        nodes, bounds = nodes[needed], bounds[:, needed]
    edges = tree.levels[-1][0]
    visits = np.argsort(-bounds, axis=1)
    for turn in range(len(nodes)):
        leaf = visits[:, turn]
        active = np.flatnonzero(np.take_along_axis(bounds, leaf[:, None], 1)[:, 0] >= least)
        if not len(active):
            break
        active = active[np.argsort(leaf[active], kind="stable")]
        cuts = np.flatnonzero(np.diff(leaf[active])) + 1
        for some in np.split(active, cuts):
            node = nodes[leaf[some[0]]]
            members = tree.order[edges[node] : edges[node + 1]]
            new = np.rint(queries[some] @ vectors[members].T).astype(np.int64)
            new[rows[members] == own[some][:, None]] = _NONE
            all_scores = np.c_[scores[some], new]
            all_ids = np.c_[found[some], np.broadcast_to(ids[members], new.shape)]
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[some] = np.take_along_axis(all_scores, best, 1)
            found[some] = np.take_along_axis(all_ids, best, 1)
        least = np.maximum(least, scores[:, -1])
    return scores, found


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "task"):
            is_query = group["floor"].is_valid().to_numpy()
            vectors = np.stack(group["vector"].combine_chunks().to_numpy(zero_copy_only=False)).astype(float)
            rows, ids = group["row"].to_numpy(), group["vec_id"].to_numpy()
            asked, held = np.flatnonzero(is_query), np.flatnonzero(~is_query)
            if not len(asked) or not len(held):
                continue
            floor = group["floor"].combine_chunks().drop_null().to_numpy()
            own = vectors[held]
            scores, found = search(BallTree(own), own, ids[held], rows[held], vectors[asked], rows[asked], floor, k)
            query, place = np.nonzero(scores > _NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows[asked][query], ids[asked][query], found[query, place], scores[query, place])],
                names=["row", "query_id", "vec_id", "score"],
            )

    return run


def top_inner_products(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best partners of each query among all other rows.

    Vectors are rounded down to 256ths and scores are whole numbers, exact up
    to 2**53; ties go to the smaller ``vec_id``.  Queries are the rows whose
    ``vec_id`` is divisible by ``every``.  Rows with a null id, and vectors that
    are null, empty, or hold null or non-finite components, take no part;
    vectors meet only others of their length.  Repeated rows are rows of their own.
    """
    spark = vectors.sparkSession
    tables = Workspace(spark, "vector-search")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("size"), whole.alias("vector"),
    )
    rows = tables.store(rows, "rows")
    is_query = F.col("vec_id") % every == 0
    counts = rows.groupBy("size").agg(
        F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards"),
        F.greatest(F.lit(1), F.ceil(F.count_if(is_query) / QUERY_BLOCK)).cast("int").alias("blocks"),
    )
    rows = rows.join(counts, "size")
    shard, block = (F.pmod(F.xxhash64("row", F.lit(n)), F.col(n)).cast("int") for n in ("shards", "blocks"))
    held = rows.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = rows.where(is_query).withColumn("block", block)

    def searched(held: DataFrame, asked: DataFrame) -> DataFrame:
        columns = [F.xxhash64("size", "shard", "block").alias("task"), "row", "vec_id", "vector"]
        together = held.select(*columns, F.lit(None).cast("long").alias("floor")).unionByName(asked.select(*columns, "floor"))
        return together.repartition(shuffle_width(spark), "task").sortWithinPartitions("task").mapInArrow(
            _search(k), "row long, query_id long, vec_id long, score long"
        )

    first = asked.withColumn("shard", F.lit(0)).withColumn("floor", F.lit(int(_NONE)))
    first = tables.store(searched(held.where("shard = 0"), first), "first")
    # With fewer than k scores so far, anything may still win.
    shared = first.groupBy(F.col("row").alias("_row")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("_least"))
    later = (
        asked.join(shared, F.col("row") == F.col("_row"), "left")
        .withColumn("floor", F.coalesce("_least", F.lit(int(_NONE))))
        .where("shards > 1").withColumn("shard", F.explode(F.sequence(F.lit(1), F.col("shards") - 1)))
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(searched(held.where("shard > 0"), later)).withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth stored embedding."""
    return top_inner_products(catalog.read_table(spark, root, "embeddings"), every=50, k=5)
