"""Connected components of large graphs with DataFrame operations.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014).  Each step is one aggregate and one join
over the edge list; it converges in a logarithmic number of rounds, after
which every node points straight at the smallest node of its component.

Groups of linked items are turned into edges as a star around the group's
smallest member, never as all pairs, so a group of ``k`` members costs
``k - 1`` edges.  Lineage is cut with ``checkpoint()`` every round (into the
session's shared checkpoint folder), so a lost executor recomputes one round,
not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefeed.session import freeing_shuffles, shared_dir

MAX_ROUNDS = 64


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    The smallest members are checkpointed, so the join meets two plain tables
    and Spark can split the members of a very large group over many tasks.
    """
    shared_dir(members.sparkSession)
    centers = members.groupBy(group).agg(F.min(node).alias("_center")).checkpoint()
    return (
        members.join(centers, group)
        .where(F.col(node) != F.col("_center"))
        .select(F.col(node).alias("src"), F.col("_center").alias("dst"))
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("src").agg(F.min("dst").alias("_m"))
    # Checkpointed for the same reason as in star_edges: a hub's edges can be split.
    low = low.select("src", F.least("src", "_m").alias("_m")).checkpoint()
    return (
        both.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("_m")).checkpoint()
    joined = oriented.join(low, "src")
    moved = joined.where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = low.where(F.col("src") != F.col("_m")).select("src", F.col("_m").alias("dst"))
    return moved.unionByName(own).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and sum of row hashes of an edge set, in one aggregation."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return (row[0], row[1])


def _contracted(edges: DataFrame) -> DataFrame:
    """Edges from every node to the smallest node of its component."""
    current = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(current)
    for _ in range(MAX_ROUNDS):
        stepped = _small_star(_large_star(current)).checkpoint()
        # Converged when the edge set no longer changes: a one-pass fingerprint
        # first, and the exact set comparison only when the fingerprints agree.
        fingerprint = _fingerprint(stepped)
        if fingerprint == seen and stepped.exceptAll(current).isEmpty():
            break
        current, seen = stepped, fingerprint
    else:
        raise RuntimeError("connected components did not converge")
    return stepped


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is the smallest node it reaches.

    ``edges`` has ``src`` and ``dst`` of the same type; edges with a null end
    and edges from a node to itself are ignored.
    """
    shared_dir(edges.sparkSession)
    with freeing_shuffles(edges.sparkSession):
        stepped = _contracted(edges)
    # Now every edge points from a node to its component's smallest node.
    centers = stepped.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return stepped.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(centers)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``(node, component, size)`` for every node; ``component`` is its smallest node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type.  Nodes without edges are components of size 1.
    """
    labels = component_labels(edges).select(F.col("node").alias("_linked"), "component")
    labelled = (
        nodes.select(node).distinct().join(labels, F.col(node) == F.col("_linked"), "left")
        .select(node, F.coalesce("component", node).alias("component"))
        .checkpoint()
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labelled.join(sizes, "component").select(node, "component", "size")
