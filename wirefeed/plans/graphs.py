"""Grouping jobs: stories published under several ids, and co-author groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.text import NOT_GIVEN
from wirefeed.operators.components import connected_components, star_edges
from wirefeed.operators.curation import latest_landed
from wirefeed.operators.dedup import filter_valid_id
from wirefeed.operators.similarity import near_duplicates


def story_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster article ids that share a url, or the same title and summary, transitively.

    Every landed row of a valid id counts, whatever its batch; ``Not Given``
    values link nothing.  ``cluster_id`` is the smallest id of the cluster.
    """
    rows = filter_valid_id(catalog.landed_articles(spark, root)).select("id", "url", "title", "summary")
    by_url = rows.where(F.col("url") != F.lit(NOT_GIVEN)).select(F.col("url").alias("_group"), "id").distinct()
    by_text = (
        rows.where((F.col("title") != F.lit(NOT_GIVEN)) & (F.col("summary") != F.lit(NOT_GIVEN)))
        .select(F.to_json(F.array("title", "summary")).alias("_group"), "id")
        .distinct()
    )
    edges = star_edges(by_url, "_group", "id").unionByName(star_edges(by_text, "_group", "id"))
    nodes = rows.select(F.col("id").alias("node")).distinct()
    return connected_components(nodes, edges).select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of authors connected through shared bylines of curated articles."""
    kept = latest_landed(catalog.landed_articles(spark, root))
    credits = (
        kept.select("id", F.explode(F.array_distinct("authors")).alias("author"))
        .where(F.col("author") != F.lit(""))
    )
    edges = star_edges(credits, "id", "author")
    nodes = credits.select(F.col("author").alias("node")).distinct()
    return connected_components(nodes, edges).select(
        F.col("node").alias("author"), "component", "size"
    )


def near_duplicate_summaries(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of curated articles whose summaries are nearly the same text (3-word shingles)."""
    from wirefeed.plans.articles import curated

    docs = curated(spark, root).where(F.col("summary") != F.lit(NOT_GIVEN)).select("id", "summary")
    return near_duplicates(docs, "id", "summary", threshold).select(
        F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "similarity"
    )


# SQL statements of the same results over the stored tables (DuckDB dialect):
# components as reachability through a recursive query, then the least label.
STORY_CLUSTERS_SQL = """
WITH RECURSIVE
r AS (SELECT id, url, title, summary FROM landed_articles WHERE id <> -1),
g AS (
    SELECT DISTINCT 'u:' || url AS grp, id FROM r WHERE url <> 'Not Given'
    UNION
    SELECT DISTINCT 't:' || CAST(to_json([title, summary]) AS VARCHAR), id FROM r
    WHERE title <> 'Not Given' AND summary <> 'Not Given'
),
m AS (SELECT grp, min(id) AS center FROM g GROUP BY grp),
e AS (
    SELECT g.id AS src, m.center AS dst FROM g JOIN m USING (grp) WHERE g.id <> m.center
    UNION
    SELECT m.center, g.id FROM g JOIN m USING (grp) WHERE g.id <> m.center
),
walk(node, label) AS (
    SELECT DISTINCT id, id FROM r
    UNION
    SELECT e.dst, w.label FROM walk w JOIN e ON e.src = w.node
),
c AS (SELECT node, min(label) AS cluster_id FROM walk GROUP BY node)
SELECT node AS id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""

COAUTHOR_COMPONENTS_SQL = """
WITH RECURSIVE
k AS (
    SELECT * FROM landed_articles WHERE id <> -1
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY batch DESC, landed_at DESC, title, url, summary, source_country, authors, publish_time NULLS LAST
    ) = 1
),
c AS (SELECT * FROM (SELECT DISTINCT id, unnest(authors) AS author FROM k) WHERE author <> ''),
m AS (SELECT id, min(author) AS center FROM c GROUP BY id),
e AS (
    SELECT c.author AS src, m.center AS dst FROM c JOIN m USING (id) WHERE c.author <> m.center
    UNION
    SELECT m.center, c.author FROM c JOIN m USING (id) WHERE c.author <> m.center
),
walk(node, label) AS (
    SELECT DISTINCT author, author FROM c
    UNION
    SELECT e.dst, w.label FROM walk w JOIN e ON e.src = w.node
),
comp AS (SELECT node, min(label) AS component FROM walk GROUP BY node)
SELECT node AS author, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
