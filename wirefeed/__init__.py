"""wirefeed: news-article ETL on Apache Spark.

The library turns raw search-API pages into a landing store of cleaned
articles, curates that store into one enriched row per article, delivers the
result as snapshots, partitioned exports and keyed upserts, and keeps order
replicas current from change feeds in batch or with Structured Streaming.

Layout:

* ``functions``  column expressions (text cleaning, JSON value rules, times)
* ``sources``    readers: files, landing store, API pages, the paged search API
* ``sinks``      writers: files, snapshots, partitioned exports, JDBC upserts
* ``operators``  DataFrame-to-DataFrame building blocks (dedup, lookup, merge,
                 change data capture, search, graph components, sketches)
* ``plans``      jobs over a folder of stored tables, one function per job
* ``streaming``  Structured Streaming variants of the batch jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
