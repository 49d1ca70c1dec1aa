"""Streams end equal to the batch result however the input is split, reordered or restarted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import bag
from wirefeed import catalog
from wirefeed.plans import crawl, warehouse
from wirefeed.schemas import CURATED_COLUMNS
from wirefeed.streaming import articles as article_streams


def split_table(df, folder, name, parts, order_by):
    """Write ``df`` as ``parts`` files named ``<name>.parquet`` in sub-folders, in ``order_by`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    for p in range(1, parts + 1):
        part = ranked.where(F.col("_part") == p).drop("_part").coalesce(1)
        part.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_curate_stream_equals_batch_upsert(spark, tables, scratch):
    landed = catalog.landed_articles(spark, tables)
    # Newest batches first, so older rows arrive late.
    root = f"{scratch}/tables"
    split_table(landed, root, "landed_articles", 5, [F.col("batch").desc(), F.col("landed_at")])
    for name in ("country_codes", "warehouse_articles"):
        catalog.read_table(spark, tables, name).write.parquet(f"{root}/{name}.parquet")

    from wirefeed.schemas import LANDED, WAREHOUSE_COLUMNS
    from wirefeed.sinks.versions import committed_versions, read_latest, version_path, write_version
    from wirefeed.streaming.sources import file_stream as fs

    countries = catalog.country_codes(spark, root)
    table = f"{scratch}/target"
    initial = catalog.warehouse_articles(spark, root).select(*WAREHOUSE_COLUMNS)
    write_version(initial.withColumn("_landed", F.lit(None).cast(LANDED)), table, version=0)

    def apply(batch, bid):
        current = spark.read.parquet(version_path(table, [v for v in committed_versions(spark, table) if v <= bid][-1]))
        write_version(article_streams.curate_micro_batch(current, batch, countries), table, version=bid + 1)

    stream = fs(spark, f"{root}/landed_articles.parquet", LANDED, max_files_per_trigger=1)
    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    got = read_latest(spark, table).select(*CURATED_COLUMNS)
    want = warehouse.upsert_warehouse_articles(spark, tables).select(*CURATED_COLUMNS)
    assert bag(got.collect()) == bag(want.collect())
    assert got.count() == got.select("id").distinct().count()


def test_registered_curate_stream(spark, tables):
    got = article_streams.stream_curate_articles(spark, tables).select(*CURATED_COLUMNS)
    want = warehouse.upsert_warehouse_articles(spark, tables).select(*CURATED_COLUMNS)
    assert bag(got.collect()) == bag(want.collect())


def test_hourly_counts_stream(spark, tables):
    got = article_streams.stream_country_hourly_counts(spark, tables)
    landed = catalog.landed_articles(spark, tables)
    want = landed.groupBy(
        F.date_trunc("hour", "landed_at").cast("timestamp_ntz").alias("hour"), F.lower("source_country").alias("source_country")
    ).count()
    assert bag(got.collect()) == bag(want.collect())
