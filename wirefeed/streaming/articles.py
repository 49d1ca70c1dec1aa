"""Streaming jobs over landed articles and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.times import truncate_hour
from wirefeed.operators.curation import add_country_name, latest_landed, shape_curated
from wirefeed.operators.dedup import filter_valid_id
from wirefeed.operators.lookup import check_lookup
from wirefeed.operators.merge import stamp_updated
from wirefeed.plans.crawl import land_pages
from wirefeed.schemas import API_PAGE, CRAWLED, CRAWLED_COLUMNS, LANDED, LANDED_COLUMNS, WAREHOUSE_COLUMNS
from wirefeed.session import new_run_dir
from wirefeed.sinks.buckets import create_buckets, read_buckets, update_buckets
from wirefeed.sinks.versions import committed_versions, read_latest, stream_checkpoint, write_version
from wirefeed.sources.files import read_landing_store
from wirefeed.streaming.sources import table_stream


def stream_country_hourly_counts(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Landed rows per landing hour and lower-cased country code, counted as rows arrive.

    A stateful streaming aggregation without a watermark: rows arriving days
    late still count into their own hour, and nothing is dropped.  The state
    lives in the checkpoint; each micro-batch writes the full result as a
    version named by the micro-batch, so replays are harmless.
    """
    out = out or f"{new_run_dir(spark, 'hourly_counts_stream')}/counts"
    checkpoint = stream_checkpoint(spark, out, checkpoint)
    counts = (
        table_stream(spark, root, "landed_articles", LANDED)
        .groupBy(
            truncate_hour(F.col("landed_at")).alias("hour"),
            F.lower("source_country").alias("source_country"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: write_version(df, out, version=bid + 1))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, out)


_SOURCE = "_landed"


def _source_rows(target: DataFrame) -> DataFrame:
    """The landed rows that set current target rows (rows of the initial load have none)."""
    return target.where(F.col(_SOURCE).isNotNull()).select(*[F.col(f"{_SOURCE}.{c}").alias(c) for c in LANDED_COLUMNS])


def curate_micro_batch(target: DataFrame, landed: DataFrame, countries: DataFrame) -> DataFrame:
    """Merge newly landed rows into the curated target.

    For each id of the batch, the landed rows of the batch compete with the
    landed row that set the target row, under the same order curation uses
    (highest batch, then latest landing time, then the other columns).  The
    winner is curated and written with the write time; ids not in the batch
    keep their rows.  So an older row arriving late never overwrites a newer
    one, and the final target equals curating the whole table.
    """
    incoming = filter_valid_id(landed).select(*LANDED_COLUMNS)
    ids = incoming.select("id").distinct()
    stored = _source_rows(target.join(ids, "id", "left_semi"))
    winners = latest_landed(incoming.unionByName(stored))
    curated = add_country_name(shape_curated(winners), countries).join(
        winners.select("id", F.struct(*LANDED_COLUMNS).alias(_SOURCE)), "id"
    )
    written = curated.withColumn("updated", stamp_updated()).select(*WAREHOUSE_COLUMNS, _SOURCE)
    return target.join(ids, "id", "left_anti").unionByName(written)


def stream_curate_articles(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Curate landed articles as they arrive and keep the warehouse table current.

    The target starts as the stored warehouse table and keeps, next to each
    row, the landed row (with its batch) that set it.  Every micro-batch
    writes a version named by the micro-batch id, in which only the buckets that
    hold its ids are new.
    """
    table = table or f"{new_run_dir(spark, 'curate_stream')}/warehouse"
    checkpoint = stream_checkpoint(spark, table, checkpoint)
    countries = catalog.country_codes(spark, root)
    check_lookup(countries, "Code")
    if not committed_versions(spark, table):
        initial = catalog.warehouse_articles(spark, root).select(*WAREHOUSE_COLUMNS)
        create_buckets(initial.withColumn(_SOURCE, F.lit(None).cast(LANDED)), table, ["id"])

    def apply(landed: DataFrame, batch_id: int) -> None:
        valid = filter_valid_id(landed)
        update_buckets(valid, table, ["id"], batch_id + 1, lambda current: curate_micro_batch(current, valid, countries))

    query = (
        table_stream(spark, root, "landed_articles", LANDED)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_buckets(spark, table).select(*WAREHOUSE_COLUMNS)


def stream_pages_to_landing(
    spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Land the articles of fetched pages continuously, exactly once.

    Every micro-batch lands its pages as a batch job does, which skips pages
    that are in the store already.  So a replayed micro-batch repeats nothing,
    and batch jobs and streams can feed one store.  Returns the store read back.
    """
    store = store or f"{new_run_dir(spark, 'pages_stream')}/landing"
    query = (
        table_stream(spark, root, "api_pages", API_PAGE)
        .writeStream.foreachBatch(lambda pages, _: land_pages(pages, store))
        .option("checkpointLocation", checkpoint or f"{store.rstrip('/')}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_landing_store(spark, store, CRAWLED).select(*CRAWLED_COLUMNS)


# SQL statement of the final counts over the stored table (DuckDB dialect).
STREAM_COUNTRY_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', landed_at) AS hour, lower(source_country) AS source_country, count(*) AS rows
FROM landed_articles GROUP BY 1, 2
"""
