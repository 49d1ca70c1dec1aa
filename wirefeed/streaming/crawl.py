"""A crawl of searches that goes on where it stopped, as a stream.

The stream has two inputs: the page calls planned for new search requests, and
the calls that are still due because no attempt so far brought the page.  Each
micro-batch asks the service for its calls, stores every answer and writes the
calls that failed back to the second input, where the next run finds them.
Spark's checkpoint records which requests and which due calls were taken, so a
restart neither loses nor repeats a page, and a page that failed is never
taken for fetched.

A crawl folder holds ``asked``, the answers, and ``due``, the calls to ask for
again, with one folder per micro-batch in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirefeed import catalog
from wirefeed.plans.crawl import PLAN_SEARCH_PAGES_SQL, plan_pages
from wirefeed.schemas import SEARCH_REQUEST
from wirefeed.session import new_run_dir
from wirefeed.sinks.versions import committed_versions, read_increments, stream_checkpoint, version_path, write_version
from wirefeed.sources.search_api import CALL_COLUMNS, FETCHED, Service, recorded_service
from wirefeed.streaming.sources import table_stream

# A call to ask for again, with how often it was asked before.
DUE = T.StructType([FETCHED[c] for c in [*CALL_COLUMNS, "tries"]])


def continue_crawl(requests: DataFrame, service: Service, home: str, checkpoint: str | None = None) -> int:
    """One run of the crawl: ask for all pages planned or due when it starts.

    ``requests`` is a stream of search requests.  Returns how many calls were
    answered, with success or not.  The progress lives in ``checkpoint``
    (``<home>_checkpoint`` unless given).
    """
    spark = requests.sparkSession
    asked, due = f"{home}/asked", f"{home}/due"
    checkpoint = stream_checkpoint(spark, home, checkpoint)
    if not committed_versions(spark, due):
        write_version(spark.createDataFrame([], DUE), due, version=0)
    before = set(committed_versions(spark, asked))
    again = spark.readStream.schema(DUE).option("recursiveFileLookup", "true").parquet(due)
    calls = plan_pages(requests).withColumn("tries", F.lit(0)).select(*DUE.names).unionByName(again)

    def ask(batch: DataFrame, batch_id: int) -> None:
        # Answers are stored before anything else, so a replay doesn't ask twice.
        version = write_version(service(batch), asked, version=batch_id + 1)
        answers = spark.read.schema(FETCHED).parquet(version_path(asked, version))
        write_version(answers.where(F.col("http_status") != 200).select(*DUE.names), due, version=version)

    query = (
        calls.writeStream.foreachBatch(ask)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    new = [version_path(asked, v) for v in committed_versions(spark, asked) if v not in before]
    return spark.read.schema(FETCHED).parquet(*new).where(F.col("fetched_at").isNotNull()).count() if new else 0


def fetched_pages(spark: SparkSession, home: str) -> DataFrame:
    """Every page the crawl has fetched, once; an answer counts only with status 200."""
    good = read_increments(spark, f"{home}/asked", FETCHED).where(F.col("http_status") == 200)
    return good.select(
        "request_id", "page_no", "page_offset", "page_size", F.col("fetched_at").alias("received_at"), "body"
    )


def crawl_progress(spark: SparkSession, home: str) -> DataFrame:
    """Per search: pages fetched, pages still due and the offset at which the crawl goes on.

    ``next_offset`` is the smallest offset not fetched yet, or the end of the
    search when nothing is due.
    """
    calls = read_increments(spark, f"{home}/asked", FETCHED).groupBy("request_id", "page_no").agg(
        F.max(F.col("http_status") == 200).alias("fetched"),
        F.first("page_offset").alias("page_offset"),
        F.first("page_size").alias("page_size"),
    )
    return calls.groupBy("request_id").agg(
        F.count_if("fetched").alias("fetched_pages"),
        F.count_if(~F.col("fetched")).alias("due_pages"),
        F.coalesce(F.min(F.when(~F.col("fetched"), F.col("page_offset"))), F.max(F.col("page_offset") + F.col("page_size"))).alias(
            "next_offset"
        ),
    )


def stream_resume_crawl(spark: SparkSession, root: str, home: str | None = None, retries: int = 3) -> DataFrame:
    """Crawl all stored searches from recorded responses until no recorded answer is left to ask for.

    Every run continues the crawl in ``home``.  Returns each page that was
    fetched, with the body of its first good answer; calls that never had one
    stay due.
    """
    home = home or f"{new_run_dir(spark, 'crawl')}/pages"
    service = recorded_service(catalog.page_archive(spark, root), retries)
    while continue_crawl(table_stream(spark, root, "search_requests", SEARCH_REQUEST), service, home):
        pass
    return fetched_pages(spark, home)


# SQL statement of the pages fetched in the end over the stored tables (DuckDB dialect).
STREAM_RESUME_CRAWL_SQL = f"""
SELECT p.request_id, p.page_no, p.page_offset, p.page_size,
       arg_min(a.received_at, a.response_id) AS received_at,
       arg_min({{'body': a.body}}, a.response_id).body AS body
FROM ({PLAN_SEARCH_PAGES_SQL}) p
JOIN page_archive a ON a.request_id = p.request_id AND a.page_offset = p.page_offset AND a.http_status = 200
GROUP BY p.request_id, p.page_no, p.page_offset, p.page_size
"""
