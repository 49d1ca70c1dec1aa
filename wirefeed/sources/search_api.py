"""Answers of the search API to planned page calls, live or recorded.

A *service* takes page calls (rows of :func:`wirefeed.plans.crawl.plan_pages`)
and returns one row per call with the answer.  :func:`live_service` asks the
remote API; :func:`recorded_service` takes the answers from stored responses,
so a crawl can be replayed, tested or rebuilt without the network.  A call may
carry ``tries``, how often it was asked before; the answer adds its own.

Live calls run in parallel on the executors.  The plan (one row per page call, from :func:`wirefeed.plans.crawl.plan_pages`)
is spread over ``concurrency`` tasks; each task fetches its pages one after
another with a timeout, bounded retries with back-off and a minimum interval
between calls, which caps the request rate at ``concurrency / min_interval``.
Every page gives one row: the body on success, or the status and a redacted
error.  The API key is read from an environment variable on the executor and
never appears in options, plans or error texts.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("sort", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("tries", T.IntegerType()),
    ]
)
CALL_COLUMNS = ["request_id", "page_no", "keywords", "language", "sort", "direction", "page_offset", "page_size"]

# Answers calls: page calls in, one row of FETCHED per call out.
Service = Callable[[DataFrame], DataFrame]

# A fetch function takes the query parameters of one page and returns
# (http_status, body); it raises on transport errors.
Fetch = Callable[[dict], tuple[int, str]]


class HttpFetch:
    """GET ``<base_url>?<params>`` with the API key header taken from ``key_env``."""

    def __init__(self, base_url: str, key_env: str = "NEWS_API_KEY", timeout: float = 30.0):
        self.base_url = base_url
        self.key_env = key_env
        self.timeout = timeout

    def __call__(self, params: dict) -> tuple[int, str]:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        headers = {"Accept": "application/json"}
        key = os.environ.get(self.key_env)
        if key:
            headers["x-api-key"] = key
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, ""


def page_params(row: pd.Series) -> dict:
    """Query parameters of one page call."""
    return {
        "text": row["keywords"],
        "language": row["language"],
        "sort": row["sort"],
        "sort-direction": row["direction"],
        "offset": int(row["page_offset"]),
        "number": int(row["page_size"]),
    }


def _redact(message: str, secret: str | None) -> str:
    return message.replace(secret, "***") if secret else message


def fetch_partition(
    pages: Iterator[pd.DataFrame],
    fetch: Fetch,
    retries: int = 3,
    backoff: float = 1.0,
    min_interval: float = 0.0,
    key_env: str = "NEWS_API_KEY",
) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: fetch every page of the partition, one row each."""
    secret = os.environ.get(key_env)
    last_call = 0.0
    for batch in pages:
        out = []
        for _, row in batch.iterrows():
            status, body, error = None, None, None
            for attempt in range(retries + 1):
                wait = last_call + min_interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last_call = time.monotonic()
                try:
                    status, body = fetch(page_params(row))
                    error = None if status == 200 else f"HTTP {status}"
                except Exception as e:
                    status, body, error = None, None, _redact(f"{type(e).__name__}: {e}", secret)
                if status is not None and status < 500 and status != 429:
                    break
                if attempt < retries:
                    time.sleep(backoff * (2**attempt))
            out.append(
                {
                    **{c: row[c] for c in CALL_COLUMNS},
                    "fetched_at": dt.datetime.now(),
                    "http_status": status if status is not None else 0,
                    "body": body if status == 200 else None,
                    "error": error,
                    "tries": int(row["tries"]) + attempt + 1,
                }
            )
        yield pd.DataFrame(out, columns=FETCHED.fieldNames())


def fetch_pages(
    plan: DataFrame,
    fetch: Fetch,
    concurrency: int = 8,
    retries: int = 3,
    backoff: float = 1.0,
    min_interval: float = 0.0,
) -> DataFrame:
    """Fetch every planned page; ``concurrency`` tasks call the API at the same time."""
    spread = _with_tries(plan).repartition(concurrency, "request_id", "page_no")

    def body(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fetch_partition(pages, fetch, retries, backoff, min_interval)

    return spread.mapInPandas(body, FETCHED)


def live_service(fetch: Fetch, **options) -> Service:
    """Ask the remote API through ``fetch``; ``options`` are those of :func:`fetch_pages`."""
    return lambda calls: fetch_pages(calls, fetch, **options)


def _with_tries(calls: DataFrame) -> DataFrame:
    tries = F.col("tries") if "tries" in calls.columns else F.lit(0)
    return calls.select(*CALL_COLUMNS, tries.cast("int").alias("tries"))


def _ends_call(status: Column) -> Column:
    """Whether a call isn't repeated after this status: it succeeded, or asking again can't help."""
    return F.coalesce((status < 500) & (status != 429), F.lit(False))


def recorded_pages(plan: DataFrame, archive: DataFrame, retries: int = 3) -> DataFrame:
    """Answer every planned page from recorded responses, one row each, as :func:`fetch_pages` does.

    ``archive`` holds one row per attempt: the call (``request_id`` and
    ``page_offset``), an ascending ``response_id`` and the answer.  The attempts
    after the call's earlier ``tries`` are taken in order until one ends the call
    or ``retries`` repeats are used up.  A call without another recorded attempt
    has no ``fetched_at`` and keeps its ``tries``.
    """
    key = ["request_id", "page_offset"]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("response_id"))
    answers = archive.select(*key, nth.alias("nth"), "received_at", "http_status", "body", "error")
    c, a = _with_tries(plan).alias("c"), answers.alias("a")
    asked = c.join(
        a,
        (F.col("c.request_id") == F.col("a.request_id")) & (F.col("c.page_offset") == F.col("a.page_offset"))
        & F.col("nth").between(F.col("tries") + 1, F.col("tries") + 1 + retries),
        "left",
    )
    # The first answer that ends the call counts, or else the last one.
    ends = _ends_call(F.col("http_status"))
    turn = F.struct(~ends, F.when(ends, F.col("nth")).otherwise(-F.col("nth")))
    taken = asked.groupBy(*[F.col(f"c.{name}") for name in CALL_COLUMNS], "tries").agg(
        F.min_by(F.struct("nth", "received_at", "http_status", "body", "error"), turn).alias("answer")
    )
    answer = F.col("answer")
    return taken.select(
        *CALL_COLUMNS,
        answer["received_at"].alias("fetched_at"),
        F.coalesce(answer["http_status"], F.lit(0)).alias("http_status"),
        F.when(answer["http_status"] == 200, answer["body"]).alias("body"),
        F.when(answer["nth"].isNull(), F.lit("no answer recorded")).otherwise(answer["error"]).alias("error"),
        F.coalesce(answer["nth"], F.col("tries")).cast("int").alias("tries"),
    ).select(*FETCHED.fieldNames())


def recorded_service(archive: DataFrame, retries: int = 3) -> Service:
    """Take answers from recorded responses; see :func:`recorded_pages`."""
    return lambda calls: recorded_pages(calls, archive, retries)


def response_json(offset: int, number: int, available: int, news: list) -> str:
    """A response body in the API's shape (used by fetchers that replay stored pages)."""
    return json.dumps({"offset": offset, "number": number, "available": available, "news": news})
