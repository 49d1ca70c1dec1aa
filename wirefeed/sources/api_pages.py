"""Parsing of fetched search-API pages and cleaning of their raw articles.

A page row carries the raw response ``body``.  It is read with the declared
shape of a response: an object whose ``news`` is a list of arbitrary JSON
values.  Each article becomes a ``VARIANT`` of its own, so a page of 100,000
articles isn't held to the size limit of one variant.  Every step is a native
expression; a page with many articles becomes many rows with one ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefeed.functions.json_values import (
    clean_text_value,
    member,
    normalize_authors,
    sanitize_id,
    spell_numbers,
    variant_type,
)
from wirefeed.functions.times import parse_publish_time
from wirefeed.schemas import CRAWLED_COLUMNS

OK = 200


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read_body(body: Column, shape: str) -> Column:
    """The body read as ``shape``; NULL when it isn't valid JSON.

    ``from_json`` ignores text behind a value.  Inside another object such text
    is an error or a second element.
    """
    page = F.from_json(F.concat(F.lit('{"page":['), body, F.lit("]}")), f"page array<{shape}>", _STRICT)["page"]
    return F.when(F.size(page) == 1, page[0])


def with_page_state(pages: DataFrame, spelled: bool = False) -> DataFrame:
    """Add ``_news`` (the article list of a good page) and ``fault`` (why a page yields nothing).

    Faults, in order: ``http_error`` (status not 200, whatever the body),
    ``invalid_json`` (body NULL or not JSON, including truncated text) and
    ``no_news_list`` (not an object, or ``news`` missing or not a list).  A
    good page (``fault`` NULL) may still have an empty list.  Of a repeated key
    in an article the last value counts; the session setting for this is turned on.
    ``spelled`` keeps the spelling of numbers for :func:`clean_article`, which
    makes marked strings of some.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ok = F.col("http_status") == F.lit(OK)
    body = F.when(ok, F.col("body"))
    news = _read_body(spell_numbers(body) if spelled else body, "struct<news: array<variant>>")["news"]
    # Only pages without a list are read again, to tell broken text from another shape.
    is_json = _read_body(body, "string").isNotNull() | (F.trim(body) == F.lit("null"))
    fault = (
        F.when(~ok, F.lit("http_error"))
        .when(F.col("_news").isNull(), F.when(is_json, F.lit("no_news_list")).otherwise(F.lit("invalid_json")))
    )
    return pages.withColumn("_news", news).withColumn("fault", fault)


def unnest_response(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "crawl_run"), spelled: bool = False) -> DataFrame:
    """One row per element of the ``news`` list of every good page.

    ``position`` is the 0-based index in the list; ``article`` is the element
    itself as a variant, objects or not.  Pages that yield no list give no rows.
    Elements that are to be cleaned are read with ``spelled``, see :func:`with_page_state`.
    """
    staged = with_page_state(pages, spelled)
    return staged.where(F.col("fault").isNull()).select(
        *keep, F.posexplode("_news").alias("position", "article")
    ).withColumn("position", F.col("position").cast("int"))


def clean_article(article: Column) -> list[Column]:
    """The cleaned landed fields of one raw article (absent members count as NULL)."""
    return [
        sanitize_id(member(article, "id")).alias("id"),
        clean_text_value(member(article, "title")).alias("title"),
        clean_text_value(member(article, "url")).alias("url"),
        clean_text_value(member(article, "summary")).alias("summary"),
        clean_text_value(member(article, "source_country")).alias("source_country"),
        normalize_authors(member(article, "authors")).alias("authors"),
        parse_publish_time(
            F.when(variant_type(member(article, "publish_date")) == F.lit("STRING"),
                   F.try_variant_get(member(article, "publish_date"), "$", "string"))
        ).alias("publish_time"),
    ]


def normalize_articles(raw: DataFrame, article: str = "article") -> DataFrame:
    """Clean a DataFrame of raw article variants into the landed fields; drops no rows.

    Other columns of ``raw`` are kept in front of the cleaned fields.
    """
    keep = [c for c in raw.columns if c != article]
    return raw.select(*keep, *clean_article(F.col(article)))


def clean_elements(elements: DataFrame) -> DataFrame:
    """Unnested page elements (``page_id``, ``crawl_run``, ``position``, ``article``) to landed rows."""
    return elements.select(
        "page_id", "position", *clean_article(F.col("article")), F.col("crawl_run").alias("batch")
    ).select(*CRAWLED_COLUMNS)


def crawl_to_landing_rows(pages: DataFrame) -> DataFrame:
    """Fetched pages to cleaned landed article rows: ``batch`` = crawl run, ``landed_at`` = fetch time."""
    elements = unnest_response(pages, keep=("page_id", "crawl_run", "fetched_at"), spelled=True)
    return elements.select(
        "page_id", "position", *clean_article(F.col("article")), F.col("crawl_run").alias("batch"),
        F.col("fetched_at").alias("landed_at"),
    )


def string_member_equals(article: Column, name: str, value: str) -> Column:
    """True when ``article.name`` is a JSON string exactly equal to ``value``."""
    v = member(article, name)
    return (variant_type(v) == F.lit("STRING")) & (F.try_variant_get(v, "$", "string") == F.lit(value))
