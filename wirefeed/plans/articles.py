"""Jobs over curated articles: curation itself and the reports built on it.

Every job takes the Spark session and the folder of stored tables and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.text import NOT_GIVEN, search_text
from wirefeed.operators.curation import add_country_name, curate, curated_columns
from wirefeed.operators.lookup import join_lookup
from wirefeed.operators.search import filter_keyword, page_offset_limit
from wirefeed.session import shared_dir


def curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated articles of the stored landing store and country lookup."""
    return curate(catalog.landed_articles(spark, root), catalog.country_codes(spark, root))


def curate_articles(spark: SparkSession, root: str) -> DataFrame:
    """One curated, enriched row per valid article id of the landing store."""
    return curated(spark, root)


def country_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Per curated country code: whether the lookup knows it, its name and its article count."""
    codes = curated_columns(catalog.landed_articles(spark, root), "source_country")
    counts = codes.groupBy("source_country").agg(F.count(F.lit(1)).alias("articles"))
    countries = catalog.country_codes(spark, root).withColumn("country", F.struct("Code", "Name"))
    return join_lookup(counts, countries, "source_country", "Code", "country", "country").select(
        "source_country",
        F.col("country").isNotNull().alias("matched"),
        F.col("country.Name").alias("country_name"),
        "articles",
    )


def articles_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Curated articles per country name and publication day (NULL day for unknown times)."""
    dated = curated_columns(catalog.landed_articles(spark, root), "source_country", "publish_time")
    return (
        add_country_name(dated, catalog.country_codes(spark, root))
        .groupBy("source_country_name", F.to_date("publish_time").alias("publish_date"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def duplicate_story_ids(spark: SparkSession, root: str) -> DataFrame:
    """Urls carried by two or more curated ids: one story published under several ids."""
    shared_dir(spark)
    stories = curated_columns(catalog.landed_articles(spark, root), "id", "url").where(F.col("url") != F.lit(NOT_GIVEN)).checkpoint()
    # Ids are listed only for urls that have several.
    several = stories.groupBy("url").agg(F.count(F.lit(1)).alias("n_ids"), F.min("id").alias("first_id")).where("n_ids >= 2")
    ids = stories.join(several.select("url"), "url", "left_semi").groupBy("url").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return several.join(ids, "url").select("url", "n_ids", "first_id", "ids")


def search_articles_keyword(
    spark: SparkSession, root: str, q: str = "tion", columns: tuple[str, ...] = ("title", "summary")
) -> DataFrame:
    """Curated articles whose listed columns contain ``q``, ignoring case."""
    return filter_keyword(curated(spark, root), search_text(q), columns)


def sort_and_page_articles(
    spark: SparkSession, root: str, direction: str = "ASC", offset: int = 0, number: int = 10
) -> DataFrame:
    """One page of curated articles ordered by publish time (NULLs last), then id."""
    return page_offset_limit(curated(spark, root), "publish_time", direction, offset, number)


# SQL statements of the same results over the stored tables, used to check
# the jobs above.  They are written for DuckDB and name tables by their
# stored names.
CURATED_ARTICLES_SQL = r"""
WITH latest AS (
    SELECT * FROM landed_articles
    WHERE id <> -1
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY batch DESC, landed_at DESC, title, url, summary, source_country, authors, publish_time NULLS LAST
    ) = 1
)
SELECT array_to_string(l.authors, ',') AS authors,
       l.id,
       CASE WHEN regexp_matches(l.publish_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
            THEN TRY_CAST(l.publish_time AS TIMESTAMP) END AS publish_time,
       lower(l.source_country) AS source_country,
       l.summary,
       upper(replace(l.title, 'ß', 'SS')) AS title,
       l.url,
       coalesce(c.Name, 'Not Given') AS source_country_name
FROM latest l
LEFT JOIN country_codes c ON lower(l.source_country) = lower(c.Code)
"""

COUNTRY_MATCH_REPORT_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL})
SELECT k.source_country, c.Code IS NOT NULL AS matched, c.Name AS country_name, k.articles
FROM (SELECT source_country, count(*) AS articles FROM curated GROUP BY 1) k
LEFT JOIN country_codes c ON k.source_country = lower(c.Code)
"""

ARTICLES_PER_COUNTRY_DAY_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL})
SELECT source_country_name, CAST(publish_time AS DATE) AS publish_date, count(*) AS articles
FROM curated GROUP BY 1, 2
"""

DUPLICATE_STORY_IDS_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL})
SELECT url, count(*) AS n_ids, min(id) AS first_id, list_sort(list(id)) AS ids
FROM curated WHERE url <> 'Not Given'
GROUP BY url HAVING count(*) >= 2
"""

SEARCH_ARTICLES_KEYWORD_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL})
SELECT * FROM curated
WHERE contains(lower(title), 'tion') OR contains(lower(summary), 'tion')
"""

SORT_AND_PAGE_ARTICLES_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL})
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY publish_time ASC NULLS LAST, id ASC) - 1 AS position, *
    FROM curated
) WHERE position < 10
"""
