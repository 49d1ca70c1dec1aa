"""Jobs that ask what articles are about: which searches they answer, and which words are rising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.text import lower_text, upper_title
from wirefeed.operators.curation import curated_columns
from wirefeed.plans.articles import CURATED_ARTICLES_SQL
from wirefeed.plans.crawl import valid_keywords
from wirefeed.session import shared_dir


def _three_grams(text: F.Column) -> F.Column:
    """All distinct runs of three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))"), F.lit(1)))


def match_articles_to_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every stored search text with the ids of all articles whose title or summary contains it, ignoring case.

    A search text has at least three characters, so an article that contains it
    also contains any three-character piece of it.  The piece that the fewest
    articles have leads from a text to the articles worth checking, instead of
    comparing each article with each search.
    """
    shared_dir(spark)
    requests = catalog.search_requests(spark, root).where(valid_keywords(F.col("keywords")))
    searches = requests.select(F.lower("keywords").alias("search")).distinct().checkpoint()
    stored = curated_columns(catalog.landed_articles(spark, root), "id", "title", "summary")
    articles = stored.select("id", lower_text(F.col("title")).alias("title"), F.lower("summary").alias("summary")).checkpoint()

    pieces = searches.select("search", F.explode(_three_grams(F.col("search"))).alias("piece"))
    both = F.array_union(_three_grams(F.col("title")), _three_grams(F.col("summary")))
    held = articles.select("id", F.explode(both).alias("piece")).join(pieces.select("piece").distinct(), "piece").checkpoint()
    common = held.groupBy("piece").agg(F.count(F.lit(1)).alias("articles"))
    # A piece that no article has rules its search out.
    rarest = pieces.join(common, "piece", "left").groupBy("search").agg(
        F.min(F.struct(F.coalesce("articles", F.lit(0)).alias("articles"), "piece")).alias("least")
    )
    likely = rarest.select("search", F.col("least.piece").alias("piece")).join(held, "piece").select("search", "id")
    return likely.join(articles, "id").select(
        "search", "id", F.contains("title", "search").alias("in_title"), F.contains("summary", "search").alias("in_summary")
    ).where("in_title OR in_summary")


def rising_title_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per week, the ``k`` title words whose share of articles rose most against the week before.

    Shares are compared as whole numbers over a common denominator, so rounding
    decides no tie.  A week that follows one without articles gives no rows.
    """
    day = F.to_date("publish_time")
    dated = curated_columns(catalog.landed_articles(spark, root), "id", "title", "publish_time").where(
        F.col("publish_time").isNotNull() & (F.col("title") != upper_title(F.lit("Not Given")))
    )
    articles = dated.select(
        F.date_sub(day, F.weekday(day)).alias("week"),
        F.array_distinct(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))).alias("words"),
    )
    weeks = articles.groupBy("week").agg(F.count(F.lit(1)).alias("total"))
    words = articles.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count(F.lit(1)).alias("articles"))
    following = F.date_add("week", 7).alias("week")
    counted = (
        words.join(weeks, "week")
        .join(weeks.select(following, F.col("total").alias("total_before")), "week")
        .join(words.select(following, "word", F.col("articles").alias("articles_before")), ["week", "word"], "left")
        .withColumn("articles_before", F.coalesce("articles_before", F.lit(0)))
    )
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("articles", "articles_before", "total", "total_before")}
    rise = exact["articles"] * exact["total_before"] - exact["articles_before"] * exact["total"]
    order = Window.partitionBy("week").orderBy(F.desc("rise"), "word")
    ranked = counted.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "week", F.col("rank").cast("int").alias("rank"), "word", "articles", (F.col("articles") / F.col("total")).alias("share"),
        (F.col("articles_before") / F.col("total_before")).alias("previous_share"),
    )


# SQL statements of the same results over the stored tables (DuckDB dialect).
MATCH_ARTICLES_TO_SEARCHES_SQL = f"""
WITH searches AS (SELECT DISTINCT lower(keywords) AS search FROM search_requests WHERE length(keywords) BETWEEN 3 AND 100),
articles AS (SELECT id, lower(title) AS title, lower(summary) AS summary FROM ({CURATED_ARTICLES_SQL}))
SELECT search, id, contains(title, search) AS in_title, contains(summary, search) AS in_summary
FROM searches JOIN articles ON contains(title, search) OR contains(summary, search)
"""

RISING_TITLE_WORDS_SQL = rf"""
WITH a AS (
    SELECT CAST(date_trunc('week', publish_time) AS DATE) AS week, id,
           list_distinct(regexp_extract_all(title, '[\p{{L}}\p{{M}}\p{{N}}]+')) AS words
    FROM ({CURATED_ARTICLES_SQL}) WHERE publish_time IS NOT NULL AND title <> 'NOT GIVEN'
),
t AS (SELECT week, count(*) AS total FROM a GROUP BY week),
w AS (SELECT week, word, count(*) AS articles FROM (SELECT week, unnest(words) AS word FROM a) GROUP BY ALL),
c AS (
    SELECT w.week, w.word, w.articles, coalesce(b.articles, 0) AS earlier, t.total, p.total AS total_before
    FROM w JOIN t ON t.week = w.week JOIN t p ON p.week = w.week - 7
    LEFT JOIN w b ON b.week = w.week - 7 AND b.word = w.word
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY articles * total_before - earlier * total DESC, word) AS INTEGER) AS rank,
       word, articles, articles / total AS share, earlier / total_before AS previous_share
FROM c WHERE articles * total_before > earlier * total
QUALIFY rank <= 10
"""
