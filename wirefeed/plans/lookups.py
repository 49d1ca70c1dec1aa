"""Jobs around the country lookup: validating it and filling in unmatched codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.functions.text import NOT_GIVEN, strip_unicode
from wirefeed.operators.classify import (
    accuracy,
    article_tokens,
    fit_country_model,
    holdout_split,
    predict_country,
)
from wirefeed.plans.articles import CURATED_ARTICLES_SQL
from wirefeed.session import new_run_dir


def lookup_problems(countries: DataFrame) -> DataFrame:
    """One row per lookup row and problem: bad_code, duplicate_code, duplicate_name, padded.

    Codes must be exactly two ASCII letters (``NA`` is a real code) and unique
    ignoring case; names must be unique; neither may carry edge white space.
    """
    code_counts = countries.where(F.col("Code").isNotNull()).groupBy(F.lower("Code").alias("_code")).agg(
        F.count(F.lit(1)).alias("_code_rows")
    )
    name_counts = countries.where(F.col("Name").isNotNull()).groupBy(F.col("Name").alias("_name")).agg(
        F.count(F.lit(1)).alias("_name_rows")
    )
    rows = (
        countries.join(code_counts, F.lower(countries["Code"]) == code_counts["_code"], "left")
        .join(name_counts, countries["Name"] == name_counts["_name"], "left")
    )
    checks = F.array(
        F.when(F.col("Code").isNull() | ~F.col("Code").rlike(r"^[A-Za-z]{2}\z"), F.lit("bad_code")),
        F.when(F.col("_code_rows") > 1, F.lit("duplicate_code")),
        F.when(F.col("_name_rows") > 1, F.lit("duplicate_name")),
        F.when(
            (F.col("Name") != strip_unicode(F.col("Name"))) | (F.col("Code") != strip_unicode(F.col("Code"))),
            F.lit("padded"),
        ),
    )
    return rows.select("Name", "Code", F.explode(F.filter(checks, lambda p: p.isNotNull())).alias("problem"))


def country_lookup_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the stored country lookup; a clean lookup gives no rows."""
    return lookup_problems(catalog.country_codes(spark, root))


def infer_missing_country(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predict a country code for curated articles whose code has no lookup name.

    Trains on matched articles (label: their code) with 20% held out by a hash
    of the id; the held-out accuracy and the fitted model are saved under
    ``model_path`` for reuse.  Returns one row per unmatched article.
    """
    from wirefeed.plans.articles import curated

    model_path = model_path or new_run_dir(spark, "country_model")
    rows = curated(spark, root).select(
        "id",
        F.col("source_country").alias("label_code"),
        (F.col("source_country_name") != F.lit(NOT_GIVEN)).alias("_matched"),
        article_tokens(F.col("url")).alias("tokens"),
    )
    matched = rows.where("_matched")
    train, held_out = holdout_split(matched, "id")
    model = fit_country_model(train)
    model.write().save(f"{model_path}/model")
    accuracy(predict_country(model, held_out)).write.json(f"{model_path}/held_out_accuracy")
    unmatched = rows.where(~F.col("_matched"))
    return predict_country(model, unmatched).select("id", "predicted_code", "confidence")


COUNTRY_LOOKUP_VALIDATION_SQL = r"""
WITH c AS (
    SELECT Name, Code,
           count(*) FILTER (WHERE Code IS NOT NULL) OVER (PARTITION BY lower(Code)) AS code_rows,
           count(*) OVER (PARTITION BY Name) AS name_rows
    FROM country_codes
)
SELECT Name, Code, 'bad_code' AS problem FROM c WHERE Code IS NULL OR NOT regexp_matches(Code, '^[A-Za-z]{2}$')
UNION ALL SELECT Name, Code, 'duplicate_code' FROM c WHERE Code IS NOT NULL AND code_rows > 1
UNION ALL SELECT Name, Code, 'duplicate_name' FROM c WHERE Name IS NOT NULL AND name_rows > 1
UNION ALL SELECT Name, Code, 'padded' FROM c
    WHERE regexp_matches(Name, '^\s|\s$') OR regexp_matches(Code, '^\s|\s$')
"""


def url_host(url) -> F.Column:
    """The lower-cased host of a url; empty when the text is not a url."""
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))


def outlet_country_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet (url host) of curated articles: how consistently it carries one country code.

    ``dominant_code`` is the most frequent code (ties to the smaller code) and
    ``dominant_share`` its share of the outlet's articles.  Outlets whose
    share is low point at inconsistent codes; high shares are what the
    country model relies on.  Counts are per (host, code) first, so a large
    outlet costs one row per code.
    """
    from wirefeed.plans.articles import curated

    per_code = (
        curated(spark, root)
        .groupBy(url_host(F.col("url")).alias("host"), "source_country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_code.groupBy("host").agg(
        F.sum("_n").alias("articles"),
        F.count(F.lit(1)).alias("codes"),
        F.min_by("source_country", F.struct(-F.col("_n"), F.col("source_country"))).alias("dominant_code"),
        F.max("_n").alias("_top"),
    ).select(
        "host",
        "articles",
        "codes",
        "dominant_code",
        (F.col("_top") / F.col("articles")).alias("dominant_share"),
    )


OUTLET_COUNTRY_PROFILE_SQL = f"""
WITH curated AS ({CURATED_ARTICLES_SQL}),
c AS (
    SELECT lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)', 1)) AS host, source_country, count(*) AS n
    FROM curated GROUP BY ALL
)
SELECT host, sum(n) AS articles, count(*) AS codes,
       arg_min(source_country, (-n, source_country)) AS dominant_code,
       max(n) / sum(n) AS dominant_share
FROM c GROUP BY host
"""
