"""The curate transform: landing store to one enriched row per article id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefeed.functions.text import NOT_GIVEN, join_authors, lower_code, upper_title
from wirefeed.functions.times import cast_publish_time
from wirefeed.operators.dedup import filter_valid_id, latest_per_key
from wirefeed.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, join_lookup
from wirefeed.schemas import CURATED_COLUMNS

# The order in which the landing store ranks copies of one id: the newest
# crawl batch first, then the latest landing time.
def latest_first() -> list:
    return [F.col("batch").desc_nulls_last(), F.col("landed_at").desc_nulls_last()]


def latest_landed(landed: DataFrame) -> DataFrame:
    """The landed row curation keeps for each valid id, all landed columns."""
    return latest_per_key(filter_valid_id(landed), ["id"], latest_first(), ordered=["batch", "landed_at"])


def shape_curated(latest: DataFrame) -> DataFrame:
    """Reformat kept landed rows into curated columns, except the country name; absent columns stay absent."""
    shaped = {
        "authors": join_authors(F.col("authors")),
        "id": F.col("id"),
        "publish_time": cast_publish_time(F.col("publish_time")),
        "source_country": lower_code(F.col("source_country")),
        "summary": F.col("summary"),
        "title": upper_title(F.col("title")),
        "url": F.col("url"),
    }
    return latest.select(*[value.alias(name) for name, value in shaped.items() if name in latest.columns])


def curated_columns(landed: DataFrame, *columns: str) -> DataFrame:
    """Only the named curated columns (no country name) of every article, without reading any others.

    Of rows that tie for an article any may give the values.
    """
    read = dict.fromkeys(["id", "batch", "landed_at", *columns])
    return shape_curated(latest_landed(landed.select(*read))).select(*columns)


def add_country_name(
    articles: DataFrame, countries: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Look up ``source_country_name``; unmatched codes get ``Not Given``."""
    return join_lookup(
        articles,
        countries,
        fact_key="source_country",
        dim_key="Code",
        value="Name",
        out="source_country_name",
        default=NOT_GIVEN,
        max_broadcast_rows=max_broadcast_rows,
    )


def curate(
    landed: DataFrame, countries: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Curate the landing store.

    Drops invalid ids (-1 or NULL), keeps per id the row of the highest batch
    and then the latest ``landed_at``, joins authors with ``","``, reads the
    time as a zone-free timestamp, lower-cases the country code, upper-cases
    the title and looks up the country name.  The plan has one shuffle (the
    dedup on id) and one broadcast (the country lookup, after a size and
    uniqueness check); a lookup with duplicate codes is refused.
    """
    curated = add_country_name(shape_curated(latest_landed(landed)), countries, max_broadcast_rows)
    return curated.select(*CURATED_COLUMNS)
