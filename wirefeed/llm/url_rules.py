"""Allow and block rules for urls as a sort-merge range join.

A rule names a host, with all its subdomains, and the beginning of a path.
Written with its host reversed (``org.example/es/``), a rule covers one
interval of equally written urls, and intervals of two rules are nested or
apart.  Rules and urls are sorted together.  Each rule carries the stack of
rules around it, so the last rule before a url knows all rules that can hold it.

A url is written once for every level of its host that a rule can name, which
turns a rule for subdomains into the same kind of interval.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.session import shared_dir

ALLOW, BLOCK = "allow", "block"

#: The rules for stored pages: verdict, host, beginning of the path.
PAGE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Host labels from the top down, then the path.  The separator sorts before all text of a host."""
    return F.concat(F.array_join(labels, "\x01"), F.lit("\x02"), path)


def _nested_rules(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: each rule with the rules whose key begins its own, itself included."""
    keyed = rules.select(
        _key(F.reverse(F.split("host", r"\.")), F.col("path")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict"
        ).alias("outer"),
    )
    # Two rules for one key: the greater verdict, block, holds.
    keyed = keyed.groupBy("key").agg(F.max("outer").alias("outer"))
    beginnings = keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).select(
        F.col("key").alias("inner"), F.expr("left(key, n)").alias("key")
    )
    outer = keyed.select("key", F.struct("key", "outer").alias("outer"))
    return beginnings.join(outer, "key").groupBy(F.col("inner").alias("key")).agg(F.collect_list("outer").alias("stack"))


def match_url_rules(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``, none of them null.  The
    longest fitting rule decides, and of equally long ones the greater text; a
    url that no rule fits has a null ``rule`` and the ``default`` verdict.  A
    null url has an empty host and path.  Repeated rows stay; columns of
    ``pages`` with the new names are replaced.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    pages = pages.drop("rule", "verdict")
    labels = F.reverse(F.split("host", r"\."))
    probes = (
        pages.select(F.struct(*pages.columns).alias("page"), "path", labels.alias("labels"))
        .withColumn("page_no", F.monotonically_increasing_id())
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size("labels"), F.lit(depth))))))
        .select(
            _key(F.slice("labels", F.lit(1), F.col("level")), F.col("path")).alias("key"), "page_no",
            # The page travels with its first probe only.
            F.when(F.col("level") == 1, F.col("page")).alias("page"),
        )
    )
    stacks = _nested_rules(rules)
    # A rule comes before the urls of its own key.  The page number lets a very common url fill many ranges.
    events = stacks.withColumn("page_no", F.lit(-1).cast("long")).unionByName(probes, allowMissingColumns=True)
    ranges = events.repartitionByRange("key", "page_no").withColumn("part", F.spark_partition_id()).checkpoint()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = ranges.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack"))
    carried = last.select(F.col("part").alias("_part"), F.last("stack", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "page_no").rowsBetween(Window.unboundedPreceding, 0)
    open_rules = F.coalesce(F.last("stack", ignorenulls=True).over(sweep), F.col("carried"))
    swept = ranges.join(carried, F.col("part") == F.col("_part")).withColumn("open", open_rules).where("page_no >= 0")
    fitting = F.filter("open", lambda r: F.col("key").startswith(r["key"]))
    best = F.array_max(F.transform(fitting, lambda r: r["outer"]))
    judged = swept.select("page_no", "page", best.alias("best")).groupBy("page_no").agg(
        F.first("page", ignorenulls=True).alias("page"), F.max("best").alias("best")
    )
    return judged.select(
        "page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which stored pages the rules allow or block."""
    pages = catalog.read_table(spark, root, "pages").select("page_id", "url")
    return match_url_rules(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


# The same result by testing every rule on every url (DuckDB dialect).
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
        coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
        coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path,
        row_number() OVER () AS n
    FROM pages
),
rules(verdict, h, p) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, h || p AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(h || p) DESC) = 1
"""
