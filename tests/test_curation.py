"""Curation on rows built here: survivor choice, reformatting, lookup laws and the plan.

Article rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wirefeed.operators.curation import curate
from wirefeed.operators.lookup import DuplicateLookupKeys, join_lookup
from wirefeed.schemas import COUNTRY, CURATED_COLUMNS, LANDED

T0 = dt.datetime(2025, 1, 1, 5, 0, 0)


def landed_rows():
    return [
        # id 1 lands twice; batch 2 wins even though it landed earlier.
        (1, "Old", "u1", "s", "XA", ["a"], "2025-01-01T00:00:00", 1, T0 + dt.timedelta(days=3)),
        (1, "straße", "u1", "s", "XA", ["a", "b"], "2025-01-01T00:00:00", 2, T0),
        # id 2: same batch twice, the later landing wins.
        (2, "first", "u2", "s", "xb", [], None, 1, T0),
        (2, "second", "u2", "s", "xb", [], "2025-02-30T00:00:00", 1, T0 + dt.timedelta(hours=1)),
        # id 3: exact repeated rows.
        (3, "Not Given", "u3", "Not Given", "Not Given", ["x, y"], "2025-01-01T01:02:03", 1, T0),
        (3, "Not Given", "u3", "Not Given", "Not Given", ["x, y"], "2025-01-01T01:02:03", 1, T0),
        # Invalid and missing ids are dropped.
        (-1, "bad", "u4", "s", "xa", [], None, 1, T0),
        (None, "none", "u5", "s", "xa", [], None, 1, T0),
        # A code missing from the lookup.
        (4, "t", "u6", "s", "zz", ["c", ""], "2025-01-01T00:00:00", 1, T0),
    ]


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(landed_rows(), LANDED)


@pytest.fixture()
def countries(spark):
    # Made-up lookup rows, including the code NA and a name with a comma.
    return spark.createDataFrame([("Alpha, The", "XA"), ("Beta", "xB"), ("Nadia", "NA")], COUNTRY)


def test_curate_rows(landed, countries):
    got = {r["id"]: r.asDict() for r in curate(landed, countries).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["title"] == "STRASSE" and got[1]["authors"] == "a,b"
    assert got[1]["source_country"] == "xa" and got[1]["source_country_name"] == "Alpha, The"
    assert got[2]["title"] == "SECOND" and got[2]["publish_time"] is None
    assert got[2]["source_country_name"] == "Beta" and got[2]["authors"] == ""
    assert got[3]["title"] == "NOT GIVEN" and got[3]["source_country"] == "not given"
    assert got[3]["source_country_name"] == "Not Given" and got[3]["authors"] == "x, y"
    assert str(got[3]["publish_time"]) == "2025-01-01 01:02:03"
    assert got[4]["source_country_name"] == "Not Given" and got[4]["authors"] == "c,"


def test_curate_columns_and_laws(landed, countries):
    out = curate(landed, countries)
    assert out.columns == CURATED_COLUMNS
    valid_ids = landed.where("id <> -1").select("id").distinct().count()
    assert out.count() == valid_ids == out.select("id").distinct().count()


def test_curate_refuses_duplicate_codes(spark, landed):
    dup = spark.createDataFrame([("Alpha", "XA"), ("Other", "xa")], COUNTRY)
    with pytest.raises(DuplicateLookupKeys):
        curate(landed, dup)


def test_lookup_keeps_row_count(spark):
    fact = spark.createDataFrame([(i, f"c{i % 3}") for i in range(50)], "k int, code string")
    dim = spark.createDataFrame([("C0", "zero"), ("C1", "one")], "code string, name string")
    for limit in (10, 0):
        out = join_lookup(fact, dim, "code", "code", "name", "name", default="?", max_broadcast_rows=limit)
        assert out.count() == 50
        assert out.where("name = '?'").count() == len([i for i in range(50) if i % 3 == 2])


def test_curate_plan(landed, countries):
    plan = curate(landed, countries)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_curate_scan_prunes_and_pushes(spark, tables):
    from wirefeed.plans.articles import curate_articles

    plan = curate_articles(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), Not(EqualTo(id,-1))]" in plan
    assert "ReadSchema: struct<Name:string,Code:string>" in plan


def test_compaction_keeps_curation(spark, tables):
    from wirefeed import catalog
    from wirefeed.operators.dedup import distinct_rows
    from tests.conftest import bag

    landed = catalog.landed_articles(spark, tables)
    countries = catalog.country_codes(spark, tables)
    before = bag(curate(landed, countries).collect())
    after = bag(curate(distinct_rows(landed), countries).collect())
    assert before == after


def test_title_upper_case_is_full_unicode(spark):
    df = spark.createDataFrame([("straße ﬁsh",)], "t string")
    assert df.select(F.upper("t")).first()[0] == "STRASSE FISH"


def test_small_operators(spark):
    from wirefeed.operators.dedup import dedup_by_key, lowercase_columns, register_view, union_batches

    a = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "ID long, Title string, batch int")
    b = spark.createDataFrame([(1, "x")], "ID long, Title string")
    assert lowercase_columns(a).columns == ["id", "title", "batch"]
    assert union_batches(a, b).count() == 3
    assert dedup_by_key(a, ["ID"]).count() == 1
    assert dedup_by_key(a, ["ID"], [F.col("batch").desc()]).first()["Title"] == "y"
    register_view(a, "batches_view")
    assert spark.sql("SELECT count(*) FROM batches_view").first()[0] == 2


def test_search_sees_titles_as_curated(spark):
    from wirefeed.functions.text import upper_title
    from wirefeed.operators.search import filter_keyword

    titles = spark.createDataFrame([("Große Straße",)], "title string").select(upper_title(F.col("title")).alias("title"))
    assert filter_keyword(titles, "STRASSE", ["title"]).count() == 1
    assert filter_keyword(titles, "straße", ["title"]).count() == 0
