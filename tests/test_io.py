"""Sinks and readers: lossless round trips, write modes, snapshots and partition pruning.

Article values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import bag
from wirefeed.plans import landing, orders
from wirefeed.plans.exports import export_partitioned, read_partitioned
from wirefeed.schemas import CURATED, LANDED
from wirefeed.sinks.files import sink_csv, sink_json, sink_landing, sink_parquet, sink_snapshot
from wirefeed.sinks.versions import committed_versions, read_latest, write_version
from wirefeed.sources.files import read_landing_store, scan_csv_schema, scan_evolved, scan_json_schema

ODD = [
    ("", 1, None, " xa ", 'He said "hi", then left.\r\nNext line\\n', "ÉTÉ  SS", "https://a/1", "Not Given"),
    ("a,b", 2, dt.datetime(2025, 3, 9, 2, 30, 0, 123456), "not given", "", "  edge  ", "\\N?", "Ålands, The"),
    (None, 3, dt.datetime(2025, 1, 1), "xb", "line1\nline2", "T", "u", "Beta"),
]


@pytest.fixture()
def odd_rows(spark):
    return spark.createDataFrame(ODD, CURATED)


def test_csv_round_trip_is_lossless(spark, odd_rows, scratch):
    sink_csv(odd_rows, f"{scratch}/csv")
    back = scan_csv_schema(spark, f"{scratch}/csv", CURATED)
    assert bag(back.collect()) == bag(odd_rows.collect())


def test_json_round_trip_keeps_nulls(spark, odd_rows, scratch):
    sink_json(odd_rows, f"{scratch}/json")
    text = "".join(open(os.path.join(f"{scratch}/json", f)).read() for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    assert '"authors":null' in text and '"publish_time":null' in text
    back = scan_json_schema(spark, f"{scratch}/json", CURATED)
    assert bag(back.collect()) == bag(odd_rows.collect())


def test_default_mode_refuses_existing_path(spark, odd_rows, scratch):
    sink_parquet(odd_rows, f"{scratch}/p")
    with pytest.raises(Exception):
        sink_parquet(odd_rows, f"{scratch}/p")
    sink_parquet(odd_rows, f"{scratch}/p", mode="append")
    assert spark.read.parquet(f"{scratch}/p").count() == 2 * len(ODD)
    with pytest.raises(ValueError):
        sink_parquet(odd_rows, f"{scratch}/p", mode="upsert")


def test_snapshot_layout_and_existing_folder(spark, odd_rows, scratch):
    run = dt.datetime(2025, 8, 24, 21, 2, 26)
    folder = sink_snapshot(odd_rows, scratch, run)
    assert folder.endswith("news_data_250824_210226")
    assert sorted(os.listdir(folder)) == ["csv", "parquet"]
    assert bag(scan_csv_schema(spark, f"{folder}/csv", CURATED).collect()) == bag(odd_rows.collect())
    with pytest.raises(FileExistsError):
        sink_snapshot(odd_rows, scratch, run)
    sink_snapshot(odd_rows, scratch, run + dt.timedelta(seconds=1))
    assert len([d for d in os.listdir(scratch) if d.startswith("news_data_")]) == 2


def test_partitioned_rerun_replaces_only_its_partitions(spark, odd_rows, scratch):
    path = f"{scratch}/export"
    d1, d2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    export_partitioned(odd_rows, path, d1)
    export_partitioned(odd_rows, path, d2)
    export_partitioned(odd_rows.where("id <> 3"), path, d2)
    assert read_partitioned(spark, path, date_from=d1, date_to=d1).count() == 3
    # The rerun replaced partitions it wrote; the xb partition of d2 was not written again.
    assert read_partitioned(spark, path, date_from=d2, date_to=d2).count() == 3
    sliced = read_partitioned(spark, path, ["not given"], d2, d2)
    assert [r["id"] for r in sliced.collect()] == [2]
    assert sliced.schema["date_extract"].dataType.simpleString() == "date"
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "not given" in plan
    assert read_partitioned(spark, path, [], d1, d2).count() == 0


def test_landing_store_append_and_empty_read(spark, scratch):
    rows = [(1, "t", "u", "s", "xa", ["a"], None, 1, dt.datetime(2025, 1, 1)), (2, "t", "u", "s", "xa", [], "x", 2, dt.datetime(2025, 1, 2))]
    df = spark.createDataFrame(rows, LANDED)
    sink_landing(df, f"{scratch}/store")
    sink_landing(df.where("batch = 2"), f"{scratch}/store", mode="APPEND")
    back = read_landing_store(spark, f"{scratch}/store", LANDED)
    assert back.count() == 3 and back.schema == LANDED
    with pytest.raises(ValueError):
        sink_landing(df, f"{scratch}/store", mode="merge")
    os.makedirs(f"{scratch}/empty")
    empty = read_landing_store(spark, f"{scratch}/empty", LANDED)
    assert empty.count() == 0 and empty.columns == [f.name for f in LANDED.fields]


def test_evolved_read(spark, scratch):
    old = spark.createDataFrame([(1, "a")], "id bigint, x string")
    new = spark.createDataFrame([(2, "b", 5)], "id bigint, x string, y int")
    old.write.parquet(f"{scratch}/v1")
    new.write.parquet(f"{scratch}/v2")
    got = sorted(tuple(r) for r in scan_evolved(spark, [f"{scratch}/v1", f"{scratch}/v2"]).collect())
    assert got == [(1, "a", None), (2, "b", 5)]


def test_versions_are_atomic_and_replayable(spark, scratch):
    table = f"{scratch}/t"
    a = spark.range(3)
    assert write_version(a, table) == 1
    assert write_version(a.where("id > 0"), table) == 2
    assert write_version(a.where("id > 1"), table, version=2) == 2  # committed: left as it is
    os.makedirs(f"{scratch}/t/v=0000000009")  # a version without a commit marker is invisible
    assert committed_versions(spark, table) == [1, 2]
    assert read_latest(spark, table).count() == 2


def test_missing_path_is_an_error(spark, scratch):
    from wirefeed.sources.files import scan_json_infer

    with pytest.raises(Exception):
        scan_json_infer(spark, f"{scratch}/missing").collect()


def test_arrays_with_whole_elements_on_a_line(spark, scratch):
    from wirefeed.sources.files import scan_json_infer

    os.makedirs(f"{scratch}/arrays")
    for name, text in {
        "a": '[{"a": [1], "b": "x]"},\n {"a": [], "b": ","}, {"a": null, "b": "["}\n]\n', "b": '[\n{"a": [2, 3]}\n,{"b": "y"}]', "c": "[]",
    }.items():
        with open(f"{scratch}/arrays/{name}.json", "w") as f:
            f.write(text)
    found, plain = (scan_json_infer(spark, f"{scratch}/arrays", whole_elements=w) for w in (True, False))
    assert found.schema == plain.schema
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    assert found.count() == 5


def test_values_that_formats_confuse(spark, scratch):
    import datetime as dt

    from wirefeed.plans.exports import export_partitioned, read_partitioned
    from wirefeed.schemas import CURATED
    from wirefeed.sinks.files import LOSSLESS_CSV, sink_csv
    from wirefeed.sources.files import scan_csv_schema

    texts = ["\\N", "", None, "NULL", "\\", '"', " x "]
    rows = [(t, i, None, code, t, t, t, t) for i, (t, code) in enumerate(zip(texts, ["", "us", "", "fr", "", "us", "de"]))]
    df = spark.createDataFrame(rows, CURATED)
    sink_csv(df, f"{scratch}/csv")
    assert sorted(scan_csv_schema(spark, f"{scratch}/csv", CURATED, **LOSSLESS_CSV).collect(), key=lambda r: r.id) == df.orderBy("id").collect()
    day = dt.date(2025, 1, 2)
    export_partitioned(df, f"{scratch}/parts", day)
    assert {r.id for r in read_partitioned(spark, f"{scratch}/parts", countries=["", "fr"]).collect()} == {0, 2, 3, 4}
    assert {r.source_country for r in read_partitioned(spark, f"{scratch}/parts").collect()} == {"", "us", "fr", "de"}


def test_times_end_where_the_text_ends(spark):
    from pyspark.sql import functions as F

    from wirefeed.functions.times import cast_publish_time, parse_publish_time

    df = spark.createDataFrame([("2025-01-02 03:04:05\n", "2025-01-02T03:04:05\n")], "a string, b string")
    assert df.select(parse_publish_time(F.col("a")), cast_publish_time(F.col("b"))).first() == (None, None)


def test_deep_pages_number_every_row_once(spark):
    from pyspark.sql import functions as F

    from wirefeed.operators.search import numbered, sort_key

    rows = spark.range(600_000, numPartitions=9).select("id", (F.xxhash64("id") % 1000).alias("publish_time"), F.repeat(F.lit("x"), 40).alias("title"))
    got = numbered(rows, sort_key("publish_time")).agg(F.count_distinct("position"), F.min("position"), F.max("position"), F.max("title")).first()
    assert tuple(got)[:3] == (600_000, 0, 599_999)


def test_jobs_keep_earlier_results_of_their_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        compacted = landing.compact_landing_store(spark, root, f"{scratch}/compacted")
        bad = orders.validate_change_events(spark, root, f"{scratch}/quarantine")
        taken = orders.incremental_extract_orders(spark, root, target=f"{scratch}/extract")
    for table in ("compacted", "quarantine", "extract/rows", "extract/mark"):
        assert committed_versions(spark, f"{scratch}/{table}") == [1, 2]
    assert compacted.count() == spark.read.parquet(f"{root}/landed_articles.parquet").distinct().count()
    assert bad.count() == read_latest(spark, f"{scratch}/quarantine").count()
    assert taken.count() == read_latest(spark, f"{scratch}/extract/rows").count() > 0
    assert orders.read_mark(spark, f"{scratch}/extract/mark") == orders.DEFAULT_UNTIL
