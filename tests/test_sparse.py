"""Joins with few keys give what plain joins give and leave most rows in place."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wirefeed.operators import sparse


@pytest.mark.parametrize("words", [1, 1 << 18])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_join_equals_plain_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(sparse, "MAX_WORDS", words)
    rows = spark.range(600).select(
        F.when(F.col("id") % 50 > 0, F.col("id") % 200).cast("int").alias("k"), (F.col("id") % 3).alias("part"), F.col("id").alias("payload")
    )
    few = spark.createDataFrame([(k, k % 3, f"v{k}") for k in (-1, 3, 7, 7, 50, 199)] + [(None, 0, "none")], "k long, part long, v string")
    for keys in (few, few.limit(0)):
        found = sparse.join_few(rows, keys, ["k", "part"], how)
        expected = rows.join(keys, ["k", "part"], how)
        assert found.columns == expected.columns
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))


def test_rows_without_a_match_are_not_moved(spark, scratch):
    spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(f"{scratch}/rows")
    rows, few = spark.read.parquet(f"{scratch}/rows"), spark.range(0, 100_000, 100)
    tasks = rows.rdd.getNumPartitions()
    places = sparse.join_few(rows, few, ["id"], "left_anti").groupBy(F.spark_partition_id().alias("task")).count().orderBy("task").collect()
    assert sum(p["count"] for p in places) == 99_000
    assert sum(p["count"] for p in places[-tasks:]) > 80_000


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_selected_rows_stay_in_place(spark, scratch, monkeypatch, words):
    monkeypatch.setattr(sparse, "MAX_VALUE_WORDS", words)
    # Half of all rows share one value, which a join would bring together in one task.
    rows = spark.range(0, 40_000, 1, 4).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).cast("long").alias("k"))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows").withColumn("task", F.spark_partition_id())
    few = spark.createDataFrame([(7,), (11,), (-5,)], "k long")
    found = sparse.select_few(rows, few, "k")
    assert found.columns == rows.columns
    assert found.where(F.col("task") != F.spark_partition_id()).count() == 0
    assert found.where("k IN (7, 11)").count() == 20_002
    assert found.count() < 22_000
    assert sparse.select_few(rows, few.limit(0), "k").count() == 0
