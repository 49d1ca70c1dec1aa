"""What jobs leave on the executors' disks."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from wirefeed.llm.payload import Workspace
from wirefeed.operators.components import component_labels


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_steps_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, configured = shuffle_files(spark), spark.conf.get(setting, None)
    numbers = spark.range(3000)
    counted = Workspace(spark, "test-shuffles").store(numbers.groupBy(F.col("id") % 7).count(), "counts")
    labels = component_labels(numbers.select(F.col("id").alias("src"), (F.col("id") % 10).alias("dst")))
    until = time.monotonic() + 3  # files are deleted in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(setting, None) == configured
    assert counted.count() == 7
    assert labels.count() == 3000
    assert labels.select("component").distinct().count() == 10
