"""Streaming sources over stored files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wirefeed.catalog import table_path
from wirefeed.sinks.files import JSON_LINES

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Streams made and started within list their files in a few tasks per core.

    By default Spark lists every folder, and every new file, in a task of its
    own, which for thousands of small files takes longer than to read them.
    """
    before = spark.conf.get(_LISTING_TASKS, None)
    spark.conf.set(_LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LISTING_TASKS)
        else:
            spark.conf.set(_LISTING_TASKS, before)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files that appear in ``folder``, read with a declared schema.

    ``file_glob`` restricts the stream to matching file names (for example one
    table of a folder of tables); ``max_files_per_trigger`` splits a backlog
    into several micro-batches.  Each file is read exactly once per checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if fmt == "json":
        reader = reader.options(**JSON_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(folder)


def table_stream(
    spark: SparkSession, root: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the files of one stored table in a folder of tables.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from the tables folder, restricted
    to that file name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, root, schema, file_glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)
