"""Versioned Parquet tables: every write is a new complete version folder.

A table folder holds ``v=<number>`` sub-folders.  A version is visible once
Spark's commit has written its ``_SUCCESS`` marker, so readers see the old or
the new version, never a mix, and a job never overwrites the folder it reads.
Versions may be named after a streaming micro-batch id, which makes a replayed
micro-batch rewrite the same version instead of adding another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed versions of ``table``, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:010d}"


def bind_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Tie a streamed table to the checkpoint whose micro-batches number its versions.

    Under another checkpoint the numbers would start again, and new input would
    pass for versions that exist already; that is refused.
    """
    fs, marker = _fs(spark, f"{table.rstrip('/')}/checkpoint.txt")
    if fs.exists(marker):
        bound = spark.read.text(str(marker)).first()[0]
        if bound != checkpoint:
            raise ValueError(f"table {table} is written under checkpoint {bound}, not {checkpoint}")
        return
    stream = fs.create(marker)
    stream.write(bytearray(checkpoint.encode()))
    stream.close()


def stream_checkpoint(spark: SparkSession, table: str, checkpoint: str | None) -> str:
    """The checkpoint of a streamed table: next to it unless given; see :func:`bind_checkpoint`."""
    checkpoint = checkpoint or f"{table.rstrip('/')}_checkpoint"
    bind_checkpoint(spark, table, checkpoint)
    return checkpoint


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Read the newest committed version of ``table``."""
    version = latest_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"table {table} has no committed version")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(table, version))


def write_version(
    df: DataFrame, table: str, version: int | None = None, partition_by: Sequence[str] = ()
) -> int:
    """Write ``df`` as a complete new version and return its number.

    Without ``version`` the next number is taken.  A committed version is
    never rewritten: writing an explicitly named version that is already
    committed does nothing, which makes a replayed micro-batch harmless.  A
    version folder without a commit marker is what a failed attempt left
    behind, and is written again.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, table)
        version = 1 if current is None else current + 1
    elif version in committed_versions(spark, table):
        return version
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(version_path(table, version))
    return version


def read_increments(spark: SparkSession, table: str, schema) -> DataFrame:
    """All committed folders of a table in which each version holds only the rows it adds."""
    paths = [version_path(table, v) for v in committed_versions(spark, table)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
