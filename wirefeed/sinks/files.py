"""File sinks: Parquet, CSV, JSON Lines, the landing store, snapshots and
partitioned exports.  Every sink writes straight to the target URI from the
executors; nothing passes through the driver."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# CSV options that make a write-then-read round trip lossless: quoted empty
# strings, an explicit NULL marker, no trimming, quotes escaped by doubling.
# The marker holds control characters, so that no text of an article equals it.
LOSSLESS_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\x01NULL\x02",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# JSON options for exact round trips of zone-free timestamps and NULLs.
JSON_LINES = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

_MODES = {"append", "overwrite", "error", "errorifexists", "ignore"}


def _mode(mode: str) -> str:
    m = mode.lower()
    if m not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    return m


def sink_parquet(df: DataFrame, path: str, mode: str = "error", **opts) -> None:
    """Write Parquet; by default fails when ``path`` exists."""
    df.write.mode(_mode(mode)).options(**opts).parquet(path)


def sink_csv(df: DataFrame, path: str, mode: str = "error", **opts) -> None:
    """Write headerless CSV that reads back losslessly with :data:`LOSSLESS_CSV`."""
    df.write.mode(_mode(mode)).options(**{**LOSSLESS_CSV, "emptyValue": '""', **opts}).csv(path)


def sink_json(df: DataFrame, path: str, mode: str = "error", **opts) -> None:
    """Write JSON Lines with NULL fields written as ``null``."""
    df.write.mode(_mode(mode)).options(**{**JSON_LINES, **opts}).json(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", **opts
) -> None:
    """Write partitioned output; a rerun replaces only the partitions it writes.

    Uses dynamic partition overwrite: folders of partitions absent from
    ``df`` stay untouched.  A ``rebalance`` hint clusters rows by the
    partition columns so each task writes few files, while adaptive execution
    splits a partition value that holds a large share of the rows over
    several tasks instead of one.
    """
    options = {"partitionOverwriteMode": "dynamic", **(JSON_LINES if fmt == "json" else {}), **opts}
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .options(**options)
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def sink_landing(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store crawl batches in the landing store: JSON Lines partitioned by ``batch``.

    ``append`` adds files and never rewrites existing batches; ``overwrite``
    replaces only the batches present in ``df``.  Modes are matched ignoring
    case; any other mode raises.
    """
    m = mode.lower()
    if m == "append":
        df.write.mode("append").options(**JSON_LINES).partitionBy("batch").json(path)
    elif m == "overwrite":
        write_partitioned(df, path, ["batch"], fmt="json")
    else:
        raise ValueError("landing store mode must be append or overwrite")


def snapshot_folder(root: str, prefix: str, run_time: dt.datetime) -> str:
    """``<root>/<prefix>_<yyMMdd_HHmmss>``."""
    return f"{root.rstrip('/')}/{prefix}_{run_time.strftime('%y%m%d_%H%M%S')}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def sink_snapshot(
    df: DataFrame,
    root: str,
    run_time: dt.datetime,
    prefix: str = "news_data",
    formats: Sequence[str] = ("csv", "parquet"),
    single_file: bool = False,
) -> str:
    """Export one timestamped snapshot with a sub-folder per format.

    The rows are computed once: Parquet is written first and the other
    formats are written from that Parquet copy (without Parquet among the
    formats, ``df`` is persisted instead).  Everything is written beside the
    snapshot folder, which takes its name only when complete, so a run that
    fails leaves nothing in the way of the next.  An existing snapshot folder is
    an error; other snapshots under ``root`` are left alone.  ``single_file``
    coalesces each format to one file, which puts the last stage on one task:
    opt in only for small exports.  Returns the snapshot folder.
    """
    spark = df.sparkSession
    folder = snapshot_folder(root, prefix, run_time)
    writers = {"csv": sink_csv, "parquet": sink_parquet, "json": sink_json}
    unknown = set(formats) - set(writers)
    if unknown:
        raise ValueError(f"unknown snapshot formats {sorted(unknown)}")
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot folder {folder} already exists")
    written_to = f"{root.rstrip('/')}/_{uuid.uuid4().hex}"

    def shaped(frame: DataFrame) -> DataFrame:
        return frame.coalesce(1) if single_file else frame

    if "parquet" in formats:
        sink_parquet(shaped(df), f"{written_to}/parquet")
        written = spark.read.schema(df.schema).parquet(f"{written_to}/parquet")
        for fmt in formats:
            if fmt != "parquet":
                writers[fmt](shaped(written), f"{written_to}/{fmt}")
    else:
        cached = df.persist()
        try:
            for fmt in formats:
                writers[fmt](shaped(cached), f"{written_to}/{fmt}")
        finally:
            cached.unpersist()
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (written_to, folder))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not name the snapshot folder {folder}")
    return folder
