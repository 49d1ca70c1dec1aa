"""Session-level helpers: where jobs put intermediate and output folders.

Jobs that must write (exports, replicas, checkpoints) place their folders under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only when the
setting is absent and Spark runs in local mode does the library pick a private
temporary folder, so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Run folders made inside the innermost ``passing_run_dirs`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing_run_dirs", default=None)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir``.  When it is unset the session must be
    local; a private temporary folder is then created and registered as the
    checkpoint folder so ``DataFrame.checkpoint()`` works too.
    """
    base = _configured_checkpoint_dir(spark)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its output"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wirefeed-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    folder = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if (passing := _passing.get()) is not None:
        passing.append(folder)
    return folder


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_run_dir` gave out in this run, or one inside it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_run_dirs(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that :func:`new_run_dir` gives out inside the block when it ends.

    Results that read them must be written elsewhere by then.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in made:
            delete_own(spark, folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs inside the block as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and a job of many
    short steps fills the disk long before.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, before)
