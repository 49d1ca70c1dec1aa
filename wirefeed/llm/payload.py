"""Small helpers for the Arrow batches that Spark hands to Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed.session import delete_own, freeing_shuffles, new_run_dir


class Workspace:
    """Tables that one run of an operator writes to the shared folder.

    A written table can be read again after a lost executor, and lets Spark
    split the skewed partitions of a join with it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder = spark, new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        with freeing_shuffles(self._spark):
            df.write.parquet(f"{self._folder}/{name}")
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            delete_own(self._spark, f"{self._folder}/{name}")


def pack(**arrays: pa.Array) -> bytes:
    """Named arrays of any lengths as one compressed Arrow stream."""
    lists = []
    for values in arrays.values():
        values = values if isinstance(values, pa.Array) else pa.array(values)
        lists.append(pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), values))
    batch = pa.RecordBatch.from_arrays(lists, names=list(arrays))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> dict[str, pa.Array]:
    """The arrays of :func:`pack` by name."""
    batch = pa.ipc.open_stream(payload).read_next_batch()
    return {name: batch.column(i).flatten() for i, name in enumerate(batch.schema.names)}


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shuffle_width(spark: SparkSession) -> int:
    """Partitions for work that is heavy for its bytes, which adaptive coalescing would crowd together."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_texts(docs: DataFrame, *others: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the named other columns and ``text``, with null texts as empty ones."""
    return docs.select(key, *others, F.coalesce(F.col(text), F.lit("")).alias(text))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` together, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[-1].column(key)[-1].as_py() != batch.column(key)[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(low, high - low)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
