"""Pack documents into fixed-length training sequences with a controlled source mixture.

Documents wait in one queue per source.  In every round each queue earns credit
in proportion to its share of the mixture, the tokens of one sequence in all.  A
queue serves its next document whole as soon as it has any credit; what the
document costs beyond that is a debt that the queue carries into later rounds.
So every sequence follows the mixture up to about one document a queue, and
documents are cut only where a sequence ends.  Those longer than a sequence are
served in parts of that length.

When a document's turn comes depends only on its queue's credit per round and on
the tokens before it there.  All partitions therefore work out the turns at the
same time, and sums over stretches of rounds give the places.

Only numbers take part in this.  The tokens themselves are moved once, to the
places found for them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import whole_texts
from wirefeed.llm.words import EncodedWords, added_tokens, share_ranks
from wirefeed.session import new_run_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

#: Sources with a queue of their own where no mixture names any; the others share as many queues, by hash.
OWN_QUEUES = 64

#: Parts of a shared queue that are put in order separately.
QUEUE_SLOTS = 4096

#: Rounds whose documents are put in order together.
ROUNDS = 1024

#: Parts of a token in which credit is counted.
_CREDIT = 1024


def _tokenize(ranks, added: dict[str, int]):
    """Encode texts, in parts of at most one sequence; ``at`` is where a part starts in its source's tokens of this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, task, used = EncodedWords(ranks.value), TaskContext.get().partitionId(), {}
        end, number = np.array([END_OF_DOCUMENT], "<u4").tobytes(), task << 33
        for batch in batches:
            rows = []
            for key, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = encoded.with_added(text.as_py(), added) + end
                for start in range(0, len(own), 4 * SEQUENCE_TOKENS):
                    part = own[start : start + 4 * SEQUENCE_TOKENS]
                    at = used.get(source, 0)
                    used[source] = at + len(part) // 4
                    # Half the bytes of a vocabulary of up to 65,536 tokens are zero; zstd removes them.
                    rows.append((number, key, source, task, at, start // 4, len(part) // 4, len(own) // 4, pa.compress(part, codec="zstd", asbytes=True)))
                    number += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=list(_PARTS))

    return run


_PARTS = {
    "part": "long", "doc_id": "long", "source": "string", "task": "long", "at": "long", "start": "long", "length": "long", "doc_tokens": "long",
    "packed": "binary",
}
_TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t] for t in _PARTS.values()]


def _in_order(parts: DataFrame, shares: np.ndarray) -> DataFrame:
    """``parts`` with ``place``, the tokens packed before each; ``shares`` are those of the queues."""
    credit = np.maximum(1, np.round(shares / max(1, shares.sum()) * SEQUENCE_TOKENS * _CREDIT)).astype(np.int64)
    turns = parts.withColumn("_earned", F.array(*[F.lit(int(c)).cast("long") for c in credit])[F.col("queue")])
    turns = turns.withColumn("_round", F.expr(f"first * {_CREDIT} div _earned"))
    turns = turns.withColumn("_within", F.expr(f"first * {_CREDIT} % _earned / _earned")).withColumn("_stretch", F.expr(f"_round div {ROUNDS}"))
    before = (Window.unboundedPreceding, -1)
    stretches = turns.groupBy(F.col("_stretch").alias("_some")).agg(F.sum("length").alias("_held"))
    # One row for the tokens of thousands of sequences.
    earlier = F.sum("_held").over(Window.orderBy("_some").rowsBetween(*before))
    stretches = stretches.select("_some", F.coalesce(earlier, F.lit(0)).alias("_before"))
    own = F.sum("length").over(Window.partitionBy("_stretch").orderBy("_round", "_within", "queue", "first").rowsBetween(*before))
    placed = turns.withColumn("_own", F.coalesce(own, F.lit(0))).join(stretches, F.col("_stretch") == F.col("_some"))
    return placed.withColumn("place", F.col("_before") + F.col("_own"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut parts where a sequence ends."""
    for batch in batches:
        rows: list[tuple] = []
        for key, start, length, count, place, packed in zip(*(c.to_pylist() for c in batch.columns)):
            ids = pa.decompress(packed, decompressed_size=4 * length, codec="zstd", asbytes=True)
            first = min(length, SEQUENCE_TOKENS - place % SEQUENCE_TOKENS)
            for a, b in ((0, first), (first, length)):
                if a < b:
                    rows.append((key, start + a, b - a, count, *divmod(place + a, SEQUENCE_TOKENS), ids[4 * a : 4 * b]))
        if rows:
            *numbers, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in numbers), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )


def _interleaved(documents: DataFrame) -> DataFrame:
    """Documents of shared queues with ``first``, their place in the queue.

    Each source is spread evenly over its whole queue, from a start that its
    name decides, so every stretch of the queue holds the sources in proportion.
    """
    begin = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    share = F.pmod((F.col("_before") + F.col("at")) / F.col("_total") + begin, F.lit(1.0))
    documents = documents.withColumn("_share", share).withColumn("_slot", F.floor(F.col("_share") * QUEUE_SLOTS))
    earlier = Window.partitionBy("_queue").orderBy("_in_queue").rowsBetween(Window.unboundedPreceding, -1)
    slots = documents.groupBy(F.col("queue").alias("_queue"), F.col("_slot").alias("_in_queue")).agg(F.sum("length").alias("_held"))
    slots = slots.select("_queue", "_in_queue", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_slot_before"))
    in_slot = Window.partitionBy("queue", "_slot").orderBy("_share", "source", "task", "at").rowsBetween(Window.unboundedPreceding, -1)
    documents = documents.withColumn("_in_slot", F.coalesce(F.sum("length").over(in_slot), F.lit(0)))
    placed = documents.join(slots, (F.col("queue") == F.col("_queue")) & (F.col("_slot") == F.col("_in_queue")))
    return placed.withColumn("first", F.col("_slot_before") + F.col("_in_slot"))


def pack_documents(docs: DataFrame, mixture: Mapping[str, float] | None = None, folder: str | None = None) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``SEQUENCE_TOKENS`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens`` (with the closing id 1), ``sequence_id``,
    ``offset`` (in the sequence, without gaps) and ``ids`` (little-endian
    32-bit).  Only the last sequence can be short of tokens.

    ``mixture`` gives relative token shares by source; sources that it leaves
    out, and all sources when it is None, weigh what they hold.  When a queue
    runs dry the others fill its place.  A null text is empty (one closing id),
    null sources form a source of their own, and repeated rows are packed as
    often as they occur.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing-tokens")
    # Written once: every later step sees the same tasks and places, also after a retry.
    whole_texts(docs, F.col("source").cast("string").alias("source")).mapInArrow(
        _tokenize(share_ranks(spark, folder), added_tokens(folder)),
        ", ".join(f"{name} {kind}" for name, kind in _PARTS.items()),
    ).write.parquet(path)
    tokens = spark.read.parquet(path)
    packed, tokens = tokens.select(F.col("part").alias("_part"), "packed"), tokens.drop("packed")

    held = tokens.groupBy("task", "source").agg(F.sum("length").alias("held"))
    named = sorted(mixture or ())
    largest = held.where(F.col("source").isNotNull()).groupBy("source").agg(F.sum("held").alias("held"))
    if not named:
        named = [r.source for r in largest.orderBy(F.desc("held"), "source").limit(OWN_QUEUES).collect()]
    queue = F.pmod(F.xxhash64("source"), F.lit(OWN_QUEUES)) + len(named)
    if named:
        own = F.array_position(F.array(*map(F.lit, named)), F.col("source"))
        queue = F.when(own > 0, own - 1).otherwise(queue)
    held = held.withColumn("queue", queue.cast("int"))

    totals = np.zeros(len(named) + OWN_QUEUES, np.int64)
    for row in held.groupBy("queue").agg(F.sum("held").alias("held")).collect():  # one row per queue
        totals[row.queue] = row.held
    shares = totals.astype(float)
    if mixture:
        weights = np.array([float(mixture[s]) for s in named])
        shares[: len(named)] = weights / weights.sum() * max(1, totals[: len(named)].sum())

    of_source = Window.partitionBy("queue", "source")
    earlier_tasks = of_source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        F.col("task").alias("_task"), F.col("source").alias("_source"), "queue",
        F.coalesce(F.sum("held").over(earlier_tasks), F.lit(0)).alias("_before"), F.sum("held").over(of_source).alias("_total"),
    )

    def started(starts: DataFrame) -> DataFrame:
        return tokens.join(starts, (F.col("task") == F.col("_task")) & F.col("source").eqNullSafe(F.col("_source")))

    columns = ["part", "doc_id", "queue", "first", "start", "length", "doc_tokens"]
    placed = started(starts.where(F.col("queue") < len(named))).withColumn("first", F.col("_before") + F.col("at")).select(columns)
    if totals[len(named) :].any():
        placed = placed.unionByName(_interleaved(started(starts.where(F.col("queue") >= len(named)))).select(columns))
    ordered = _in_order(placed, shares).join(packed, F.col("part") == F.col("_part"))
    ordered = ordered.select("doc_id", "start", "length", "doc_tokens", "place", "packed")
    return ordered.mapInArrow(
        _cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every stored document lies, with a checksum of its ids."""
    return pack_documents(catalog.read_table(spark, root, "documents"), folder=folder).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
