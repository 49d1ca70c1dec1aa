"""Select good documents by importance resampling.

Two bags of hashed n-grams are counted: one over documents labelled good (the
target) and one over the whole corpus.  A document's weight is how much more
likely the target model makes it than the corpus model.  Adding Gumbel noise to
the logarithms and keeping the ``k`` largest draws ``k`` documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import whole_texts
from wirefeed.llm.suffixes import powers_of
from wirefeed.session import new_run_dir

BUCKETS = 10_000

#: At most so many labelled documents form the target model and set the cut.
LABELLED_ROWS = 20_000

_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _kinds() -> np.ndarray:
    """For each code point: 0 for white space, 1 for letters, digits and the underscore, 2 for symbols."""
    characters = map(chr, range(0x110000))
    return np.fromiter((0 if c.isspace() else 1 if c.isalnum() or c == "_" else 2 for c in characters), np.uint8, 0x110000)


def token_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the runs of letters and of symbols, in order.

    Hashes of all prefixes give that of any run, so no token is looked at on its own.
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    edges = np.r_[0, np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, len(codes)]
    tokens = np.flatnonzero(kinds[edges[:-1]])
    first, last = edges[tokens], edges[tokens + 1]
    powers, inverse = powers_of(_BASE, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    found = (sums[last] - sums[first]) * inverse[first]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _ngrams(text: str) -> np.ndarray:
    """Buckets of all single tokens and pairs of neighbours of a text.

    All pairs of equal tokens count as one pair, so stuttering text is known by any word.
    """
    own = token_hashes(text)
    pairs = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)
    pairs[own[:-1] == own[1:]] = 0
    return (np.r_[own, pairs] % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket of all rows and of the target's rows, once per task."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for target, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.bincount(_ngrams(text.as_py()), minlength=BUCKETS)
            counts[0] += own
            if target:
                counts[1] += own
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Per bucket, the logarithm of its probability in the target over that in all of ``docs``."""
    good = _some(labels.where("quality = 1")).select(F.col("doc_id").alias("_good")).distinct()
    marked = whole_texts(docs).join(F.broadcast(good), F.col("doc_id") == F.col("_good"), "left")
    counted = marked.select(F.col("_good").isNotNull().alias("target"), "text").mapInArrow(_count, "bucket long, raw long, target long")
    counts = np.ones((2, BUCKETS))
    for row in counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        counts[:, row.bucket] += (row.raw, row.target)
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def _some(labels: DataFrame) -> DataFrame:
    """At most ``LABELLED_ROWS`` labelled rows, always the same ones."""
    return labels.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)


def with_importance(docs: DataFrame, ratios: np.ndarray, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``doc_id``, ``log_ratio``, ``importance`` and the columns ``keep`` as ``doc``, for every row.

    The importance is the log ratio plus Gumbel noise drawn from the id, or from
    the text where there is no id.  A null text is empty and has a log ratio of
    0; repeated rows get the same importance.
    """

    @F.arrow_udf("double")
    def log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([float(ratios[_ngrams(t.as_py() or "")].sum()) for t in texts], pa.float64())

    named = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.lit("gumbel"))).otherwise(F.xxhash64("text", F.lit("gumbel")))
    uniform = (F.pmod(named, F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    scored = docs.select(
        F.struct(*keep).alias("doc"), "doc_id", uniform.alias("uniform"), log_ratio.asNondeterministic()("text").alias("log_ratio")
    )
    return scored.select("doc", "doc_id", "log_ratio", (F.col("log_ratio") - F.log(-F.log("uniform"))).alias("importance"))


def _kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting ever finer ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if k < 1:
        return float("inf")
    while low < high:
        width = (high - low) / 1024
        if low + width == low:
            break
        inside = values.where(F.col(column).between(low, high))
        bins = inside.groupBy(F.least(F.lit(1023), F.floor((F.col(column) - low) / width)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for row in sorted(bins.collect(), key=lambda r: -r.low):  # at most 1024 rows
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
    return low


def _cut(scores: DataFrame, labels: DataFrame) -> float:
    """The log ratio that best tells good labelled documents from bad ones; without bad ones nothing is cut."""
    sample = _some(labels.where("quality IS NOT NULL")).select(F.col("doc_id").alias("_labelled"), "quality")
    rows = scores.join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled")).select("log_ratio", "quality").toPandas()
    rows = rows.sort_values("log_ratio", kind="stable")
    good = rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return -float("inf")
    # Errors if everything from row i on is kept: good rows before it, bad rows from it on.
    wrong = np.r_[0, np.cumsum(good)] / good.sum() + (len(good) - good.sum() - np.r_[0, np.cumsum(~good)]) / (~good).sum()
    best = int(np.argmin(wrong))
    edges = np.r_[-np.inf, rows["log_ratio"].to_numpy(), np.inf]
    return float((edges[best] + edges[best + 1]) / 2)


def importance_resampling(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, np.ndarray, float]:
    """Scores of all documents, the bucket ratios and the least importance that is kept.

    ``k`` is the number of documents above the log ratio that parts good from
    bad labelled ones.  Documents of equal importance are kept or rejected
    together.  The scores are stored.
    """
    ratios = log_ratios(docs, labels)
    path = new_run_dir(docs.sparkSession, "importance")
    with_importance(docs, ratios).write.parquet(path)
    scores = docs.sparkSession.read.parquet(path)
    above = scores.where(F.col("log_ratio") > F.lit(_cut(scores, labels))).count()
    return scores, ratios, _kth_largest(scores, "importance", above)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` drawn by importance resampling, with their columns unchanged.

    Repeated rows are kept or rejected together, and so are ties; null and empty
    texts are judged like a text of no weight.  Without labels nothing is cut.
    """
    _, ratios, least = importance_resampling(docs, labels)
    # Scored anew: keeping whole rows beside their scores would store the corpus once more.
    return with_importance(docs, ratios, docs.columns).where(F.col("importance") >= F.lit(least)).select("doc.*")


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Log ratio, importance and selection of every stored document."""
    scores, _, least = importance_resampling(*(catalog.read_table(spark, root, t) for t in ("documents", "labels")))
    return scores.select("doc_id", "log_ratio", "importance", (F.col("importance") >= F.lit(least)).alias("kept"))
