"""Whiten embeddings by the covariance of their distinct quantised vectors.

Equal vectors are grouped first, so each distinct vector is read, multiplied and
whitened once however often it occurs; its copies count by a weight.  The
covariance is a sum of small matrix products, one per batch of vectors, centred
before they are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace
from wirefeed.llm.vectors import usable

#: Components to keep, and steps per unit when vectors are quantised.
COMPONENTS, STEPS = 4, 256


@dataclass
class Whitening:
    """The mean of the vectors, unit eigenvectors in columns and their eigenvalues, largest first."""

    total: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums.astype(float) / max(self.total, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _add_up(rows: DataFrame) -> list[np.ndarray]:
    """The sums of ``(i, values)`` over all rows, by ``i``, added up by Spark."""
    summed = rows.select("i", F.posexplode("values").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    found: dict[int, list] = {}
    for row in sorted(summed.collect()):  # one number per entry of the covariance
        found.setdefault(row.i, []).append(row.x)
    return [np.array(found[i]) for i in sorted(found)]


def weighted_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The sum of the weights and the exact weighted sum of whole ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            weights = batch.column("weight").to_numpy()
            values = [int(weights.sum()), *(weights @ _matrix(batch.column("x"))).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([values], pa.list_(pa.int64()))], names=["i", "values"])

    found = _add_up(vectors.select("x", "weight").mapInArrow(run, "i long, values array<long>"))
    return (int(found[0][0]), found[0][1:]) if found else (0, np.zeros(0, np.int64))


def centred_covariance(vectors: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    """The weighted covariance of a list column around ``mean``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in filter(len, batches):
            centred = _matrix(batch.column(column)) - mean
            products += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(mean))), pa.array(products.tolist(), pa.list_(pa.float64()))], names=["i", "values"]
        )

    return np.array(_add_up(vectors.select(column, "weight").mapInArrow(run, "i long, values array<double>"))) / total


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to ``(x, weight)``: whole vectors of one length and how much each counts.

    Directions along which the vectors don't differ, beyond rounding, are left
    out, so there may be fewer components than asked for, or none.
    """
    total, sums = weighted_sums(vectors)
    if not total:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    covariance = centred_covariance(vectors, "x", sums / total, total)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    kept = values > np.trace(covariance) * len(sums) * 1e-14
    return Whitening(total, sums, directions[:, kept], values[kept], values[kept] / np.trace(covariance))


def _whiten(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = _matrix(batch.column("x"))
            apart = model.total * x - model.sums
            deviation = (apart * apart).sum(axis=1)
            # Where the exact sum doesn't fit into 64 bits it is null.
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            whitened = pa.array(model.apply(x).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("weight"), pa.array(deviation, mask=~fits), whitened],
                names=["x", "weight", "deviation", "whitened"],
            )

    return run


def quantised(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vectors`` with ``x``, their entries times ``steps`` rounded down.

    Rows whose vector is null or empty or holds null or non-finite entries are
    dropped; so are vectors of another length than most have (of equally common
    lengths the greatest counts).
    """
    good = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    lengths = good.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).head(1)
    length = common[0].length if common else 0
    return good.where(F.size("embedding") == length).withColumn(
        "x", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long"))
    )


def whiten_embeddings(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = False) -> tuple[DataFrame, Whitening, float]:
    """Whiten all usable vectors along their first principal components.

    Returns the rows ``(vec_id, x, deviation, whitened)``, the fitted model and the
    largest difference between the covariance of the whitened vectors and the
    identity.  With ``count_copies`` a distinct vector counts as often as it
    occurs, else once.  See :func:`quantised` for the rows left out; repeated
    rows and null ids are kept.
    """
    tables = Workspace(vectors.sparkSession, "whitening")
    rows = tables.store(quantised(vectors).select("vec_id", "x"), "rows")
    weight = F.count(F.lit(1)) if count_copies else F.max(F.lit(1))
    distinct = tables.store(rows.groupBy("x").agg(weight.cast("long").alias("weight")), "distinct")
    model = fit(distinct, components)
    if not len(model.variances):
        empty = rows.where("false").withColumn("deviation", F.lit(0).cast("long"))
        return empty.withColumn("whitened", F.array().cast("array<double>")), model, 0.0
    whitened = tables.store(distinct.mapInArrow(_whiten(model), "x array<long>, weight long, deviation long, whitened array<double>"), "whitened")
    # Their mean is zero only up to rounding.
    means = whitened.select(F.posexplode("whitened").alias("j", "c"), "weight").groupBy("j").agg(F.sum(F.col("c") * F.col("weight")).alias("c"))
    mean = np.array([r.c for r in sorted(means.collect())]) / model.total
    error = np.abs(centred_covariance(whitened, "whitened", mean, model.total) - np.eye(len(mean))).max()
    return rows.join(whitened.drop("weight"), "x"), model, float(error)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened components of every stored embedding, one row each."""
    rows, model, error = whiten_embeddings(catalog.read_table(spark, root, "embeddings"))
    shares = F.array(*[F.lit(float(s)) for s in model.shares]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.total).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
