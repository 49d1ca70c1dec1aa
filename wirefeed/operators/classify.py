"""Country inference for articles whose code finds no name in the lookup.

A multinomial naive Bayes model (Spark ML) over hashed url-host tokens: an
outlet mostly publishes for one country.  Light smoothing makes the model
follow the majority country of a known outlet.  Training and scoring run as
Spark jobs; the fitted pipeline can be saved and reloaded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefeed.operators.sampling import uniform_hash

# Hashed feature space.  Naive Bayes keeps one dense vector of this size per
# class; codes are at most 26 * 26, so the model stays under about 90 MB.
NUM_FEATURES = 1 << 14


def article_tokens(url: Column) -> Column:
    """Feature tokens of an article: its url host, which identifies the outlet.

    Outlets publish for one country far more often than not, while title,
    summary and author words were found to add noise rather than signal.
    """
    host = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)
    return F.array(F.concat(F.lit("h:"), F.lower(host)))


def country_pipeline(label: str = "label_code") -> Pipeline:
    indexer = StringIndexer(inputCol=label, outputCol="label", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    nb = NaiveBayes(modelType="multinomial", smoothing=0.01, featuresCol="features", labelCol="label")
    return Pipeline(stages=[indexer, tf, nb])


def fit_country_model(train: DataFrame) -> PipelineModel:
    """Fit on rows with ``tokens`` and ``label_code``."""
    return country_pipeline().fit(train)


def predict_country(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_code`` and ``confidence`` (the posterior of that code)."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    out = to_code.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A reproducible (train, held-out) split by a hash of the key."""
    u = uniform_hash(key, seed)
    return df.where(u >= F.lit(fraction)), df.where(u < F.lit(fraction))


def accuracy(predicted: DataFrame, label: str = "label_code") -> DataFrame:
    """One row: held-out rows and the share predicted exactly."""
    return predicted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_code") == F.col(label)).cast("double")).alias("accuracy"),
    )
