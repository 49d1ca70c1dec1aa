"""Reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 53


def uniform_hash(key: str, seed: int):
    """A value in [0, 1) derived from ``key`` and ``seed`` by xxHash64."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_UNIT)) / F.lit(float(_UNIT))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "id") -> DataFrame:
    """Take each row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so the same seed and input
    give the same sample whatever the partitioning, and every group (country,
    batch, ...) is sampled at the same rate without a shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_hash(key, seed) < F.lit(fraction))
