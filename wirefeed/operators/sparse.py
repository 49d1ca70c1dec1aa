"""Joins and selections of a large table by keys that few of its rows have."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, of which it sets one; about one in eight other rows meets a set bit.
KEY_BITS = 8

#: At most so many words of 64 bits are broadcast, some 10 MB. With more keys, more rows without a match are moved.
MAX_WORDS = 1 << 18

#: The same for rows that are only selected, so that one in thirty others stays, up to 8 MB for every task.
VALUE_BITS, MAX_VALUE_WORDS = 32, 1 << 20


def _set_bits(keys: Column, words: int) -> tuple[Column, Column]:
    """The word and the bit in it that a key's hash stands for."""
    return F.pmod(F.shiftright(keys, 6), F.lit(words)), keys.bitwiseAND(F.lit(63)).cast("int")


def _bits_by_word(few: DataFrame, word: Column, bit: Column) -> DataFrame:
    bits = few.select(word.alias("_few_word"), bit.alias("_few_bit"))
    return bits.groupBy("_few_word").agg(F.bit_or(F.expr("shiftleft(1L, _few_bit)")).alias("_few_bits"))


def select_few(rows: DataFrame, few: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` has a value of ``few``, and a small part of the others.

    No row is moved: a value that very many rows share does not bring them
    together in one task, as it would in a join.  ``few`` has the column with
    the same type, and is read more than once.
    """
    words = min(MAX_VALUE_WORDS, few.count() * VALUE_BITS // 64 + 1)
    word, bit = _set_bits(F.xxhash64(column), words)
    found = _bits_by_word(few, word, bit).toArrow()
    bits = np.zeros(words, np.int64)
    bits[found["_few_word"].to_numpy()] = found["_few_bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def possible(word: pa.Array, bit: pa.Array) -> pa.Array:
        return pa.array(shared.value[word.to_numpy()] >> bit.to_numpy() & 1 == 1)

    return rows.where(possible(word, bit))


def join_few(rows: DataFrame, few: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows.join(few, on, how)``, moving only those of ``rows`` that may have a match.

    The keys of ``few`` set bits at their hashes, and every task gets the bits.
    Rows whose bit is not set have no match, so they stay where they are.
    ``how`` is inner, left_semi, left or left_anti.  Both tables are read more
    than once and should be stored.
    """
    if how not in ("inner", "left_semi", "left", "left_anti"):
        raise ValueError(f"unsupported join: {how}")
    words = min(MAX_WORDS, few.count() * KEY_BITS // 64 + 1)
    # Equal numbers of different types have different hashes.
    keys = F.xxhash64(*[F.col(c).cast(few.schema[c].dataType) for c in on])
    word, bit = _set_bits(keys, words)
    marked = rows.join(F.broadcast(_bits_by_word(few, word, bit)), word == F.col("_few_word"), "left")
    possible = F.coalesce(F.getbit("_few_bits", bit), F.lit(0)) == 1
    joined = marked.where(possible).select(*rows.columns).join(few, list(on), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(marked.where(~possible).select(*rows.columns), allowMissingColumns=True)
