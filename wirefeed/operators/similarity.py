"""Near-duplicate text detection with MinHash and locality-sensitive hashing.

Documents become sets of word shingles; a MinHash signature of ``bands *
rows`` values estimates Jaccard similarity, and documents that agree on all
``rows`` values of some band become candidate pairs (Broder 1997; Indyk and
Motwani 1998).  Every candidate is then verified with the exact Jaccard
similarity of its shingle sets, so no returned pair is below the threshold.

With 16 bands of 8 rows, a pair of similarity 0.9 becomes a candidate with
probability above 0.9998, one of similarity 0.5 with about 0.06 and one of
0.3 with about 0.001, so candidate volume stays close to the true
near-duplicate pairs.  Signatures are computed with native array
expressions; candidates come from an equi-join on (band, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefeed.functions.text import WHITESPACE_CLASS
from wirefeed.session import shared_dir

BANDS = 16
ROWS = 8


def words(text: Column) -> Column:
    """Lower-cased text split on white space, without empty strings."""
    return F.filter(F.split(F.lower(text), f"{WHITESPACE_CLASS}+", -1), lambda w: w != F.lit(""))


def shingles(w: Column, size: int = 3) -> Column:
    """The set of ``size`` consecutive words of a word array; shorter arrays give one shingle of all words.

    Pass the words as a column of an earlier projection: it is referenced
    several times here, so Catalyst keeps it computed once per row instead of
    inlining the split into the per-shingle lambda.
    """
    n = F.size(w)
    grams = F.transform(
        F.sequence(F.lit(1), n - F.lit(size - 1)),
        lambda i: F.array_join(F.slice(w, i, size), " "),
    )
    return F.array_distinct(F.when(n >= size, grams).otherwise(F.array(F.array_join(w, " "))))


def shingle_hashes(w: Column) -> Column:
    """64-bit hashes of the shingle set; set operations on them stand in for the strings."""
    return F.array_distinct(F.transform(shingles(w), lambda s: F.xxhash64(s)))


def band_bucket(hashes: Column, band: Column, rows: int) -> Column:
    """Bucket of one LSH band: a hash of the band's ``rows`` MinHash values.

    MinHash value ``i`` of band ``j`` is the least of ``xxhash64(j * rows + i, h)``
    over the document's shingle hashes ``h``.
    """
    mins = F.transform(
        F.sequence(F.lit(0), F.lit(rows - 1)),
        lambda i: F.array_min(F.transform(hashes, lambda h: F.xxhash64(band * F.lit(rows) + i, h))),
    )
    return F.xxhash64(band, mins)


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two sets held as arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicates(
    docs: DataFrame,
    key: str,
    text: str,
    threshold: float = 0.8,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Pairs ``(key_a < key_b)`` whose shingle sets have Jaccard similarity >= ``threshold``.

    ``similarity`` is the Jaccard value of the pair's shingle-hash sets, exact
    up to 64-bit hash collisions.  Documents with identical shingle sets are
    first collapsed to one representative, so a large group of copies costs
    one signature and no bucket work; its pairs (similarity 1.0) and its
    members' pairs with other texts are expanded only in the output.  The
    shingle hashes are computed once per text, below a ``posexplode`` over
    the band numbers, so each band row computes only its own ``rows`` MinHash
    values.
    """
    shared_dir(docs.sparkSession)
    tokens = docs.select(F.col(key).alias("_k"), words(F.col(text)).alias("_w"))
    sets = tokens.select("_k", F.array_sort(shingle_hashes(F.col("_w"))).alias("_h")).withColumn(
        "_hh", F.xxhash64("_h")
    )
    # One representative per distinct set; the partial aggregate collapses a
    # large group of copies map-side, and the join back is an equi-join that
    # adaptive execution splits if one set is very common.  The checkpoint
    # materialises (key, representative, set) once and cuts the lineage, so
    # the later steps do not recompute the input.
    # The join compares sets null-safely next to their (never null) hash:
    # a plain equality on the set would make Catalyst push an inferred
    # not-null test on it below the projection, recomputing the shingles.
    firsts = sets.groupBy("_hh", "_h").agg(F.min("_k").alias("_r")).select(
        F.col("_hh").alias("_fhh"), F.col("_h").alias("_fh"), "_r"
    )
    same = (F.col("_hh") == F.col("_fhh")) & F.col("_h").eqNullSafe(F.col("_fh"))
    keyed = sets.join(firsts, same).select("_k", "_r", "_h").checkpoint()
    members = keyed.select("_k", "_r")
    reps = keyed.where(F.col("_k") == F.col("_r"))

    reps = reps.select("_r", "_h")
    banded = reps.select("_r", "_h", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("_band"))
    buckets = banded.select("_r", "_band", band_bucket(F.col("_h"), F.col("_band"), rows).alias("_bucket"))
    a = buckets.alias("a")
    b = buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a._band") == F.col("b._band")) & (F.col("a._bucket") == F.col("b._bucket")))
        .where(F.col("a._r") < F.col("b._r"))
        .select(F.col("a._r").alias("rep_a"), F.col("b._r").alias("rep_b"))
        .distinct()
    )
    left = reps.select(F.col("_r").alias("rep_a"), F.col("_h").alias("_sa"))
    right = reps.select(F.col("_r").alias("rep_b"), F.col("_h").alias("_sb"))
    similar = (
        candidates.join(left, "rep_a")
        .join(right, "rep_b")
        .select("rep_a", "rep_b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    ma = members.select(F.col("_k").alias("_ka"), F.col("_r").alias("rep_a"))
    mb = members.select(F.col("_k").alias("_kb"), F.col("_r").alias("rep_b"))
    across = similar.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("_ka", "_kb").alias("key_a"), F.greatest("_ka", "_kb").alias("key_b"), "similarity"
    )
    copies = (
        ma.join(mb, F.col("rep_a") == F.col("rep_b"))
        .where(F.col("_ka") < F.col("_kb"))
        .select(F.col("_ka").alias("key_a"), F.col("_kb").alias("key_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(copies)
