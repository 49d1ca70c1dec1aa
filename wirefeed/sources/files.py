"""File readers.  Paths may be files, folders, globs or any Hadoop URI.

Declared-schema readers are the default for production jobs: inference costs
an extra pass over the input and yields no columns at all for an empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirefeed.sinks.files import JSON_LINES, LOSSLESS_CSV


def scan_json_infer(
    spark: SparkSession, path: str, multi_line: bool = True, whole_elements: bool = False, **opts
) -> DataFrame:
    """Read JSON with an inferred schema; a top-level array gives one row per element.

    Field names come out sorted.  A missing path raises.  Spark reads a file with
    ``multi_line`` in one task.  Large arrays are read in many with
    ``whole_elements``, which says that no element goes over the end of a line;
    one that does comes out as a corrupt record.
    """
    if whole_elements:
        # Each line becomes an array of its own, without the comma or bracket at either end.
        inside = F.regexp_replace("value", r"^\s*[\[,]?\s*|\s*[,\]]?\s*$", "")
        arrays = spark.read.text(path).select(inside.alias("value")).where("value != ''").select(F.concat(F.lit("["), "value", F.lit("]")))
        return spark.read.options(**opts).json(arrays.rdd.map(lambda row: row[0]))
    return spark.read.options(multiLine=str(multi_line).lower(), **opts).json(path)


def scan_json_schema(spark: SparkSession, path: str, schema: T.StructType | str, **opts) -> DataFrame:
    """Read JSON Lines with a declared schema; partition columns come from folder names."""
    return spark.read.schema(schema).options(**{**JSON_LINES, **opts}).json(path)


def scan_csv_infer(spark: SparkSession, path: str, **opts) -> DataFrame:
    """Read CSV with a header line and type inference; quoted commas stay in their field."""
    options = {"header": "true", "inferSchema": "true", "quote": '"', "escape": '"', "multiLine": "true", **opts}
    return spark.read.options(**options).csv(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: T.StructType | str, **opts) -> DataFrame:
    """Read CSV with a declared schema (lossless options by default)."""
    return spark.read.schema(schema).options(**{**LOSSLESS_CSV, **opts}).csv(path)


def scan_parquet(spark: SparkSession, path: str, **opts) -> DataFrame:
    """Read Parquet."""
    return spark.read.options(**opts).parquet(path)


def scan_evolved(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read Parquet folders whose columns grew over time as one table.

    Schemas are merged, so a column absent from older folders reads as NULL
    there.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_landing_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the landing store (JSON Lines partitioned by ``batch``) with a declared schema.

    ``batch`` comes back from the folder names with its declared type, and
    columns keep the declared order; an empty store gives no rows but every
    column.
    """
    return scan_json_schema(spark, path, schema).select(*schema.fieldNames())
