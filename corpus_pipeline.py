"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirefeed import catalog
from wirefeed.llm.minhash import drop_near_duplicates
from wirefeed.llm.packing import pack_documents
from wirefeed.llm.payload import Workspace
from wirefeed.llm.pii import mask_personal_data
from wirefeed.llm.quality import keep_good_documents
from wirefeed.llm.repeats import drop_repeats
from wirefeed.session import passing_run_dirs


#: Passages of over 50 words are removed where they repeat, besides those of 400 bytes and more.
PASSAGE_WORDS = 51


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return keep_good_documents(docs, catalog.read_table(spark, tables, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the long passages that they share."""
    return drop_repeats(docs, words=PASSAGE_WORDS)


def mask_private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with personal data masked."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents in fixed-length sequences that follow the mixture of sources."""
    return pack_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents.

    Each result is written before the next stage reads it, and deleted after that.
    What a stage wrote for itself goes with its end.
    """
    workspace = Workspace(spark, "corpus-pipeline")
    docs = catalog.read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with passing_run_dirs(spark):
            docs = workspace.store(stage(spark, docs, tables), f"stage-{number}")
        if number:
            workspace.drop(f"stage-{number - 1}")
    return docs
