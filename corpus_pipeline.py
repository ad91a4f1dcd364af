"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table of documents, and
returns documents with the same columns; the last returns the packed pieces.
``run`` writes each result as Parquet in the cluster's shared folder and reads
it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathervane.llm.contamination import clean_documents
from weathervane.llm.packing import packed_digest
from weathervane.llm.quality import good_documents
from weathervane.llm.secrets import masked_documents
from weathervane.llm.set_join import one_per_component
from weathervane.llm.tables import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules and compression bands."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that near-duplicate links connect."""
    return one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that hold no item of the ``benchmark`` table."""
    return clean_documents(docs, read_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces credentials in the texts and keeps every document."""
    return masked_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the token ids of the documents into sequences."""
    return packed_digest(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
