"""Benchmark items that occur inside documents, found with Spark's own functions.

A document holds an item when it contains at least three quarters of the item's
distinct five-word shingles, wherever they stand in it. Items are short and
documents may be long, so signatures of whole documents would drown an item.
Instead each item is represented by its smallest shingle hashes (a bottom-k
MinHash sketch), and every shingle of every document is looked up among them.

Items are partitioned by size and k follows from the partition: so many hashes
that an item with enough shingles in a document has at least one of its sketch
there. The sketches are a fraction of the items' shingles and no holding pair is
missed; what they propose is verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, stored

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 75
SIZE_STEP = 8


def words_of(text: Column) -> Column:
    """Lower-case words between spaces and control characters; none for null."""
    trimmed = F.btrim(F.lower(text.cast("string")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _windows(words: Column, of: Column) -> Column:
    last = F.size(words) - SHINGLE_WORDS
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: of(i))


def shingle_hashes(words: Column) -> Column:
    """A hash for each run of five words, in order, with repeats."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def combined(all_hashes: Column) -> Column:
        return _windows(all_hashes, lambda i: F.xxhash64(*[F.get(all_hashes, i + k) for k in range(SHINGLE_WORDS)]))

    return F.flatten(F.transform(F.array(hashes), combined))


def shingle_texts(words: Column) -> Column:
    """The distinct runs of five words as texts."""

    def joined(all_words: Column) -> Column:
        return _windows(all_words, lambda i: F.array_join(F.slice(all_words, i + 1, SHINGLE_WORDS), " "))

    return F.array_distinct(F.flatten(F.transform(F.array(words), joined)))


def item_sketches(items: DataFrame, percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """The sketch of each item as rows of (item_id, hash).

    In the partition of items with up to n shingles, an item may lack
    n * (100 - percent) / 100 of them, so one hash more is kept.
    """
    hashes = items.select("item_id", F.explode(F.array_distinct(shingle_hashes(words_of(F.col("text"))))).alias("hash"))
    item = Window.partitionBy("item_id")
    band_end = F.ceil(F.count("*").over(item) / SIZE_STEP) * SIZE_STEP
    keep = F.floor(band_end * (100 - percent) / 100) + 1
    place = F.row_number().over(item.orderBy("hash"))
    return hashes.distinct().select("item_id", "hash", place.alias("place"), keep.alias("keep")).where(
        "place <= keep"
    ).select("item_id", "hash")


def contained_items(docs: DataFrame, items: DataFrame, percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """Pairs of a document and an item it holds: doc_id, item_id, the item's
    distinct shingles and how many of them the document has.

    Items of fewer than five words have no shingle and are never reported; nor
    are null texts. Rows that share an id count as one document or item; rows
    without an id are left out. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text")
    sketches = stored(item_sketches(items, percent), "item-sketches")
    probes = docs.select("doc_id", F.explode(shingle_hashes(words_of(F.col("text")))).alias("hash"))
    proposed = stored(probes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "proposed-leaks")

    own = items.select("item_id", F.explode(shingle_texts(words_of(F.col("text")))).alias("shingle")).distinct()
    sizes = own.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    suspects = docs.join(proposed.select("doc_id").distinct(), "doc_id", "left_semi")
    found = suspects.select("doc_id", F.explode(shingle_texts(words_of(F.col("text")))).alias("shingle")).join(own, "shingle")
    shared = found.groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n_shared"))
    return (
        shared.join(proposed, ["doc_id", "item_id"], "left_semi")
        .join(sizes, "item_id")
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .select("doc_id", "item_id", "n_shingles", "n_shared")
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, as they came."""
    held = stored(contained_items(docs, items).select(F.col("doc_id").alias("held_id")).distinct(), "held-documents")
    return docs.join(held, docs["doc_id"] == held["held_id"], "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ``benchmark`` item found in any row of ``documents``."""
    return contained_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
