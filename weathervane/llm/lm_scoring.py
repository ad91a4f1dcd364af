"""Cross-entropy difference between a target and a background language model.

Two bigram models over token ids share one vocabulary, which covers every text. The
background model counts every document, the target model the documents of a chosen
kind; background counts are scaled to the target's number of tokens, so that both
models are smoothed alike. The counts are a table that grows with the corpus. A
document's score is the mean difference of its per-token losses: the lower, the more
it reads like the target.

Tasks score documents with the most frequent bigrams at hand, as many as fit a fixed
bound. Where the corpus has more, the rare rest is looked up by a join, which no
frequent bigram can then unbalance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, stored, within_bound
from weathervane.llm.tokens import SPECIAL_TOKENS, encoder, vocabulary_dir
from weathervane.llm.words import slices

PRIOR_TOKENS = 50.0
START = SPECIAL_TOKENS["<|endoftext|>"]
#: Bigrams that every task holds; 12 bytes each.
HELD_BIGRAMS = 4_000_000


def bigrams(texts: pa.Array, encode: Callable[[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The bigram that ends at each token, as 65536 times the id before it (at a
    text's start the end-of-text id) plus its own id, and the number of its text."""
    ids = [encode(t or "") for t in texts.to_pylist()]
    sizes = np.array([len(i) for i in ids], np.int64)
    own = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)
    before = np.roll(own, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return before << 16 | own, np.repeat(np.arange(len(sizes)), sizes)


def bigram_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts of each bigram in all documents and in those with ``is_target``."""
    folder = vocabulary_dir(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for part in slices(batches, "text"):
            codes, text = bigrams(part.column("text"), encode)
            target = part.column("is_target").to_numpy(zero_copy_only=False)[text]
            code, place = np.unique(codes, return_inverse=True)
            counts = [np.bincount(p, minlength=len(code)).astype(np.int64) for p in (place, place[target])]
            yield pa.record_batch([pa.array(code), *map(pa.array, counts)], ["code", "n", "n_target"])

    found = docs.select("text", "is_target").mapInArrow(run, "code long, n long, n_target long")
    return found.groupBy("code").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def bigram_losses(counts: DataFrame) -> DataFrame:
    """Negative log probabilities of each bigram's token after the one before it in
    both models, smoothed towards the single-token frequencies: code, n, target_loss
    and background_loss."""
    counts = counts.select("*", F.expr("code & 65535").alias("token"), F.expr("code >> 16").alias("before"))
    sums = lambda name: [F.sum("n").alias(f"{name}_n"), F.sum("n_target").alias(f"{name}_target")]
    tokens = stored(counts.groupBy("token").agg(*sums("token")), "token-counts")
    size, n, n_target = tokens.select(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("token_n", "token_target")]).first()
    scale, total = n_target / max(1, n), float(max(1, n_target + size))

    def loss(pair: Column, token: Column, before: Column) -> Column:
        return -F.log((pair + PRIOR_TOKENS * (token + 1) / total) / (before + PRIOR_TOKENS))

    scaled = lambda name: F.col(name) * F.lit(scale)
    return counts.join(tokens, "token").join(counts.groupBy("before").agg(*sums("before")), "before").select(
        "code",
        "n",
        loss(F.col("n_target"), F.col("token_target"), F.col("before_target")).cast("float").alias("target_loss"),
        loss(scaled("n"), scaled("token_n"), scaled("before_n")).cast("float").alias("background_loss"),
    )


def frequency_bound(losses: DataFrame, most: int) -> int:
    """The lowest power of two such that at most ``most`` bigrams are as frequent."""
    octave = F.floor(F.log2("n")).cast("int").alias("octave")
    lowest, total = 62, 0
    for r in sorted(losses.groupBy(octave).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        lowest = r.octave
    return 1 << lowest


def scored_documents(docs: DataFrame, is_target: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, target_loss and background_loss (nats a token)
    and their difference.

    ``is_target`` names a boolean column; null counts as false. A null or empty text
    has null losses. Without any target document the target model is uniform. Repeated
    rows are scored one by one. Other columns are ignored.
    """
    folder, spark = vocabulary_dir(tokenizer_dir), docs.sparkSession
    target = F.coalesce(docs[is_target], F.lit(False)).alias("is_target")
    docs = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text.cast("string").alias("text"), target)
    losses = stored(bigram_losses(stored(bigram_counts(docs, folder), "bigram-counts")), "bigram-losses")
    bound = frequency_bound(losses, HELD_BIGRAMS)
    held = losses.where(F.col("n") >= bound).select("code", "target_loss", "background_loss").toArrow()
    order = np.argsort(held.column("code").to_numpy())
    columns = [held.column(c).to_numpy()[order] for c in held.column_names]
    shared = spark.sparkContext.broadcast([columns[0].astype(np.uint32), *columns[1:]])

    def looked_up(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = shared.value[0]
        if not len(known):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(known, codes.astype(np.uint32)), len(known) - 1)
        return at, known[at] == codes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for part in slices(batches, "text"):
            codes, text = bigrams(part.column("text"), encode)
            at, found = looked_up(codes)
            sums = [np.bincount(text[found], loss[at[found]], part.num_rows).astype(np.float64) for loss in shared.value[1:]]
            n = np.bincount(text, minlength=part.num_rows)
            yield pa.record_batch([part.column("doc_id"), part.column("key"), *map(pa.array, (n, *sums))], names)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for part in slices(batches, "text"):
            codes, text = bigrams(part.column("text"), encode)
            rare = ~looked_up(codes)[1]
            yield pa.record_batch([part.column("key").take(pa.array(text[rare])), pa.array(codes[rare])], ["key", "code"])

    names = ["doc_id", "key", "n_tokens", "target_sum", "background_sum"]
    # Copies of a text share a key; of the rare bigrams only one of them is looked up.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    scored = texts.mapInArrow(score, "doc_id long, key long, n_tokens long, target_sum double, background_sum double")
    if bound > 1:
        rare = texts.select("key", "text").dropDuplicates(["key"]).mapInArrow(rest, "key long, code long")
        rare = rare.join(losses.where(F.col("n") < bound), "code").groupBy("key")
        rare = rare.agg(F.sum("target_loss").alias("target_rest"), F.sum("background_loss").alias("background_rest"))
        scored = scored.join(rare, "key", "left")
    else:
        scored = scored.withColumns({"target_rest": F.lit(0.0), "background_rest": F.lit(0.0)})
    mean = lambda name: F.when(F.col("n_tokens") > 0, (F.col(f"{name}_sum") + F.coalesce(f"{name}_rest", F.lit(0.0))) / F.col("n_tokens"))
    scored = scored.select("doc_id", "n_tokens", mean("target").alias("target_loss"), mean("background").alias("background_loss"))
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def document_lm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all ``documents``; those that ``labels`` marks as good are the target."""
    labels, docs = read_table(spark, source_dir, "labels"), read_table(spark, source_dir, "documents")
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    docs = docs.select("doc_id", "text").join(within_bound(good), F.col("doc_id") == F.col("good_id"), "left")
    return scored_documents(docs.withColumn("is_target", F.col("good_id").isNotNull()), "is_target")
