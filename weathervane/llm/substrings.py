"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text, and a chunk ends at each word whose last bytes
have the smallest hash of some ten neighbouring words. Since only nearby bytes
decide, an insertion shifts the chunks after it without changing them, and a
copied passage is cut the same way wherever it stands. Chunks with a digest that occurs in
several documents are repeats, and runs of neighbouring repeats form passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, stored
from weathervane.llm.words import IS_SPACE, U64, mix, slices, split_words

#: Every so many neighbouring words hold a chunk's end.
WINDOW_WORDS = 10
#: The lowest bits of a gear hash depend on as many last bytes.
HASH_BITS = 12
#: Two copies of a passage may be cut differently in the first 12 bytes, which are
#: 6 words at most, and up to the first and from the last common end, which are 19
#: words at most. So this finds every passage of 50 words.
MIN_WORDS = 25
GEAR = mix(np.arange(1000, 1256))
GEAR[ord("A") : ord("Z") + 1] = GEAR[ord("a") : ord("z") + 1]
GEAR[IS_SPACE] = GEAR[ord(" ")]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: h = 2 * h + GEAR[byte], modulo 2 ** 64.

    A byte has left the hash after 64 steps, so six doublings of the summed
    stretch give the same as the rolling update.
    """
    hashes = GEAR[data]
    for step in (1, 2, 4, 8, 16, 32):
        hashes[step:] += hashes[:-step] << U64(step)
    return hashes


def window_minima(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words have the smallest value, the last one of equals, of some
    ``WINDOW_WORDS`` neighbouring words; text i owns words first[i]:first[i + 1]."""
    at = np.arange(len(values)) + np.repeat(np.arange(1, len(first)), np.diff(first))
    apart = np.zeros(len(values) + len(first), np.uint16)  # a zero around each text ends all windows
    apart[at] = values + U64(1)
    reach = np.ones(len(apart), np.uint8)
    before, after = np.ones((2, len(apart)), bool)
    for step in range(1, WINDOW_WORDS):
        before[:step] = after[-step:] = False
        before[step:] &= apart[:-step] >= apart[step:]
        after[:-step] &= apart[step:] > apart[:-step]
        reach += before
        reach += after
    return reach[at] >= WINDOW_WORDS


def chunks_of(texts: pa.Array) -> dict[str, np.ndarray]:
    """The chunks of all texts: text number, place in the text, first and end
    code point, words and digest."""
    words = split_words(texts)
    values = np.zeros(len(words.start), U64)
    for a, b, i, j in zip(words.offsets, words.offsets[1:], words.first, words.first[1:]):
        if j > i:
            values[i:j] = gear_hashes(words.data[a:b])[words.end[i:j] - 1 - a] % U64(2**HASH_BITS)
    ends = window_minima(values, words.first)
    ends[words.first[1:][np.diff(words.first) > 0] - 1] = True
    last = np.flatnonzero(ends)
    first = np.concatenate([[0], last[:-1] + 1])[: len(last)]
    text = np.searchsorted(words.first, first, side="right") - 1
    place = np.arange(len(words.start)) - np.repeat(first, last - first + 1)
    digest = np.add.reduceat(mix(words.hashes() + mix(place)), first) if len(first) else np.zeros(0, U64)
    digest = mix(digest)
    new = np.ones(len(first), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (text[1:] != text[:-1])
    # Equal neighbours, as of a word said a thousand times, are numbered: texts that say it
    # less often share only as many of them, and no digest has thousands of rows in one text.
    nth = np.arange(len(first)) - np.maximum.accumulate(np.where(new, np.arange(len(first)), 0))
    digest = np.where(nth > 0, mix(digest + mix(nth)), digest)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    before = points[words.offsets[:-1][text]]
    return {
        "text": text,
        "place": np.arange(len(first)) - np.searchsorted(text, text),
        "start": points[words.start[first]] - before,
        "end": points[words.end[last]] - before,
        "words": last - first + 1,
        "digest": digest.view(np.int64),
    }


def text_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every document; upper and lower case count as equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = chunks_of(part.column("text"))
            doc_id = part.column("doc_id").take(pa.array(found.pop("text")))
            yield pa.record_batch([doc_id, *(pa.array(v.astype(np.int64)) for v in found.values())], ["doc_id", *found])

    chosen = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, place long, start long, end long, words long, digest long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` whole-chunk words that other documents
    have too: doc_id, start, end (code points, end exclusive), n_words,
    first_doc_id (the smallest id that has a part of it) and ``kept``, true where
    this document is the first with these words.

    A passage whose chunks are partly new here and partly known from earlier
    documents has a row for each such stretch, so that every chunk is kept in its
    first document; the length of the whole passage counts.

    A null or empty text has no passages. Rows that share an id count as one
    document, rows without an id are left out, and so are other columns.
    """
    chunks = text_chunks(docs)
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    # Counted before the shuffle and stored, so that a chunk of very many documents is
    # spread over tasks: it is looked up by a broadcast or by a join that splits skewed keys.
    known = stored(chunks.groupBy("digest").agg(*ends).where("first < last").drop("last"), "repeated-chunks")
    repeats = chunks.join(known, "digest").withColumn("kept", F.col("first") == F.col("doc_id"))
    neighbours = lambda *keys: F.col("place") - F.dense_rank().over(Window.partitionBy(*keys).orderBy("place"))
    runs = repeats.withColumn("run", neighbours("doc_id")).withColumn("stretch", neighbours("doc_id", "kept"))
    stretches = runs.groupBy("doc_id", "run", "kept", "stretch").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("n_words"),
        F.min("first").alias("first_doc_id"),
    )
    whole = F.sum("n_words").over(Window.partitionBy("doc_id", "run"))
    return stretches.withColumn("run_words", whole).where(F.col("run_words") >= min_words).select(
        "doc_id", "start", "end", "n_words", "first_doc_id", "kept"
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with every repeated passage cut out but where its words come first.

    All rows and columns stay; a text that is nothing but repeats becomes empty.
    """
    cuts = stored(repeated_passages(docs, min_words).where("not kept"), "repeated-passages")
    spans = cuts.groupBy(F.col("doc_id").alias("cut_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(spans, F.col("row.doc_id") == F.col("cut_id"), "left")

    def step(state, cut):
        kept = F.substring(F.col("row.text"), state["at"] + 1, (cut["start"] - state["at"]).cast("int"))
        return F.struct(cut["end"].cast("int").alias("at"), F.concat(state["text"], kept).alias("text"))

    def finish(state):
        return F.concat(state["text"], F.substring(F.col("row.text"), state["at"] + 1, F.length("row.text")))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.aggregate("cuts", begin, step, finish))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeated passages of all ``documents``."""
    return repeated_passages(read_table(spark, source_dir, "documents"))
