"""Documents packed into fixed-length token sequences.

Documents are tokenized and cut into pieces that fit a sequence. The pieces are
packed by their length histogram alone: from the longest length down, pieces go
to the shortest packs that still have room, and what is tracked is how many
packs share a pattern of lengths. Each piece then finds its place by its rank
among the pieces of its length, so the work on the driver depends on the
sequence length and never on the number of documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, stored
from weathervane.llm.tokens import encoder, vocabulary_dir
from weathervane.llm.words import slices

CAPACITY = 1024
END_OF_TEXT = 0
RANK_BLOCK_ROWS = 100_000


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids, closed by id 0, in pieces of at most ``capacity``.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens (ids of the whole document) and ids (little-endian unsigned
    32-bit). A null text counts as empty and gives the closing id alone; repeated
    rows are separate documents; other columns are ignored.
    """
    folder = vocabulary_dir(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder, special=True)
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                for at in range(0, len(ids), capacity):
                    piece = ids[at : at + capacity]
                    rows.append((doc_id, at, len(piece), len(ids), piece.tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(docs.doc_id.cast("long"), docs.text.cast("string")).mapInArrow(run, schema)


def pack_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Packs a length histogram; returns (number of packs, {length: pieces in each}).

    Each step uses up a length or all packs of one pattern, so the number of
    patterns depends on the lengths there are, not on how many pieces have them.
    """
    open_packs: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            shortest = min((f for f, packs in open_packs.items() if packs and f + length <= capacity), default=None)
            if shortest is None:  # new packs, each with as many pieces of this length as fit
                each = min(left, capacity // length)
                packs = left // each
                open_packs[each * length].append((packs, {length: each}))
                left -= packs * each
                continue
            packs, pattern = open_packs[shortest].pop()
            taken = min(left, packs)
            if packs > taken:
                open_packs[shortest].append((packs - taken, pattern))
            open_packs[shortest + length].append((taken, pattern | {length: pattern.get(length, 0) + 1}))
            left -= taken
    return [pack for packs in open_packs.values() for pack in packs]


def pattern_places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of (length, first rank, end rank,
    first sequence, pieces in each sequence, offset of the first)."""
    places, used, sequence = [], defaultdict(int), 0
    for packs, pattern in patterns:
        offset = 0
        for length, each in pattern.items():
            first = used[length]
            used[length] += packs * each
            places.append((length, first, used[length], sequence, each, offset))
            offset += length * each
        sequence += packs
    return places


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to a stored table of pieces.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``) and keeps its
    other columns. Every piece gets exactly one place, places never overlap and
    each sequence is filled from offset 0 without gaps. No rows give no rows.
    """
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    columns = "place_length long, first long, end long, sequence long, each long, at long"
    places = spark.createDataFrame(pattern_places(pack_patterns(counts, capacity)), columns)
    blocks = sum(counts.values()) // RANK_BLOCK_ROWS + 1
    dealt = pieces.select(
        F.struct(*pieces.columns).alias("piece"),
        "length",
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)).alias("block"),
    )
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    inside = F.row_number().over(Window.partitionBy("length", "block").orderBy("piece")) - 1
    ranked = dealt.withColumn("inside", inside).join(earlier, ["length", "block"])
    rank = F.col("inside") + F.col("earlier")
    found = ranked.withColumn("rank", rank).join(
        F.broadcast(places),
        (F.col("length") == F.col("place_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")),
    )
    nth = F.col("rank") - F.col("first")
    return found.select(
        "piece.*",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of ``documents`` packed into sequences of 1024 token ids."""
    return packed_digest(read_table(spark, source_dir, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """The packed pieces of documents, with a checksum in place of their ids."""
    pieces = token_pieces(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(stored(pieces, "token-pieces"))
