"""Word phrases that occur together far more often than their parts suggest.

Candidates are found in the two passes of partitioned mining. The documents are dealt
into a fixed number of shards by a hash of their id. A phrase that reaches the support
in the whole corpus reaches at least an equal share of it in one shard or more, so each
shard is mined completely at the lowered support, and the phrases of all shards are
united. A second pass counts these candidates, as text, in all documents.

A shard is as large as the corpus demands and no task holds it: its phrases travel as
32-bit hashes in sorted runs, dealt out by further bits of the hash, and each group of
hashes is mined alone. The united candidates become a bit set of fixed size. It only
spares the second pass most phrases; whatever it lets through by chance is counted
exactly like the rest and then fails the support.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, stored
from weathervane.llm.words import BASE, Words, mix, slices, split_words

SUPPORT = 30
LONGEST = 4
TOP = 2000
#: A shard's number takes the two highest bits of its hashes.
SHARDS = 4
#: A longer phrase with this percentage of a phrase's count takes its place.
COVER_PERCENT = 80
SCORE_SCALE = 2_000_000
#: Bytes of text whose phrases one group of hashes holds, about 3 million phrases.
GROUP_BYTES = 8 << 20
FILTER_BITS = 28
TOP_PARTS = 64
U64 = np.uint64
SPACE = pa.scalar(" ", pa.large_string())
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IS_BETWEEN = IS_BREAK.copy()
IS_BETWEEN[[0x20, 0x09]] = True


def pieces(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, the text of each, and the number of its piece."""
    words = split_words(texts, IS_BETWEEN)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    return words, text, np.cumsum(IS_BREAK[words.data], dtype=np.int64)[words.start] + text


def phrase_hashes(word: np.ndarray, piece: np.ndarray, size: int, lang: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase of ``size`` words within a piece begins, and its hash."""
    at = np.flatnonzero(piece[: max(0, len(piece) - size + 1)] == piece[size - 1 :])
    total = lang[at] + U64(size)
    for k in range(size):
        total = total * U64(BASE) + word[at + k]
    return at, mix(total)


def _bits(code: np.ndarray) -> list[np.ndarray]:
    """The two places of a phrase in the bit set."""
    code = mix(code)
    return [(code & U64((1 << FILTER_BITS) - 1)).astype(np.int64), (code >> U64(64 - FILTER_BITS)).astype(np.int64)]


def _code(hashes: np.ndarray, groups: int) -> np.ndarray:
    """The bits of a hash that its group and its place there keep."""
    return hashes & U64(groups * (1 << 32) - 1)


def _shard_phrases(groups: int, share: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, text, piece = pieces(part.column("text"))
            word = words.hashes()
            lang, shard = (part.column(name).to_numpy().view(U64)[text] for name in ("lang_hash", "shard"))
            found = []
            for size in range(2, LONGEST + 1):
                at, hashes = phrase_hashes(word, piece, size, lang)
                found.append(shard[at] << U64(62) | _code(hashes, groups))
            codes = np.concatenate(found)
            codes.sort()
            # More copies than the lowered support tell nothing new.
            codes = codes[np.concatenate([np.ones(min(share, len(codes)), bool), codes[share:] != codes[:-share]])]
            group, places = codes >> U64(32), codes.astype(np.uint32)
            cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(codes)), bool), group[1:] != group[:-1]]))
            runs = [places[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(codes)])]
            yield pa.record_batch([pa.array(group[cuts].view(np.int64)), pa.array(runs, pa.binary())], ["part", "places"])

    return run


def _frequent(share: int) -> Callable:
    """The bits of the hashes that reach the lowered support in one group of a shard."""

    def run(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        places = np.concatenate([np.frombuffer(run.as_py(), np.uint32) for run in runs.column("places")])
        places.sort()
        starts = places[: max(0, len(places) - share + 1)]
        often = np.unique(starts[starts == places[share - 1 :]]).astype(U64)
        group = U64(key[0].as_py() & ((1 << 30) - 1))
        bits = np.unique(np.concatenate(_bits(group << U64(32) | often)))
        return pa.table({"word": bits >> 6, "bits": np.left_shift(1, bits & 63)})

    return run


def candidate_filter(docs: DataFrame, support: int, groups: int) -> np.ndarray:
    """The bit set of all phrases that reach their share of the support in a shard."""
    share = -(-support // SHARDS)
    mined = docs.mapInArrow(_shard_phrases(groups, share), "part long, places binary").groupBy("part")
    bits = mined.applyInArrow(_frequent(share), "word long, bits long")
    # At most one row for each 64 bits of the set, however large the corpus is.
    rows = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return out


def _candidate_counts(shared: Broadcast, groups: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = shared.value
        for part in slices(batches, "text"):
            words, text, piece = pieces(part.column("text"))
            word, lang, spelled = words.hashes(), part.column("lang_hash").to_numpy().view(U64)[text], _spelled(words)
            names = part.column("lang").dictionary_encode()
            name = names.indices.to_numpy()[text]
            for size in range(1, LONGEST + 1):
                if size == 1:
                    at, phrase = np.arange(len(word)), spelled
                else:
                    at, hashes = phrase_hashes(word, piece, size, lang)
                    a, b = _bits(_code(hashes, groups))
                    at = at[(chosen[a >> 6] >> (a & 63)) & (chosen[b >> 6] >> (b & 63)) & 1 == 1]
                    phrase = pc.binary_join_element_wise(*[spelled.take(pa.array(at + k)) for k in range(size)], SPACE)
                counted = pa.table([name[at], phrase], ["name", "phrase"]).group_by(["name", "phrase"], use_threads=False)
                counted = counted.aggregate([([], "count_all")]).combine_chunks()
                langs = names.dictionary.take(counted.column("name").combine_chunks())
                columns = [langs, counted.column("phrase"), pa.array(np.full(len(counted), size, np.int32)), counted.column("count_all")]
                yield from pa.table(columns, COUNTS.names).cast(COUNTS).to_batches()

    return run


def _spelled(words: Words) -> pa.Array:
    """The words as text, A-Z in lower case."""
    inside = ~IS_BETWEEN[words.data]
    kept = words.data[inside]
    kept = np.where((kept >= ord("A")) & (kept <= ord("Z")), kept + 32, kept).astype(np.uint8)
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(ends), pa.py_buffer(kept))


def phrase_counts(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """Exact counts (lang, phrase, size, n) of every word and of every phrase of 2 to
    4 words that occurs ``support`` times or more in its language."""
    spark = docs.sparkSession
    lang = F.coalesce(docs.lang.cast("string"), F.lit("und"))
    shard = F.pmod(F.xxhash64(docs.doc_id), F.lit(SHARDS))
    docs = docs.select(docs.text.cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), shard.alias("shard"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = 1 << min(30, (size // (GROUP_BYTES * SHARDS)).bit_length())
    chosen = spark.sparkContext.broadcast(candidate_filter(docs.select("text", "lang_hash", "shard"), support, groups))
    found = docs.select("text", "lang", "lang_hash").mapInArrow(_candidate_counts(chosen, groups), "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 1) | (F.col("n") >= support))


def _exact(column: Column) -> Column:
    """Counts as decimals, whose products don't overflow."""
    return column.cast("decimal(19,0)")


def cut_scores(counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut into two parts: lang, phrase, size, a, l, r, score."""
    word = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(word, first, length), " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")),
    )
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.inline(cuts))
    side = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    both = phrases.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    score = F.expr(f"CAST(a AS DECIMAL(19,0)) * {SCORE_SCALE} div (CAST(l AS DECIMAL(19,0)) + r)")
    both = both.withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return both.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def without_covered(phrases: DataFrame) -> DataFrame:
    """Drops phrases inside a longer one that occurs almost as often."""
    word = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda k: F.array_join(F.slice(word, k, n), " ")),
        )
    )
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * COVER_PERCENT
    return phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("longer")


def top_ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank. Each language is
    first cut down in parts, so that no task sorts all of its phrases."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of 2 to 4 words within a piece between punctuation or line ends, found
    a times, scores 2,000,000 * a / (l + r) at its weakest cut into parts found l and
    r times. Phrases that mostly occur inside one longer phrase are left out. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score. A null lang counts as
    ``und``, a null or empty text has no words, and repeated rows count one by one.
    Documents' other columns are ignored.
    """
    counts = stored(phrase_counts(docs, support), "phrase-counts")
    words = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = stored(cut_scores(counts.where(F.col("n") >= support)), "phrase-scores")
    return top_ranked(without_covered(scored), top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of all ``documents``."""
    return collocations(read_table(spark, source_dir, "documents"))
