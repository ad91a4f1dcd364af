"""Short fingerprints whose differing digits follow the edits between two texts.

All texts take the same random walk: a character is written down once or more, as long
as shared random bits for its kind say, so that after an edit two walks soon write the
same characters at the same places again. Edits thus become differing places. A
fingerprint holds one digit for each of a number of sampled places, the digit being a
hash of the few characters found there. Texts of nearly the same length sample nearly
the same places.

To find similar texts, runs of digits serve as bands: only fingerprints that share a band are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, stored
from weathervane.llm.words import mix, slices

DIGITS = 128
BAND_DIGITS = 4
#: Walks start anew after so many characters, so that those of a long text run side by side.
BLOCK = 1 << 14
#: Characters that a digit depends on.
CONTEXT = 4
KINDS = 64
#: The shared random bits repeat after so many places.
PERIOD = 1 << 12
ROOM = 1 << 22
U64 = np.uint64
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _steps() -> np.ndarray:
    """How often a character of each kind is written from each place on: until the
    next place whose bit for that kind is set."""
    bits = (mix(np.arange(KINDS * PERIOD)) >> U64(63)).astype(bool).reshape(KINDS, PERIOD)
    out = np.empty((KINDS, PERIOD), np.int32)
    for kind in range(KINDS):
        ends = np.flatnonzero(np.tile(bits[kind], 2))
        places = np.arange(PERIOD)
        out[kind] = ends[np.searchsorted(ends, places)] - places + 1
    return out.ravel()


STEPS = _steps()


def walked(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each character the place after its last copy; a walk for each block of characters."""
    kinds = (mix(codes) >> U64(58)).astype(np.int32) * PERIOD
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    place, out = np.zeros(len(starts), np.int32), np.empty(len(codes), np.int32)
    longest = lengths[0] if len(lengths) else 0
    for i, running in enumerate(np.searchsorted(-lengths, -np.arange(longest), "left")):
        at, now = starts[:running] + i, place[:running]
        now += STEPS[kinds[at] + (now & (PERIOD - 1))]
        out[at] = now
    return out


def sampled_places(room: np.ndarray) -> np.ndarray:
    """DIGITS places below each text's ``room``. Where the room grows from m to n, a
    digit moves to a new place only with a chance of 1 - m / n (jump consistent hashing)."""
    room = np.maximum(room, 1)[:, None]
    key = np.repeat(mix(np.arange(DIGITS))[None], len(room), 0)
    place, jump = np.zeros(key.shape, np.int64), np.zeros(key.shape, np.int64)
    while (going := jump < room).any():
        place = np.where(going, jump, place)
        key = key * U64(2862933555777941757) + U64(1)
        ahead = (place + 1) * (float(1 << 31) / ((key >> U64(33)).astype(np.float64) + 1))
        jump = np.where(going, np.minimum(ahead, float(1 << 62)).astype(np.int64), jump)
    return place


def fingerprint_digits(texts: list[str]) -> np.ndarray:
    """A row of DIGITS numbers from 0 to 15 for each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.concatenate([[0], np.cumsum(sizes)])
    blocks = -(-sizes // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    text = np.repeat(np.arange(len(texts)), blocks)
    begin = (np.arange(first_block[-1]) - first_block[text]) * BLOCK
    lengths = np.minimum(sizes[text] - begin, BLOCK)
    ends = np.repeat(np.arange(len(text), dtype=np.int64) * ROOM, lengths) + walked(codes, first[text] + begin, lengths)
    # A character is written twice on average.
    places = sampled_places(2 * sizes)
    block = first_block[:-1, None] + places // (2 * BLOCK)
    at = np.searchsorted(ends, block * ROOM + places % (2 * BLOCK), "right")
    after = np.concatenate([first[text] + begin + lengths, [0]])[np.minimum(block, len(text))]
    at = np.where(at < after, at, first[1:, None])
    found, codes = np.zeros(at.shape, U64), np.concatenate([codes, np.zeros(1, np.uint32)])
    for k in range(CONTEXT):
        inside = at + k < first[1:, None]
        found = mix(found + np.where(inside, codes[np.where(inside, at + k, -1)] + U64(1), U64(0)))
    return (mix(found + np.arange(DIGITS, dtype=U64)) >> U64(60)).astype(np.uint8)


def written(digits: np.ndarray) -> list[str]:
    return [HEX[row].tobytes().decode() for row in digits]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal digits, less what chance gives: 1 for equal texts, about 0 for unrelated ones."""
    return np.maximum(0.0, ((a == b).mean(-1) - 1 / 16) / (15 / 16))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            digits = fingerprint_digits([t or "" for t in part.column("text").to_pylist()])
            yield pa.record_batch([part.column("doc_id"), pa.array(written(digits), pa.string())], ["doc_id", "fingerprint"])

    return docs.select(docs.doc_id.cast("long"), docs.text.cast("string")).mapInArrow(run, "doc_id long, fingerprint string")


def _same_digits(a: str, b: str) -> Column:
    pairs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int"))
    return F.aggregate(pairs, F.lit(0), lambda total, same: total + same)


def similar_documents(queries: DataFrame, prints: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose fingerprint has a likeness of ``least`` or more to a query's.

    Both tables hold doc_id and fingerprint. Returns query_id, doc_id and likeness for
    each pair of a query and a document other than itself. Equal fingerprints are
    looked up and compared once, however many documents share them. Two texts with a
    likeness of 0.5 share a band with a chance of 96 %, those with 0.7 practically always.
    """
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(DIGITS // BAND_DIGITS - 1)),
        lambda k: F.concat(k.cast("string"), F.lit(":"), F.substring("fingerprint", k * BAND_DIGITS + 1, F.lit(BAND_DIGITS))),
    )
    banded = lambda table, name: table.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(bands).alias("band"))
    pairs = banded(queries, "wanted").join(banded(prints, "found"), "band").select("wanted", "found").distinct()
    share = (_same_digits("wanted", "found") / DIGITS - 1 / 16) / (15 / 16)
    pairs = pairs.withColumn("likeness", share).where(F.col("likeness") >= least)
    asked = queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("wanted"))
    known = prints.select("doc_id", F.col("fingerprint").alias("found"))
    return pairs.join(asked, "wanted").join(known, "found").where("query_id != doc_id").select("query_id", "doc_id", "likeness")


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(ids: list[int | None], texts: list[str], following: list[str], digits: np.ndarray, next_digits: np.ndarray) -> dict:
    """The result columns for texts, each given with the text that follows it."""
    edited = [t[: len(t) - len(t) // 3] + f[: len(t) // 3] for t, f in zip(texts, following)]
    edited_digits = fingerprint_digits(edited)
    return {
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited], pa.string()),
        "fingerprint": pa.array(written(digits), pa.string()),
        "edited_fingerprint": pa.array(written(edited_digits), pa.string()),
        "near_edited": pa.array(likeness(digits, edited_digits), pa.float64()),
        "near_next": pa.array(likeness(digits, next_digits), pa.float64()),
    }


def _edge(columns: dict, doc_id: int | None, text: str, name: str, part: int) -> pa.RecordBatch:
    """A row that only carries the first or last text of a partition."""
    empty = {c: pa.nulls(1, v.type) for c, v in columns.items()} | {"doc_id": pa.array([doc_id], pa.int64())}
    return pa.RecordBatch.from_pydict(empty | {"edge": [name], "part": pa.array([part], pa.int32()), "text": [text]})


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the rows of one sorted partition; the last one's next text lies elsewhere."""
    ids, texts, digits, part = [], [], np.empty((0, DIGITS), np.uint8), None
    nothing = _compared([], [], [], digits, digits)
    for batch in slices(batches, "text"):
        new = [t or "" for t in batch.column("text").to_pylist()]
        if part is None:
            part = batch.column("part")[0].as_py()
            yield _edge(nothing, None, new[0], "first", part)
        ids, texts = ids + batch.column("doc_id").to_pylist(), texts + new
        digits = np.concatenate([digits, fingerprint_digits(new)])
        columns = _compared(ids[:-1], texts[:-1], texts[1:], digits[:-1], digits[1:])
        n = len(ids) - 1
        yield pa.RecordBatch.from_pydict(columns | {"edge": pa.nulls(n, pa.string()), "part": pa.nulls(n, pa.int32()), "text": pa.nulls(n, pa.string())})
        ids, texts, digits = ids[-1:], texts[-1:], digits[-1:]
    if part is not None:
        yield _edge(nothing, ids[0], texts[0], "last", part)


def _last_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, following = (batch.column(name).to_pylist() for name in ("doc_id", "text", "following"))
        yield pa.RecordBatch.from_pydict(_compared(ids, texts, following, fingerprint_digits(texts), fingerprint_digits(following)))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints each text and the same text with its last third overwritten.

    The last floor(n_chars / 3) characters give way to the first ones of the next
    document by descending doc_id, as far as it has them; the first document follows the last. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint and the likeness of
    the fingerprint to that of the edited text (near_edited) and of the next document
    (near_next). A null text counts as empty. Rows that share an id follow each other
    in the order of their texts, rows without an id come last. Other columns are ignored.
    """
    spark, order = docs.sparkSession, F.desc_nulls_last("doc_id")
    docs = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text.cast("string").alias("text"))
    docs = docs.repartitionByRange(order).sortWithinPartitions(order, "text").withColumn("part", F.spark_partition_id())
    rows = stored(docs.mapInArrow(_with_next, f"{RESULT}, edge string, part int, text string"), "edit-fingerprints")
    parts = sorted(r.part for r in rows.where("edge = 'first'").select("part").collect())
    turns = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    first = rows.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    last = rows.where("edge = 'last'").select("doc_id", "text", "part").join(turns, "part").join(first, "next_part")
    done = rows.where("edge IS NULL").drop("edge", "part", "text")
    return done.union(last.select("doc_id", "text", "following").mapInArrow(_last_rows, RESULT))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return edited_likeness(read_table(spark, source_dir, "documents"))
