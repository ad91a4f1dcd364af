"""Quality rules for documents, with compression bands.

A document fails the base rules when it has too few words or when too many of
its words lie in passages that repeat inside it. What passes is compressed with
zstandard, as a whole and in fixed chunks. Repetitive text compresses too well,
and encoded or random text hardly at all; since short texts always compress
worse, each length has limits of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from weathervane.llm.tables import read_table
from weathervane.llm.words import mix, per_text, slices, split_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
MAX_ODD_SHARE = 0.25

#: Texts of up to so many bytes, with the lowest and highest accepted ratio of
#: compressed to plain size; the last band has no end.
BANDS = (
    (128, 0.45, 1.20),
    (256, 0.40, 1.00),
    (1024, 0.36, 0.85),
    (4096, 0.30, 0.72),
    (16384, 0.26, 0.70),
    (None, 0.20, 0.68),
)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, text_ratio double, odd_chunk_share double"
)

_ENDS = np.array([b[0] or np.iinfo(np.int64).max for b in BANDS])
_LOW, _HIGH = (np.array([b[k] for b in BANDS]) for k in (1, 2))


def in_band(size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Whether compression ratios lie within the limits for texts of these sizes."""
    band = np.searchsorted(_ENDS, size)
    return (ratio >= _LOW[band]) & (ratio <= _HIGH[band])


def repeated_words(words) -> np.ndarray:
    """Per text, the words inside windows that occur at least twice in it."""
    window, begin = words.shingles(WINDOW, fold_case=False, short=False)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    key = window ^ mix(text)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key) + 1, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    at = words.first[text[at]] + at - begin[text[at]]
    depth = np.zeros(len(words.start) + 1, np.int64)
    depth[at] += 1
    np.subtract.at(depth, at + WINDOW, 1)
    return per_text(np.cumsum(depth[:-1]) > 0, words.first)


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def compression(data: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float]:
    """The ratio of the whole text, and the share of its chunks outside their band.
    A last chunk of less than half the size joins no statistics of its own."""
    size = len(data)
    if not size:
        return None, 0.0
    whole = len(compressor.compress(data)) / size
    if size < 2 * CHUNK_BYTES:
        return whole, 0.0
    sizes = [min(CHUNK_BYTES, size - k) for k in range(0, size, CHUNK_BYTES)]
    if sizes[-1] < CHUNK_BYTES // 2:
        sizes.pop()
    ratios = [len(compressor.compress(data[i * CHUNK_BYTES : i * CHUNK_BYTES + n])) / n for i, n in enumerate(sizes)]
    return whole, float(np.mean(~in_band(np.array(sizes), np.array(ratios))))


def measure(texts: pa.Array) -> dict[str, np.ndarray | list]:
    """Every figure and both verdicts for a column of texts."""
    words = split_words(texts)
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.subtract.at(inside, words.end, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    n_words, repeats = np.diff(words.first), repeated_words(words)
    compressor, view = zstandard.ZstdCompressor(level=3), memoryview(words.data)
    pairs = [compression(view[a:b], compressor) for a, b in zip(words.offsets, words.offsets[1:])]
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    ratio, odd = np.array([p[0] or 0.0 for p in pairs]), np.array([p[1] for p in pairs])
    return {
        "n_words": n_words,
        "word_chars": per_text(in_word & ((words.data & 0xC0) != 0x80), words.offsets),
        "n_symbols": per_text(is_symbol[words.data], words.offsets),
        "n_dup_lines": [duplicate_lines(t) for t in texts.to_pylist()],
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": ~failed & in_band(np.diff(words.offsets), ratio) & (odd <= MAX_ODD_SHARE),
        "text_ratio": [p[0] for p in pairs],
        "odd_chunk_share": odd,
    }


def quality_figures(docs: DataFrame) -> DataFrame:
    """One row per document with its figures and verdicts; other columns are ignored.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged one by one. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            figures = measure(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, figures.values())], ["doc_id", *figures])

    return docs.select(docs.doc_id.cast("long"), docs.text.cast("string")).mapInArrow(run, SCHEMA)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, as they came, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(measure(part.column("text"))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures and verdicts for every row of ``documents``."""
    return quality_figures(read_table(spark, source_dir, "documents"))
