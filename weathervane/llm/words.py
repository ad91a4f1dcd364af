"""Words and word shingles of whole Arrow string columns as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, so the split works on UTF-8 bytes without decoding.
Words are hashed for a whole column at a time; texts of any length take
memory in proportion to their number of words, not to the longest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15 | 1
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the result (splitmix64)."""
    x = np.asarray(x, U64) + U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _powers(base: int) -> np.ndarray:
    """base ** 0 .. base ** BLOCK, modulo 2 ** 64."""
    steps = np.full(BLOCK + 1, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


@dataclass
class Words:
    """The words of n texts: word k spans bytes start[k]:end[k] of data, and
    text i owns words first[i]:first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash per word; with fold_case A-Z count as a-z."""
        values, inverse = _byte_values(fold_case), pow(BASE, -1, 1 << 64)
        power, unpower = _powers(BASE), _powers(inverse)
        at_start, at_end = np.empty(len(self.start), U64), np.empty(len(self.end), U64)
        back = np.empty(len(self.start), U64)
        total, scale, unscale = np.zeros(1, U64), 1, 1
        for low in range(0, len(self.data), BLOCK):
            block = values[self.data[low : low + BLOCK]] * power[: min(BLOCK, len(self.data) - low)]
            sums = np.empty(len(block) + 1, U64)
            sums[0] = 0
            np.cumsum(block * U64(scale), out=sums[1:])
            sums += total
            a, b = np.searchsorted(self.start, [low, low + len(block)])
            at_start[a:b] = sums[self.start[a:b] - low]
            back[a:b] = unpower[self.start[a:b] - low] * U64(unscale)
            a, b = np.searchsorted(self.end, [low + 1, low + len(block) + 1])
            at_end[a:b] = sums[self.end[a:b] - low]
            total = sums[-1:]
            scale, unscale = scale * int(power[BLOCK]) % (1 << 64), unscale * int(unpower[BLOCK]) % (1 << 64)
        return mix((at_end - at_start) * back)

    def shingles(self, size: int, fold_case: bool = True, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside a text, in order, and
        where each text's run begins (n + 1 positions). With ``short``, a text
        of fewer words has its whole sequence as its only shingle."""
        return combine(self.hashes(fold_case), self.first, size, short)


def combine(word: np.ndarray, first: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes from word hashes; see :meth:`Words.shingles`."""
    counts = np.diff(first)
    per_text = np.maximum(counts - size + 1, (counts > 0) if short else 0)
    begin = np.concatenate([[0], np.cumsum(per_text)])
    padded = np.concatenate([word, np.zeros(size, U64)])
    sums = np.zeros(len(word), U64)
    factors = _powers(BASE)[:size]
    for k in range(size):
        sums += padded[k : k + len(word)] * factors[k]
    text = np.repeat(np.arange(len(counts)), per_text)
    out = mix(sums[first[:-1][text] + np.arange(begin[-1]) - begin[:-1][text]])
    if short:
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            own = word[first[i] : first[i + 1]] * factors[: counts[i]]
            out[begin[i]] = mix(np.sum(own, keepdims=True) + counts[i].astype(U64))[0]
    return out, begin


def split_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> Words:
    """The words of a string column; a null text has none. ``between`` marks the
    bytes that separate words."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])[: len(data)]))
    end = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]])[: len(data)])) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``most`` bytes of text each, so
    that what a task holds at once depends on its longest text only."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        size = size.astype(np.int64)
        group = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's stretch bounds[i]:bounds[i + 1]."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])
