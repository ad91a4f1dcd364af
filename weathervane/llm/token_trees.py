"""Token counts that follow edits without re-encoding whole texts.

A text is cut into leaves at single spaces between words, where no pre-token
crosses, so each leaf holds whole pre-tokens and its token count does not depend
on the others. A segment tree keeps the characters and tokens of all stretches
of leaves. An edit finds its leaves by descending the tree, re-encodes them with
their neighbours as context, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathervane.llm.tokens import encoder, vocabulary_dir
from weathervane.llm.words import slices

LEAF_CHARS = 512
#: A space between two letters always begins a pre-token.
SAFE_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


class TokenTree:
    """The leaves of a text with the sums of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.leaves, at = count, [], 0
        while at < len(text):
            cut = SAFE_CUT.search(text, at + LEAF_CHARS)
            end = cut.start() if cut else len(text)
            self.leaves.append(text[at:end])
            at = end
        self.leaves = self.leaves or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)  # characters, tokens
        self.sums[self.width : self.width + len(self.leaves)] = [(len(x), count(x)) for x in self.leaves]
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        self.encoded = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before the leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if at - before >= self.sums[node, 0] and self.sums[node + 1, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replaces ``removed`` characters from ``start`` on; positions beyond the
        text mean its end."""
        start = min(max(start, 0), self.chars)
        end = min(start + max(removed, 0), self.chars)
        first, before = self._leaf(max(0, start - 2))
        last, _ = self._leaf(min(end + 2, max(0, self.chars - 1)))
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - before] + inserted + region[end - before :]
        # The cut after the region must still begin a pre-token, and so must the one before it.
        while last + 1 < len(self.leaves) and not (region[-1:].isalpha() and self.leaves[last + 1][:1] == " "):
            last += 1
            region += self.leaves[last]
        while first and not (region[:1] == " " and region[1:2].isalpha()):
            first -= 1
            region = self.leaves[first] + region
        self.encoded += len(region)
        self._set(first, region, self.count(region))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)


def recounted(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of documents before and after their edits.

    ``docs`` has doc_id, text and ``edits``, an array of (start, removed,
    inserted) that apply one after the other, each to the text the one before it
    left. Returns doc_id, n_tokens, n_tokens_edited, n_chars_edited and
    n_chars_encoded, the characters that the edits had encoded again. A null text
    counts as empty, null edits as none; a null position or length counts as 0 and
    a null insertion as empty. Other columns are ignored.
    """
    folder = vocabulary_dir(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for part in slices(batches, "text"):
            rows = []
            for text, edits in zip(part.column("text").to_pylist(), part.column("edits").to_pylist()):
                tree = TokenTree(text or "", lambda t: len(encode(t)))
                before = tree.tokens
                for e in edits or []:
                    tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.tokens, tree.chars, tree.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.record_batch([part.column("doc_id"), *columns], names)

    names = ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded"]
    edits = F.col("edits").cast("array<struct<start:long,removed:long,inserted:string>>").alias("edits")
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), edits)
    return chosen.mapInArrow(run, ", ".join(f"{n} long" for n in names))
