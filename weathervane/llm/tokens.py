"""Byte-level BPE token ids from a public vocabulary file.

The ids are those that the vocabulary's ``tokenizers`` file gives. Texts are encoded
with the same vocabulary's rank file, which is several times faster.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
import tokenizers

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{50000}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
VOCABULARY_SIZE = 50257


def vocabulary_dir(folder: str | None) -> str:
    """The folder with the vocabulary files, by default that of ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


@cache
def _fast(folder: str) -> tiktoken.Encoding:
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@cache
def _plain(folder: str, special: bool) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = not special
    return tokenizer


def encoder(folder: str | None = None, special: bool = False) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids (unsigned 32-bit).

    With ``special``, the string of a special token becomes that token, as
    ``tokenizers`` does by itself; otherwise it is ordinary text. Very long blank runs exhaust the
    fast encoder's pattern stack, so texts that hold one go through the plain tokenizer.
    """
    folder = vocabulary_dir(folder)
    fast, allowed = _fast(folder), set(SPECIAL_TOKENS) if special else set()

    def encode(text: str) -> np.ndarray:
        if len(text) >= 50000 and LONG_BLANK.search(text):
            return np.array(_plain(folder, special).encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    return encode
