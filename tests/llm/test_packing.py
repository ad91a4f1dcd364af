import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from weathervane.llm import packing
from weathervane.llm.packing import pack_patterns, packed, packed_digest, token_pieces


def texts():
    rng = random.Random(4)
    made = [" ".join(rng.choices(["ba", "Ri", "to,", "é", "42", "mü\n"], k=n)) for n in (1, 5, 300, 300, 2000, 9000)]
    return [None, "", " ", "<|endoftext|>", "a <|endoftext|>b<|endoftext|><|end", " " * 60000 + "<|endoftext|>", "x" * 4000, *made, *made[:3], "a\n\n  b" * 500]


def test_pieces_join_back_to_the_tokens_of_each_text(documents):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, got = texts(), {}
    for r in sorted(token_pieces(documents(docs)).collect()):
        assert r.start == len(got.setdefault(r.doc_id, [])) and 0 < r.length <= 1024
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(docs)}


def check_sequences(rows, capacity):
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= capacity for n in filled.values())
    assert sorted(filled) == list(range(len(filled)))
    return sum(filled.values()), len(filled) * capacity


def test_sequences_are_gapless_and_complete(documents, monkeypatch):
    monkeypatch.setattr(packing, "RANK_BLOCK_ROWS", 3)
    docs = documents(texts() + [(0, "again"), (0, "again")])
    rows = packed_digest(docs).collect()
    pieces = token_pieces(docs).collect()
    assert sorted((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == sorted(
        (p.doc_id, p.start, p.length, zlib.crc32(p.ids)) for p in pieces
    )
    check_sequences(rows, 1024)
    assert packed_digest(docs.limit(0)).count() == 0


def test_little_padding_for_many_lengths(spark):
    rng = random.Random(5)
    rows = [(i, 0, min(64, int(rng.expovariate(1 / 20)) + 1), i) for i in range(3000)] + [(1, 1, 7, 1)] * 900
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, each long")
    used, room = check_sequences(packed(pieces.withColumnRenamed("each", "first"), 64).collect(), 64)
    assert used == sum(r[2] for r in rows) and used > 0.99 * room


def test_patterns_use_every_piece_once():
    rng = random.Random(6)
    for _ in range(50):
        counts = {n: rng.randint(1, 500) for n in rng.sample(range(1, 65), 20)}
        patterns = pack_patterns(counts, 64)
        assert {n: sum(k * p.get(n, 0) for k, p in patterns) for n in counts} == counts
        assert all(sum(n * k for n, k in p.items()) <= 64 for _, p in patterns)
        assert len(patterns) <= 4 * 64
