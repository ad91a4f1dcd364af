import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from weathervane.llm.substrings import GEAR, chunks_of, gear_hashes, repeated_passages, without_repeats


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ri", "to", "men", "é"], k=rng.randint(3, 5))) for _ in range(n))


def test_gear_hash_equals_the_rolling_update():
    data = np.frombuffer(prose(60, 1).encode(), np.uint8)
    rolled, h = [], 0
    for byte in data:
        h = (2 * h + int(GEAR[byte])) % 2**64
        rolled.append(h)
    assert gear_hashes(data).tolist() == rolled


def test_chunks_cover_texts_and_resist_insertions():
    text = prose(2000, 2)
    found = chunks_of(pa.array([None, text, "", f"new words {text[:5000]} inserted {text[5000:]}"]))
    own, other = (set(found["digest"][found["text"] == i]) for i in (1, 3))
    assert len(own & other) >= len(own) - 4
    spans = [text[a:b] for a, b, t in zip(found["start"], found["end"], found["text"]) if t == 1]
    assert " ".join(spans) == text and found["words"][found["text"] == 1].sum() == 2000


def test_passages_are_found_and_cut(documents):
    passages = [prose(55, 100 + i) for i in range(12)]
    texts = [f"{prose(80, i)} {p} {prose(70, i + 50)}" for i, p in enumerate(passages)]
    texts += [f"É {prose(90, i + 200)}\n{p}\n{prose(60, i + 300)}" for i, p in enumerate(passages)]
    texts += [prose(300, 900), None, "", prose(20, 901), prose(20, 901)]
    docs = documents(texts).withColumn("cuts", F.lit(1))
    rows = repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(24)) and len(rows) == 24
    for r in rows:
        passage = passages[r.doc_id % 12]
        assert texts[r.doc_id][r.start : r.end] in passage and r.first_doc_id == r.doc_id % 12
        assert r.kept == (r.doc_id < 12) and r.n_words >= 25
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    ends = {r.doc_id: (r.start, r.end) for r in rows}
    assert cut == {i: t if i not in range(12, 24) else t[: ends[i][0]] + t[ends[i][1] :] for i, t in enumerate(texts)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_copies_that_share_a_phrase_with_an_earlier_text_stay_once(documents):
    phrase, before, after = prose(30, 400), prose(150, 401), prose(150, 402)
    copy = f"{before} {phrase} {after}"
    texts = [f"{prose(60, 403)} {phrase} {prose(60, 404)}", copy, copy]
    docs = documents(texts)
    rows = repeated_passages(docs, 10).collect()
    assert {r.kept for r in rows if r.doc_id == 1} == {True, False}
    assert {r.kept for r in rows if r.doc_id == 2} == {False}
    cut = {r.doc_id: r.text for r in without_repeats(docs, 10).collect()}
    assert cut[0] == texts[0] and cut[2] == ""
    words = set(cut[0].split()) | set(cut[1].split())
    assert set(copy.split()) <= words and len(cut[1].split()) >= 300


def test_every_passage_of_51_words_is_found(documents):
    rng = random.Random(6)
    short = lambda n: " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passages = [prose(51, 1000 + i) if i % 4 else short(51) for i in range(400)]
    texts = [f"{prose(40, 2000 + i)} {p} {prose(40, 3000 + i)}" for i, p in enumerate(passages)]
    texts += [f"{prose(40, 4000 + i)}\n{p.upper()}\n{prose(40, 5000 + i)}" for i, p in enumerate(passages)]
    texts = [t.replace("É", "é") for t in texts]
    rows = repeated_passages(documents(texts)).collect()
    assert {r.doc_id for r in rows} == set(range(800))
    assert {r.doc_id for r in rows if not r.kept} >= set(range(400, 800))


def test_only_the_shared_length_of_a_repeated_word_is_cut(documents):
    texts = [f"{prose(40, 500)} {'na ' * 60}{prose(40, 501)}", f"{prose(40, 502)} {'na ' * 2000}{prose(40, 503)}"]
    cut = {r.doc_id: r.text for r in without_repeats(documents(texts)).collect()}
    assert cut[0] == texts[0] and 1930 <= cut[1].split().count("na") <= 1975


def test_passages_match_a_plain_search(documents):
    """Every word found stands beside the same neighbour in another text, and no long passage is missed."""
    rng = random.Random(7)
    shared = [prose(rng.randint(5, 120), 600 + i) for i in range(8)]
    texts = [" ".join(rng.choice([prose(rng.randint(1, 60), 700 + 9 * i + k), rng.choice(shared)]) for k in range(5)) for i in range(40)]
    rows = repeated_passages(documents(texts)).collect()
    pairs = [set(zip(t.split(), t.split()[1:])) for t in texts]
    for r in rows:
        words = texts[r.doc_id][r.start : r.end].split()
        known = [any(pair in p for i, p in enumerate(pairs) if i != r.doc_id) for pair in zip(words, words[1:])]
        assert all(a or b for a, b in zip([False, *known], [*known, False]))
    for i, text in enumerate(texts):
        for passage in shared:
            if len(passage.split()) > 50 and any(passage in t for t in texts[:i]) and passage in text:
                at = text.index(passage)
                assert any(r.start < at + len(passage) and r.end > at for r in rows if r.doc_id == i)
