import hashlib
import random

import numpy as np
import pytest

from weathervane.llm.edit_fingerprints import (
    BLOCK, edited_likeness, fingerprint_digits, fingerprinted, likeness, sampled_places, similar_documents,
)


def prose(rng, size):
    words = ["wind", "über", "storm", "and", "the", "a", "of", "coast", "mist", "日本", "gale", "north", "cold", "rain"]
    text = ""
    while len(text) < size:
        text += rng.choice(words) + str(rng.randint(0, 99)) * rng.randint(0, 1) + rng.choice([" ", " ", ", ", "\n"])
    return text[:size]


def edited(rng, text, edits):
    """The text with made-up insertions, deletions and replacements of a few characters."""
    for _ in range(edits):
        at, length = rng.randrange(len(text)), rng.randint(0, 3)
        text = text[:at] + prose(rng, rng.randint(0, 3)) + text[at + length :]
    return text


def test_likeness_falls_with_the_number_of_edits():
    rng = random.Random(1)
    for size in (300, 3000, 3 * BLOCK):
        texts = [prose(rng, size) for _ in range(12)]
        base = fingerprint_digits(texts)
        means = [likeness(base, fingerprint_digits([edited(rng, t, size * n // 1000) for t in texts])).mean() for n in (0, 2, 10, 50)]
        assert means[0] == 1 and means == sorted(means, reverse=True) and means[1] > 0.5, (size, means)
        assert likeness(base[1:], base[:-1]).max() < 0.2


def test_a_text_alone_has_the_same_fingerprint_as_among_others():
    rng = random.Random(2)
    texts = ["", "a", prose(rng, BLOCK), prose(rng, BLOCK + 1), prose(rng, 17), "", "a" * 70000]
    together = fingerprint_digits(texts)
    for text, digits in zip(texts, together):
        assert (fingerprint_digits([text])[0] == digits).all()


def test_sampled_places_stay_while_the_room_grows():
    small, large = sampled_places(np.array([90_000, 100_000]))
    assert small.max() < 90_000 and large.max() < 100_000 and len(set(large)) > 120
    assert ((small == large) | (large >= 90_000)).all() and (small == large).mean() > 0.8


@pytest.mark.parametrize("parts", [1, 7])
def test_rows_match_a_plain_loop(spark, documents, parts):
    rng = random.Random(3)
    texts = {i * 7: prose(rng, rng.randint(0, 900)) for i in range(60)} | {1: None, 2: "", 3: "ab", 5: prose(rng, 150_000)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = {r.doc_id: r for r in edited_likeness(documents(list(texts.items()), parts)).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for own, following in zip(order, order[1:] + order[:1]):
        text, row = texts[own] or "", got[own]
        n = len(text)
        new = text[: n - n // 3] + (texts[following] or "")[: n // 3]
        digits = fingerprint_digits([text, new, texts[following] or ""])
        assert (row.n_chars, row.edited_sha256) == (n, hashlib.sha256(new.encode()).hexdigest())
        assert (row.near_edited, row.near_next) == (pytest.approx(likeness(*digits[:2])), pytest.approx(likeness(digits[0], digits[2])))
        if n > 200:
            assert row.near_edited > 0.5 and row.near_next < 0.3


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    rows = edited_likeness(documents([(4, "same text"), (4, "same text"), (None, "x"), (None, None)])).collect()
    assert len(rows) == 4 and len({r.fingerprint for r in rows if r.doc_id == 4}) == 1
    assert [r.near_edited for r in edited_likeness(documents([(1, "only one")])).collect()] != []
    assert edited_likeness(documents([(1, "x")]).limit(0)).count() == 0


def test_search_finds_edited_copies(documents):
    rng = random.Random(6)
    texts = [prose(rng, 800) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, edited(rng, t, 3)) for i, t in enumerate(texts)] + [(200, texts[0])]
    prints = fingerprinted(documents(rows))
    digits = dict(zip([i for i, _ in rows], fingerprint_digits([t for _, t in rows])))
    want = {(i, j) for i in range(40) for j in digits if i != j and likeness(digits[i], digits[j]) >= 0.5}
    got = {(r.query_id, r.doc_id) for r in similar_documents(prints.where("doc_id < 40"), prints).collect()}
    assert got <= want and len(got) >= 0.9 * len(want) and len(want) >= 30 and (0, 200) in got
