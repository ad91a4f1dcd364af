import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from weathervane.llm.components import connected_components
from weathervane.llm.set_join import (
    Segments,
    near_duplicates,
    pairs_by_rare_shingles,
    one_per_component,
    parity_maps,
    possible_pairs,
    shingle_sets,
)


def prose(n, rng):
    return [" ".join(rng.choices(["ba", "Ri", "to", "é", "men"], k=1)) + str(rng.randrange(10**6)) for _ in range(n)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and 100 * len(x & y) >= 75 * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets)


def test_components_match_all_pairs(documents):
    rng = random.Random(11)
    shared = prose(50, rng)
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e f g h", "a b c d e f g h i", "x b c d e f g h i"]
    for n in (5, 8, 9, 12, 20, 40, 90, 200, 700):
        base = prose(n, rng)
        for edits in (0, 0, 1, 1, 2, 3, n // 40, n // 35, n // 30, n // 25):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = str(rng.random())
            texts.append(" ".join(copy[: rng.choice([n, n, n - 1, n * 8 // 10])]))
        texts += [" ".join(shared + prose(m, rng)) for m in (3, 10, 40, 150)]
    rng.shuffle(texts)
    docs = documents(texts, parts=5)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == by_hand(list(enumerate(texts)))


def test_linked_sets_always_share_a_signature():
    rng = np.random.Generator(np.random.PCG64(5))
    for frequent in (0, 1):
        for size in [*range(1, 40), 63, 64, 95, 96, 97, 191, 192, 193, 400, 3000]:
            for _ in range(12):
                own = np.unique(rng.integers(0, 2**64, size, np.uint64))
                segments = Segments(75, own[:: 2 * frequent] if frequent else own[:0])
                removed = rng.integers(0, size * 25 // 100 + 1)
                added = rng.integers(0, ((size - removed) * 100 // 75 - size) + 1) if size - removed else 0
                other = np.unique(np.append(own[removed:], rng.integers(0, 2**64, added, np.uint64)))
                assert 100 * (size - removed) >= 75 * (size + added)
                assert np.intersect1d(segments.signatures(own), segments.signatures(other)).size


def test_one_document_of_each_component_stays(documents):
    words = prose(60, random.Random(3))
    near = " ".join([*words[:-1], "other"])
    docs = documents([" ".join(words), near, None, "alone", near, "Alone"]).withColumn("dropped", F.lit(1))
    kept = one_per_component(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert one_per_component(docs.limit(0)).count() == 0
    odd = near_duplicates(docs.withColumn("doc_id", F.expr("nullif(doc_id, 4)")).union(docs.where("doc_id = 1")))
    assert sorted(map(tuple, odd.where("doc_id is null or doc_id = 1").collect()), key=str) == [(1, 56, 0), (1, 56, 0), (None, 56, None)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 90)] + [(89, 7), (3, 3), (5, 4)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 10 for i in range(11, 41)} | {i: 7 for i in range(50, 90)} | {5: 4}
    assert {r.node: r.component for r in rows} == want and len(rows) == len(want)


def test_wide_maps_keep_every_linked_pair_of_long_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for size in (500, 505, 1000, 1030, 2040):  # next to widths at which the maps grow
        base = [word() for _ in range(size)]
        for edits in (0, size // 100, size // 40, size // 30, size // 8):
            copy = list(base)
            for at in rng.sample(range(size), edits):
                copy[at] = word()
            texts.append(" ".join(copy + [word() for _ in range(edits)]))
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts))]
    every = [(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts))]
    linked = {(i, j) for i, j in every if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    maps = parity_maps(docs, docs)
    pairs = spark.createDataFrame(every, "a long, b long")
    kept = {tuple(r) for r in possible_pairs(pairs, maps, 75).collect()}
    assert linked and linked <= kept
    assert all(i // 5 == j // 5 for i, j in kept)  # texts with nothing in common are ruled out


def test_a_row_given_twice_stays_once(documents):
    text = "one row of the table that was given two times over"
    docs = documents([(1, text), (1, text), (2, text), (None, "no id"), (None, "no id"), (3, "")])
    assert sorted((r.doc_id or 0) for r in one_per_component(docs).collect()) == [0, 0, 1, 3]


def test_rare_shingles_keep_every_link_and_part_texts_of_one_template(documents):
    rng = random.Random(13)
    template = prose(40, rng)
    texts = [" ".join(template + prose(12, rng)) for _ in range(300)]
    for n in (6, 45, 90, 200, 400):
        base = prose(n, rng)
        for edits in (0, 0, 0, 1, n // 90, n // 80, n // 60, n // 25):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = str(rng.random())
            texts.append(" ".join(copy[: rng.choice([n, n - 1, n * 8 // 10])]))
    docs = documents(texts)
    members = docs.select("doc_id", F.col("doc_id").alias("component"))
    found = {tuple(r) for r in pairs_by_rare_shingles(members, docs.select("doc_id", "text"), 75).collect()}
    sets = [shingles(t) for t in texts]
    linked = {(i, j) for j, y in enumerate(sets) for i, x in enumerate(sets[:j]) if 100 * len(x & y) >= 75 * len(x | y)}
    assert len(linked) > 40 and linked <= found
    assert not any(b < 300 for _, b in found)
    joined = members.withColumn("component", F.when(F.col("doc_id") < 310, 0).otherwise(F.col("doc_id")))
    apart = {(a, b) for a, b in linked if b >= 310}
    assert apart <= {tuple(r) for r in pairs_by_rare_shingles(joined, docs.select("doc_id", "text"), 75).collect()}


def test_many_texts_of_one_template_with_links_among_them(documents):
    rng = random.Random(14)
    template = prose(40, rng)
    texts = [" ".join(template + prose(12, rng)) for _ in range(250)]
    texts += [t + " end" for t in texts[::10]] + [" ".join(template)]
    assert sorted(map(tuple, near_duplicates(documents(texts)).collect())) == by_hand(list(enumerate(texts)))


def test_copies_with_too_many_edits_leave_few_pairs(documents):
    rng = random.Random(15)
    base = prose(150, rng)
    texts = [" ".join(base)]
    for _ in range(120):  # edits in four places spoil 20 of 146 shingles, in six places 30, too many for a link
        copy = list(base)
        for place in rng.sample(range(2, 28), rng.choice([4, 6])):
            copy[place * 5] = str(rng.random())
        texts.append(" ".join(copy))
    docs = documents(texts)
    members = docs.select("doc_id", F.col("doc_id").alias("component"))
    found = {tuple(r) for r in pairs_by_rare_shingles(members, docs.select("doc_id", "text"), 75).collect()}
    sets = [shingles(t) for t in texts]
    linked = {(i, j) for j, y in enumerate(sets) for i, x in enumerate(sets[:j]) if 100 * len(x & y) >= 75 * len(x | y)}
    assert linked and linked <= found and len(found) <= len(linked) + len(texts)
