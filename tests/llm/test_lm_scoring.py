import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weathervane.llm import lm_scoring
from weathervane.llm.lm_scoring import PRIOR_TOKENS, scored_documents
from weathervane.llm.tokens import encoder


def made(rng, words):
    return " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(1, 60)))


def by_hand(texts, target):
    encode = encoder()
    tokens = [encode(t or "").tolist() for t in texts]
    pairs = [[(a, b) for a, b in zip(["start"] + x, x)] for x in tokens]
    background, chosen = Counter(p for ps in pairs for p in ps), Counter(p for i in target for p in pairs[i])
    scale = sum(chosen.values()) / sum(background.values())
    models, entries = [chosen, Counter({k: n * scale for k, n in background.items()})], {w for ws in tokens for w in ws}
    singles, befores = [], []
    for model in models:
        single, before = Counter({w: 1.0 for w in entries}), Counter()
        for (a, w), n in model.items():
            single[w] += n
            before[a] += n
        singles.append(single)
        befores.append(before)

    def loss(k, a, b):
        share = singles[k][b] / sum(singles[k].values())
        return -math.log((models[k][a, b] + PRIOR_TOKENS * share) / (befores[k][a] + PRIOR_TOKENS))

    return [[sum(loss(k, *p) for p in ps) / len(ps) if ps else None for k in (0, 1)] for ps in pairs]


@pytest.mark.parametrize("held", [0, 6, 4_000_000])
def test_losses_match_a_plain_model(documents, monkeypatch, held):
    """Whether all bigrams are held by the tasks, some of them or none."""
    monkeypatch.setattr(lm_scoring, "HELD_BIGRAMS", held)
    rng = random.Random(13)
    texts = [made(rng, ["a", "B", "c", "dd", "é"] if i % 3 else ["c", "dd", "x", "yy"]) for i in range(30)] + [None, "", " "]
    texts += [texts[0], texts[0], "a long text, " * 12000]
    docs = documents(texts).withColumns({"good": F.expr("if(doc_id % 3 = 0, true, null)"), "good_id": F.lit(1), "n": F.lit("x")})
    want = by_hand(texts, range(0, len(texts), 3))
    rows = scored_documents(docs, "good").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [r.target_loss, r.background_loss] == (want[r.doc_id] if want[r.doc_id][0] is None else pytest.approx(want[r.doc_id], rel=1e-4))


def test_target_like_documents_score_lower(documents):
    rng = random.Random(14)
    texts = [made(rng, ["a", "b", "c", "d"] if i % 2 else ["d", "c", "b", "a"]) + " b a" * 5 for i in range(60)]
    docs = documents(texts).withColumn("good", F.expr("doc_id % 2 = 1 and doc_id < 30"))
    held_out = [r for r in scored_documents(docs, "good").collect() if r.doc_id >= 30]
    mean = lambda odd: sum(r.difference for r in held_out if r.doc_id % 2 == odd) / 15
    assert mean(1) < 0 < mean(0)
    assert scored_documents(docs.limit(0), "good").count() == 0


def test_rare_words_tell_target_from_background(documents):
    common = " ".join(f"w{i}" for i in range(2100))
    texts = [common] * 20 + ["gale mist", "cold rain"] * 6
    docs = documents(texts).withColumn("good", F.expr("doc_id >= 20 and doc_id < 30 and doc_id % 2 = 0"))
    got = {r.doc_id: r.difference for r in scored_documents(docs, "good").collect()}
    assert got[30] < 0 < got[31]
