import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from weathervane.llm.phrases import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, score string"


def counted(rows):
    """All phrases of 1 to 4 words per language, counted one by one."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def by_hand(rows, support, top):
    out = []
    for lang, f in counted(rows).items():
        scored = {}
        for p, a in f.items():
            if len(p) > 1 and a >= support:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored[p] = (a, f[p[:k]], f[p[k:]], sum(n for w, n in f.items() if len(w) == 1), score)
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        kept = [p for p in scored if not any(inside(p, q) and 100 * f[q] >= 80 * f[p] for q in scored)]
        kept.sort(key=lambda p: (-scored[p][4], -scored[p][0], " ".join(p).encode()))
        out += [(lang, i + 1, " ".join(p), *scored[p]) for i, p in enumerate(kept[:top])]
    return sorted(out)


def made(rng, words):
    """A text with words of very different frequency, pieces and odd spacing."""
    text = ""
    for word in rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 120)):
        text += word + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\v", " ? "])
    return text


@pytest.mark.parametrize("support, top", [(3, 2000), (8, 25)])
def test_matches_a_plain_count(spark, support, top):
    rng = random.Random(support)
    words = ["the", "New", "york", "É", "é", "x y", "a", "A", "don't", "日本", *[f"w{i}" for i in range(30)]]
    rows = [(made(rng, words), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    rows += [(rows[0][0], "en")] * 6 + [(None, "en"), ("", "fr"), ("so so so so so so so so so", "fr"), (" ,.", None)]
    table = spark.createDataFrame([(i if i % 9 else None, *row, "x") for i, row in enumerate(rows)], SCHEMA)
    got = collocations(table.repartition(4), support, top).collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, support, top)


def test_very_long_text_and_empty_table(spark):
    rng = random.Random(2)
    rows = [(made(rng, ["a", "b", "c", "d"]) * 3000, "en"), ("a b", "en")]
    table = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(rows)], SCHEMA)
    want = {" ".join(p): n for p, n in counted(rows)["en"].items() if len(p) == 1 or n >= 30}
    assert {r.phrase: r.n for r in phrase_counts(table).collect()} == want
    assert collocations(table.limit(0)).count() == 0
    assert collocations(table.select("doc_id", "lang", F.lit(None).cast("string").alias("text"))).count() == 0
