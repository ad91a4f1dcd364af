import random
import re

import pytest
from pyspark.sql import functions as F

from weathervane.llm.contamination import clean_documents, contained_items


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "Ri", "to", "é"], k=rng.randint(2, 5))) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.fixture(scope="module")
def items(spark):
    texts = [prose(n, n) for n in (5, 6, 15, 16, 30, 47, 59)] + [None, "", "four words are short", prose(15, 15)]
    return spark.createDataFrame(list(enumerate(texts)) + [(3, prose(16, 16))], "item_id long, text string")


def damaged(text, share, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(round(len(words) * share)):
        words[rng.randrange(len(words))] = "x"
    return " \n ".join(words)


def test_pairs_match_a_plain_search(documents, items):
    passages = [r.text for r in items.collect() if r.text]
    texts = [None, "", "word", prose(400, 99), " ".join(passages)]
    texts += [f"{prose(50, i)} {damaged(p, s, i)}\t{prose(3000 * (i % 2), i)}" for i, p in enumerate(passages) for s in (0, 0.02, 0.05, 0.1)]
    docs = documents([*texts, texts[5]])
    got = {tuple(r) for r in contained_items(docs, items).collect()}
    want = set()
    for d in docs.collect():
        for item in items.collect():
            own = shingles(item.text)
            shared = own & shingles(d.text)
            if own and len(shared) * 100 >= len(own) * 75:
                want.add((d.doc_id, item.item_id, len(own), len(shared)))
    assert got == want and len(want) > 30


def test_filter_drops_only_documents_with_an_item(documents, items):
    leak = items.where("item_id = 4").first().text
    docs = documents([prose(80, 1), f"see {leak} there", None]).withColumn("held_id", F.lit(1)).withColumn("item_id", F.lit(4))
    kept = clean_documents(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert clean_documents(docs, items.limit(0)).count() == 3
    assert contained_items(docs.limit(0), items).count() == 0
