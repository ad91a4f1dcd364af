import random

from weathervane.llm.token_trees import TokenTree, recounted
from weathervane.llm.tokens import encoder

PARTS = ["word", " ", "  ", "\n", "é", "'s", "'", "don't", "12", ",", " the", "ß ", "\t x", "🙂", "a b c d e f g h"]


def test_edited_counts_equal_a_full_count():
    rng, encode = random.Random(15), encoder()
    for _ in range(60):
        text = "".join(rng.choices(PARTS, weights=[9, 9, 1, 1, 1, 1, 1, 2, 2, 1, 9, 1, 1, 1, 9], k=rng.choice([0, 3, 400, 3000])))
        tree = TokenTree(text, lambda t: len(encode(t)))
        for _ in range(12):
            start, removed = rng.randint(0, len(text) + 2), rng.choice([0, 0, 1, 5, 40, 1500])
            inserted = "".join(rng.choices(PARTS, k=rng.choice([0, 1, 2, 30])))
            text = text[:start] + inserted + text[start + removed :]
            tree.edit(start, removed, inserted)
            assert tree.text == text and tree.tokens == len(encode(text)) and tree.chars == len(text)


def test_edits_encode_a_small_part(spark):
    text = "some plain words that go on and on " * 3000
    rows = [(1, text, [(50000, 3, "new"), (10, 0, "x")]), (2, None, [(5, 5, "two words")]), (3, "a b", None), (3, "a b", [(None, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,removed:long,inserted:string>>")
    got = sorted(map(tuple, recounted(docs.withColumnRenamed("doc_id", "doc_id")).collect()))
    assert got[0][2] == len(encoder()(text[:10] + "x" + text[10:50000] + "new" + text[50003:])) and got[0][4] < 5000
    assert [g[1:4] for g in got[1:]] == [(0, 2, 9), (2, 2, 3), (2, 2, 3)]
    assert recounted(docs.limit(0)).count() == 0
