import base64
import random
import re

from weathervane.llm.quality import good_documents, quality_figures


def prose(n, seed):
    rng = random.Random(seed)
    part = ["ba", "ri", "to", "men", "sal", "ve", "cor", "di", "nu", "pex", "lo", "gha"]
    return " ".join("".join(rng.choices(part, k=rng.randint(1, 4))) for _ in range(n))


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(inside),
        len(words) < 20 or 100 * len(inside) > 30 * len(words),
    )


def test_figures_match_a_plain_count(documents):
    line = prose(12, 1)
    texts = [None, "", " \n\t ", "one", "é ü #x | <b>", f"{line}\n{line}\n\n  \n{line}", prose(40, 2) + " " + line + " " + line]
    texts += [prose(n, n) for n in (7, 8, 19, 20, 300)] + ["a " * 50, "x" * 5000]
    got = {r.doc_id: tuple(r)[1:7] for r in quality_figures(documents(texts)).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_compression_rejects_repetitive_and_random_text(documents):
    noise = base64.b64encode(random.Random(3).randbytes(30000)).decode()
    scrambled = " ".join(noise[i : i + 9] for i in range(0, 30000, 9))
    stutter = " ".join(f"{w} " * 7 + str(i) for i, w in enumerate(["ba"] * 400))
    mixed = prose(900, 5) + " " + scrambled[:9000]
    texts = [prose(40, 1), prose(300, 2), prose(5000, 3), scrambled, stutter, mixed]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality_figures(documents(texts)).collect()}
    assert [kept[i][1] for i in range(6)] == [True, True, True, False, False, False]
    assert not kept[3][0] and not kept[5][0]


def test_filter_keeps_rows_as_they_are(spark, documents):
    docs = documents([prose(50, 1), None, prose(50, 1), "short"]).selectExpr("*", "doc_id as kept", "text as n_words")
    good = good_documents(docs)
    assert good.schema == docs.schema
    assert sorted(r.doc_id for r in good.collect()) == [0, 2]
    assert good_documents(docs.limit(0)).count() == 0
    assert quality_figures(docs.limit(0)).count() == 0
