import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices(["ba", "ri", "to", "men", "é", "lo", "gup", "sel", "vi", "dr", "ock", "wa"], k=rng.randint(1, 4))) for _ in range(n))
    leak, copied = prose(30), prose(80)
    # The credential is made up for the test.
    secret = f"{prose(40)} password=hunter2hunter2 {prose(40)}"
    texts = [prose(60), "too short", copied, copied + " end", f"{prose(50)} {leak} {prose(50)}", secret, None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        docs = kept
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 2, 3, 4, 5], [0, 2, 4, 5], [0, 2, 5], [0, 2, 5]]
    assert "hunter2" not in docs.where("doc_id = 5").first().text

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == [0, 2, 5]
