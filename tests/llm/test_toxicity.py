import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from weathervane.llm.toxicity import Rows, fit_chain, predict_chain, toxicity, train, word_features


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "1 - quality as poor", "toxic")
    both = docs.select("doc_id", "text").join(labels, "doc_id")
    models = train(both.where("doc_id % 2 = 0"), ["poor", "toxic"])
    found = toxicity(docs, models, ["poor", "toxic"]).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    held_out = found.where("doc_id % 2 = 1").groupBy("toxic").agg(F.avg(F.col("found").cast("int")).alias("rate"))
    rates = {r.toxic: r.rate for r in held_out.collect()}
    assert rates[1] > 0.8 and rates[0] < 0.01  # some labels of these tables are wrong on purpose


def test_later_models_use_earlier_categories():
    rng = np.random.Generator(np.random.PCG64(16))
    first = rng.integers(0, 2, 600)
    texts = ["bad, BAD one" if x else "good day" for x in first]
    rows = Rows.of(word_features(pa.array(texts)))
    models = fit_chain(rows, np.column_stack([first, first]))
    assert models[1].earlier[0] > 0.5
    assert ((predict_chain(models, rows) >= 0.5) == first[:, None]).all()


def test_odd_rows_have_results(spark, documents):
    docs = documents([None, "", "bad", "good", "bad"] * 4).withColumn("toxic", F.expr("if(text = 'bad', 1, if(text = '', null, 0))"))
    models = train(docs, ["toxic"])
    assert toxicity(docs, models, ["toxic"]).count() == 20
    assert toxicity(docs.limit(0), models, ["toxic"]).count() == 0
    assert toxicity(docs, train(docs.limit(0), ["toxic"]), ["toxic"]).count() == 20
