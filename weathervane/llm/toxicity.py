"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other. Each model is a logistic
regression on the words of a text and, from the second on, on the probabilities
of the categories before it. While training, those probabilities come from
models that have not seen the document (out-of-fold predictions), so a later
model learns how far it can trust an earlier one on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table
from weathervane.llm.words import U64, slices, split_words

WORD_BUCKETS = 1 << 18
#: About so many labelled documents are drawn by a hash of their ids to fit the models.
TRAINING_DOCUMENTS = 12_000
FOLDS = 3
STEPS = 120
#: How many standard errors a word's share must differ between both classes to get a weight.
LEAST_DIFFERENCE = 4.5
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word buckets of each text, without case and punctuation."""
    words = split_words(texts)
    plain = words.data.copy()
    plain[PUNCTUATION[plain]] = 0x20
    bounds = pa.py_buffer(words.offsets.astype(np.int64)), pa.py_buffer(plain)
    words = split_words(pa.LargeStringArray.from_buffers(len(texts), *bounds))
    buckets = (words.hashes() % U64(WORD_BUCKETS)).astype(np.int32)
    return [np.unique(buckets[a:b]) for a, b in zip(words.first, words.first[1:])]


@dataclass
class Rows:
    """Sparse rows: the features of row i are at[first[i]:first[i + 1]]."""

    at: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(features: Sequence[np.ndarray]) -> Rows:
        first = np.concatenate([[0], np.cumsum([len(f) for f in features])]).astype(np.int64)
        return Rows(np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64), first)

    def take(self, rows: np.ndarray) -> Rows:
        return Rows.of([self.at[self.first[i] : self.first[i + 1]] for i in rows])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(weights[self.at])])[self.first])


@dataclass
class Linear:
    """A logistic regression on words, earlier probabilities and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float = 0.0

    def probability(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows.sums(self.words) + earlier @ self.earlier + self.constant, -30, 30)))


def telling_words(rows: Rows, labels: np.ndarray) -> np.ndarray:
    """Which word buckets occur in clearly different shares of both classes."""
    place = np.repeat(labels.astype(int), np.diff(rows.first)) * WORD_BUCKETS + rows.at
    n, positive = np.bincount(place, minlength=2 * WORD_BUCKETS).reshape(2, -1)
    ones, zeros = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    share = (n + positive + 1) / (ones + zeros + 2)
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    return np.abs(positive / ones - n / zeros) >= LEAST_DIFFERENCE * error


def fit(rows: Rows, earlier: np.ndarray, labels: np.ndarray) -> Linear:
    """Fits by Adam on all rows; only telling words get a weight."""
    size, n = WORD_BUCKETS, max(1, len(labels))
    telling = telling_words(rows, labels)
    weights, one, two = (np.zeros(size + earlier.shape[1] + 1) for _ in range(3))
    repeats = np.diff(rows.first)
    for step in range(1, STEPS + 1):
        model = Linear(weights[:size], weights[size:-1], weights[-1])
        error = (model.probability(rows, earlier) - labels) / n
        slope = np.bincount(rows.at, np.repeat(error, repeats), size) * telling
        slope = np.concatenate([slope, error @ earlier, [error.sum()]]) + 1e-5 * weights
        one, two = 0.9 * one + 0.1 * slope, 0.99 * two + 0.01 * slope**2
        weights = weights - 0.1 * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-4)
    return Linear(weights[:size], weights[size:-1], float(weights[-1]))


def fit_chain(rows: Rows, labels: np.ndarray) -> list[Linear]:
    """One model for each column of labels, in order."""
    n = len(labels)
    earlier, models = np.zeros((n, 0)), []
    for column in labels.T.astype(float):
        models.append(fit(rows, earlier, column))
        unseen = np.zeros(n)
        for fold in range(FOLDS):
            inside, outside = np.flatnonzero(np.arange(n) % FOLDS != fold), np.flatnonzero(np.arange(n) % FOLDS == fold)
            model = fit(rows.take(inside), earlier[inside], column[inside])
            unseen[outside] = model.probability(rows.take(outside), earlier[outside])
        earlier = np.column_stack([earlier, unseen])
    return models


def predict_chain(models: list[Linear], rows: Rows) -> np.ndarray:
    """The probability of each category for each row."""
    earlier = np.zeros((len(rows.first) - 1, 0))
    for model in models:
        earlier = np.column_stack([earlier, model.probability(rows, earlier)])
    return earlier


def train(labelled: DataFrame, categories: Sequence[str]) -> list[Linear]:
    """Fits the chain on a table with doc_id, text and a 0/1 column for each category.

    Rows with a null label are left out. About ``TRAINING_DOCUMENTS`` rows are
    used, whatever the table's size.
    """
    labelled = labelled.where(" and ".join(f"`{c}` is not null" for c in categories))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = pa.array(word_features(part.column("text")), pa.list_(pa.int32()))
            yield pa.record_batch([part.column("doc_id"), words, part.column("labels")], ["doc_id", "words", "labels"])

    chosen = drawn.select("doc_id", "text", F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
    table = chosen.mapInArrow(run, "doc_id long, words array<int>, labels array<int>").toArrow().sort_by("doc_id")
    labels = np.array(table.column("labels").to_pylist(), float).reshape(-1, len(categories))
    return fit_chain(Rows.of([np.array(w, np.int32) for w in table.column("words").to_pylist()]), labels)


def toxicity(docs: DataFrame, models: list[Linear], categories: Sequence[str]) -> DataFrame:
    """Per document: doc_id, the probability of each category as p_<name>, and the
    verdict on the last category, true from one half.

    A null or empty text has no words, so its probabilities are the models' base
    rates. Repeated rows are judged one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = ["doc_id", *(f"p_{c}" for c in categories), categories[-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = predict_chain(shared.value, Rows.of(word_features(part.column("text"))))
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, found.T.copy()), pa.array(found[:, -1] >= 0.5)], names)

    schema = ", ".join(["doc_id long", *(f"`{n}` double" for n in names[1:-1]), f"`{names[-1]}` boolean"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all ``documents`` with a chain fitted on ``labels``: first low quality,
    which often comes with toxic text or hides it, then toxic."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").selectExpr("doc_id", "1 - quality as low_quality", "toxic")
    categories = ["low_quality", "toxic"]
    return toxicity(docs, train(docs.select("doc_id", "text").join(labels, "doc_id"), categories), categories)
