"""Toxicity scores by logistic regression over hashed word n-grams.

Features are words, pairs of neighbouring words, and pairs with one word
between them, hashed to a fixed number of places.  FTRL-proximal training gives
each place a learning rate of its own and keeps most weights at zero, so that
the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table
from recordsync.llm.text import ALPHANUMERIC, Words, mixed, windows, words

BITS = 20
#: Learning rate and sparsity, chosen on held-out rows.
ALPHA, L1 = 1.0, 4.0
#: The most labelled rows that training passes over.
MOST_ROWS = 20_000


def places(w: Words) -> np.ndarray:
    """Three feature places for the word at each position; 0 stands for none."""
    out = np.zeros((len(w.code), 3), np.int64)
    pair, skip = windows(w.code, 2), mixed(w.code[:-2] * np.uint64(3) + w.code[2:])
    for k, code in enumerate((w.code, pair, skip)):
        out[:len(code), k] = np.maximum(code >> np.uint64(64 - BITS), 1)
        out[~w.room(k + 1), k] = 0
    return out


class Ftrl:
    """FTRL-proximal logistic regression; ``weights()`` are exact zeros up to ``l1``."""

    def __init__(self, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step for a row with features at the distinct places ``at``."""
        w, n = self.weights(at), self.n[at]
        step = 1 / (1 + np.exp(-np.clip(self.bias + w.sum(), -35, 35))) - label
        self.z[at] += step - (np.sqrt(n + step * step) - np.sqrt(n)) / self.alpha * w
        self.n[at] += step * step
        self.bias -= 0.01 * step

    @classmethod
    def trained(cls, batches: Iterator[tuple[pa.Array, np.ndarray]], epochs: int = 2, **settings: float) -> Ftrl:
        """A model of (texts, labels); only the texts' features are held."""
        model, rows = cls(**settings), []
        for texts, labels in batches:
            found = []
            for w in words(texts, ALPHANUMERIC, lower=True):
                at = places(w).astype(np.int32)
                found += [np.unique(at[a:b]) for a, b in zip(w.bounds, w.bounds[1:])]
            rows += zip(found, labels.tolist())
        for _ in range(epochs):
            for at, label in rows:
                model.learn(at[at > 0], label)
        return model


def fit(labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        most_rows: int = MOST_ROWS) -> DataFrame:
    """Weights (place, weight) learnt from rows with a text and a label of 0 or 1.

    Training passes over at most ``most_rows`` of them, picked by a hash of the
    id, in one task.  Place 0 holds the bias.  Without rows, only a bias of 0
    comes back: every score is then one half.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Ftrl.trained(((x.column(0), x.column(1).to_numpy()) for x in batches), alpha=ALPHA, l1=L1)
        weights = model.weights()
        weights[0] = model.bias
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(weights[at])], names=["place", "weight"])

    sample = (labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.xxhash64(id_col).alias("_order"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
              .orderBy("_order", "text").limit(most_rows))
    return sample.select("text", "label").coalesce(1).mapInArrow(train, "place int, weight double")


def scored(df: DataFrame, model: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``df`` with each whole text's probability of being toxic.

    A null or empty text gets the score of the bias alone.  A column that is
    named like ``score_col`` is replaced; the others stay.
    """
    weights = np.zeros(1 << BITS, np.float32)  # the model's size is fixed
    for row in model.collect():
        weights[row.place] = row.weight
    shared = df.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in df.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, own = float(shared.value[0]), shared.value.copy()
        own[0] = 0
        for batch in batches:
            sums = [np.zeros(0)]
            for w in words(batch.column(batch.num_columns - 1), ALPHANUMERIC, lower=True):
                at = places(w)
                # As in training, a feature counts once a text.
                row = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))[:, None]
                seen = own[at] != 0
                keys = np.unique((row << BITS | at)[seen])
                sums.append(np.bincount(keys >> BITS, own[keys & ((1 << BITS) - 1)], len(w.bounds) - 1))
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + bias, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], names=[*kept, score_col])

    schema = df.select(*[F.col(f"`{c}`") for c in kept], F.lit(0.0).alias(score_col)).schema
    return df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("_text")).mapInArrow(score, schema)


def without_toxic(df: DataFrame, model: DataFrame, most: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that score below ``most``, with all their columns."""
    score = max(df.columns, key=len) + "_score"  # longer than any other name
    return scored(df, model, text_col, score).where(F.col(score) < most).select(*[F.col(f"`{c}`") for c in df.columns])


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def corpus_model(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity model of the labelled documents outside the held-out fifth.

    Labels are picked before they meet the texts, in the order of ``fit``, so
    only texts to learn from are moved.
    """
    labels = (corpus_table(spark, root, "labels").select("doc_id", "toxic")
              .where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(MOST_ROWS))
    return fit(corpus_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    return scored(documents, corpus_model(spark, root)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
