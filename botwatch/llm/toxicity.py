"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs, pairs that skip one word, and the starts
of longer words, which inflected and compound forms share. Each weight has its
own learning rate, and the L1 penalty keeps most weights at zero, so the model
is a short list that every task can hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.tables import read_table

FEATURES = 1 << 20
TRAINING_ROWS = 32_000
WORD = re.compile(r"\w+")
STEM = 4


def text_features(text: str) -> np.ndarray:
    """Hashed feature numbers (from 1) of the whole text, repeats included."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B1) + h[1:]
    skips = h[:-2] * np.uint64(0x85EBCA77) + h[2:] * np.uint64(3)
    stems = [w[:STEM] for w in words if len(w) > STEM]
    starts = np.fromiter(map(xxhash.xxh32_intdigest, stems), np.uint64, len(stems)) * np.uint64(0xC2B2AE3D)
    mixed = np.concatenate([h, pairs, skips, starts]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64) % (FEATURES - 1) + 1


class Ftrl:
    """FTRL-proximal over yes/no features; feature 0 is the bias and has no penalty.

    Toxic texts are few, so an error on one counts ``toxic_weight`` times.
    """

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, toxic_weight: float = 3.0):
        self.toxic_weight = toxic_weight
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(self, i: np.ndarray) -> np.ndarray:
        z = self.z[i]
        l1 = np.where(i == 0, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(self.n[i])) / self.alpha + self.l2))

    def learn(self, i: np.ndarray, label: int) -> None:
        w, n = self.weights(i), self.n[i]
        g = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (self.toxic_weight if label else 1.0)
        self.z[i] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[i] = n + g * g


def train(labelled: DataFrame, epochs: int = 3) -> np.ndarray:
    """Weights learnt from ``labelled`` (text, label 0 or 1), a bounded sample.

    One task goes through the sample several times in a fixed order. Without
    any rows all weights are zero and every score is a half.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(text_features(t or "")).astype(np.int32) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], pa.array(found, pa.list_(pa.int32()))], names=["place", "label", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.append(0, f.values.to_numpy()), y) for b in batches for f, y in zip(b["found"], b["label"].to_pylist())]
        model = Ftrl()
        for _ in range(epochs):
            for i, label in rows:
                model.learn(i, label)
        weights = model.weights(np.arange(FEATURES))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])

    placed = labelled.select("text", F.col("label").cast("int"), F.xxhash64("text").alias("place"))
    learnt = (placed.mapInArrow(features, "place long, label int, found array<int>")
              .repartition(1).sortWithinPartitions("place").mapInArrow(learn, "feature long, weight double"))
    table, weights = learnt.toArrow(), np.zeros(FEATURES, np.float32)  # at most FEATURES rows
    weights[table["feature"].to_numpy()] = table["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the likelihood (0 to 1) that the text is toxic.

    Every text is read to its end. Null and empty texts get the score of no
    features at all. Other columns stay; one named ``score`` is replaced.
    """
    used = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((used.astype(np.int32), weights[used]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, np.float32)
        table[sent.value[0]] = sent.value[1]
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for row, text in enumerate(batch["text"].to_pylist()):
                found = text_features(text or "")
                sums[row] = table[0] + table[np.unique(found[table[found] != 0])].sum()
            scores = pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fitted_weights(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on at most ``rows`` labelled documents that are not held out.

    The sample is drawn from the labels by a hash of the id, so its ids are
    few enough to send to every task and no text is shuffled to find them.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    sample = usable.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id", F.lit(5)), "label").limit(rows)
    return train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score(docs, fitted_weights(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
