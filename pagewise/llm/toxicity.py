"""Toxicity: logistic regression by FTRL-proximal over hashed words, word pairs and skip-grams.

A text's features are the distinct words, neighbouring pairs, and pairs with
one word between them.  Each coordinate has its own learning rate, and the L1
term keeps most weights at exactly zero, so tasks get only a few thousand
weights.  Null and empty texts have no features and score by the bias alone.
Repeated rows each get a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import WordHashes, bounded_sample, documents, fold, map_texts
from pagewise.sources.tables import read_table

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 16_000
HELD_OUT_FOLD = 2
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class FtrlParams:
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 10


def _features(text: str, hashes: WordHashes) -> np.ndarray:
    """Features of a text in order, with repeats: words in the lower half of the space, pairs in the upper."""
    words = np.fromiter(map(hashes.__getitem__, _WORD.findall(text.lower())), dtype=np.uint64)
    shift, odd = np.uint64(65 - FEATURE_BITS), np.uint64(0x9E3779B97F4A7C15)
    half = 1 << (FEATURE_BITS - 1)
    parts = [words >> shift]
    for gap in (1, 2):
        pairs = (words[:-gap] * odd + np.uint64(gap)) ^ (words[gap:] >> np.uint64(7))
        parts.append(((pairs * odd) >> shift) + np.uint64(half))
    return np.concatenate(parts).astype(np.int32)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def ftrl(examples: list[tuple[np.ndarray, int]], params: FtrlParams) -> np.ndarray:
    """Weights after ``params.epochs`` passes over ``(distinct features, label)``; the last one is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - params.l1, 0)
        return -shrunk / ((params.beta + np.sqrt(n[i])) / params.alpha + params.l2)

    for _ in range(params.epochs):
        for features, label in examples:
            i = np.append(features, size - 1)
            w = weights(i)
            g = _sigmoid(w.sum()) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / params.alpha * w
            n[i] += g * g
    return weights(slice(None))


def fit_toxicity(docs: DataFrame, params: FtrlParams = FtrlParams()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the non-zero weights learnt from ``doc_id, text, toxic``.

    FTRL visits examples one after another, so one task does the fit: give it
    a bounded sample.  Examples are visited in the order of a hash of their
    id, so the result does not depend on the partitioning.
    """

    def make():
        hashes = WordHashes()
        return lambda texts: {"features": [np.unique(_features(t, hashes)) for t in texts]}

    rows = map_texts(docs, make, "features array<int>", ["doc_id", "toxic"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, examples = [], []
        for batch in batches:
            values = batch.column("features")
            for i, (key, label) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("toxic").to_pylist())):
                features = np.array(values[i].values.to_numpy(zero_copy_only=False), dtype=np.int32)
                order.append((xxhash.xxh64_intdigest(str(key)), features.tobytes(), len(order)))
                examples.append((features, label))
        weights = ftrl([examples[i] for _, _, i in sorted(order)], params)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])

    learnt = rows.repartition(1).mapInArrow(fit, "feature long, weight double").toPandas()
    return learnt["feature"].to_numpy(), learnt["weight"].to_numpy()


def score_toxicity(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with the probability ``score`` that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        dense = np.zeros((1 << FEATURE_BITS) + 1)
        dense[shared.value[0]] = shared.value[1]
        hashes = WordHashes()

        def score(texts: list[str]) -> dict[str, object]:
            sums = np.empty(len(texts))
            for i, text in enumerate(texts):
                features = _features(text, hashes)
                telling = np.unique(features[dense[features] != 0])
                sums[i] = dense[telling].sum() + dense[-1]
            return {"score": _sigmoid(sums)}

        return score

    return map_texts(docs, make, "score double", keep, text_col)


def trained_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Weights from about ``max_rows`` labelled documents outside the held-out fold.

    A document with several labels is toxic if one of them says so; null
    labels count as none.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = bounded_sample(known, "doc_id", max_rows)
    # The sample is bounded by max_rows, so it may be sent to every task.
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by weights that never saw the held-out fold."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, trained_on_labels(docs, read_table(spark, data_dir, "labels")), ["doc_id"])
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
