import math
from collections import defaultdict

import numpy as np
import pytest

from pagewise.llm import toxicity

CALM = ["the", "river", "runs", "past", "green", "hills", "and", "towns"]


def corpus(spark, n=600):
    """Made-up texts; those with the word "zorgle" are labelled toxic."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        words = list(rng.choice(CALM, 12))
        if i % 5 == 0:
            words[int(rng.integers(12))] = "zorgle"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(spark)
    weights = toxicity.trained_on_labels(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    held_out = rows.where(toxicity.fold(rows.doc_id) == toxicity.HELD_OUT_FOLD)
    found = toxicity.score_toxicity(held_out, weights, ["doc_id", "toxic"]).collect()
    assert len(found) > 50
    assert all((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in found)
    assert len(weights[0]) < 100


def plain_ftrl(examples, p):
    """The same updates, one coordinate at a time."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        if abs(z[i]) <= p.l1:
            return 0.0
        return -(z[i] - math.copysign(p.l1, z[i])) / ((p.beta + math.sqrt(n[i])) / p.alpha + p.l2)

    for _ in range(p.epochs):
        for features, label in examples:
            used = [*features, "bias"]
            w = {i: weight(i) for i in used}
            g = 1 / (1 + math.exp(-sum(w.values()))) - label
            for i in used:
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / p.alpha * w[i]
                n[i] += g * g
    return {i: weight(i) for i in z}


def test_weights_equal_a_plain_update_of_each_coordinate():
    rng = np.random.default_rng(6)
    examples = []
    for _ in range(200):
        features = np.unique(rng.integers(0, 30, 6))
        examples.append((features, int(3 in features or (7 in features and rng.random() < 0.7))))
    params = toxicity.FtrlParams(l1=0.5, epochs=3)
    found, expected = toxicity.ftrl(examples, params), plain_ftrl([(f.tolist(), y) for f, y in examples], params)
    assert found[-1] == pytest.approx(expected.pop("bias"))
    assert {i: found[i] for i in expected} == pytest.approx(expected) and any(w == 0 for w in expected.values())
    assert np.count_nonzero(found[:-1]) == sum(w != 0 for w in expected.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "a"), (3, "zorgle", "a"), (3, "zorgle", "a"), (None, "x " * 200_000, "a")],
        "doc_id long, text string, score string",
    )
    labels = spark.createDataFrame([(3, 1), (3, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    weights = toxicity.trained_on_labels(docs, labels)
    found = toxicity.score_toxicity(docs, weights, ["doc_id"]).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    weights = toxicity.trained_on_labels(docs, labels)
    assert [r.score for r in toxicity.score_toxicity(docs, weights, ["doc_id"]).collect()] == [0.5]
