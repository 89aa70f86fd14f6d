"""Real shares of classes from the probabilities of a model that expects equal ones; the rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewise.operators import shares


def test_known_shares_are_recovered(spark):
    rng = np.random.default_rng(2)
    real = np.array([0.9, 0.07, 0.03])
    label = rng.choice(3, 20_000, p=real)
    seen = rng.normal(np.array([0.0, 2.5, 5.0])[label], 1)
    likelihood = np.exp(-((seen[:, None] - np.array([0.0, 2.5, 5.0])) ** 2) / 2)
    given = likelihood / likelihood.sum(axis=1, keepdims=True)
    rows = spark.createDataFrame(list(zip(label.tolist(), given.tolist())), "label int, probabilities array<double>")
    found = shares.estimate_shares(rows, 3)
    assert found == pytest.approx(real.tolist(), abs=0.01)
    fixed = rows.withColumn("corrected", shares.corrected(F.col("probabilities"), found))
    values = np.array([r.corrected for r in fixed.collect()])
    assert values.sum(axis=1) == pytest.approx(1) and values.mean(axis=0) == pytest.approx(found, abs=1e-4)
    right = [(p.argmax(axis=1) == label).mean() for p in (given, values)]
    assert right[1] > right[0]


def test_no_rows_leave_equal_shares(spark):
    assert shares.estimate_shares(spark.createDataFrame([], "probabilities array<double>"), 4) == [0.25] * 4


def test_weights_are_added_up_once_per_row(spark):
    rows = spark.createDataFrame([([1.0, 3.0],), ([0.5, 0.5],)], "probabilities array<double>")
    fixed = rows.select(shares.corrected(F.col("probabilities"), [0.25, 0.25]).alias("c"))
    assert [r.c for r in fixed.collect()] == [[0.25, 0.75], [0.5, 0.5]]
    assert fixed._jdf.queryExecution().optimizedPlan().toString().count("zip_with") == 1
