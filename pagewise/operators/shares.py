"""Class probabilities for the real shares of the classes.

A model that learned from equally large classes expects as many headings as body text.
The real shares follow from its probabilities for unlabelled rows, by
expectation maximisation: weigh the probabilities with the shares, take the means as
the new shares, and repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6


def estimate_shares(rows: DataFrame, classes: int, probabilities: str = "probabilities", tolerance: float = TOLERANCE) -> list[float]:
    """Share of each class among ``rows``, a stored table with class probabilities.

    One job per step reads that column alone, and returns a sum per class and task.
    """
    shares = np.full(classes, 1 / classes)
    while True:

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(classes), 0
            for batch in batches:
                weighted = batch.column(0).flatten().to_numpy().reshape(-1, classes) * shares
                total += (weighted / weighted.sum(axis=1, keepdims=True)).sum(axis=0)
                n += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()]), pa.array([n])], names=["total", "n"])

        found = rows.select(probabilities).mapInArrow(sums, "total array<double>, n long").toArrow()
        n = sum(found["n"].to_pylist())
        if not n:
            return shares.tolist()
        new = np.sum(found["total"].to_pylist(), axis=0) / n
        settled = np.abs(new - shares).max() <= tolerance
        shares = new
        if settled:
            return shares.tolist()


def with_value(value: Column, then: Callable[[Column], Column]) -> Column:
    """What ``then`` makes of ``value``, which is worked out once per row, even if ``then`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), then), 0)


def scaled(weights: Column) -> Column:
    """An array of numbers scaled to a sum of one."""

    def over_total(known: Column) -> Column:
        total = F.aggregate(known, F.lit(0.0), lambda a, x: a + x)
        return with_value(total, lambda t: F.transform(known, lambda x: x / t))

    return with_value(weights, over_total)


def corrected(probabilities: Column, shares: list[float]) -> Column:
    """Probabilities weighed with the shares, and scaled to a sum of one."""
    return scaled(F.zip_with(probabilities, F.array(*[F.lit(float(s)) for s in shares]), lambda p, s: p * s))
