"""Exact and approximate quantiles per group.

Exact quantiles are computed from a value histogram: values are first counted
per ``(group, value)`` (partial aggregation on the map side), then running
counts are taken over these values.  A group with many different values is
spread over tasks by ranges of values.  The interpolation is the linear one between order
statistics at position ``p * (n - 1)``, as in pandas and numpy.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators.ordering import running_totals


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
) -> DataFrame:
    """One row per group with a column per entry of ``probs`` (name -> p).

    Null values are ignored; a group with no non-null value yields nulls.
    """
    group_cols = list(group_cols)
    hist = (
        df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
        .groupBy(*group_cols, F.col(value_col).alias("_q_v"))
        .agg(F.count(F.lit(1)).alias("_q_cnt"))
    )
    hist = running_totals(hist, group_cols, "_q_v", ["_q_cnt"])
    # Order statistic k (0-based) is the largest value whose first rank <= k.
    first_rank = F.col("_q_cnt_upto") - F.col("_q_cnt")
    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_q_cnt_all") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(first_rank <= lo, F.col("_q_v"))).alias(f"_{name}_lo"),
            F.max(F.when(first_rank <= hi, F.col("_q_v"))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    out = hist.groupBy(*group_cols).agg(*aggs)
    cols = []
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append(
            F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).cast("double").alias(name)
        )
    return out.select(*group_cols, *cols)


def sketch_accuracy(rank_error: float) -> int:
    """``percentile_approx`` accuracy that keeps the rank error within ``rank_error * n``."""
    return int(math.ceil(2.0 / rank_error))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    rank_error: float = 0.01,
) -> DataFrame:
    """Quantiles that are actual values within ``rank_error * n`` of the exact rank.

    Uses the Greenwald-Khanna sketch behind ``percentile_approx``; its
    ``accuracy`` argument bounds the relative rank error by ``1 / accuracy``.
    The sketch is mergeable, so partial aggregation keeps hot groups cheap.
    """
    accuracy = sketch_accuracy(rank_error)
    names = list(probs)
    q = F.percentile_approx(
        F.col(value_col).cast("double"), [float(probs[n]) for n in names], accuracy
    )
    out = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(q.alias("_q"))
    return out.select(
        *group_cols, *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)]
    )
