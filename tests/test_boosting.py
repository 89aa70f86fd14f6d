"""Boosted trees: splits against a search over every threshold, folds, and repeatable fits."""

import numpy as np
import pytest

from pagewise.operators import boosting
from pagewise.operators.boosting import BoostingParams

FEATURES = ["a", "b", "c"]
PLAIN = BoostingParams(rounds=1, depth=2, row_sample=1.0, column_sample=1.0)


def table(spark, x, y, folds=None, parts=1):
    rows = [(i, int(t), None if folds is None else int(folds[i]), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "position long, target int, fold int, a double, b double, c double").repartition(parts)


def plain_gain(slope, curve):
    return slope.sum() ** 2 / (curve.sum() + boosting.LEAF_PENALTY)


def plain_split(x, slope, curve):
    """``(gain, feature, rows on the left)`` of the best of all thresholds."""
    best = (0.0, -1, None)
    for f in range(x.shape[1]):
        for value in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= value
            if min(curve[left].sum(), curve[~left].sum()) >= boosting.LEAST_WEIGHT:
                gain = plain_gain(slope[left], curve[left]) + plain_gain(slope[~left], curve[~left]) - plain_gain(slope, curve)
                if gain > best[0] + 1e-9:
                    best = (gain, f, left)
    return best


@pytest.mark.parametrize("parts", [1, 3])
def test_splits_equal_a_search_over_all_thresholds(spark, parts):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (90, 3))
    y = (x[:, 1] > 4) + (x[:, 0] + rng.integers(0, 3, 90) > 6)
    trees, _ = boosting.fit_trees(table(spark, x, y, parts=parts), FEATURES, 3, PLAIN)
    for k in range(3):
        slope, curve = 1 / 3 - (y == k), np.full(90, 2 * 1 / 3 * 2 / 3)
        nodes = {0: np.ones(90, dtype=bool)}
        for node in range(3):
            inside = nodes[node]
            gain, feature, left = plain_split(x[inside], slope[inside], curve[inside])
            assert trees.feature[k, node] == feature and trees.gain[k, node] == pytest.approx(gain)
            if feature < 0:
                break
            rows = np.flatnonzero(inside)
            for child, part in ((2 * node + 1, left), (2 * node + 2, ~left)):
                nodes[child] = np.isin(np.arange(90), rows[part])
                here = nodes[child]
                assert trees.value[k, child] == pytest.approx(-0.1 * slope[here].sum() / (curve[here].sum() + boosting.LEAF_PENALTY))
            assert (trees.leaves(x.astype(float))[:, k] != 0).all()


def test_folds_are_judged_by_models_that_never_saw_them(spark):
    rng = np.random.default_rng(5)
    x, folds = rng.random((300, 3)), np.arange(300) % 3
    y = (x[:, 0] > 0.5).astype(int)
    y[folds == 2] = 1 - y[folds == 2]  # what the other folds teach is wrong here
    params = BoostingParams(rounds=7, depth=2)
    trees, accuracy = boosting.fit_trees(table(spark, x, y, folds), FEATURES, 2, params, 3)
    assert accuracy[2] < 0.1
    alone, none = boosting.fit_trees(table(spark, x, y), FEATURES, 2, params)
    assert none == []
    # The folds' models change nothing about the model of all rows, except which features chance offers it.
    scores = [boosting.predicted_scores(t, x, 2).argmax(axis=1) == y for t in (trees, alone)]
    assert min(s.mean() for s in scores) > 0.6


def test_missing_values_go_with_the_largest_and_constant_features_are_ignored(spark):
    x = np.array([[1.0, 5, 0], [2, 5, 0], [np.nan, 5, 0], [9, 5, 0]] * 10)
    y = np.array([0, 0, 1, 1] * 10)
    trees, _ = boosting.fit_trees(table(spark, x, y), FEATURES, 2, BoostingParams(rounds=3, depth=1, row_sample=1.0, column_sample=1.0))
    assert (boosting.predicted_scores(trees, x, 2).argmax(axis=1) == y).all()
    assert set(trees.feature[trees.feature >= 0]) == {0}


def test_rounds_of_one_partition_share_a_job(spark):
    rng = np.random.default_rng(7)
    x = rng.random((200, 3))
    rows, params = table(spark, x, x[:, 0] + x[:, 1] > 1), BoostingParams(rounds=10, depth=4)
    spark.sparkContext.setJobGroup("boosting", "fit")
    trees, _ = boosting.fit_trees(rows, FEATURES, 2, params)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (trees.feature[:, 3:7] >= 0).any() and len(jobs) < 20


@pytest.mark.parametrize("depth", [1, 6, 7])
def test_scores_are_the_values_of_the_leaves_that_rows_reach(depth):
    rng = np.random.default_rng(depth)
    trees = boosting.Trees.stumps(8, depth)
    inner = 2**depth - 1
    trees.feature[:, :inner] = rng.integers(-1, 3, (8, inner))
    trees.threshold[:, :inner] = rng.integers(0, 5, (8, inner))
    trees.value[:] = rng.random(trees.value.shape)
    rows = rng.integers(0, 6, (150, 3)).astype(float)
    rows[::9, 1] = np.nan
    expected = np.zeros((150, 2))
    for i, row in enumerate(rows):
        for t in range(8):
            node = 0
            while trees.feature[t, node] >= 0:
                node = 2 * node + (1 if row[trees.feature[t, node]] <= trees.threshold[t, node] else 2)
            expected[i, t % 2] += trees.value[t, node]
    assert boosting.predicted_scores(trees, rows, 2) == pytest.approx(expected)
    assert boosting.predicted_scores(trees, rows[:0], 2).shape == (0, 2)


def test_rows_of_one_partition_take_no_more_jobs_for_more_rounds(spark):
    rng = np.random.default_rng(8)
    x = rng.random((200, 3))
    rows = table(spark, x, x[:, 0] + x[:, 1] > 1, np.arange(200) % 3)
    jobs = []
    for rounds in (5, 20):
        spark.sparkContext.setJobGroup(f"boosting-{rounds}", "fit")
        trees, accuracy = boosting.fit_trees(rows, FEATURES, 2, BoostingParams(rounds=rounds, depth=2), 3)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{rounds}")))
        assert len(trees.feature) == 2 * rounds and min(accuracy) > 0.5
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_features_of_few_ranks_are_looked_up_together():
    rng = np.random.default_rng(9)
    sizes = [2] * 9 + [60, 60]
    used = [(rng.integers(0, n, 50), rng.integers(0, 2**63, (n, 4)).astype(np.uint64)) for n in sizes]
    joined = boosting._looked_up_together(used)
    assert len(joined) == 3
    found, expected = (np.bitwise_and.reduce([mask[rank] for rank, mask in part]) for part in (joined, used))
    assert (found == expected).all()
