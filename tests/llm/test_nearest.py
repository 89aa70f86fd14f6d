import numpy as np
import pytest

from pagewise.llm import nearest


def plain_search(members, queries, k):
    """``{(query id, rank): (id, score)}`` by comparing all pairs with Python's whole numbers."""
    found = {}
    for asked, q in queries:
        scores = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in members if i != asked and len(v) == len(q)]
        found |= {(asked, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def searched(spark, members, queries, k):
    tables = [spark.createDataFrame(rows, "id long, vector array<long>") for rows in (members, queries)]
    return {(r.query_id, r.rank): (r.id, r.score) for r in nearest.largest_products(*tables, k).collect()}


def test_results_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAST_SHARDS", 3)
    rng = np.random.default_rng(5)
    centres = rng.integers(-300, 300, (12, 8))
    points = centres[rng.integers(0, 12, 2500)] + rng.integers(-20, 20, (2500, 8))
    points[:900] = points[0]  # many ties
    members = [(i, v) for i, v in enumerate(points.tolist())] + [(5000, [1, 2]), (5001, [3, 4]), (5002, [5])]
    queries = [m for m in members if m[0] % 50 == 0 or m[0] >= 5000]
    assert searched(spark, members, queries, 10) == plain_search(members, queries, 10)


def test_large_numbers_stay_exact(spark):
    members = [(i, [2**30 + i, 2**31 - 3 * i, -7]) for i in range(40)]
    assert searched(spark, members, members[:3], 4) == plain_search(members, members[:3], 4)


@pytest.mark.parametrize("leaf", [1, 16, 1000])
def test_trees_have_tight_boxes_and_prune(leaf):
    points = np.random.default_rng(1).integers(-99, 99, (700, 3))
    tree = nearest.Tree.build(points, np.arange(700), leaf)
    leaves = [rows for rows, children in zip(tree.rows, tree.children) if not children]
    assert sorted(i for rows in leaves for i in tree.ids[rows]) == list(range(700))
    for low, high, rows in zip(tree.low, tree.high, tree.rows):
        inside = tree.points[rows]
        assert (inside.min(axis=0) == low).all() and (inside.max(axis=0) == high).all()
    out_of_reach = nearest.search(tree, points[:5], np.full(5, -1), np.full(5, 10**9), 2)
    assert all(len(column) == 0 for column in out_of_reach)


def test_unusable_vectors_and_empty_tables(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, vector int")
    vectors = nearest.scaled_vectors(table, "vec_id", "embedding")
    assert sorted((r.id, r.vector) for r in vectors.collect()) == [(1, [512, -1]), (6, [])]
    assert nearest.largest_products(vectors, vectors).collect() == []
    assert nearest.largest_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_repeated_rows_are_each_asked_and_found(spark):
    members = [(1, [1]), (2, [5]), (2, [5]), (3, [4])]
    tables = [spark.createDataFrame(rows, "id long, vector array<long>") for rows in (members, [(1, [1]), (1, [1])])]
    found = sorted(tuple(r) for r in nearest.largest_products(*tables, 2).collect())
    assert found == [(1, 1, 2, 5), (1, 1, 2, 5), (1, 2, 2, 5), (1, 2, 2, 5)]
