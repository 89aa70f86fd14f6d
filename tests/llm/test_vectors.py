import numpy as np
import pytest

from pagewise.llm import vectors


def plain(rows):
    """``{key: (links, component)}`` by comparing all pairs."""
    usable = {}
    for key, vector, label in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            usable[key] = (np.array(vector, dtype=float), label)
    near = {key: {key} for key, _, _ in rows}
    for a, (x, label) in usable.items():
        for b, (y, other) in usable.items():
            if label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= vectors.MIN_COSINE:
                near[a].add(b)
    root = {key: key for key in near}
    for _ in near:
        root = {key: min(root[other] for other in near[key]) for key in near}
    return {key: (len(near[key]) - 1, root[key]) for key in near}


@pytest.mark.parametrize("list_vectors", [15, 4000])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, list_vectors):
    monkeypatch.setattr(vectors, "LIST_VECTORS", list_vectors)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12))
    found = [centres[i % 30] + rng.normal(size=12) * rng.choice([0.0, 0.05, 0.12]) for i in range(200)]
    rows = [(i, (v * rng.choice([1.0, 3.0])).tolist(), int(i % 30 < 20)) for i, v in enumerate(found)]
    rows += [(300, None, 1), (301, [], 1), (302, [0.0] * 12, 1), (303, [None] + [1.0] * 11, 1), (304, [float("nan")] * 12, 1)]
    rows += [(305, [float("inf")] + [1.0] * 11, 1), (306, rows[0][1], None), (307, [1.0, 2.0], 1), (308, [1.0, 2.001], 1), (309, [1e200] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    result = vectors.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in result} == plain(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in result)


def test_every_list_within_reach_is_probed():
    rng = np.random.default_rng(5)
    points = vectors.unit_rows(rng.normal(size=(600, 6)))
    index = vectors.fit_index(points, 20)
    home, near = index.probes(points, 0.3)
    close = np.sqrt(vectors.squared_distances(points, points)) <= 0.3
    assert near[np.nonzero(close)[0], home[np.nonzero(close)[1]]].all()
    assert near.mean() < 0.6


def test_repeated_rows_clashing_names_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [1.0, 0.0], 1, "y")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    result = sorted((r.vec_id, r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect())
    assert result == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert vectors.near_duplicate_vectors(table.limit(0)).collect() == []
