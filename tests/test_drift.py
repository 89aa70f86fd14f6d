"""Distances between the feature distributions of two tables."""

import numpy as np
import pytest

from pagewise.operators import features, labelling, stats
from pagewise.plans import inference, modeling
from pagewise.sources.tables import read_table


def plain_distance(a, b):
    values = np.union1d(a, b)
    shares = [np.searchsorted(np.sort(x), values, "right") / len(x) for x in (a, b)]
    return np.abs(shares[0] - shares[1]).max()


def test_distances_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    a = {"same": np.arange(500.0), "apart": np.zeros(500), "many": rng.normal(size=500), "few": rng.integers(0, 3, 500) * 1.0}
    b = {"same": np.arange(500.0), "apart": np.ones(500), "many": rng.normal(0.4, 2, 500), "few": rng.integers(0, 5, 500) * 1.0}
    tables = [spark.createDataFrame(list(zip(*(x.tolist() for x in t.values()))), ", ".join(f"{n} double" for n in t)) for t in (a, b)]
    found = {r.feature: r for r in stats.feature_drift(*tables, list(a)).collect()}
    assert (found["same"].distance, found["apart"].distance) == (0.0, 1.0)
    for name in a:
        assert found[name].distance == pytest.approx(plain_distance(a[name], b[name]))
        assert found[name].mean_training == pytest.approx(a[name].mean())
        assert found[name].mean_incoming == pytest.approx(b[name].mean())
    nothing = stats.feature_drift(tables[0], tables[1].limit(0), list(a)).collect()
    assert len(nothing) == 4
    assert all((r.n_training, r.n_incoming, r.mean_incoming, r.distance) == (500, 0, None, None) for r in nothing)


def test_drift_of_the_model_inputs(spark, data_root):
    data_dir = str(data_root / "odd")
    found = {r.feature: r for r in modeling.feature_drift_query(spark, data_dir).collect()}
    assert set(found) == set(features.MODEL_FEATURES)
    learned = labelling.paired_spans(read_table(spark, data_dir, "span_rows"), read_table(spark, data_dir, "annotations"))
    incoming = inference.load_inference_spans(spark, data_dir)
    sizes = [np.array([r.font_size or 0.0 for r in df.select("font_size").collect()]) for df in (learned, incoming)]
    assert (found["font_size"].n_training, found["font_size"].n_incoming) == tuple(map(len, sizes))
    assert found["font_size"].distance == pytest.approx(plain_distance(*sizes))
