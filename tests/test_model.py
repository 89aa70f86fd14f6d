"""The classifier: label map order, probabilities, save and reload, metrics consistent with predictions."""

import random
import tempfile

from pyspark.sql import functions as F

from pagewise.operators import model
from pagewise.operators.features import MODEL_FEATURES
from pagewise.operators.model import BoostingParams, Bundle

LABELS = ["normal", "H1", "TITLE", "H2", "h2"]


def _rows(spark, n=240):
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        label = LABELS[i % len(LABELS)]
        k = LABELS.index(label)
        values = [rnd.random() + (3.0 * k if j < 6 else 0.0) for j in range(len(MODEL_FEATURES))]
        rows.append((i, label, *values))
    cols = ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, f"row_no int, label string, {cols}").withColumn("position", F.col("row_no"))


def test_label_map_is_code_point_order(spark):
    indexer = model.label_indexer(_rows(spark, 20))
    assert indexer.labels == sorted(LABELS)


def test_fit_predict_save_reload(spark):
    rows = _rows(spark)
    params = BoostingParams(rounds=3, depth=3)
    bundle = model.fit_bundle(rows, rows, params)
    assert bundle.labels == sorted(LABELS) and bundle.features == MODEL_FEATURES
    scored = model.predict(bundle, rows)
    probs = scored.select(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-6 for r in probs)
    assert model.accuracy(scored) > 1.0 / len(LABELS)
    path = tempfile.mkdtemp(prefix="bundle-") + "/model"
    bundle.save(path)
    again = Bundle.load(path)
    assert again.labels == bundle.labels and again.features == bundle.features
    before = sorted((r.row_no, r.predicted_label) for r in scored.collect())
    after = sorted((r.row_no, r.predicted_label) for r in model.predict(again, rows).collect())
    assert before == after
    importances = dict(model.feature_importances(bundle))
    assert abs(sum(importances.values()) - 1.0) < 1e-6


def test_class_report_is_consistent(spark):
    preds = spark.createDataFrame(
        [("A", "A"), ("A", "B"), ("B", "B"), ("B", "B"), ("C", "A")], "label string, predicted_label string"
    )
    report = {r.label: r for r in model.class_report(preds).collect()}
    assert abs(report["A"].precision - 0.5) < 1e-12 and abs(report["A"].recall - 0.5) < 1e-12
    assert abs(report["B"].precision - 2 / 3) < 1e-12 and report["B"].recall == 1.0
    assert report["C"].precision == 0.0 and report["C"].f1 == 0.0 and report["C"].support == 1
    assert abs(report["accuracy"].f1 - 0.6) < 1e-12 and report["accuracy"].support == 5
    macro = (report["A"].f1 + report["B"].f1 + report["C"].f1) / 3
    assert abs(report["macro avg"].f1 - macro) < 1e-12


def test_label_disagreements_equal_separate_labellings(spark):
    from pagewise.operators import heuristic
    from pagewise.plans import modeling

    bundle = model.fit_bundle(_rows(spark), _rows(spark), BoostingParams(rounds=3, depth=3))
    # Made-up inference spans of two documents, including a span with no size.
    rnd = random.Random(9)
    texts = ["Annual Report", "1. Overview", "body text of the report", "Scope", "notes", "Appendix A"]
    rows = []
    for doc in ("a", "b"):
        for i in range(30):
            size = None if (doc, i) == ("b", 4) else rnd.choice([9.0, 10.0, 12.0, 16.0, 24.0])
            y0 = rnd.random() * 700
            rows.append((doc, i, rnd.choice(texts), size, rnd.randint(0, 1), 0, 50.0, y0, 300.0, y0 + 12, i // 10,
                         int(y0 < 100), int(y0 > 600), 0))
    inf = spark.createDataFrame(
        rows,
        "doc_stem string, span_idx int, text string, font_size double, bold int, italic int, x0 double, "
        "y0 double, x1 double, y1 double, page int, is_near_top int, is_near_bottom int, is_near_edge int",
    )
    got = {(r.doc_stem, r.span_idx): (r.rule_label, r.model_label) for r in modeling.label_disagreements(bundle, inf).collect()}
    rules = {(r.doc_stem, r.span_idx): r.label for r in heuristic.heuristic_levels(inf).collect()}
    scored = {(r.doc_stem, r.span_idx): r.predicted_label for r in modeling.score_inference(bundle, inf).collect()}
    want = {k: (rules[k], m) for k, m in scored.items() if k in rules and rules[k] != m}
    assert got == want
