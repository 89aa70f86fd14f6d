"""The model path with a bundle of a few boosting rounds."""

import numpy as np
import pytest

from pagewise.operators.model import BoostingParams, Bundle
from pagewise.plans import inference, modeling, training

SMALL = BoostingParams(rounds=3, depth=3)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def bundle(spark, data_dir):
    return Bundle.load(modeling.ensure_bundle(spark, data_dir, SMALL) + "/model")


@pytest.fixture(scope="module")
def spans(spark, data_dir):
    return inference.load_inference_spans(spark, data_dir)


def test_training_prints_its_reports(spark, data_dir, capsys):
    modeling.ensure_bundle(spark, data_dir, BoostingParams(rounds=2, depth=2))
    printed = capsys.readouterr().out
    for part in ("class counts before balancing", "class counts after balancing", "accuracy by fold", "class report", "weighted avg", "most important features"):
        assert part in printed


def test_a_finished_bundle_is_reused(spark, data_dir, bundle, capsys):
    modeling.ensure_bundle(spark, data_dir, SMALL)
    assert capsys.readouterr().out == ""


def test_top_classes_are_those_of_the_whole_document(bundle, spans):
    scored = {(r.doc_stem, r.span_idx): r for r in modeling.score_inference(bundle, spans).collect()}
    top = [r for r in modeling.top_classes(bundle, spans).collect() if r["rank"] == 1]
    assert top
    for r in top:
        assert abs(scored[r.doc_stem, r.span_idx].probability - r.probability) < 1e-12
    heads = {}
    for stem, span in scored:
        heads.setdefault(stem, []).append(span)
    assert {(r.doc_stem, r.span_idx) for r in top} == {(d, s) for d, found in heads.items() for s in sorted(found)[:10]}


def test_fallback_labels(bundle, spans):
    found = modeling.classify_with_fallback(bundle, spans)
    assert dict(found.dtypes)["page"] == "int"
    rows = found.collect()
    assert len(rows) == spans.count()
    methods = {}
    for r in rows:
        methods.setdefault(r.doc_stem, set()).add(r.method)
    assert all(len(m) == 1 for m in methods.values())
    rules = {(r.doc_stem, r.span_idx): r.label for r in inference.classify_heuristic_spans(spans).collect()}
    redone = [r for r in rows if r.method == "heuristic"]
    assert all(r.label == rules[r.doc_stem, r.span_idx] for r in redone)


def test_metrics_of_training_and_cross_validation_agree(spark, data_dir, bundle):
    folds = {r.fold: r for r in modeling.cross_validate_query(spark, data_dir, SMALL).collect()}
    values = [folds[f].accuracy for f in range(5)]
    assert all(0.5 < v <= 1 for v in values) and len(folds) == 6
    assert folds[None].accuracy == pytest.approx(np.mean(values)) and folds[None].std == pytest.approx(np.std(values))
    metrics = {r.metric: r.value for r in modeling.train_outline_model_query(spark, data_dir, SMALL).collect()}
    assert metrics["cv_mean_accuracy"] == folds[None].accuracy and metrics["cv_std_accuracy"] == folds[None].std
    assert metrics["validation_accuracy"] > 0.5 and metrics["train_accuracy"] > 0.5


def test_whole_documents_are_held_out(spark, data_dir, capsys):
    found = modeling.evaluate_unseen_documents_query(spark, data_dir, SMALL).collect()
    assert "accuracy on held-out documents" in capsys.readouterr().out
    labels = {}
    for r in training.label_training_corpus_query(spark, data_dir).collect():
        labels.setdefault(r.doc_stem, []).append(r.label)
    assert {r.doc_stem: (r.n_spans, r.n_headings) for r in found} == {
        doc: (len(own), sum(label != "normal" for label in own)) for doc, own in labels.items()
    }
    unseen = {r.doc_stem for r in found if r.split == "held_out"}
    assert len(unseen) == max(1, round(len(labels) / 5))
    assert all(0 <= r.correct_headings <= r.correct <= r.n_spans for r in found)
    kept = modeling._bundle_dir(spark, data_dir, SMALL) + "-unseen/rows"
    trained_on = {r.doc_stem for r in spark.read.parquet(kept).select("doc_stem").distinct().collect()}
    assert trained_on and not trained_on & unseen


def test_one_document_cannot_be_held_out(spark):
    labels = spark.createDataFrame([("only", 0, "H1"), ("only", 1, "normal")], "doc_stem string, row_no long, label string")
    with pytest.raises(ValueError, match="at least two"):
        modeling.hold_out_documents(labels)


def test_outlines_come_from_the_model_asked_for(spark, data_dir, capsys):
    known = {r.doc_stem for r in inference.extract_outlines_frame(spark, data_dir).collect()}
    for query in (modeling.extract_outlines_with_model_query, modeling.outlines_with_aligned_model_query):
        found = query(spark, data_dir, SMALL).collect()
        assert {r.doc_stem for r in found} == known and {r.method for r in found} <= {"model", "heuristic"}
    assert capsys.readouterr().out.count("outline run:") == 2


def test_aligned_labels_teach_headings_of_unseen_documents(spark, data_dir):
    found = modeling.evaluate_aligned_labels_query(spark, data_dir, BoostingParams(rounds=5, depth=3)).collect()
    unseen = [r for r in found if r.split == "held_out"]
    assert sum(r.correct_headings for r in unseen) > 0.7 * sum(r.n_headings for r in unseen) > 0


def test_top_classes_score_only_the_spans_that_they_show(bundle, spans, monkeypatch):
    scored, predict = [], modeling.model.predict

    def counted(used, rows):
        scored.append(rows.count())
        return predict(used, rows)

    monkeypatch.setattr(modeling.model, "predict", counted)
    shown = modeling.top_classes(bundle, spans).select("doc_stem", "span_idx").distinct().count()
    assert scored == [shown] and shown < spans.count()


def test_more_labelled_rows_are_dealt_to_more_tasks(spark, data_dir, monkeypatch):
    labels = training._labels(spark, data_dir)
    span_rows = modeling.read_table(spark, data_dir, "span_rows")
    monkeypatch.setattr(modeling, "LABELLED_AT_ONCE", labels.count() // 11)
    found = modeling.document_training_features(span_rows, labels)
    assert found.count() == labels.count()
    assert found.rdd.getNumPartitions() == labels.count() // (labels.count() // 11) + 1
