"""Small made-up training tables with results worked out by hand."""

import pytest

from pagewise.operators import labelling, model, spans, stats
from pagewise.operators.features import MODEL_FEATURES
from pagewise.plans import training
from pagewise.sources.listing import scan_pdf_files

SPANS = "doc_stem string, row_no long, text string, font_size double, bold int, italic int, x0 double, y0 double, x1 double, y1 double, page int"
ANNOTATIONS = "doc_stem string, title string, outline array<struct<level:string,text:string,page:int>>"


@pytest.fixture(scope="module")
def span_rows(spark):
    texts = [("Fleet Manual", 0), ("Engine care", 1), ("Oil and filters", 1), ("plain words", 1), ("Tyres", 2)]
    rows = [("a", i, text, None if i == 3 else 10.0 + i, 1, 0, 1.0, 2.0, 3.0, 4.0, page) for i, (text, page) in enumerate(texts)]
    return spark.createDataFrame(rows + [("b", 0, "Alone", 9.0, 0, 0, 0.0, 0.0, 1.0, 1.0, 0)], SPANS)


@pytest.fixture(scope="module")
def annotations(spark):
    items = [("H1", "Engine care", 2), ("H2", "Oil and filters", 2), ("H1", "Tyres", 3), ("H1", "Missing", 1), ("H1", None, 2)]
    return spark.createDataFrame([("a", "Fleet manual", items), ("c", "No spans", None)], ANNOTATIONS)


def test_annotation_page_base(span_rows, annotations):
    (row,) = labelling.annotation_page_base(span_rows, annotations).collect()
    assert row.asDict() == {"doc_stem": "a", "n_items": 5, "hits_from_0": 0, "hits_from_1": 3, "page_base": 1}


def test_annotation_coverage(span_rows, annotations):
    (row,) = labelling.annotation_coverage(span_rows, annotations).collect()
    assert (row.doc_stem, row.n_items, row.matched_items, row.title_found, row.unmatched_share) == ("a", 5, 0, True, 1.0)


def test_label_distribution(span_rows, annotations):
    labelled = labelling.label_training_corpus(span_rows, annotations, page_shift=1)
    found = {r.label: (r.n, r.share) for r in stats.label_distribution(labelled).collect()}
    assert found == {"TITLE": (1, 0.2), "H1": (2, 0.4), "H2": (1, 0.2), "normal": (1, 0.2)}


def test_conform_columns(span_rows):
    rows = {r.row_no: r for r in spans.conform_columns(span_rows.where("doc_stem = 'a'"), ["doc_stem", "row_no"]).collect()}
    assert rows[3].font_size == 0.0 and rows[1].font_size == 11.0
    assert (rows[1].x, rows[1].y, rows[1].page, rows[1].is_near_top) == (1.0, 2.0, 1, 0)
    assert "x1" not in rows[1]


def test_feature_summaries(spark):
    rows = spark.createDataFrame([("a", float(v), None) for v in range(1, 6)] + [("b", 7.0, 1.0)], "doc_stem string, u double, v double")
    exact = {(r.doc_stem, r.feature): r for r in stats.feature_summary(rows, names=["u", "v"]).collect()}
    assert set(exact) == {("a", "u"), ("b", "u"), ("b", "v")}
    r = exact["a", "u"]
    assert (r.n, r["mean"], r["min"], r.q25, r.q50, r.q75, r["max"]) == (5, 3.0, 1.0, 2.0, 3.0, 4.0, 5.0)
    assert abs(r["std"] - 2.5**0.5) < 1e-12 and exact["b", "u"]["std"] is None
    whole = {r.feature: r for r in stats.feature_summary_approx(rows, names=["u", "v"]).collect()}
    assert (whole["u"].n, whole["u"]["min"], whole["u"]["max"], whole["v"].n) == (6, 1.0, 7.0, 1)
    assert 3.0 <= whole["u"].q50 <= 4.0


def test_assembled_features_keep_their_order(spark):
    row = spark.createDataFrame([tuple(range(len(MODEL_FEATURES)))], ", ".join(f"{n} int" for n in reversed(MODEL_FEATURES)))
    (out,) = row.withColumn("features", model.feature_values()).collect()
    assert out.features == [float(out[n]) for n in MODEL_FEATURES] == list(range(len(MODEL_FEATURES)))[::-1]


def test_every_span_document_without_annotation_is_listed(spark, annotations, capsys):
    many = spark.createDataFrame([(f"d{i}",) for i in range(1200)] + [("a",)], "doc_stem string")
    assert training.report_unpaired(many, annotations).count() == 1200
    assert "span documents without an annotation: 1200" in capsys.readouterr().out


def test_only_the_incoming_folder_is_listed(spark):
    rows = [("/corpus/archive/a.pdf", "a.pdf"), ("/corpus/incoming/b.PDF", "b.PDF"), ("/corpus/incoming/old/c.pdf", "c.pdf")]
    listing = spark.createDataFrame(rows, "file_path string, file_name string").selectExpr("*", "1L as size_bytes", "now() as modified_at")
    assert [r.doc_stem for r in scan_pdf_files(listing).collect()] == ["b"]
    assert scan_pdf_files(listing.where("file_name = 'a.pdf'")).collect() == []
