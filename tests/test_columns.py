"""Reading order on pages of one to three columns.  The pages are made up for the test."""
from pagewise.plans import inference

SCHEMA = "doc_stem string, span_idx int, page int, block int, line int, x0 double, y0 double, x1 double, y1 double"


def test_every_span_gets_a_place(spark, data_root):
    for folder in ("odd", "sf0.001"):
        spans = inference.load_inference_spans(spark, str(data_root / folder)).select("doc_stem", "span_idx").collect()
        found = inference.column_reading_order_query(spark, str(data_root / folder)).collect()
        assert sorted((r.doc_stem, r.span_idx) for r in found) == sorted(map(tuple, spans))
        places = {}
        for r in found:
            places.setdefault(r.doc_stem, []).append(r.position)
        assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())
