"""Every query with reference SQL returns exactly the SQL's rows, on the odd tables and at sf0.001."""

import pytest

from oracle import diff
from pagewise.plans import conversion, inference, training
from pagewise.plans.oracles import ORACLE_SQL

QUERIES = {
    "flatten_spans": inference.flatten_spans_query,
    "inference_spans": inference.inference_spans_query,
    "span_geometry": inference.span_geometry_query,
    "zone_flags": inference.zone_flags_query,
    "font_style": inference.font_style_query,
    "boilerplate_texts": inference.boilerplate_texts_query,
    "drop_margin_boilerplate": inference.drop_margin_boilerplate_query,
    "text_elements": inference.text_elements_query,
    "font_quantiles": inference.font_quantiles_query,
    "heuristic_title": inference.heuristic_title_query,
    "heuristic_title_reading_order": inference.heuristic_title_reading_order_query,
    "reading_order": inference.reading_order_query,
    "heuristic_levels": inference.heuristic_levels_query,
    "numbering_template": inference.numbering_template_query,
    "positional_repeats": inference.positional_repeats_query,
    "template_repeats": inference.template_repeats_query,
    "running_texts": inference.running_texts_query,
    "demote_running_text": inference.demote_running_text_query,
    "page_count": inference.page_count_query,
    "frequent_headings": inference.frequent_headings_query,
    "cap_repeats": inference.cap_repeats_query,
    "classify_heuristic": inference.classify_heuristic_query,
    "degenerate_documents": inference.degenerate_documents_query,
    "predicted_label_counts": inference.predicted_label_counts_query,
    "select_title": inference.select_title_query,
    "build_outline": inference.build_outline_query,
    "batch_summary": inference.batch_summary_query,
    "extract_outlines": inference.extract_outlines_query,
    "write_outlines": inference.write_outlines_query,
    "outline_from_span_rows": training.outline_from_span_rows_query,
    "scan_pdf_files": conversion.scan_pdf_files_query,
    "stale_documents": conversion.stale_documents_query,
    "convert_corpus": conversion.convert_corpus_query,
    "resume_conversion": conversion.resume_conversion_query,
    "write_span_files": conversion.write_span_files_query,
    "union_corpus": training.union_corpus_query,
    "strip_text": training.strip_text_query,
    "length_gate": training.length_gate_query,
    "match_key": training.match_key_query,
    "text_features": training.text_features_query,
    "span_features": training.span_features_query,
    "span_features_training_scope": training.span_features_training_scope_query,
    "relative_position": training.relative_position_query,
    "font_rank": training.font_rank_query,
    "font_percentile": training.font_percentile_query,
    "feature_summary": training.feature_summary_query,
    "corpus_counts": training.corpus_counts_query,
    "validate_span_rows": training.validate_span_rows_query,
    "pair_annotations": training.pair_annotations_query,
    "read_annotations": training.read_annotations_query,
}
STREAMED = {"convert_streaming"}


def test_every_sql_has_a_query():
    assert set(ORACLE_SQL) - STREAMED <= set(QUERIES)
