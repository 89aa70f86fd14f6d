"""Inference plans: from decoded layouts to labelled spans and outlines.

The functions taking ``(spark, data_dir)`` read the corpus tables under
``data_dir`` and return a lazy DataFrame; the others compose DataFrames.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import cleanup, columns, heuristic, outline, runs, sections, spans
from pagewise.session import fingerprint, materialize, work_dir
from pagewise.sinks.files import write_outline_files
from pagewise.operators.ordering import reading_order as _reading_order
from pagewise.sources.layouts import flatten_spans
from pagewise.sources.listing import scan_pdf_files
from pagewise.sources.tables import read_table

log = logging.getLogger(__name__)

KEY = "doc_stem"


# DataFrame-level plans -----------------------------------------------------


def candidate_layouts(layouts: DataFrame, listing: DataFrame) -> DataFrame:
    """Layout rows whose file is a document of the incoming folder."""
    docs = scan_pdf_files(listing).select("file_path")
    return layouts.join(docs, on="file_path", how="left_semi")


def classify_heuristic_spans(inference: DataFrame, key: str = KEY, order_col: str = "span_idx") -> DataFrame:
    """Heuristic labels followed by running-text demotion and repeat capping.

    The clean-up reads the labelled spans four times (per-text flags, page
    counts, the numbering of over-cap headings and the final join), so the
    labels are written once as a table instead of being re-derived, with
    their per-document statistics, by every branch.
    """
    levels = materialize(heuristic.heuristic_levels(inference, key, order_col))
    return cleanup.clean_labels(levels, key, order_col)


def outlines_from_inference(inference: DataFrame, key: str = KEY) -> DataFrame:
    """Title and outline per document with at least one inference span."""
    return outline.assemble_outlines(classify_heuristic_spans(inference, key), key)


# Table-level queries --------------------------------------------------------


def load_flat_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_spans(read_table(spark, data_dir, "layouts"))


def load_inference_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.inference_spans(load_flat_spans(spark, data_dir))


def inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inference spans, written once as a table in the shared folder.

    The rule-based labels need per-document statistics joined back to the
    spans, and the clean-up needs per-text flags joined back to the labels,
    so a labelling plan reads its input several times.  Reading a written
    span table (column-pruned) each time is far cheaper than flattening the
    nested layout trees again, and it cuts the lineage at that point.
    """
    return materialize(load_inference_spans(spark, data_dir))


def flatten_spans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text span of every decoded document, in document order."""
    return load_flat_spans(spark, data_dir)


def inference_spans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated inference spans with style and zone flags, margin boilerplate removed."""
    return load_inference_spans(spark, data_dir)


def span_geometry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = load_flat_spans(spark, data_dir)
    return spans.span_geometry(flat).select(KEY, "span_idx", "font_size", "x0", "y0", "x1", "y1", "page")


def zone_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = load_flat_spans(spark, data_dir)
    return spans.zone_flags(flat).select(KEY, "span_idx", "is_near_top", "is_near_bottom", "is_near_edge")


def font_style_query(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = load_flat_spans(spark, data_dir)
    return spans.font_style(flat).select(KEY, "span_idx", "font", "bold", "italic")


def boilerplate_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = load_flat_spans(spark, data_dir).where(F.col("text").isNotNull())
    return spans.boilerplate_flag(flat).select(KEY, "span_idx", "text", "is_boilerplate")


def drop_margin_boilerplate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = load_flat_spans(spark, data_dir).where(F.col("text").isNotNull())
    return spans.drop_margin_boilerplate(flat).select(KEY, "span_idx", "text", "page")


def text_elements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.text_elements(load_flat_spans(spark, data_dir))


def font_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heuristic.font_quantiles(load_inference_spans(spark, data_dir))


def font_quantiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heuristic.approx_font_quantiles(load_inference_spans(spark, data_dir))


def heuristic_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heuristic.heuristic_title(load_inference_spans(spark, data_dir))


def heuristic_title_reading_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heuristic.heuristic_title(load_inference_spans(spark, data_dir), reading=True)


def reading_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    inf = load_inference_spans(spark, data_dir)
    return _reading_order(inf).select(KEY, "span_idx", "position")


def column_reading_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every inference span in reading order, with columns read one after the other."""
    flat = flatten_spans(read_table(spark, data_dir, "layouts"), places=True)
    placed = materialize(spans.inference_spans(flat, keep=["block", "line"]))
    return columns.column_reading_order(placed).select(KEY, "span_idx", "page", "column_no", "position")


def joined_spans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole headings and paragraphs, from spans that the layout splits."""
    found = runs.joined_spans(flatten_spans(read_table(spark, data_dir, "layouts"), places=True))
    return found.select(KEY, "span_idx", "page", "text", "font_size", "bold", "italic", "x0", "y0", "n_spans")


def whole_heading_outlines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and outline per incoming document, with every heading whole, each also written as a JSON file."""
    layouts = candidate_layouts(read_table(spark, data_dir, "layouts"), read_table(spark, data_dir, "source_files"))
    joined = runs.joined_spans(flatten_spans(layouts, places=True))
    kept = materialize(spans.inference_spans(joined, lengths=spans.RUN_LENGTHS))
    return run_extraction(spark, data_dir, outlines_from_inference(kept), outline_folder(spark, data_dir, "whole_headings"))


def heuristic_levels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = heuristic.heuristic_levels(inference_table(spark, data_dir))
    return levels.select(KEY, "span_idx", "text", "page", "is_near_top", "is_near_bottom", "label")


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return heuristic.heuristic_levels(inference_table(spark, data_dir))


def positional_repeats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.positional_repeats(_levels(spark, data_dir))


def template_repeats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.template_repeats(_levels(spark, data_dir))


def running_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.running_texts(_levels(spark, data_dir))


def numbering_template_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from pagewise.functions.text import numbering_template

    heads = _levels(spark, data_dir).where(heuristic.is_heading(F.col("label")))
    return heads.select("text").distinct().select("text", numbering_template(F.col("text")).alias("template"))


def demote_running_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.demote_running_text(_levels(spark, data_dir)).select(KEY, "span_idx", "text", "label")


def page_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.page_count(load_inference_spans(spark, data_dir))


def frequent_headings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    demoted = cleanup.demote_running_text(_levels(spark, data_dir))
    return cleanup.frequent_headings(demoted)


def cap_repeats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.clean_labels(_levels(spark, data_dir)).select(KEY, "span_idx", "text", "label")


def classify_heuristic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rule-based labels of every inference span."""
    labelled = classify_heuristic_spans(inference_table(spark, data_dir))
    return labelled.select(KEY, "span_idx", "text", "page", "label")


def degenerate_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.degenerate_documents(classify_heuristic_spans(inference_table(spark, data_dir)))


def predicted_label_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = classify_heuristic_spans(inference_table(spark, data_dir))
    return labelled.groupBy(KEY, "label").agg(F.count(F.lit(1)).alias("n"))


def select_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return outline.select_title(classify_heuristic_spans(inference_table(spark, data_dir)))


def build_outline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return outline.outline_items(classify_heuristic_spans(inference_table(spark, data_dir)))


def document_sections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every section of every incoming document, with its heading path and body text."""
    flat = materialize(load_flat_spans(spark, data_dir).where(F.col("text").isNotNull()))
    labelled = classify_heuristic_spans(materialize(spans.inference_spans(flat)))
    return sections.document_sections(spans.drop_margin_boilerplate(flat), labelled)


def candidate_inference_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    layouts = candidate_layouts(read_table(spark, data_dir, "layouts"), read_table(spark, data_dir, "source_files"))
    return spans.inference_spans(flatten_spans(layouts))


def candidate_inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`candidate_inference_spans` written once as a table (see :func:`inference_table`)."""
    return materialize(candidate_inference_spans(spark, data_dir))


def extract_outlines_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and outline per incoming document, rule-based, without writing files."""
    return outlines_from_inference(candidate_inference_table(spark, data_dir))


def batch_summary(candidates: DataFrame, layouts: DataFrame, with_spans: DataFrame, key: str = KEY) -> DataFrame:
    """One row: documents processed, succeeded and failed, and whether the run failed.

    A candidate fails when it has no layout row, its decode failed, or no
    span survives the gates.  ``with_spans`` holds the key of every document
    that kept a span: the inference spans themselves, or the outlines of a
    run, which have one row per such document.
    """
    with_spans = with_spans.select(key).distinct().withColumn("_has_spans", F.lit(True))
    decoded = layouts.select("file_path", F.col("pages").isNotNull().alias("_decoded"))
    status = (
        candidates.select(key, "file_path")
        .join(decoded, on="file_path", how="left")
        .join(with_spans, on=key, how="left")
    )
    ok = F.coalesce(F.col("_decoded"), F.lit(False)) & F.coalesce(F.col("_has_spans"), F.lit(False))
    out = status.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(ok).alias("succeeded"),
    )
    return out.select(
        "processed",
        "succeeded",
        (F.col("processed") - F.col("succeeded")).alias("failed"),
        (F.col("processed") > F.col("succeeded")).alias("run_failed"),
    )


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_pdf_files(read_table(spark, data_dir, "source_files"))


def batch_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed and failed counts of an outline extraction run over the incoming folder."""
    return batch_summary(
        _candidates(spark, data_dir),
        read_table(spark, data_dir, "layouts"),
        candidate_inference_spans(spark, data_dir),
    )


def outline_folder(spark: SparkSession, data_dir: str, purpose: str = "heuristic") -> str:
    return work_dir(spark, "outlines", purpose, fingerprint(data_dir))


def run_extraction(spark: SparkSession, data_dir: str, outlines: DataFrame, folder: str) -> DataFrame:
    """Write one outline file per document, print the batch summary, return the outlines.

    The outlines are written as a table first, so the files and the returned
    rows come from one computation.
    """
    table = materialize(outlines)
    written = materialize(write_outline_files(table, folder))
    summary = batch_summary(
        _candidates(spark, data_dir), read_table(spark, data_dir, "layouts"), table
    ).first()
    print(
        f"outline run: {written.count()} files written; {summary['processed']} documents processed, "
        f"{summary['succeeded']} succeeded, {summary['failed']} failed"
    )
    if summary["run_failed"]:
        log.warning("outline run failed for %d of %d documents", summary["failed"], summary["processed"])
    return table


def extract_outlines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and outline per incoming document, rule-based, each also written as a JSON file."""
    return run_extraction(
        spark, data_dir, extract_outlines_frame(spark, data_dir), outline_folder(spark, data_dir)
    )


def write_outlines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one outline file per document and report each written file."""
    table = materialize(extract_outlines_frame(spark, data_dir))
    return materialize(write_outline_files(table, outline_folder(spark, data_dir, "written")))
