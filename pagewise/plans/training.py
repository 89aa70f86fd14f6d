"""Training-side plans over stored span rows and annotations.

The functions taking ``(spark, data_dir)`` read the corpus tables under
``data_dir`` and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.text import TEXT_FEATURES
from pagewise.operators import alignment, features, labelling, outline, sampling, spans, stats, tuning
from pagewise.plans.inference import classify_heuristic_spans
from pagewise.sources.layouts import flatten_spans
from pagewise.session import fingerprint, materialize, report, work_dir
from pagewise.sources.tables import read_table

KEY = "doc_stem"
ORDER = "row_no"


def _span_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "span_rows")


def _annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations")


def _texted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _span_rows(spark, data_dir).where(F.col("text").isNotNull())


# Text and features ------------------------------------------------------------


def strip_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.stripped_texts(_span_rows(spark, data_dir))


def length_gate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = spans.LABELLING_LENGTHS
    return spans.length_gate(_texted(spark, data_dir), lo, hi).select(KEY, ORDER, "text")


def match_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.all_match_keys(_span_rows(spark, data_dir), _annotations(spark, data_dir))


def text_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [n for n, _ in TEXT_FEATURES]
    return features.with_text_features(_texted(spark, data_dir)).select(KEY, ORDER, *names)


def document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.span_features(_texted(spark, data_dir), KEY, scope="document")


def span_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_features(spark, data_dir).select(
        KEY, ORDER, "text", "font_size", "page", *features.FEATURE_ORDER
    )


def span_features_training_scope_query(spark: SparkSession, data_dir: str) -> DataFrame:
    pooled = features.span_features(_texted(spark, data_dir), KEY, scope="corpus")
    return pooled.select(KEY, ORDER, "page", *features.PAGE_FEATURES)


def relative_position_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_features(spark, data_dir).select(KEY, ORDER, "page", "relative_x", "relative_y")


def font_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_features(spark, data_dir).select(KEY, ORDER, "page", "font_size_rank", "is_largest_font")


def font_percentile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_features(spark, data_dir).select(KEY, ORDER, "page", "font_size_percentile")


def feature_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each feature per document; moments and quartiles read the same written features."""
    found = document_features(spark, data_dir).select(KEY, *stats.SUMMARY_FEATURES)
    return stats.feature_summary(materialize(found))


def feature_summary_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.feature_summary_approx(document_features(spark, data_dir))


def corpus_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corpus_counts(_span_rows(spark, data_dir))


def validate_span_rows_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.span_row_issues(_span_rows(spark, data_dir))


def validate_span_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored span rows; write the clean set and the quarantined rows apart.

    Both sets are written as Parquet tables in the shared work folder; the
    returned rows are read from them, one per stored row with its issue.
    """
    checked = materialize(validate_span_rows_frame(spark, data_dir))
    root = work_dir(spark, "validated", fingerprint(data_dir))
    checked.where(F.col("issue").isNull()).drop("issue").write.mode("overwrite").parquet(f"{root}/clean")
    checked.where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/clean").select(KEY, ORDER, F.lit(None).cast("string").alias("issue"))
    quarantined = spark.read.parquet(f"{root}/quarantine").select(KEY, ORDER, "issue")
    return clean.unionByName(quarantined)


# Pairing and labelling ----------------------------------------------------------


def pair_annotations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.pair_annotations(_span_rows(spark, data_dir), _annotations(spark, data_dir))


def read_annotations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.read_annotations(_annotations(spark, data_dir))


def _paired(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ann = _annotations(spark, data_dir)
    return labelling.paired_spans(_span_rows(spark, data_dir), ann), ann


def span_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sp, ann = _paired(spark, data_dir)
    return labelling.span_similarity(sp, ann).select(KEY, ORDER, "item_idx", "ratio")


def match_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sp, ann = _paired(spark, data_dir)
    return labelling.match_title(sp, ann)


def match_outline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sp, ann = _paired(spark, data_dir)
    return labelling.match_outline(sp, ann)


def report_unpaired(span_rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """List every span document without an annotation (they are skipped) in a table, and print their number."""
    missing = span_rows.select(KEY).distinct().join(annotations.select(KEY), on=KEY, how="left_anti")
    return report("span documents without an annotation", missing)


def labelled_corpus(spark: SparkSession, data_dir: str, page_shift: int = 0) -> DataFrame:
    """Labelled training spans with all stored span columns.

    The paired, gated and de-duplicated spans feed the title match, the item
    match and the final join, so they are written once as a table.
    """
    ann = _annotations(spark, data_dir)
    paired = materialize(labelling.paired_spans(_span_rows(spark, data_dir), ann))
    return labelling.label_spans(paired, ann, page_shift=page_shift)


def corpus_labels(spark: SparkSession, data_dir: str, page_shift: int = 0) -> DataFrame:
    """As :func:`labelled_corpus`, but only the columns that labelling needs are dealt out and written."""
    ann = _annotations(spark, data_dir)
    paired = materialize(labelling.paired_spans(_span_rows(spark, data_dir).select(KEY, ORDER, "text", "page"), ann))
    return labelling.label_spans(paired, ann, page_shift=page_shift)


def label_training_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    report_unpaired(_span_rows(spark, data_dir), _annotations(spark, data_dir))
    return corpus_labels(spark, data_dir).select(KEY, ORDER, "text", "page", "label")


def label_spans_shifted_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_labels(spark, data_dir, page_shift=1).select(KEY, ORDER, "text", "page", "label")


def annotation_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.annotation_coverage(_span_rows(spark, data_dir), _annotations(spark, data_dir))


def label_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.label_distribution(corpus_labels(spark, data_dir))


def conform_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.conform_columns(labelled_corpus(spark, data_dir), [KEY, ORDER], keep=["label"])


# Sampling ------------------------------------------------------------------------


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(corpus_labels(spark, data_dir).select(KEY, ORDER, "label"))


def undersample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.undersample(_labels(spark, data_dir))


def oversample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.oversample(_labels(spark, data_dir)).select("label", "draw", KEY, ORDER)


def balance(labels: DataFrame, show_counts: bool = False) -> DataFrame:
    """Class-balanced rows of ``labels``; with ``show_counts``, class counts before and after are printed."""
    out = materialize(sampling.balance_classes(labels))
    if show_counts:
        for name, df in (("before", labels), ("after", out)):
            counts = {r["label"]: r["n"] for r in stats.label_distribution(df).collect()}
            print(f"class counts {name} balancing: {counts}")
    return out


def balanced(spark: SparkSession, data_dir: str, show_counts: bool = False) -> DataFrame:
    return balance(_labels(spark, data_dir), show_counts)


def balance_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced(spark, data_dir, show_counts=True).select("position", KEY, ORDER, "label")


def shuffle_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _span_rows(spark, data_dir)
    return sampling.shuffle_rows(rows).select("position", KEY, ORDER, "text")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(balanced(spark, data_dir))


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("position", "label", "split")


def stratified_folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return sampling.stratified_folds(train).select("position", "label", "fold")


def leak_free_training_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.leak_free_split(_labels(spark, data_dir))


# Stored spans through the rule-based path ------------------------------------------


def union_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored training spans and freshly converted incoming spans in one table."""
    cols = ["text", "font_size", "bold", "italic", "x0", "y0", "x1", "y1", "page"]
    stored = _span_rows(spark, data_dir).select(
        F.lit("stored").alias("source"), KEY, F.col(ORDER).cast("long").alias("span_order"), *cols
    )
    converted = spans.conversion_spans(flatten_spans(read_table(spark, data_dir, "layouts"))).select(
        F.lit("converted").alias("source"), KEY, F.col("span_idx").cast("long").alias("span_order"), *cols
    )
    return stored.unionByName(converted).select(
        "source", KEY, "span_order", "text",
        F.col("font_size").cast("double").alias("font_size"),
        F.col("bold").cast("int").alias("bold"), F.col("italic").cast("int").alias("italic"),
        *[F.col(c).cast("double").alias(c) for c in ("x0", "y0", "x1", "y1")],
        F.col("page").cast("int").alias("page"),
    )


def outline_from_span_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and outlines of the training documents, from their stored spans.

    The gated, de-duplicated spans are written once as a table: the labelling
    and clean-up read them several times (see ``inference.inference_table``).
    """
    lo, hi = spans.INFERENCE_LENGTHS
    gated = materialize(spans.stored_spans(_span_rows(spark, data_dir), lo, hi))
    stored = gated.withColumns(
        {
            "font_size": F.coalesce(F.col("font_size"), F.lit(0.0)),
            "is_near_top": F.lit(0),
            "is_near_bottom": F.lit(0),
            "is_near_edge": F.lit(0),
        }
    )
    cleaned = classify_heuristic_spans(stored, KEY, ORDER)
    return outline.assemble_outlines(cleaned, KEY, ORDER)


def heuristic_outline_agreement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotated training document: how many annotated outline items the rule-based outline recovers.

    Measures the rule path against the hand-made annotations: the outlines
    recovered from the stored spans are matched item by item (same page,
    fuzzy text match) with the annotated ones.
    """
    annotations = _annotations(spark, data_dir)
    bases = labelling.annotation_page_base(_span_rows(spark, data_dir), annotations)
    return labelling.outline_agreement(outline_from_span_rows_query(spark, data_dir), annotations, bases)


def annotation_page_base_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each annotation counts pages from 0 or from 1; a wrong base spoils the labels."""
    return labelling.annotation_page_base(_span_rows(spark, data_dir), _annotations(spark, data_dir))


def headings_by_page_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled spans of the documents whose annotation tells from where it counts pages, which is allowed for."""
    annotations = _annotations(spark, data_dir)
    bases = labelling.annotation_page_base(_span_rows(spark, data_dir), annotations).where(F.col("page_base").isNotNull())
    items = F.transform("outline", lambda i: i.withField("page", i["page"] - F.col("page_base")))
    based = materialize(annotations.join(bases.select(KEY, "page_base"), on=KEY, how="inner").withColumn("outline", items))
    paired = materialize(labelling.paired_spans(_span_rows(spark, data_dir), based))
    return labelling.label_spans(paired, based)


def tune_heading_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each choice of heading rules agrees with the annotations, and which does best."""
    labelled = headings_by_page_base(spark, data_dir)
    sized = labelled.withColumn("font_size", F.coalesce("font_size", F.lit(0.0)))
    return tuning.rule_agreement(materialize(sized))


def align_training_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the training spans by aligning outlines with documents, beside those of the first match."""
    found = materialize(alignment.align_labels(_span_rows(spark, data_dir), _annotations(spark, data_dir)))
    differing = found.where(~F.col("label").eqNullSafe(F.col("first_match_label"))).count()
    print(f"rows whose aligned label differs from the first match: {differing}")
    return found
