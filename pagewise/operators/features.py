"""Derived span features: the ten text features plus five page-relative ones.

Page-relative features compare a span with the other spans of its page:
relative position within the spread of ``x0``/``y0``, dense font-size rank
(largest first), and font-size percentile with tied sizes averaged.

Two scopes exist.  ``document`` (the default) compares spans of the same
``(document, page)``: a bounded window.  ``corpus`` pools every document's
spans that share a page number, as the training run of the model does; such a
pool can hold a large part of the corpus, so it is computed from per-page
aggregates and a per-``(page, size)`` histogram joined back, not a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import text_feature_columns

EPS = 1e-6
PAGE_FEATURES = [
    "relative_x",
    "relative_y",
    "font_size_rank",
    "is_largest_font",
    "font_size_percentile",
]
# Order in which they follow the text features, where pages are those of documents.
_DOCUMENT_ORDER = ["relative_x", "relative_y", "font_size_rank", "font_size_percentile", "is_largest_font"]
# Column order of the full feature table after the keys.
FEATURE_ORDER = [
    "text_length",
    "word_count",
    "is_uppercase",
    "is_titlecase",
    "ends_with_punctuation",
    "starts_with_number",
    "has_colon",
    "relative_x",
    "relative_y",
    "font_size_rank",
    "is_largest_font",
    "font_size_percentile",
    "has_digits",
    "has_special_chars",
    "starts_with_capital",
]
# The 21 model inputs, in the order a model bundle stores them.
MODEL_FEATURES = ["font_size", "bold", "italic", "x", "y", "page", *FEATURE_ORDER]


def with_text_features(spans: DataFrame, text_col: str = "text") -> DataFrame:
    return spans.withColumns(text_feature_columns(F.col(text_col)))


def page_features_by_document(spans: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Page-relative features over each ``(document, page)``.

    All windows share one sort of the rows, by page and size.
    """
    page = Window.partitionBy(key, "page")
    by_size = page.orderBy("font_size")
    peers = by_size.rangeBetween(Window.currentRow, Window.currentRow)

    def rel(c: str):
        return (F.col(c) - F.min(c).over(page)) / (
            F.max(c).over(page) - F.min(c).over(page) + F.lit(EPS)
        )

    ranks = {
        "font_size_rank": F.dense_rank().over(by_size),
        "font_size_percentile": F.rank().over(by_size) + (F.count(F.lit(1)).over(peers) - 1) / 2.0,
    }
    # Windows by size come first, as those of the whole page can use their sort.
    return spans.withColumns(ranks).withColumns(
        {
            "relative_x": rel("x0"),
            "relative_y": rel("y0"),
            "font_size_rank": (F.max("font_size_rank").over(page) - F.col("font_size_rank") + 1).cast("double"),
            "font_size_percentile": F.col("font_size_percentile") / F.count(F.lit(1)).over(page),
        }
    ).withColumn("is_largest_font", (F.col("font_size_rank") == 1).cast("int"))


def page_features_by_page_number(spans: DataFrame, pool: DataFrame | None = None) -> DataFrame:
    """Page-relative features pooling all documents' spans with the same page number.

    ``pool`` has all spans if ``spans`` are only some of them.
    """
    pool = spans if pool is None else pool
    stats = pool.groupBy("page").agg(
        F.min("x0").alias("_minx"),
        F.max("x0").alias("_maxx"),
        F.min("y0").alias("_miny"),
        F.max("y0").alias("_maxy"),
        F.count(F.lit(1)).alias("_n"),
    )
    hist = pool.groupBy("page", "font_size").agg(F.count(F.lit(1)).alias("_cnt"))
    asc = Window.partitionBy("page").orderBy("font_size").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumns(
        {
            "_before": F.coalesce(F.sum("_cnt").over(asc), F.lit(0)),
            "font_size_rank": F.dense_rank()
            .over(Window.partitionBy("page").orderBy(F.desc("font_size")))
            .cast("double"),
        }
    )
    joined = spans.join(stats, on="page", how="inner").join(
        hist.select("page", "font_size", "_before", "_cnt", "font_size_rank"),
        on=["page", "font_size"],
        how="inner",
    )
    out = joined.withColumns(
        {
            "relative_x": (F.col("x0") - F.col("_minx")) / (F.col("_maxx") - F.col("_minx") + F.lit(EPS)),
            "relative_y": (F.col("y0") - F.col("_miny")) / (F.col("_maxy") - F.col("_miny") + F.lit(EPS)),
            "font_size_percentile": (F.col("_before") + (F.col("_cnt") + 1) / 2.0) / F.col("_n"),
            "is_largest_font": (F.col("font_size_rank") == 1).cast("int"),
        }
    )
    return out.drop("_minx", "_maxx", "_miny", "_maxy", "_n", "_before", "_cnt")


def span_features(
    spans: DataFrame, key: str = "doc_stem", scope: str = "document", text_col: str = "text", pool: DataFrame | None = None
) -> DataFrame:
    """Add the fifteen derived features; a null font size counts as 0.

    ``scope`` is ``"document"`` (per document page) or ``"corpus"`` (pages
    pooled by number across documents; with ``pool``, across the spans of that table).
    """

    def sized(df: DataFrame) -> DataFrame:
        return df.withColumn("font_size", F.coalesce(F.col("font_size").cast("double"), F.lit(0.0)))

    base = sized(spans)
    if scope == "document":
        # Text features come last, so that the rows sorted by page are narrow.
        out = with_text_features(page_features_by_document(base, key), text_col)
        return out.select(*with_text_features(base, text_col).columns, *_DOCUMENT_ORDER)
    if scope == "corpus":
        return page_features_by_page_number(with_text_features(base, text_col), None if pool is None else sized(pool))
    raise ValueError(f"unknown scope {scope!r}")
