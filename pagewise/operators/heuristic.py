"""Rule-based span labels from font-size quantiles and style.

Per document, font sizes are graded against percentiles of the document's
sizes (:class:`HeadingRules`); the title is the first qualifying span
of the first page.  All per-document statistics come out of one pass over a
``(document, font_size)`` histogram, so a very long document costs one
partial aggregate, never a document-wide window over its spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import text as tx

HEADINGS = ("TITLE", "H1", "H2", "H3", "H4", "H5")
OUTLINE_LEVELS = ("H1", "H2", "H3", "H4", "H5")
# Inclusive length range that earns a span a title point, and a heading point.
TITLE_LENGTHS = (3, 50)
HEADING_LENGTHS = (3, 60)


@dataclass(frozen=True)
class HeadingRules:
    """Thresholds of the heading rules; percents are font-size percentiles of the document."""

    size_percent: int = 70  # a size from here on earns a point
    min_score: int = 2  # points that a heading needs
    h1_percent: int = 90
    h2_percent: int = 80

    @property
    def percents(self) -> list[int]:
        return sorted({self.size_percent, self.h1_percent, self.h2_percent})


QUANTILE_PERCENTS = (70, 80, 90)


def is_heading(label: Column) -> Column:
    return label.isin(*HEADINGS)


def _interpolated(lo: Column, hi: Column, position: Column) -> Column:
    """Value at a fractional ``position`` between the order statistics below and above it."""
    part = position - F.floor(position)
    return F.when(part == 0, lo).otherwise(lo + part * (hi - lo))


def document_stats(
    spans: DataFrame,
    key: str = "doc_stem",
    order_col: str = "span_idx",
    reading: bool = False,
    percents: Sequence[int] = QUANTILE_PERCENTS,
) -> DataFrame:
    """Per document: a quantile ``q<percent>`` of each of ``percents``, ``first_page_q80`` and the title's ``title_idx``.

    The title is the first page-0 span (by ``order_col``, or in reading order
    by ``y0`` when ``reading``) that reaches ``first_page_q80``, is bold, or
    has a title-length text; without a page-0 span it is null.
    """
    p0 = F.col("page") == 0
    styled = p0 & ((F.col("bold") == 1) | F.length("text").between(*TITLE_LENGTHS))
    place = F.struct("y0", order_col) if reading else F.col(order_col)
    hist = spans.groupBy(key, "font_size").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(p0).alias("_n0"),
        F.min(F.when(p0, place)).alias("_first0"),
        F.min(F.when(styled, place)).alias("_styled0"),
    )
    whole = Window.partitionBy(key)
    upto = whole.orderBy("font_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns(
        {
            "_before": F.sum("_n").over(upto) - F.col("_n"),
            "_before0": F.sum("_n0").over(upto) - F.col("_n0"),
            "_tot": F.sum("_n").over(whole),
            "_tot0": F.sum("_n0").over(whole),
        }
    )
    size = F.col("font_size")

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col("_before") <= rank, size))

    def at0(rank: Column) -> Column:
        return F.max(F.when((F.col("_n0") > 0) & (F.col("_before0") <= rank), size)).over(whole)

    # Every size gets the first page's quantile beside it, and so shows whether its spans reach it.
    position0 = F.lit(0.8) * (F.col("_tot0") - 1)
    hist = hist.withColumn("_q0", _interpolated(at0(F.floor(position0)), at0(F.ceil(position0)), position0))
    positions = {f"q{p}": F.lit(p / 100) * (F.col("_tot") - 1) for p in percents}
    stats = hist.groupBy(key).agg(
        *[at(F.floor(pos)).alias(f"_{name}_lo") for name, pos in positions.items()],
        *[at(F.ceil(pos)).alias(f"_{name}_hi") for name, pos in positions.items()],
        F.max("_tot").alias("_tot"),
        F.max("_q0").alias("first_page_q80"),
        F.least(F.min("_styled0"), F.min(F.when(size >= F.col("_q0"), F.col("_first0")))).alias("_title"),
    )
    return stats.select(
        key,
        *[_interpolated(F.col(f"_{n}_lo"), F.col(f"_{n}_hi"), pos).alias(n) for n, pos in positions.items()],
        "first_page_q80",
        (F.col("_title")[order_col] if reading else F.col("_title")).alias("title_idx"),
    )


def style_points(text: Column, bold: Column) -> Column:
    """Points for being bold, for a heading-length text and for not being all lower case."""
    in_length = F.length(text).between(*HEADING_LENGTHS)
    return (bold == 1).cast("int") + in_length.cast("int") + (~tx.is_all_lower(text)).cast("int")


def heuristic_levels(
    spans: DataFrame,
    key: str = "doc_stem",
    order_col: str = "span_idx",
    rules: HeadingRules = HeadingRules(),
    reading: bool = False,
) -> DataFrame:
    """Add ``label``: TITLE, H1..H3 or normal, before any running-text clean-up.

    Every non-title span earns a point for its size and up to three for its
    style.  With too few points it is normal; otherwise its size tells
    H1, H2 and H3 apart.
    """
    stats = document_stats(spans, key, order_col, reading, rules.percents)
    fs = F.col("font_size")
    score = (fs >= F.col(f"q{rules.size_percent}")).cast("int") + style_points(F.col("text"), F.col("bold"))
    label = (
        F.when(F.col(order_col) == F.col("title_idx"), "TITLE")
        .when(F.coalesce(score, F.lit(0)) < rules.min_score, "normal")
        .when(fs >= F.col(f"q{rules.h1_percent}"), "H1")
        .when(fs >= F.col(f"q{rules.h2_percent}"), "H2")
        .otherwise("H3")
    )
    quantiles = [f"q{p}" for p in rules.percents]
    joined = spans.join(stats.select(key, *quantiles, "title_idx"), on=key, how="inner")
    return joined.withColumn("label", label).drop(*quantiles, "title_idx")


def font_quantiles(spans: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Exact per-document font-size quantiles ``q70, q80, q90, first_page_q80``."""
    return document_stats(spans, key).select(key, "q70", "q80", "q90", "first_page_q80")


def heuristic_title(spans: DataFrame, key: str = "doc_stem", reading: bool = False) -> DataFrame:
    """The rule-based title span per document: ``key, span_idx, text``."""
    titles = document_stats(spans, key, reading=reading).select(key, F.col("title_idx").alias("span_idx"))
    return spans.select(key, "span_idx", "text").join(titles, on=[key, "span_idx"], how="left_semi")


def approx_font_quantiles(spans: DataFrame, key: str = "doc_stem", rank_error: float = 0.01) -> DataFrame:
    """Per-document font quantiles from a mergeable sketch, within ``rank_error * n`` ranks.

    Both sketches, over all spans and over the first page's spans, are built
    in one aggregation (the sketch skips nulls, so the first-page one sees
    only page-0 sizes); a document without a first-page span gets null there.
    """
    from pagewise.operators.quantiles import sketch_accuracy

    accuracy = sketch_accuracy(rank_error)
    size = F.col("font_size").cast("double")
    first_size = F.when(F.col("page") == 0, size)
    out = spans.where(F.col("font_size").isNotNull()).groupBy(key).agg(
        F.percentile_approx(size, [0.7, 0.8, 0.9], accuracy).alias("_q"),
        F.percentile_approx(first_size, 0.8, accuracy).alias("first_page_q80"),
    )
    return out.select(
        key,
        F.get(F.col("_q"), 0).alias("q70"),
        F.get(F.col("_q"), 1).alias("q80"),
        F.get(F.col("_q"), 2).alias("q90"),
        "first_page_q80",
    )
