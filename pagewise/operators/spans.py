"""Span-level projections and filters: gating, style, geometry, zones, boilerplate.

All of these are narrow transformations (no shuffle) over flattened spans, so
they fuse into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions import text as tx

# Inclusive stripped-length ranges used by the different consumers of spans.
CONVERSION_LENGTHS = (1, 50)
LABELLING_LENGTHS = (2, 80)
INFERENCE_LENGTHS = (3, 50)
ELEMENT_LENGTHS = (1, 30)
RUN_LENGTHS = (3, 80)

# Page-height shares of the header and footer margins for boilerplate removal.
HEADER_SHARE = 0.1
FOOTER_SHARE = 0.9
# Page-size shares of the top, bottom and side zones.
TOP_ZONE = 0.15
BOTTOM_ZONE = 0.85
LEFT_EDGE = 0.1
RIGHT_EDGE = 0.9


def length_gate(spans: DataFrame, lo: int, hi: int, text_col: str = "text") -> DataFrame:
    """Strip the text and keep rows whose stripped length lies in ``[lo, hi]``."""
    stripped = spans.withColumn(text_col, tx.strip_text(F.col(text_col)))
    return stripped.where(F.length(text_col).between(lo, hi))


def font_style(spans: DataFrame, font_col: str = "font") -> DataFrame:
    """Add 0/1 ``bold`` and ``italic`` from the font name (oblique counts as italic)."""
    f = F.col(font_col)
    return spans.withColumn("bold", tx.font_bold(f)).withColumn("italic", tx.font_italic(f))


def span_geometry(spans: DataFrame) -> DataFrame:
    """Add ``font_size`` (null size as 0) and ``x0, y0, x1, y1`` from the box."""
    return spans.withColumns(
        {
            "font_size": F.coalesce(F.col("size"), F.lit(0.0)).cast("double"),
            "x0": F.get(F.col("bbox"), 0),
            "y0": F.get(F.col("bbox"), 1),
            "x1": F.get(F.col("bbox"), 2),
            "y1": F.get(F.col("bbox"), 3),
        }
    )


def _zone(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def zone_flags(spans: DataFrame) -> DataFrame:
    """Add ``is_near_top``, ``is_near_bottom`` and ``is_near_edge`` as 0/1.

    A zero or null page dimension gives 0 for the flags that divide by it.
    """
    y = F.try_divide(F.get(F.col("bbox"), 1), F.col("page_height"))
    x = F.try_divide(F.get(F.col("bbox"), 0), F.col("page_width"))
    return spans.withColumns(
        {
            "is_near_top": _zone(y <= TOP_ZONE),
            "is_near_bottom": _zone(y >= BOTTOM_ZONE),
            "is_near_edge": _zone((x <= LEFT_EDGE) | (x >= RIGHT_EDGE)),
        }
    )


def boilerplate_flag(spans: DataFrame, text_col: str = "text") -> DataFrame:
    return spans.withColumn("is_boilerplate", tx.is_boilerplate(F.col(text_col)))


def in_margin(header: float = HEADER_SHARE, footer: float = FOOTER_SHARE) -> Column:
    y0 = F.get(F.col("bbox"), 1)
    h = F.col("page_height")
    return F.coalesce((y0 <= h * header) | (y0 >= h * footer), F.lit(False))


def drop_margin_boilerplate(
    spans: DataFrame, header: float = HEADER_SHARE, footer: float = FOOTER_SHARE
) -> DataFrame:
    """Drop spans that are boilerplate **and** lie in the header or footer margin."""
    return spans.where(~(in_margin(header, footer) & tx.is_boilerplate(F.col("text"))))


def inference_spans(
    flat: DataFrame, key: str = "doc_stem", lengths: tuple[int, int] = INFERENCE_LENGTHS, keep: Sequence[str] = ()
) -> DataFrame:
    """Gated inference spans from flattened layouts.

    Strip and keep ``lengths``, drop margin boilerplate, then add style,
    geometry and zone flags.  Columns ``keep`` stay too.
    """
    lo, hi = lengths
    gated = drop_margin_boilerplate(length_gate(flat.where(F.col("text").isNotNull()), lo, hi))
    out = zone_flags(span_geometry(font_style(gated)))
    return out.select(
        key, "span_idx", "text", "font_size", "bold", "italic",
        "x0", "y0", "x1", "y1", "page", "is_near_top", "is_near_bottom", "is_near_edge", *keep,
    )


def conversion_spans(flat: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Span-file rows from flattened layouts: stripped, lengths 1..50, style and box.

    No margin filter is applied at conversion time.
    """
    lo, hi = CONVERSION_LENGTHS
    gated = length_gate(flat.where(F.col("text").isNotNull()), lo, hi)
    out = span_geometry(font_style(gated))
    return out.select(
        key, "span_idx", "text", "font_size", "bold", "italic", "x0", "y0", "x1", "y1", "page"
    )


def text_elements(flat: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Short styled text elements (1..30 characters) with boolean style flags.

    Here an oblique font is not italic.
    """
    lo, hi = ELEMENT_LENGTHS
    gated = length_gate(flat.where(F.col("text").isNotNull()), lo, hi)
    f = F.lower(F.col("font"))
    return gated.select(
        key,
        "span_idx",
        "text",
        F.coalesce(F.col("size"), F.lit(0.0)).cast("double").alias("font_size"),
        F.coalesce(f.contains("bold"), F.lit(False)).alias("bold"),
        F.coalesce(f.contains("italic"), F.lit(False)).alias("italic"),
    )


def stored_spans(
    span_rows: DataFrame, lo: int, hi: int, key: str = "doc_stem", order_col: str = "row_no"
) -> DataFrame:
    """Stored training spans, stripped and gated, with exact repeats collapsed.

    Copies of a row share ``(key, order_col)``, so one row per pair is kept.
    """
    gated = length_gate(span_rows.where(F.col("text").isNotNull()), lo, hi)
    return gated.dropDuplicates([key, order_col])


def conform_columns(spans: DataFrame, key_cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Bring spans to the model's column schema.

    ``x``/``y`` come from ``x0``/``y0``, ``x1``/``y1`` are dropped, types are
    fixed, and zone flags that a source lacks are 0.
    """
    cols = set(spans.columns)
    zone = {
        z: (F.col(z).cast("int") if z in cols else F.lit(0))
        for z in ("is_near_top", "is_near_bottom", "is_near_edge")
    }
    return spans.select(
        *key_cols,
        "text",
        F.coalesce(F.col("font_size").cast("double"), F.lit(0.0)).alias("font_size"),
        F.col("bold").cast("int").alias("bold"),
        F.col("italic").cast("int").alias("italic"),
        F.col("x0").cast("double").alias("x"),
        F.col("y0").cast("double").alias("y"),
        F.col("page").cast("int").alias("page"),
        *[c.alias(n) for n, c in zone.items()],
        *(keep or []),
    )
