"""Joining neighbouring spans of one style into whole headings and paragraphs.

Layouts cut a line where its font or spacing changes, and a heading where it
wraps.  A run takes such pieces together again.  Runs never leave a block of the
layout, so each block is looked at by itself, and a long document is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import WS, strip_text
from pagewise.operators.spans import font_style, span_geometry

# Share of the larger size by which the sizes in a run may differ.
SIZE_TOLERANCE = 0.01
# Shares of the size: the largest gap between lines, and the gap from which words are apart.
LINE_GAP = 0.5
WORD_GAP = 0.1


def joined_spans(flat: DataFrame, key: str = "doc_stem") -> DataFrame:
    """One row per run of the flattened spans ``flat``, which have their ``block`` and ``line``.

    A run has the columns of its first span, the style and geometry of
    that span, the texts of all its spans in order, and their number ``n_spans``.
    Spans without any text are left out.
    """
    texted = span_geometry(font_style(flat.where(strip_text(F.col("text")) != "")))
    block = Window.partitionBy(key, "page", "block").orderBy("span_idx")
    before = F.lag(F.struct("font_size", "bold", "italic", "line", "x1", "y0", "y1")).over(block)
    spans = texted.withColumn("_before", before)
    b, size = F.col("_before"), F.col("font_size")
    same_line = F.col("line") == b["line"]
    same_style = (
        (F.abs(size - b["font_size"]) <= SIZE_TOLERANCE * F.greatest(size, b["font_size"]))
        & (F.col("bold") == b["bold"])
        & (F.col("italic") == b["italic"])
    )
    below = (F.col("y0") > b["y0"]) & (F.col("y0") <= b["y1"] + LINE_GAP * size)
    goes_on = F.coalesce(same_style & (same_line | F.coalesce(below, F.lit(False))), F.lit(False))
    touches = F.coalesce(same_line & (F.abs(F.col("x0") - b["x1"]) < WORD_GAP * size), F.lit(False))
    numbered = spans.withColumns(
        {"_run": F.sum((~goes_on).cast("int")).over(block), "_piece": F.concat(F.when(touches, "").otherwise(" "), "text")}
    )
    first = [c for c in texted.columns if c not in (key, "page", "block", "text")]
    runs = numbered.groupBy(key, "page", "block", "_run").agg(
        F.min_by(F.struct(*first), "span_idx").alias("_first"),
        F.array_sort(F.collect_list(F.struct("span_idx", "_piece"))).alias("_pieces"),
    )
    text = F.array_join(F.transform("_pieces", lambda p: p["_piece"]), "")
    return runs.select(
        key, "page", "block", "_first.*",
        strip_text(F.regexp_replace(text, f"[{WS}]+", " ")).alias("text"),
        F.size("_pieces").alias("n_spans"),
    )
