"""Assembling a title and an ordered outline per document from labelled spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.operators.heuristic import OUTLINE_LEVELS

OUTLINE_ITEM = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("page", T.IntegerType()),
    ]
)
OUTLINE_TYPE = T.ArrayType(OUTLINE_ITEM)


def _document_summary(labelled: DataFrame, key: str, order_col: str) -> DataFrame:
    """One aggregate per document: first TITLE, first H1, first span, and the ordered headings."""
    pick = F.struct(F.col(order_col).alias("o"), F.col("text").alias("text"))
    item = F.struct(
        F.col(order_col).alias("o"),
        F.col("label").alias("level"),
        F.col("text").alias("text"),
        (F.col("page") + 1).cast("int").alias("page"),
    )
    return labelled.groupBy(key).agg(
        F.min(F.when(F.col("label") == "TITLE", pick)).alias("_t"),
        F.min(F.when(F.col("label") == "H1", pick)).alias("_h"),
        F.min(pick).alias("_f"),
        F.sort_array(F.collect_list(F.when(F.col("label").isin(*OUTLINE_LEVELS), item))).alias("_items"),
    )


def _title(summary: DataFrame) -> Column:
    return F.coalesce(F.col("_t.text"), F.col("_h.text"), F.col("_f.text"), F.lit(""))


def _outline() -> Column:
    return F.transform(
        F.col("_items"),
        lambda i: F.struct(i["level"].alias("level"), i["text"].alias("text"), i["page"].alias("page")),
    ).cast(OUTLINE_TYPE)


def select_title(labelled: DataFrame, key: str = "doc_stem", order_col: str = "span_idx") -> DataFrame:
    """First TITLE text, else first H1, else first span; ``source`` names the rule."""
    g = _document_summary(labelled, key, order_col)
    return g.select(
        key,
        _title(g).alias("title"),
        F.when(F.col("_t").isNotNull(), "title")
        .when(F.col("_h").isNotNull(), "h1")
        .otherwise("first")
        .alias("source"),
    )


def assemble_outlines(labelled: DataFrame, key: str = "doc_stem", order_col: str = "span_idx") -> DataFrame:
    """One row per document with a labelled span: ``key, title, outline``.

    Title and outline come out of one aggregation by document.  The outline
    array is the document's result itself, so it is the one place where a
    document's headings meet in a single row; body text never does.
    """
    g = _document_summary(labelled, key, order_col)
    return g.select(key, _title(g).alias("title"), _outline().alias("outline"))


def outline_items(labelled: DataFrame, key: str = "doc_stem", order_col: str = "span_idx") -> DataFrame:
    """One row per H1..H5 span: ``item_idx`` from 0 in span order, pages from 1."""
    outlines = assemble_outlines(labelled, key, order_col)
    items = outlines.select(key, F.posexplode("outline").alias("item_idx", "i"))
    return items.select(
        key,
        F.col("item_idx").cast("int").alias("item_idx"),
        F.col("i.level").alias("level"),
        F.col("i.text").alias("text"),
        F.col("i.page").alias("page"),
    )
