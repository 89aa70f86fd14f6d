"""Cutting documents into the sections of their outline.

A document may hold a large share of all text, so its spans are worked on in
bands of consecutive positions: each band counts its headings and joins its
texts alone, and what the earlier bands pass on (how many headings, and the
latest heading of each level) comes from a table with one row per band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import strip_text
from pagewise.operators.ordering import position_band

SECTION_LEVELS = ("H1", "H2", "H3")


def _path(levels: tuple[str, ...]) -> Column:
    """Texts of the enclosing headings, from the latest heading of each level up to the row itself.

    A heading encloses the row if no heading of its own level or above came later.
    """
    enclosing = []
    for depth, level in enumerate(levels):
        still_open = F.col(level).isNotNull()
        for above in levels[:depth]:
            still_open &= F.coalesce(F.col(level)["at"] > F.col(above)["at"], F.lit(True))
        enclosing.append(F.when(still_open, F.col(level)["text"]))
    return F.array_compact(F.array(*enclosing))


def document_sections(
    texts: DataFrame, labelled: DataFrame, key: str = "doc_stem", order_col: str = "span_idx",
    levels: tuple[str, ...] = SECTION_LEVELS,
) -> DataFrame:
    """One row per section: its heading, heading path, pages (from 1) and whole body text.

    ``texts`` has every span to keep (``key, order_col, text, page``) and
    ``labelled`` the label of some of them.  Each span with one of ``levels``
    opens a section, numbered from 1; section 0 is the text before the first
    one, if there is any.  Titles, null texts and texts of white space alone
    are left out; a document without any other text has no section.
    """
    labels = labelled.where(F.col("label").isin("TITLE", *levels)).select(key, order_col, "label")
    spans = (
        texts.select(key, order_col, "page", strip_text(F.col("text")).alias("text"))
        .where("text != ''")
        .join(labels, on=[key, order_col], how="left")
        .where(F.coalesce(F.col("label") != "TITLE", F.lit(True)))
        .withColumn("_band", position_band(order_col))
    )
    heading = F.struct(F.col(order_col).alias("at"), F.col("text").alias("text"))
    latest = {level: F.max(F.when(F.col("label") == level, heading)) for level in levels}

    bands = spans.groupBy(key, "_band").agg(
        F.count("label").alias("_n"), *[found.alias(level) for level, found in latest.items()]
    )
    earlier = Window.partitionBy(key).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = bands.select(
        key, "_band", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *[F.max(level).over(earlier).alias(f"_before_{level}") for level in levels],
    )

    so_far = Window.partitionBy(key, "_band").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    # Partitioned by the band as well, or a long document would stay in one task.
    placed = spans.repartition(F.col(key), F.col("_band")).withColumns(
        {"_in_band": F.count("label").over(so_far), **{level: found.over(so_far) for level, found in latest.items()}}
    )
    placed = placed.join(passed_on, on=[key, "_band"], how="inner").withColumns(
        {level: F.coalesce(F.col(level), F.col(f"_before_{level}")) for level in levels}
    )
    opened = F.struct(F.col("label").alias("level"), F.col("text").alias("heading"), _path(levels).alias("path"))
    rows = placed.select(
        key, "_band", order_col, "text", "page", (F.col("_before") + F.col("_in_band")).cast("int").alias("section_no"),
        F.when(F.col("label").isNotNull(), opened).alias("_opened"),
    )

    def joined(position: str, text: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.when(text.isNotNull(), F.struct(F.col(position).alias("at"), text.alias("text")))))
        return F.array_join(F.transform(parts, lambda p: p["text"]), " ")

    body_text = F.when(F.col("_opened").isNull(), F.col("text"))
    pieces = rows.groupBy(key, "_band", "section_no").agg(
        F.max("_opened").alias("_opened"), F.min("page").alias("_first"), F.max("page").alias("_last"),
        joined(order_col, body_text).alias("_text"),
    )
    sections = pieces.groupBy(key, "section_no").agg(
        F.max("_opened").alias("_opened"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        joined("_band", F.when(F.col("_text") != "", F.col("_text"))).alias("body"),
    )
    return sections.select(
        key, "section_no", "_opened.level", "_opened.heading",
        F.coalesce("_opened.path", F.array().cast("array<string>")).alias("path"),
        (F.col("_first") + 1).cast("int").alias("first_page"), (F.col("_last") + 1).cast("int").alias("last_page"),
        "body",
    )
