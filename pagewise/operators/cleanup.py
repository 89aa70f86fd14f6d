"""Running-text removal and repeat capping on labelled spans.

Running headers and footers are heading texts that recur mostly in the page
margins, either verbatim (:func:`positional_repeats`) or as a numbered family
such as ``Part 1``, ``Part 2`` (:func:`template_repeats`).  Their headings are
demoted to normal text.  Afterwards, a heading text that still occurs more
often than a cap tied to the page count keeps only its first occurrences.

Everything is a grouped aggregate or a join on small per-group tables; the
only window (numbering repeated headings) runs over bands of positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.text import numbering_template
from pagewise.operators.heuristic import is_heading
from pagewise.operators.ordering import group_ordinal, position_band

MIN_REPEATS = 2
POSITIONAL_SHARE = 0.6
TEMPLATE_MARGIN_SHARE = 0.5
MIN_CAP = 3


def _headings(labelled: DataFrame) -> DataFrame:
    return labelled.where(is_heading(F.col("label")))


def positional_repeats(
    labelled: DataFrame, key: str = "doc_stem", min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Heading texts with ``min_repeats``+ rows, mostly near the top or the bottom."""
    g = _headings(labelled).groupBy(key, "text").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("is_near_top").alias("top_share"),
        F.avg("is_near_bottom").alias("bottom_share"),
    )
    return g.where(
        (F.col("n") >= min_repeats)
        & ((F.col("top_share") > POSITIONAL_SHARE) | (F.col("bottom_share") > POSITIONAL_SHARE))
    )


def template_repeats(
    labelled: DataFrame, key: str = "doc_stem", min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Every text of a numbered heading family that recurs across pages in the margins.

    A family (same numbering template) qualifies when its template holds a
    placeholder, it has ``min_repeats``+ distinct texts and pages, and the
    share of margin flags per row exceeds one half.
    """
    h = _headings(labelled).withColumn("template", numbering_template(F.col("text")))
    h = h.where(F.col("template").contains("#NUM#") | F.col("template").contains("#ROM#"))
    groups = h.groupBy(key, "template").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("is_near_top") + F.col("is_near_bottom")).alias("_margin"),
        F.count_distinct("text").alias("_texts"),
        F.count_distinct("page").alias("_pages"),
    )
    good = groups.where(
        (F.col("_texts") >= min_repeats)
        & (F.col("_pages") >= min_repeats)
        & (F.col("_margin") / F.col("_rows") > TEMPLATE_MARGIN_SHARE)
    ).select(key, "template")
    texts = h.select(key, "template", "text").distinct()
    return texts.join(good, on=[key, "template"], how="left_semi").select(key, "text", "template")


def running_texts(labelled: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Distinct ``(key, text)`` pairs flagged by either repeat rule."""
    pos = positional_repeats(labelled, key).select(key, "text")
    tpl = template_repeats(labelled, key).select(key, "text")
    return pos.unionByName(tpl).distinct()


def demote_running_text(labelled: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Headings whose text is running text of their document become normal."""
    flagged = running_texts(labelled, key).withColumn("_running", F.lit(True))
    joined = labelled.join(flagged, on=[key, "text"], how="left")
    label = F.when(
        F.col("_running") & is_heading(F.col("label")), F.lit("normal")
    ).otherwise(F.col("label"))
    return joined.withColumn("label", label).drop("_running")


def page_count(spans: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Distinct pages that still hold a span, per document."""
    return (
        spans.select(key, "page").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n_pages"))
    )


def frequent_headings(
    labelled: DataFrame, pages: DataFrame | None = None, key: str = "doc_stem"
) -> DataFrame:
    """Heading texts occurring more than ``cap = max(3, floor(n_pages / 2))`` times."""
    pages = page_count(labelled, key) if pages is None else pages
    counts = _headings(labelled).groupBy(key, "text").agg(F.count(F.lit(1)).alias("n"))
    cap = F.greatest(F.lit(MIN_CAP).cast("long"), F.floor(F.col("n_pages") / 2).cast("long"))
    return (
        counts.join(pages, on=key, how="inner")
        .withColumn("cap", cap)
        .where(F.col("n") > F.col("cap"))
        .select(key, "text", "n", "cap")
    )


def cap_repeats(
    labelled: DataFrame,
    pages: DataFrame | None = None,
    key: str = "doc_stem",
    order_col: str = "span_idx",
) -> DataFrame:
    """Keep the first ``cap`` heading rows of each text; later ones become normal.

    Only texts above their cap are numbered, and the numbering runs in bands
    of positions, so a text repeated across a huge document is still spread
    over many tasks.
    """
    frequent = frequent_headings(labelled, pages, key).select(key, "text", "cap")
    heads = _headings(labelled).select(key, "text", order_col).join(
        frequent, on=[key, "text"], how="inner"
    )
    numbered = group_ordinal(
        heads, [key, "text"], position_band(order_col), [order_col], name="_occurrence"
    )
    over = numbered.where(F.col("_occurrence") > F.col("cap")).select(
        key, order_col, F.lit(True).alias("_over")
    )
    joined = labelled.join(over, on=[key, order_col], how="left")
    label = F.when(F.col("_over"), F.lit("normal")).otherwise(F.col("label"))
    return joined.withColumn("label", label).drop("_over")


def degenerate_documents(labelled: DataFrame, key: str = "doc_stem", min_spans: int = 5) -> DataFrame:
    """Documents with more than ``min_spans`` rows and exactly one distinct label."""
    g = labelled.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.count_distinct("label").alias("_labels"),
        F.min("label").alias("label"),
    )
    return g.where((F.col("n_spans") > min_spans) & (F.col("_labels") == 1)).select(
        key, "n_spans", "label"
    )


def heading_text_flags(
    levels: DataFrame,
    key: str = "doc_stem",
    order_col: str = "span_idx",
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """One row per ``(key, text)`` of a heading: is it running text, and where its cap ends.

    Heading rows are aggregated once per ``(key, text)`` (partial aggregation
    before the shuffle); the texts of running template families and the page
    count per document join in.  A running
    text's headings are all demoted, so only the other texts can exceed the
    cap ``max(3, floor(n_pages / 2))``.  For those, ``cutoff`` is the
    position of the cap-th heading occurrence: later occurrences become
    normal.  Only the headings of over-cap texts are numbered, in bands of
    positions, so a text that fills most of a huge document is still spread
    over many tasks.
    """
    heads = _headings(levels)
    per_text = heads.groupBy(key, "text").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_near_top").alias("_top"),
        F.sum("is_near_bottom").alias("_bottom"),
    )
    positional_running = (F.col("_n") >= min_repeats) & (
        (F.col("_top") / F.col("_n") > POSITIONAL_SHARE) | (F.col("_bottom") / F.col("_n") > POSITIONAL_SHARE)
    )
    in_family = template_repeats(levels, key, min_repeats).select(key, "text", F.lit(True).alias("_family"))
    flags = per_text.hint("merge").join(in_family, on=[key, "text"], how="left").select(
        key, "text", "_n", (positional_running | F.coalesce("_family", F.lit(False))).alias("running")
    )
    cap = F.greatest(F.lit(MIN_CAP).cast("long"), F.floor(F.col("n_pages") / 2).cast("long"))
    flags = flags.join(page_count(levels, key), on=key, how="inner").select(
        key, "text", "running", cap.alias("cap"), (~F.col("running") & (F.col("_n") > cap)).alias("over_cap")
    )
    over = flags.where(F.col("over_cap")).select(key, "text", "cap")
    # A stored table can be far larger than its files, so the headings must not be taken for small enough to broadcast.
    numbered = group_ordinal(
        heads.select(key, "text", order_col).hint("merge").join(over, on=[key, "text"], how="inner"),
        [key, "text"], position_band(order_col), [order_col], name="_occurrence",
    )
    cutoff = numbered.where(F.col("_occurrence") == F.col("cap")).select(
        key, "text", F.col(order_col).alias("cutoff")
    )
    return flags.hint("merge").join(cutoff, on=[key, "text"], how="left")


def clean_labels(levels: DataFrame, key: str = "doc_stem", order_col: str = "span_idx") -> DataFrame:
    """Demote running text, then cap repeated headings, in one join.

    Equivalent to :func:`demote_running_text` followed by :func:`cap_repeats`:
    the per-text flags (:func:`heading_text_flags`) join back on
    ``(key, text)``, and a heading becomes normal when its text is running
    text or it lies past its text's cutoff.  No window runs over all rows.
    """
    flags = heading_text_flags(levels, key, order_col)
    joined = levels.join(flags.hint("merge"), on=[key, "text"], how="left")
    head = is_heading(F.col("label"))
    running = F.coalesce(F.col("running"), F.lit(False)) & head
    late = F.coalesce(F.col("over_cap") & (F.col(order_col) > F.col("cutoff")), F.lit(False)) & head
    label = F.when(running | late, F.lit("normal")).otherwise(F.col("label"))
    return joined.withColumn("label", label).drop("running", "cap", "over_cap", "cutoff")
