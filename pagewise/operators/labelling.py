"""Labelling training spans against annotated outlines by fuzzy text match.

A span is the ``TITLE`` when it is the first span of its document whose key
is similar enough to the annotated title; any other span takes the level of
the first outline item on its page that it matches; the rest are normal.

Candidate pairs are produced by equi-joins (on the document for titles, on
``(document, page)`` for items), trimmed natively by the similarity bound and
by equal keys, and only the remaining pairs are scored in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.similarity import MATCH_THRESHOLD, ratio_upper_bound, similarity
from pagewise.functions.text import match_key, strip_text
from pagewise.operators.spans import LABELLING_LENGTHS, stored_spans
from pagewise.session import materialize

KEY = "doc_stem"
ORDER = "row_no"


# Annotations ---------------------------------------------------------------


def annotation_titles(annotations: DataFrame, key: str = KEY) -> DataFrame:
    """``key, title`` with a missing title as ``""``."""
    return annotations.select(key, F.coalesce(F.col("title"), F.lit("")).alias("title"))


def annotation_items(annotations: DataFrame, key: str = KEY) -> DataFrame:
    """One row per outline item: ``key, item_idx, level, item_text, item_page``."""
    items = annotations.select(key, F.posexplode("outline").alias("item_idx", "_i"))
    return items.select(
        key,
        F.col("item_idx").cast("int").alias("item_idx"),
        F.col("_i.level").alias("level"),
        F.col("_i.text").alias("item_text"),
        F.col("_i.page").cast("int").alias("item_page"),
    )


def read_annotations(annotations: DataFrame, key: str = KEY) -> DataFrame:
    """Items with defaults; a document without items keeps one row with null ``item_idx``."""
    exploded = annotations.select(
        key,
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.posexplode_outer("outline").alias("item_idx", "_i"),
    )
    return exploded.select(
        key,
        "title",
        F.col("item_idx").cast("int").alias("item_idx"),
        F.col("_i.level").alias("level"),
        F.col("_i.text").alias("item_text"),
        F.col("_i.page").cast("int").alias("item_page"),
    )


# Pairing --------------------------------------------------------------------


def pair_annotations(span_rows: DataFrame, annotations: DataFrame, key: str = KEY) -> DataFrame:
    """Every stem of either table with ``status`` and its span row count."""
    counts = span_rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    stems = annotations.select(key).distinct().withColumn("_ann", F.lit(True))
    joined = counts.join(stems, on=key, how="full_outer")
    status = (
        F.when(F.col("n_rows").isNotNull() & F.col("_ann").isNotNull(), "paired")
        .when(F.col("n_rows").isNotNull(), "no_annotation")
        .otherwise("no_spans")
    )
    return joined.select(key, status.alias("status"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def paired_spans(span_rows: DataFrame, annotations: DataFrame, key: str = KEY) -> DataFrame:
    """Stored spans of documents that have an annotation, gated for labelling.

    The names of the documents are broadcast: dealt by document, all spans of a long one would meet in one task.
    """
    lo, hi = LABELLING_LENGTHS
    spans = stored_spans(span_rows, lo, hi, key)
    return spans.join(F.broadcast(annotations.select(key)), on=key, how="left_semi")


# Matching -------------------------------------------------------------------


def scored_pairs(
    spans: DataFrame, items: DataFrame, on: list[str], span_text: str, item_text: str, threshold: float
) -> DataFrame:
    """``spans`` joined with ``items`` where the ``ratio`` of their texts is at least ``threshold``.

    Keys are made before the join, once per text instead of once per pair.
    """
    keyed = spans.withColumn("_ka", match_key(F.col(span_text)))
    others = items.withColumn("_kb", match_key(F.col(item_text)))
    cand = keyed.join(others, on=on, how="inner").where(ratio_upper_bound(F.col("_ka"), F.col("_kb")) >= threshold)
    return cand.withColumn("ratio", similarity(F.col("_ka"), F.col("_kb"), threshold)).where(
        F.col("ratio") >= threshold
    ).drop("_ka", "_kb")


def span_similarity(
    spans: DataFrame,
    annotations: DataFrame,
    key: str = KEY,
    page_shift: int = 0,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Span-item pairs on the same page scoring at least ``threshold``.

    An item matches a span page when ``item_page - page_shift == page``;
    items with a null text or page never match.  The items are not broadcast: there are as
    many more of them as there are more spans.
    """
    items = annotation_items(annotations, key).where(
        F.col("item_text").isNotNull() & F.col("item_page").isNotNull()
    ).withColumn("page", F.col("item_page") - F.lit(page_shift))
    return scored_pairs(spans.select(key, ORDER, "page", "text"), items.hint("merge"), [key, "page"], "text", "item_text", threshold)


def match_title(
    spans: DataFrame, annotations: DataFrame, key: str = KEY, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Per document, the first span (by ``row_no``) matching a non-empty title.

    The titles are broadcast, as the names in :func:`paired_spans`.
    """
    titles = annotation_titles(annotations, key).where(F.col("title") != "")
    hits = scored_pairs(spans.select(key, ORDER, "text"), F.broadcast(titles), [key], "text", "title", threshold)
    first = hits.groupBy(key).agg(F.min(F.struct(ORDER, "text")).alias("_m"))
    return first.select(key, F.col(f"_m.{ORDER}").alias(ORDER), F.col("_m.text").alias("text"))


def match_outline(
    spans: DataFrame,
    annotations: DataFrame,
    key: str = KEY,
    page_shift: int = 0,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Per span, the level of the first matching item on its page (``item_idx``, ``level``)."""
    hits = span_similarity(spans, annotations, key, page_shift, threshold)
    first = hits.groupBy(key, ORDER).agg(F.min(F.struct("item_idx", "level")).alias("_m"))
    return first.select(key, ORDER, F.col("_m.item_idx").alias("item_idx"), F.col("_m.level").alias("level"))


def label_spans(
    spans: DataFrame,
    annotations: DataFrame,
    key: str = KEY,
    page_shift: int = 0,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add ``label``: TITLE, the matched item level, or normal.

    The title span is excluded from item matching; other title look-alikes
    fall through to the items.
    """
    title = match_title(spans, annotations, key, threshold).select(key, ORDER, F.lit("TITLE").alias("_title"))
    levels = match_outline(spans, annotations, key, page_shift, threshold).select(
        key, ORDER, F.col("level").alias("_level")
    )
    out = spans.join(title, on=[key, ORDER], how="left").join(levels, on=[key, ORDER], how="left")
    return out.withColumn("label", F.coalesce("_title", "_level", F.lit("normal"))).drop("_title", "_level")


def label_training_corpus(
    span_rows: DataFrame, annotations: DataFrame, key: str = KEY, page_shift: int = 0
) -> DataFrame:
    """Paired, gated, de-duplicated spans with their labels."""
    return label_spans(paired_spans(span_rows, annotations, key), annotations, key, page_shift)


def annotation_coverage(span_rows: DataFrame, annotations: DataFrame, key: str = KEY) -> DataFrame:
    """How much of each paired annotation the matching recovers."""
    spans = paired_spans(span_rows, annotations, key)
    paired = annotations.join(span_rows.select(key).distinct(), on=key, how="left_semi")
    n_items = paired.select(key, F.coalesce(F.size("outline"), F.lit(0)).alias("_n")).select(
        key, F.greatest(F.col("_n"), F.lit(0)).cast("int").alias("n_items")
    )
    matched = (
        match_outline(spans, annotations, key)
        .groupBy(key)
        .agg(F.count_distinct("item_idx").cast("int").alias("matched_items"))
    )
    title = match_title(spans, annotations, key).select(key, F.lit(True).alias("title_found"))
    out = n_items.join(matched, on=key, how="left").join(title, on=key, how="left")
    return out.select(
        key,
        "n_items",
        F.coalesce("matched_items", F.lit(0)).cast("int").alias("matched_items"),
        F.coalesce("title_found", F.lit(False)).alias("title_found"),
        F.when(
            F.col("n_items") > 0,
            (F.col("n_items") - F.coalesce("matched_items", F.lit(0))) / F.col("n_items"),
        ).cast("double").alias("unmatched_share"),
    )


def annotation_page_base(span_rows: DataFrame, annotations: DataFrame, key: str = KEY) -> DataFrame:
    """Whether each paired annotation counts pages from 0 or from 1, by which its items find more of the spans.

    ``page_base`` is null where both find equally many.
    """
    spans = materialize(paired_spans(span_rows, annotations, key))
    paired = annotations.join(span_rows.select(key).distinct(), on=key, how="left_semi")
    out = paired.select(key, F.greatest(F.coalesce(F.size("outline"), F.lit(0)), F.lit(0)).cast("int").alias("n_items"))
    for base in (0, 1):
        hits = span_similarity(spans, annotations, key, page_shift=base).groupBy(key)
        out = out.join(hits.agg(F.count_distinct("item_idx").cast("int").alias(f"hits_from_{base}")), on=key, how="left")
    out = out.fillna(0, ["hits_from_0", "hits_from_1"])
    more = F.signum(F.col("hits_from_1") - F.col("hits_from_0"))
    return out.withColumn("page_base", F.when(more > 0, 1).when(more < 0, 0).cast("int"))


def all_match_keys(span_rows: DataFrame, annotations: DataFrame, key: str = KEY) -> DataFrame:
    """Every distinct non-null text of spans, titles and items with its match key."""
    texts = (
        span_rows.select("text")
        .unionByName(annotations.select(F.col("title").alias("text")))
        .unionByName(annotation_items(annotations, key).select(F.col("item_text").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", match_key(F.col("text")).alias("key"))


def stripped_texts(span_rows: DataFrame, key: str = KEY) -> DataFrame:
    return span_rows.where(F.col("text").isNotNull()).select(
        key, ORDER, strip_text(F.col("text")).alias("stripped")
    )


def outline_agreement(
    outlines: DataFrame, annotations: DataFrame, bases: DataFrame, key: str = KEY, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """How well extracted outlines recover the annotated ones, per document in both tables.

    ``outlines`` has ``key, outline`` with pages counted from 1, as the
    extraction writes them; ``bases`` (:func:`annotation_page_base`) tells where
    annotations begin to count, from 1 if that is unclear.  An
    annotated item is recovered when an extracted item on the same page
    matches its text; the first such extracted item (in outline order) also
    decides whether the level agrees, ignoring letter case.  Candidate pairs
    come from an equi-join on ``(key, page)`` and are scored like span labels.
    """
    extracted = outlines.select(key, F.posexplode("outline").alias("rule_idx", "_r")).select(
        key,
        "rule_idx",
        F.col("_r.level").alias("rule_level"),
        F.col("_r.text").alias("rule_text"),
        F.col("_r.page").alias("page"),
    ).where(F.col("rule_text").isNotNull())
    items = annotation_items(annotations, key).where(
        F.col("item_text").isNotNull() & F.col("item_page").isNotNull()
    )
    from_one = F.col("item_page") + 1 - F.coalesce("page_base", F.lit(1))
    items = items.join(bases.select(key, "page_base"), on=key, how="left").withColumn("page", from_one).drop("page_base")
    hits = scored_pairs(extracted, items, [key, "page"], "rule_text", "item_text", threshold)
    per_item = hits.groupBy(key, "item_idx").agg(
        F.min(F.struct("rule_idx", "rule_level", "level")).alias("_m")
    )
    recovered = per_item.groupBy(key).agg(
        F.count(F.lit(1)).alias("recovered_items"),
        F.count_if(F.upper(F.col("_m.rule_level")) == F.upper(F.col("_m.level"))).alias("level_matches"),
    )
    docs = outlines.select(key, F.coalesce(F.size("outline"), F.lit(0)).alias("_rule_n")).join(
        annotations.select(key, F.coalesce(F.size("outline"), F.lit(0)).alias("_ann_n")), on=key, how="inner"
    )
    out = docs.join(recovered, on=key, how="left")
    n_items = F.greatest(F.col("_ann_n"), F.lit(0)).cast("int")
    found = F.coalesce(F.col("recovered_items"), F.lit(0)).cast("int")
    return out.select(
        key,
        n_items.alias("n_items"),
        F.greatest(F.col("_rule_n"), F.lit(0)).cast("int").alias("rule_items"),
        found.alias("recovered_items"),
        F.coalesce(F.col("level_matches"), F.lit(0)).cast("int").alias("level_matches"),
        F.when(n_items > 0, found / n_items).cast("double").alias("recall"),
    )
