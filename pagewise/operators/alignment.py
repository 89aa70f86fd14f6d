"""Labelling training spans by aligning each annotated outline with its document.

Headings come in the same order in a document and in its outline.  So instead of the
first item that looks like a span, the alignment takes the heaviest chain of similar
pairs in which spans and items both move on.  Wrong page numbers do not matter, and an
item labels one span at most, however often its text is repeated.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.similarity import MATCH_THRESHOLD, similar_pairs
from pagewise.functions.text import match_key
from pagewise.llm.blocks import compare_in_blocks
from pagewise.operators.labelling import annotation_items, label_spans, match_title, paired_spans
from pagewise.session import materialize

KEY = "doc_stem"
ORDER = "row_no"
_TEXTS_AT_ONCE = 4000


def heaviest_chain(pairs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """``(item, row)`` of the chain of ``(row, item, weight)`` in which both rise strictly, with the greatest total weight.

    Among equals, the chain whose pairs come first.  Weights are positive.
    """
    items = sorted({item for _, item, _ in pairs})
    # A Fenwick tree over the items, last first, of the best chains (weight, -item, -row, rest) that start there.
    best: list[tuple | None] = [None] * (len(items) + 1)
    for _, same_row in groupby(sorted(pairs, reverse=True), itemgetter(0)):
        # The chains that start in one row count for earlier rows only.
        chains = []
        for row, item, weight in same_row:
            later = len(items) - bisect_right(items, item)
            rest = _best_chain(best, later)
            chains.append((later + 1, (weight + (rest[0] if rest else 0), -item, -row, rest)))
        for at, chain in chains:
            while at < len(best):
                if best[at] is None or chain[:3] > best[at][:3]:
                    best[at] = chain
                at += at & -at
    chain, found = [], _best_chain(best, len(items))
    while found:
        chain.append((-found[1], -found[2]))
        found = found[3]
    return chain


def _best_chain(best: list[tuple | None], last: int) -> tuple | None:
    """The best chain that starts at one of the ``last`` items."""
    found = None
    while last:
        if best[last] and (found is None or best[last][:3] > found[:3]):
            found = best[last]
        last -= last & -last
    return found


def similar_items(texts: DataFrame, items: DataFrame, key: str = KEY, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """``key, text, item_idx, weight`` of the outline items that are similar to each text of their document.

    A document's texts and items are compared in blocks, so no row is made for
    a pair that is not similar.
    """
    columns = [F.lit(False).alias("is_query"), "text", F.lit(None).cast("int").alias("item_idx"), match_key(F.col("text")).alias("match_key")]
    asked = [F.lit(True).alias("is_query"), F.lit(None).cast("string").alias("text"), "item_idx", match_key(F.col("item_text")).alias("match_key")]
    rows = texts.select(key, *columns).unionByName(items.select(key, *asked)).withColumn("place", F.xxhash64("text", "item_idx"))

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        own, other = members["match_key"].tolist(), queries["match_key"].tolist()
        i, j, ratio = similar_pairs(own, other, threshold)
        total = members["match_key"].str.len().to_numpy()[i] + queries["match_key"].str.len().to_numpy()[j]
        matched = np.rint(ratio * total / 2).astype(np.int64)
        weight = np.where(total == 0, 1000, 2000 * matched // np.maximum(total, 1))
        return pd.DataFrame({key: members[key].to_numpy()[i], "text": members["text"].to_numpy()[i], "item_idx": queries["item_idx"].to_numpy()[j], "weight": weight})

    return compare_in_blocks(rows, key, "place", compare, f"`{key}` string, text string, item_idx int, weight int", _TEXTS_AT_ONCE)


def align_labels(span_rows: DataFrame, annotations: DataFrame, key: str = KEY, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Labelled spans with ``item_idx`` and ``label`` by alignment, beside ``first_match_label``.

    Each text of a document is scored once against each item.  Only
    pairs of numbers of similar texts come together per document.
    """
    spans = materialize(paired_spans(span_rows, annotations, key))
    first = label_spans(spans, annotations, key).withColumnRenamed("label", "first_match_label")
    title = match_title(spans, annotations, key).select(key, ORDER)
    items = annotation_items(annotations, key).where(F.col("item_text").isNotNull())
    alike = similar_items(spans.select(key, "text").distinct(), items, key, threshold)
    candidates = spans.select(key, ORDER, "text").join(title, on=[key, ORDER], how="left_anti").join(alike, on=[key, "text"], how="inner")

    def align(found: pd.DataFrame) -> pd.DataFrame:
        chain = heaviest_chain(list(found[[ORDER, "item_idx", "weight"]].itertuples(index=False, name=None)))
        return pd.DataFrame({key: found[key].iloc[0], ORDER: [row for _, row in chain], "item_idx": [item for item, _ in chain]})

    chosen = candidates.select(key, ORDER, "item_idx", "weight").groupBy(key).applyInPandas(align, f"`{key}` string, {ORDER} long, item_idx int")
    levels = chosen.join(items.select(key, "item_idx", "level"), on=[key, "item_idx"], how="inner")
    out = first.join(levels, on=[key, ORDER], how="left").join(title.withColumn("_title", F.lit(True)), on=[key, ORDER], how="left")
    label = F.when(F.col("_title"), "TITLE").when(F.col("item_idx").isNotNull(), F.col("level")).otherwise("normal")
    return out.select(key, ORDER, "text", "page", "item_idx", label.alias("label"), "first_match_label")
