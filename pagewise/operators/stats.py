"""Corpus statistics and data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import strip_text
from pagewise.operators.ordering import running_totals
from pagewise.operators.quantiles import approx_quantiles, exact_quantiles

# Numeric columns summarised per feature, in table order.
SUMMARY_FEATURES = [
    "font_size",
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
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label and their share of all rows.

    The counts are aggregated first (partially, before the shuffle); the
    total is then a window over the count table, which has one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.col("n") / total).alias("share"))


def corpus_counts(span_rows: DataFrame, key: str = "doc_stem") -> DataFrame:
    """Rows per document plus a total row (``key`` null) holding the document count."""
    return span_rows.rollup(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_docs")
    )


def _long_form(features: DataFrame, group_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    return features.select(*group_cols, *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        list(group_cols), list(names), "feature", "value"
    )


def _moments(features: DataFrame, group_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per feature, from one aggregate over the rows as they are."""

    def of(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )

    wide = features.groupBy(*group_cols).agg(F.array(*[of(n) for n in names]).alias("_features"))
    return wide.select(*group_cols, F.inline("_features")).where("n > 0")


def feature_summary(
    features: DataFrame, key: str = "doc_stem", names: Sequence[str] = SUMMARY_FEATURES
) -> DataFrame:
    """Per document and feature: n, mean, sample std, min, exact quartiles, max."""
    long = _long_form(features, [key], names).where(F.col("value").isNotNull())
    moments = _moments(features, [key], names)
    quart = exact_quantiles(long, [key, "feature"], "value", QUARTILES)
    out = moments.join(quart, on=[key, "feature"], how="inner")
    return out.select(
        key, "feature", "n", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def feature_summary_approx(features: DataFrame, names: Sequence[str] = SUMMARY_FEATURES) -> DataFrame:
    """Corpus-wide per feature: exact n, mean, min, max and sketched quartiles."""
    long = _long_form(features, [], names).where(F.col("value").isNotNull())
    moments = _moments(features, [], names)
    quart = approx_quantiles(long, ["feature"], "value", QUARTILES, rank_error=0.01)
    return moments.join(quart, on="feature", how="inner").select(
        "feature", "n", "mean", "min", "q25", "q50", "q75", "max"
    )


def feature_drift(training: DataFrame, incoming: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature, how differently its values are distributed in two tables.

    ``distance`` is the Kolmogorov-Smirnov statistic: the greatest difference,
    over all values, between the shares of rows with at most that value.  Nulls
    have no place among the values, but count as rows.  Means and distance are
    null if a table has no rows.
    """
    sides = {"training": training, "incoming": incoming}
    sizes = {side: df.count() for side, df in sides.items()}
    long = [_long_form(df, [], names).withColumn("side", F.lit(side)) for side, df in sides.items()]
    counts = long[0].unionByName(long[1]).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in sides]
    )
    upto = running_totals(counts, ["feature"], "value", list(sides))
    shares = [F.col(f"{side}_upto") / F.lit(max(size, 1)) for side, size in sizes.items()]
    found = upto.groupBy("feature").agg(
        *[(F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))).alias(f"mean_{side}") for side in sides],
        F.max(F.abs(shares[0] - shares[1])).alias("distance"),
    )
    features = training.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    both = F.lit(all(sizes.values()))
    return features.join(found, on="feature", how="left").select(
        "feature",
        *[F.lit(size).cast("long").alias(f"n_{side}") for side, size in sizes.items()],
        *[f"mean_{side}" for side in sides],
        F.when(both, F.col("distance")).alias("distance"),
    )


def span_row_issues(span_rows: DataFrame, key: str = "doc_stem", order_col: str = "row_no") -> DataFrame:
    """Add ``issue``: the first problem that makes a stored row unusable, or null.

    Checks in order: null text, blank text, missing size, inverted box, and
    being a second or later copy of the same ``(key, order_col)``.  Copies are
    exact, so numbering them in any order marks the same rows; a copy group
    holds a handful of rows, even in the longest document.
    """
    copy_no = F.row_number().over(Window.partitionBy(key, order_col).orderBy(F.col("text")))
    size = F.col("font_size")
    issue = (
        F.when(F.col("text").isNull(), "null_text")
        .when(strip_text(F.col("text")) == "", "blank_text")
        .when(size.isNull() | F.isnan(size), "null_size")
        .when((F.col("x1") < F.col("x0")) | (F.col("y1") < F.col("y0")), "bad_box")
        .when(F.col("_copy") > 1, "duplicate")
    )
    return span_rows.withColumn("_copy", copy_no).withColumn("issue", issue).drop("_copy")
