"""Ordinals and orderings that stay distributed when one group is huge.

A plain ``row_number`` over ``Window.partitionBy(doc)`` sends a whole document
to one task.  :func:`group_ordinal` numbers rows in two levels instead: rows
are numbered inside small buckets (a page, or a band of span positions), and
the bucket offsets come from a running sum over a per-bucket count table that
is pre-aggregated and therefore tiny.  The result equals a single
``row_number`` over the group, as long as the ordering sorts by bucket first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.session import materialize

# Width of a band of consecutive span positions numbered in one window.
DEFAULT_BAND = 4096


def position_band(col: str | Column, width: int = DEFAULT_BAND) -> Column:
    """Bucket of consecutive integer positions, for use with :func:`group_ordinal`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def group_ordinal(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str | Column],
    name: str = "ordinal",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within ``group_cols`` by (``bucket``, ``order_cols``).

    ``bucket`` must be non-decreasing in the intended order (for example the
    page for a page-major order, or :func:`position_band` of a position).
    Each window partition holds one bucket of one group, and the offsets table
    has one row per bucket, so no task ever holds a whole group.
    """
    group_cols = list(group_cols)
    b = "_ord_bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, b, F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_off")
    )
    inner = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    # Hash on the group and the bucket explicitly: an input already
    # partitioned by the group alone would otherwise satisfy the window and
    # keep a huge group in one task.
    spread = with_bucket.repartition(*[F.col(c) for c in group_cols], F.col(b))
    numbered = spread.withColumn("_ord_rn", F.row_number().over(inner))
    return (
        numbered.join(offsets, on=[*group_cols, b], how="inner")
        .withColumn(name, (F.col("_ord_off") + F.col("_ord_rn")).cast("long"))
        .drop(b, "_ord_off", "_ord_rn")
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], value_col: str, totals: Sequence[str]) -> DataFrame:
    """Running sums over a table with one row per group and value, in the order of the values.

    Adds, for every column of ``totals``, its sum up to and including the
    row's value as ``<name>_upto``, and its sum over the group as ``<name>_all``.
    The rows are dealt out in ranges of groups and values, so a group with many
    values is summed by many tasks; only one row per group and range meets again.
    """
    group_cols = list(group_cols)
    ranges = df.repartitionByRange(*group_cols, value_col).withColumn("_range", F.spark_partition_id())
    # Written down, as both readers below must see the same ranges.
    stored = materialize(ranges)
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(f"{c}_upto") for c in totals])
    offsets = sums.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"{c}_upto").over(before), F.lit(0)).alias(f"_{c}_before") for c in totals],
        *[F.sum(f"{c}_upto").over(group).alias(f"{c}_all") for c in totals],
    )
    inside = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    summed = stored.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in totals})
    joined = summed.join(offsets, on=[*group_cols, "_range"], how="inner")
    return joined.withColumns({f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_{c}_before") for c in totals}).drop(
        "_range", *[f"_{c}_before" for c in totals]
    )


def global_positions(
    df: DataFrame, hash_col: str, tie_cols: Sequence[str], name: str = "position", bits: int = 16
) -> DataFrame:
    """Number all rows 1..N by (``hash_col``, ``tie_cols``) without a single-task window.

    The top ``bits`` bits of the 64-bit hash form the buckets, so the offsets
    table holds at most ``2**bits`` rows whatever the data size.
    """
    bucket = F.shiftrightunsigned(F.col(hash_col), 64 - bits)
    return group_ordinal(df, [], bucket, [hash_col, *tie_cols], name=name)


def reading_order(spans: DataFrame, key: str = "doc_stem", order_col: str = "span_idx") -> DataFrame:
    """Number each document's spans by page, then ``y0``, then extraction order.

    Pages are the buckets: each window covers one page, and page offsets come
    from per-page counts.
    """
    return group_ordinal(
        spans, [key], F.col("page").cast("long"), ["y0", order_col], name="position"
    )
