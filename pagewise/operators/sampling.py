"""Seeded, exact and partition-independent class balancing and splitting.

Random choices come from ``xxhash64(seed, row key)`` rather than ``rand``, so
the same seed and input give the same rows under any partitioning.  Counts are
exact: a class is cut with ``row_number <= n`` among the rows with the smallest
hashes, and grown by drawing row ordinals with a hash of the draw number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.operators.ordering import global_positions, group_ordinal

SEED = 42
TARGET_PER_CLASS = 500
VALIDATION_SHARE = 0.2
FOLDS = 5
# Hashes are counted by so many leading bits.
_BUCKET_BITS = 16


def seeded_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class.

    Joins of rows with their class broadcast this table: dealt by class, most rows would meet in one task.
    """
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))


def _with_counts(df: DataFrame, label: str) -> DataFrame:
    return df.join(F.broadcast(class_counts(df, label)), on=label, how="inner")


def undersample(
    df: DataFrame, n: int = TARGET_PER_CLASS, seed: int = SEED,
    key_cols: Sequence[str] = ("doc_stem", "row_no"), label: str = "label",
) -> DataFrame:
    """Exactly ``n`` distinct rows of every class larger than ``n``; other classes absent."""
    rows = df.withColumn("_h", seeded_hash(seed, key_cols)).withColumn("_bucket", F.shiftright("_h", 64 - _BUCKET_BITS))
    w = Window.partitionBy(label).orderBy("_h", *key_cols)
    few = rows.join(F.broadcast(_bucket_bounds(rows, n, label)), on=label, how="inner").where(F.col("_bucket") <= F.col("_last"))
    return few.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn", "_h", "_bucket", "_last")


def _bucket_bounds(rows: DataFrame, n: int, label: str) -> DataFrame:
    """Per class of more than ``n`` rows, the ``_last`` bucket of hashes that its first ``n`` rows can come from.

    So little more than ``n`` rows of a class meet in the final cut, however
    many rows and partitions there are.
    """
    sizes = rows.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = sizes.withColumn("_upto", F.sum("_n").over(upto))
    bounds = counted.groupBy(label).agg(F.min(F.when(F.col("_upto") >= n, F.col("_bucket"))).alias("_last"), F.sum("_n").alias("_all"))
    return bounds.where(F.col("_all") > n).drop("_all")


def oversample(
    df: DataFrame, n: int = TARGET_PER_CLASS, seed: int = SEED,
    key_cols: Sequence[str] = ("doc_stem", "row_no"), label: str = "label",
) -> DataFrame:
    """Exactly ``n`` draws with replacement for every class smaller than ``n``.

    Adds ``draw`` = 1..n.  Each draw picks row ordinal ``hash(seed, label,
    draw) mod class size``; only classes below ``n`` rows are numbered, so
    every numbered class is small.
    """
    small = class_counts(df, label).where((F.col("_class_n") > 0) & (F.col("_class_n") < n))
    rows = df.join(F.broadcast(small), on=label, how="inner").withColumn("_h", seeded_hash(seed, key_cols))
    w = Window.partitionBy(label).orderBy("_h", *key_cols)
    numbered = rows.withColumn("_ord", F.row_number().over(w) - 1).drop("_h")
    draws = small.select(label, "_class_n", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("draw"))
    draws = draws.withColumn(
        "_ord", F.pmod(seeded_hash(seed, [F.col(label), F.col("draw")]), F.col("_class_n"))
    ).drop("_class_n")
    return draws.join(numbered.drop("_class_n"), on=[label, "_ord"], how="inner").drop("_ord").withColumn(
        "draw", F.col("draw").cast("int")
    )


def balance_classes(
    df: DataFrame, n: int = TARGET_PER_CLASS, seed: int = SEED,
    key_cols: Sequence[str] = ("doc_stem", "row_no"), label: str = "label",
) -> DataFrame:
    """Exactly ``n`` rows per class, in a seeded order given by ``position`` = 1..N.

    Larger classes are undersampled, smaller ones oversampled (``draw`` >= 1),
    classes of exactly ``n`` rows kept as they are (``draw`` = 0).
    """
    exact = df.join(F.broadcast(class_counts(df, label).where(F.col("_class_n") == n)), on=label, how="left_semi")
    parts = [
        undersample(df, n, seed, key_cols, label).withColumn("draw", F.lit(0)),
        oversample(df, n, seed, key_cols, label),
        exact.withColumn("draw", F.lit(0)),
    ]
    united = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return shuffle_rows(united, seed, [*key_cols, "draw"])


def shuffle_rows(df: DataFrame, seed: int = SEED, key_cols: Sequence[str] = ("doc_stem", "row_no")) -> DataFrame:
    """Add ``position`` = 1..N in a seeded order independent of partitioning.

    Exact repeats of a row share a hash; the remaining columns break ties, so
    the multiset of rows and the positions are both deterministic.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key_cols))
    ties = [c for c in df.columns if c not in ("_h",)]
    return global_positions(hashed, "_h", ties, name="position").drop("_h")


def stratified_split(
    df: DataFrame, fraction: float = VALIDATION_SHARE, seed: int = SEED,
    key_cols: Sequence[str] = ("position",), label: str = "label",
) -> DataFrame:
    """Add ``split``: per class, ``round(size * fraction)`` rows go to validation."""
    hashed = _with_counts(df, label).withColumn("_h", seeded_hash(seed, key_cols))
    numbered = group_ordinal(
        hashed, [label], F.shiftrightunsigned(F.col("_h"), 48), ["_h", *key_cols], name="_rn"
    )
    n_val = F.round(F.col("_class_n") * F.lit(fraction))
    return numbered.withColumn(
        "split", F.when(F.col("_rn") <= n_val, "validation").otherwise("train")
    ).drop("_rn", "_h", "_class_n")


def stratified_folds(
    df: DataFrame, k: int = FOLDS, seed: int = SEED,
    key_cols: Sequence[str] = ("position",), label: str = "label",
) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    hashed = df.withColumn("_h", seeded_hash(seed + 1, key_cols))
    numbered = group_ordinal(
        hashed, [label], F.shiftrightunsigned(F.col("_h"), 48), ["_h", *key_cols], name="_rn"
    )
    return numbered.withColumn("fold", F.pmod(F.col("_rn") - 1, F.lit(k)).cast("int")).drop("_rn", "_h")


def leak_free_split(
    df: DataFrame, n: int = TARGET_PER_CLASS, seed: int = SEED, fraction: float = VALIDATION_SHARE,
    key_cols: Sequence[str] = ("doc_stem", "row_no"), label: str = "label",
) -> DataFrame:
    """Undersample, split, then oversample the train side only.

    Returns one row per distinct kept row with its ``split`` and ``copies``,
    the number of times it appears in its side.  No row is on both sides.
    """
    counts = class_counts(df, label)
    keep = df.join(F.broadcast(counts.where(F.col("_class_n") <= n)), on=label, how="left_semi")
    cut = undersample(df, n, seed, key_cols, label).unionByName(keep)
    split = stratified_split(cut, fraction, seed, key_cols, label)
    val = split.where(F.col("split") == "validation").withColumn("copies", F.lit(1))
    train = split.where(F.col("split") == "train")
    target = int(round((1 - fraction) * n))
    grown = oversample(train.drop("split"), target, seed, key_cols, label)
    grown = grown.groupBy(label, *key_cols).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    train_counts = class_counts(train, label)
    small = train_counts.where(F.col("_class_n") < target).select(label)
    untouched = train.join(F.broadcast(small), on=label, how="left_anti").withColumn("copies", F.lit(1))
    cols = [*key_cols, label, "split", "copies"]
    return (
        val.select(*cols)
        .unionByName(untouched.select(*cols))
        .unionByName(grown.withColumn("split", F.lit("train")).select(*cols))
    )
