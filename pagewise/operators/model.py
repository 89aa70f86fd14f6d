"""Span classifier: label map, scoring with boosted trees, saving, metrics.

The trees give one score per label; the softmax of the scores are the class
probabilities.  A saved bundle holds the trees, the label map, the order of the
features, and the accuracy of each cross-validation fold if folds were fitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators.boosting import BoostingParams, Trees, fit_trees, predicted_scores
from pagewise.operators.features import MODEL_FEATURES
from pagewise.operators.shares import scaled, with_value
from pagewise.session import materialize


@dataclass
class Bundle:
    """A classifier with all that scoring needs."""

    trees: Trees
    labels: list[str] = field(default_factory=list)
    features: list[str] = field(default_factory=list)
    fold_accuracies: list[float] = field(default_factory=list)

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        arrays = {name: pa.array(list(getattr(self.trees, name))) for name in ("feature", "threshold", "value", "gain")}
        trees = pa.table({"tree": np.arange(len(self.trees.feature)), **arrays})
        spark.createDataFrame(trees).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        parts = [("label", i, x, None) for i, x in enumerate(self.labels)]
        parts += [("feature", i, x, None) for i, x in enumerate(self.features)]
        parts += [("fold", i, None, x) for i, x in enumerate(self.fold_accuracies)]
        known = spark.createDataFrame(parts, "kind string, position int, name string, accuracy double")
        known.coalesce(1).write.mode("overwrite").parquet(f"{path}/parts")

    @classmethod
    def load(cls, path: str) -> "Bundle":
        """Load a bundle; an unreadable path raises."""
        spark = SparkSession.active()
        trees = spark.read.parquet(f"{path}/trees").orderBy("tree").toPandas()
        parts = sorted(tuple(r) for r in spark.read.parquet(f"{path}/parts").collect())
        names = {kind: [name for k, _, name, _ in parts if k == kind] for kind in ("label", "feature")}
        loaded = Trees(*(np.stack(trees[name]) for name in ("feature", "threshold", "value", "gain")))
        return cls(loaded, names["label"], names["feature"], [accuracy for k, _, _, accuracy in parts if k == "fold"])


def label_indexer(labelled: DataFrame):
    """Fit the label map: labels numbered from 0 in code-point order."""
    return StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(labelled)


def feature_values(names: Sequence[str] = MODEL_FEATURES) -> Column:
    """The model's inputs as one array of doubles, in order."""
    return F.array(*[F.col(n).cast("double") for n in names])


def scorable(names: Sequence[str] = MODEL_FEATURES) -> Column:
    """True when every model input is a real number."""
    cond = F.lit(True)
    for n in names:
        c = F.col(n).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def class_probabilities(scores: Column) -> Column:
    """Softmax of an array of scores."""
    return scaled(with_value(F.array_max(scores), lambda most: F.transform(scores, lambda m: F.exp(m - most))))


def predict(bundle: Bundle, rows: DataFrame) -> DataFrame:
    """Add ``probabilities`` (label-index order), ``predicted_index`` and ``predicted_label``.

    Rows need the bundle's feature columns.
    The scores are written once as a table before anything is derived from
    them, so that the trees are evaluated once per row.
    """
    trees, outputs = rows.sparkSession.sparkContext.broadcast(bundle.trees), len(bundle.labels)

    @F.pandas_udf("array<double>")
    def scores(values: pd.Series) -> pd.Series:
        return pd.Series(list(predicted_scores(trees.value, np.stack(values).astype(float), outputs)), index=values.index)

    scored = materialize(rows.withColumn("_scores", scores(feature_values(bundle.features))))
    s = F.col("_scores")
    labels = F.array(*[F.lit(x) for x in bundle.labels])
    return (
        scored.withColumn("probabilities", class_probabilities(s))
        .withColumn("predicted_index", (F.array_position(s, F.array_max(s)) - 1).cast("int"))
        .withColumn("predicted_label", F.get(labels, F.col("predicted_index")))
        .withColumn("probability", F.get(F.col("probabilities"), F.col("predicted_index")))
        .drop("_scores")
    )


def fit_bundle(
    train: DataFrame, all_labels: DataFrame, params: BoostingParams, folds: int = 0, features: Sequence[str] = MODEL_FEATURES
) -> Bundle:
    """Fit the label map on ``all_labels`` and the classifier on ``train``.

    ``train`` has a distinct ``position`` per row.  With ``folds``, it also has a
    ``fold``, and a model of the other folds is judged on each.
    """
    indexer = label_indexer(all_labels)
    rows = indexer.transform(train).withColumn("target", F.col("label_index").cast("int"))
    if not folds:
        rows = rows.withColumn("fold", F.lit(None).cast("int"))
    trees, accuracies = fit_trees(rows, list(features), len(indexer.labels), params, folds)
    return Bundle(trees, list(indexer.labels), list(features), accuracies)


def accuracy(scored: DataFrame) -> float:
    row = scored.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row and row["a"] is not None else 0.0


def feature_importances(bundle: Bundle) -> list[tuple[str, float]]:
    """Share of each feature in what all splits gain, in feature order."""
    used = bundle.trees.feature >= 0
    gain = np.bincount(bundle.trees.feature[used], bundle.trees.gain[used], len(bundle.features))
    return list(zip(bundle.features, (gain / max(gain.sum(), 1e-300)).tolist()))


def class_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and averages."""
    pairs = scored.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    true_n = pairs.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    pred_n = pairs.groupBy(F.col("predicted_label").alias("c")).agg(F.sum("n").alias("predicted"))
    hits = pairs.where(F.col("label") == F.col("predicted_label")).select(
        F.col("label").alias("c"), F.col("n").alias("correct")
    )
    per = (
        true_n.join(pred_n, "c", "full_outer")
        .join(hits, "c", "left")
        .where(F.col("c").isNotNull())
        .select(
            F.col("c").alias("label"),
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("correct", F.lit(0)).alias("correct"),
        )
    )
    zero = F.lit(0.0)
    p = F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), zero)
    r = F.coalesce(F.try_divide(F.col("correct"), F.col("support")), zero)
    per = per.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero)
    )
    totals = per.agg(
        F.sum("support").alias("_all"),
        F.sum("correct").alias("_hit"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("_hit"), F.col("_all")), zero)
    extra = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("_all").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), F.col("_all").alias("support")),
                F.struct(
                    F.lit("weighted avg").alias("label"),
                    F.coalesce(F.try_divide(F.col("_wp"), F.col("_all")), zero).alias("precision"),
                    F.coalesce(F.try_divide(F.col("_wr"), F.col("_all")), zero).alias("recall"),
                    F.coalesce(F.try_divide(F.col("_wf"), F.col("_all")), zero).alias("f1"),
                    F.col("_all").alias("support"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    cols = ["label", "precision", "recall", "f1", "support"]
    out = per.select(*cols).unionByName(extra.select(*cols))
    return out.select(
        "label",
        *[F.col(c).cast("double").alias(c) for c in ("precision", "recall", "f1")],
        F.col("support").cast("long").alias("support"),
    )
