"""Training, evaluating, saving and applying the span classifier.

Training labels the stored corpus, derives the 21 features (page features
pooled by page number, as the model is trained), balances the classes, splits
80/20 and fits the boosted-tree ensemble.  The bundle lives in the shared work
folder under a name derived from the input tables and the settings, so every
scoring job of the same inputs loads the same bundle instead of refitting.  The
models of the cross-validation folds grow in the same jobs as the model itself.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.operators import alignment, cleanup, features, heuristic, labelling, model, sampling, shares, stats
from pagewise.operators.model import Bundle, BoostingParams
from pagewise.operators.outline import assemble_outlines
from pagewise.plans import inference, training
from pagewise.session import file_stamp, fingerprint, materialize, path_exists, publish, work_dir
from pagewise.sources.tables import read_table, table_path

KEY = "doc_stem"
ORDER = "row_no"
# Labelled rows that a task puts together with their features.
LABELLED_AT_ONCE = 200_000


# Training rows ---------------------------------------------------------------------


def training_features(span_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows with the 21 model inputs (page features pooled by page number).

    All spans count on their pages, but only labelled ones get features.
    """
    texted = span_rows.where(F.col("text").isNotNull())
    chosen = texted.join(labels.select(KEY, ORDER), on=[KEY, ORDER], how="left_semi").dropDuplicates([KEY, ORDER])
    pooled = features.span_features(chosen, KEY, scope="corpus", pool=texted)
    cols = pooled.select(
        KEY, ORDER,
        F.col("x0").alias("x"), F.col("y0").alias("y"),
        "font_size", "bold", "italic", "page", *features.FEATURE_ORDER,
    )
    return labels.join(cols, on=[KEY, ORDER], how="inner")


def document_training_features(span_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of a stored table of labels with page features per document page.

    Rows are dealt out by their number, so that a task holds no more of them when there are more.
    """
    parts = labels.count() // LABELLED_AT_ONCE + 1
    texted = span_rows.where(F.col("text").isNotNull()).repartition(parts, KEY, "page")
    cols = features.span_features(texted, KEY, scope="document").select(
        KEY, ORDER,
        F.col("x0").alias("x"), F.col("y0").alias("y"),
        "font_size", "bold", "italic", "page", *features.FEATURE_ORDER,
    )
    single = cols.repartition(parts, KEY, ORDER).dropDuplicates([KEY, ORDER])
    return labels.repartition(parts, KEY, ORDER).hint("merge").join(single, on=[KEY, ORDER], how="inner")


def inference_features(inference_spans: DataFrame) -> DataFrame:
    """Model inputs of inference spans, page features per document page."""
    with_feats = features.span_features(inference_spans, KEY, scope="document")
    return with_feats.withColumns({"x": F.col("x0"), "y": F.col("y0")})


def feature_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model inputs of incoming spans are from those it learned from, feature by feature."""
    span_rows = read_table(spark, data_dir, "span_rows")
    learned = labelling.paired_spans(span_rows, read_table(spark, data_dir, "annotations")).select(KEY, ORDER)
    incoming = inference_features(inference.load_inference_spans(spark, data_dir))
    names = features.MODEL_FEATURES
    sides = [materialize(df.select(*names)) for df in (training_features(span_rows, learned), incoming)]
    return stats.feature_drift(*sides, names)


# Training job -----------------------------------------------------------------------


def _bundle_dir(spark: SparkSession, data_dir: str, params: BoostingParams) -> str:
    stamps = [file_stamp(spark, table_path(data_dir, name)) for name in ("span_rows", "annotations")]
    return work_dir(spark, "models", fingerprint(stamps, params))


def training_rows(span_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Balanced rows with features, a ``split`` and, on the training side, a ``fold``."""
    split = sampling.stratified_split(training.balance(labels, show_counts=True))
    folds = sampling.stratified_folds(split.where(F.col("split") == "train")).select("position", "fold")
    return training_features(span_rows, materialize(split.join(folds, on="position", how="left")))


def _rows_of(spark: SparkSession, path: str) -> DataFrame:
    # The balanced set has a fixed number of rows per class, however large the
    # corpus is, and boosting runs a job per tree level.
    return spark.read.parquet(f"{path}/rows").coalesce(1)


def train_and_save(
    span_rows: DataFrame, labels: DataFrame, params: BoostingParams, path: str, folds: int = sampling.FOLDS
) -> None:
    """Fit a bundle on labelled spans and save it at ``path`` with its training rows; print how good it is.

    With ``folds`` (all or none) the model is also cross-validated.  ``labels`` has ``doc_stem, row_no, label`` for rows of ``span_rows``.
    """
    spark = span_rows.sparkSession
    unfinished = f"{path}-{uuid.uuid4().hex}"
    training_rows(span_rows, labels).write.parquet(f"{unfinished}/rows")
    rows = _rows_of(spark, unfinished)
    if rows.isEmpty():
        raise ValueError("no training rows remain after pairing, gating and labelling")
    bundle = model.fit_bundle(rows.where(F.col("split") == "train"), rows, params, folds)
    bundle.save(f"{unfinished}/model")
    publish(spark, unfinished, path)
    scored = model.predict(bundle, _rows_of(spark, path))
    print("accuracy:", {r["split"]: r["accuracy"] for r in _split_accuracy(scored).collect()})
    if folds:
        print("accuracy by fold:", bundle.fold_accuracies)
    print("class report:")
    model.class_report(scored.where(F.col("split") == "validation")).show(truncate=False)
    print("most important features:", ", ".join(f"{name} {value:.3f}" for name, value in top_features(bundle)))


def top_features(bundle: Bundle, k: int = 10) -> list[tuple[str, float]]:
    """The ``k`` most important features, largest first; ties keep the feature order."""
    return sorted(model.feature_importances(bundle), key=lambda item: -item[1])[:k]


def aligned_labels(span_rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Labels from outlines aligned with their documents, so that wrong annotation pages do not hide headings."""
    found = alignment.align_labels(span_rows, annotations)
    return found.where(F.col("label").isNotNull()).select(KEY, ORDER, "label")


def ensure_bundle(spark: SparkSession, data_dir: str, params: BoostingParams | None = None, aligned: bool = False) -> str:
    """Folder of the bundle trained on ``data_dir``, training it if absent.

    Labels come from the first matching outline item on a span's page, or from
    the ``aligned`` outlines.
    """
    params = params or BoostingParams()
    path = _bundle_dir(spark, data_dir, params) + ("-aligned" if aligned else "")
    if not path_exists(spark, path):
        span_rows = read_table(spark, data_dir, "span_rows")
        if aligned:
            labels = aligned_labels(span_rows, read_table(spark, data_dir, "annotations"))
        else:
            labels = training.corpus_labels(spark, data_dir).select(KEY, ORDER, "label")
        train_and_save(span_rows, materialize(labels), params, path)
    return path


def load_bundle(spark: SparkSession, data_dir: str, params: BoostingParams | None = None) -> tuple[Bundle, str]:
    path = ensure_bundle(spark, data_dir, params)
    return Bundle.load(f"{path}/model"), path


def hold_out_documents(labels: DataFrame, share: float = sampling.VALIDATION_SHARE) -> DataFrame:
    """Add ``split`` to every document of ``labels``: a seeded ``share`` of them, at least one, is held out."""
    documents = labels.select(KEY).distinct()
    count = documents.count()
    if count < 2:
        raise ValueError("holding out whole documents needs at least two labelled documents")
    held_out = max(1, round(count * share))
    split = F.when(F.col("position") <= held_out, "held_out").otherwise("train")
    return sampling.shuffle_rows(documents, key_cols=[KEY]).select(KEY, split.alias("split"))


def unseen_document_scores(span_rows: DataFrame, labels: DataFrame, params: BoostingParams, path: str) -> DataFrame:
    """Per document, how many spans and headings a model labels right that never saw the held-out ones.

    The model is trained on the other documents alone and kept at ``path``.
    Labels are those of the model, before any clean-up.
    """
    spark = span_rows.sparkSession
    split = materialize(hold_out_documents(labels))
    if not path_exists(spark, path):
        held_out = split.where(F.col("split") == "held_out")
        seen = [df.join(held_out, on=KEY, how="left_anti") for df in (span_rows, labels)]
        train_and_save(*seen, params, path, folds=0)
    scored = model.predict(Bundle.load(f"{path}/model"), document_training_features(span_rows, labels))
    heading, correct = F.col("label") != "normal", F.col("predicted_label") == F.col("label")
    found = scored.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_spans"), F.count_if(heading).alias("n_headings"),
        F.count_if(correct).alias("correct"), F.count_if(heading & correct).alias("correct_headings"),
    )
    found = materialize(split.join(found, on=KEY, how="inner"))
    unseen = found.where(F.col("split") == "held_out")
    total = unseen.agg(F.sum("correct") / F.sum("n_spans")).first()[0]
    by_label = labels.join(unseen, on=KEY, how="left_semi").groupBy("label").count()
    commonest = by_label.agg(F.max("count") / F.sum("count")).first()[0]
    print(f"accuracy on held-out documents: {total:.4f}; share of their commonest label: {commonest:.4f}")
    return found


# Queries ------------------------------------------------------------------------------


def evaluate_unseen_documents_query(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """How well the classifier labels whole documents that its training left out."""
    labels = materialize(training.corpus_labels(spark, data_dir).select(KEY, ORDER, "label"))
    path = _bundle_dir(spark, data_dir, params) + "-unseen"
    return unseen_document_scores(read_table(spark, data_dir, "span_rows"), labels, params, path)


def evaluate_aligned_labels_query(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """As :func:`evaluate_unseen_documents_query`, but trained on and held against labels from aligned outlines."""
    span_rows = read_table(spark, data_dir, "span_rows")
    labels = materialize(aligned_labels(span_rows, read_table(spark, data_dir, "annotations")))
    return unseen_document_scores(span_rows, labels, params, _bundle_dir(spark, data_dir, params) + "-unseen-aligned")


def train_outline_model_query(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Accuracy of the classifier on both sides of the split and over five folds."""
    bundle, path = load_bundle(spark, data_dir, params)
    by_split = {r["split"]: r["accuracy"] for r in _split_accuracy(model.predict(bundle, _rows_of(spark, path))).collect()}
    folds = bundle.fold_accuracies
    metrics = [
        ("train_accuracy", by_split.get("train", 0.0)),
        ("validation_accuracy", by_split.get("validation", 0.0)),
        ("cv_mean_accuracy", float(np.mean(folds))),
        ("cv_std_accuracy", float(np.std(folds))),
    ]
    return spark.createDataFrame(metrics, "metric string, value double")


def encode_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = training.corpus_labels(spark, data_dir).select("label")
    indexer = model.label_indexer(labels)
    return spark.createDataFrame(list(zip(indexer.labels, range(len(indexer.labels)))), "label string, label_index int")


def assemble_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = materialize(training.corpus_labels(spark, data_dir).select(KEY, ORDER, "label"))
    rows = document_training_features(read_table(spark, data_dir, "span_rows"), labels)
    indexer = model.label_indexer(labels)
    out = indexer.transform(rows)
    return out.select(
        KEY, ORDER,
        model.feature_values().alias("features"),
        F.col("label_index").cast("int").alias("label_index"),
    )


def _scored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, path = load_bundle(spark, data_dir)
    return model.predict(bundle, _rows_of(spark, path))


def _split_accuracy(scored: DataFrame) -> DataFrame:
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
    )


def predict_span_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_split(spark, data_dir).where(F.col("split") == "validation")
    return scored.select("position", "label", "predicted_label", "probabilities")


def model_accuracy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_accuracy(_scored_split(spark, data_dir))


def cross_validate_query(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Accuracy of each fold by a model of the other folds, then their mean and deviation."""
    folds = load_bundle(spark, data_dir, params)[0].fold_accuracies
    rows = [*((i, a, None) for i, a in enumerate(folds)), (None, float(np.mean(folds)), float(np.std(folds)))]
    return spark.createDataFrame(rows, "fold int, accuracy double, std double")


def class_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.class_report(_scored_split(spark, data_dir).where(F.col("split") == "validation"))


def top_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = load_bundle(spark, data_dir)
    ranked = [(i, name, value) for i, (name, value) in enumerate(top_features(bundle), 1)]
    return spark.createDataFrame(ranked, "rank int, feature string, importance double")


def score_inference(bundle: Bundle, inference_spans: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Model labels for scorable inference spans (all features real numbers).

    With ``chosen``, only the spans of that table are scored; all spans count on their pages.
    """
    feats = inference_features(inference_spans)
    if chosen is not None:
        feats = feats.join(chosen, on=[KEY, "span_idx"], how="left_semi")
    return model.predict(bundle, feats.where(model.scorable(bundle.features)))


def label_disagreements(bundle: Bundle, inf: DataFrame) -> DataFrame:
    """Spans whose model label differs from their rule-based label, both before any clean-up.

    Both paths label the same written span table; the two labellings meet in
    one equi-join on ``(document, span)``.  Spans the model cannot score are
    left out.
    """
    inf = materialize(inf)
    rules = heuristic.heuristic_levels(inf).select(KEY, "span_idx", F.col("label").alias("rule_label"))
    scored = score_inference(bundle, inf).select(
        KEY, "span_idx", "text", "page", F.col("predicted_label").alias("model_label"), "probability"
    )
    both = scored.join(rules, on=[KEY, "span_idx"], how="inner")
    return both.where(F.col("model_label") != F.col("rule_label")).select(
        KEY, "span_idx", "text", "page", "rule_label", "model_label", "probability"
    )


def model_vs_heuristic_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming document, the spans the model and the font-size rules label differently."""
    bundle, _ = load_bundle(spark, data_dir)
    return label_disagreements(bundle, inference.load_inference_spans(spark, data_dir))


def score_with_saved_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = load_bundle(spark, data_dir)
    scored = score_inference(bundle, inference.load_inference_spans(spark, data_dir))
    return scored.select(KEY, "span_idx", "predicted_label", "probability")


def labels_with_real_shares(bundle: Bundle, inference_spans: DataFrame) -> DataFrame:
    """Labels of all spans, by probabilities corrected for how many headings there really are; prints the shares."""
    scored = materialize(model.predict(bundle, inference_features(inference_spans)))
    found = shares.estimate_shares(scored, len(bundle.labels))
    print("estimated shares:", ", ".join(f"{label} {share:.4f}" for label, share in zip(bundle.labels, found)))
    fixed = scored.withColumn("corrected", shares.corrected(F.col("probabilities"), found))
    best = F.array_position("corrected", F.array_max("corrected")).cast("int") - 1
    return fixed.withColumn("label", F.get(F.array(*[F.lit(x) for x in bundle.labels]), best))


def labels_with_real_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model labels of the incoming spans before and after the correction for the real shares of the classes."""
    bundle, _ = load_bundle(spark, data_dir)
    found = labels_with_real_shares(bundle, inference.load_inference_spans(spark, data_dir))
    return found.select(KEY, "span_idx", F.col("predicted_label").alias("model_label"), "label", "probabilities", "corrected")


def top_classes(bundle: Bundle, inf: DataFrame, first: int = 10, k: int = 3) -> DataFrame:
    """The ``k`` most probable labels of each document's ``first`` spans.

    Page features come from all spans of a page.
    """
    inf = materialize(inf)
    by_position = Window.partitionBy(KEY).orderBy("span_idx")
    head = inf.select(KEY, "span_idx").withColumn("_at", F.row_number().over(by_position)).where(F.col("_at") <= first)
    scored = score_inference(bundle, inf, head.select(KEY, "span_idx"))
    labels = F.array(*[F.lit(x) for x in bundle.labels])
    pairs = F.arrays_zip(F.col("probabilities").alias("probability"), labels.alias("label"))
    ranked = F.slice(F.sort_array(pairs, asc=False), 1, k)
    out = scored.select(KEY, "span_idx", F.posexplode(ranked).alias("pos", "c"))
    return out.select(
        KEY, "span_idx", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.label").alias("label"), F.col("c.probability").alias("probability"),
    )


def top_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = load_bundle(spark, data_dir)
    return top_classes(bundle, inference.load_inference_spans(spark, data_dir))


def classify_with_fallback(bundle: Bundle, inf: DataFrame) -> DataFrame:
    """Model labels cleaned up, with degenerate or unscorable documents redone by the rules.

    The inference spans, the model's labels and the cleaned labels are each
    written once as a table: the model is evaluated a single time, and the
    clean-up, the degenerate test and the final union read small scans
    instead of re-running the scoring plan.
    """
    inf = materialize(inf)
    feats = inference_features(inf)
    per_doc = feats.groupBy(KEY).agg(F.min(model.scorable(bundle.features).cast("int")).alias("_ok"))
    bad_docs = per_doc.where(F.col("_ok") == 0).select(KEY)
    scored = model.predict(bundle, feats.join(bad_docs, on=KEY, how="left_anti"))
    modelled = materialize(scored.select(*inf.columns, F.col("predicted_label").alias("label")))
    cleaned = materialize(cleanup.clean_labels(modelled))
    fallback_docs = cleanup.degenerate_documents(cleaned).select(KEY).unionByName(bad_docs)
    keep = cleaned.join(fallback_docs, on=KEY, how="left_anti").withColumn("method", F.lit("model"))
    redo = inference.classify_heuristic_spans(inf.join(fallback_docs, on=KEY, how="left_semi"))
    redo = redo.withColumn("method", F.lit("heuristic"))
    cols = [KEY, "span_idx", "text", "page", "label", "method"]
    return keep.select(*cols).unionByName(redo.select(*cols))


def classify_with_fallback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = load_bundle(spark, data_dir)
    return classify_with_fallback(bundle, inference.load_inference_spans(spark, data_dir))


def outlines_with_model(spark: SparkSession, data_dir: str, bundle: Bundle) -> DataFrame:
    """Title, outline and labelling method per incoming document, model path."""
    inf = inference.candidate_inference_spans(spark, data_dir)
    labelled = materialize(classify_with_fallback(bundle, inf))
    methods = labelled.groupBy(KEY).agg(F.min("method").alias("method"))
    return assemble_outlines(labelled).join(methods, on=KEY, how="inner")


def extract_outlines_with_model_query(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Title, outline and method per incoming document on the model path, also written as files."""
    outlines = outlines_with_model(spark, data_dir, load_bundle(spark, data_dir, params)[0])
    return inference.run_extraction(spark, data_dir, outlines, inference.outline_folder(spark, data_dir, "model"))


def outlines_with_aligned_model_query(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """As :func:`extract_outlines_with_model_query`, with a model that learned from aligned outlines."""
    bundle = Bundle.load(ensure_bundle(spark, data_dir, params, aligned=True) + "/model")
    outlines = outlines_with_model(spark, data_dir, bundle)
    return inference.run_extraction(spark, data_dir, outlines, inference.outline_folder(spark, data_dir, "aligned_model"))
