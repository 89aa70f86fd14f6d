"""Jobs that start from raw files alone: train on span and outline files, then outline new documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import labelling, spans
from pagewise.operators.model import BoostingParams, Bundle
from pagewise.operators.outline import assemble_outlines
from pagewise.plans import inference, modeling
from pagewise.session import file_stamp, fingerprint, materialize, path_exists, report, work_dir
from pagewise.sinks.files import write_outline_files
from pagewise.sources.layouts import decode_layouts, flatten_spans
from pagewise.sources.tables import read_table, table_path
from pagewise.sources.training_files import read_outline_file_table, read_span_file_table

KEY = "doc_stem"
ORDER = "row_no"


def labelled_files(span_files: DataFrame, outline_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All span rows of documents with two readable files, and their labelled rows.

    Every skipped document is listed with its reason; documents and rows are counted.
    """
    parsed_spans = materialize(read_span_file_table(span_files))
    parsed_outlines = materialize(read_outline_file_table(outline_files))
    both = parsed_spans.select(KEY, F.struct("error").alias("spans")).join(
        parsed_outlines.select(KEY, F.struct("error").alias("outline")), on=KEY, how="full_outer"
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("spans").isNull(), "no span file").otherwise(F.concat(F.lit("span file: "), "spans.error")),
        F.when(F.col("outline").isNull(), "no outline file").otherwise(F.concat(F.lit("outline file: "), "outline.error")),
    )
    both = both.select(KEY, reason.alias("reason"))
    report("training documents skipped", both.where("reason != ''"))
    usable = both.where("reason = ''").select(KEY)
    outlines = parsed_outlines.join(usable, on=KEY, how="left_semi").select(KEY, "title", "outline")
    rows = materialize(
        parsed_spans.join(usable, on=KEY, how="left_semi")
        .select(KEY, F.posexplode("rows").alias(ORDER, "_row"))
        .select(KEY, F.col(ORDER).cast("long").alias(ORDER), "_row.*")
    )
    print(f"training documents read: {usable.count()}, with {rows.count()} rows")
    return rows, labelling.label_training_corpus(rows, outlines)


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return labelled_files(read_table(spark, data_dir, "span_files"), read_table(spark, data_dir, "outline_files"))


def training_rows_from_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows of all documents whose span file and outline file can be read."""
    _, labelled = _labelled(spark, data_dir)
    return labelled.select(
        KEY, ORDER, "text", "font_size", "bold", "italic", F.col("x0").alias("x"), F.col("y0").alias("y"), "page", "label"
    )


def decode_layouts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout tree of every raw document file, or the error that kept it from being decoded."""
    return decode_layouts(read_table(spark, data_dir, "document_files"))


def ensure_bundle(spark: SparkSession, data_dir: str, params: BoostingParams) -> Bundle:
    """The classifier trained on the span and outline files of ``data_dir``, training it if absent."""
    stamps = [file_stamp(spark, table_path(data_dir, name)) for name in ("span_files", "outline_files")]
    path = work_dir(spark, "models", fingerprint("files", stamps, params))
    if not path_exists(spark, path):
        rows, labelled = _labelled(spark, data_dir)
        modeling.train_and_save(rows, materialize(labelled.select(KEY, ORDER, "label")), params, path)
    return Bundle.load(f"{path}/model")


def outlines_from_files_query(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Title, outline and labelling method of every raw document, also written as files.

    The model is trained on the span and outline files.  Documents that cannot be
    decoded or hold no usable span are listed with their error and get no row.
    """
    bundle = ensure_bundle(spark, data_dir, params)
    decoded = materialize(decode_layouts_query(spark, data_dir))
    found = materialize(spans.inference_spans(flatten_spans(decoded)))
    labelled = materialize(modeling.classify_with_fallback(bundle, found))
    methods = labelled.groupBy(KEY).agg(F.min("method").alias("method"))
    outlines = materialize(assemble_outlines(labelled).join(methods, on=KEY, how="inner"))
    failed = decoded.join(outlines, on=KEY, how="left_anti").select(KEY, F.coalesce("error", F.lit("no usable span")).alias("error"))
    report("documents that failed", failed)
    print(f"documents processed: {outlines.count()}")
    write_outline_files(outlines, inference.outline_folder(spark, data_dir, "files")).count()
    return outlines
