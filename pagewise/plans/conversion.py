"""Incremental conversion of incoming documents into per-document span files.

A conversion lists the incoming folder, keeps the documents whose span file
is missing or not strictly newer than the source, flattens their decoded
layouts into span rows (stripped, lengths 1..50, style flags and box, no
margin filter) and writes one span file per document, replacing an earlier
one.  A document that failed to decode is reported and does not stop the
rest.

Restarts are cheap and safe: each span file is published atomically, so it
is whole or absent, and a resumed run treats every span file it finds newer
than its source as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import spans
from pagewise.operators.ordering import group_ordinal, position_band
from pagewise.session import fingerprint, materialize, report, work_dir
from pagewise.sinks.files import SPAN_FILE_SUFFIX, write_span_files
from pagewise.sources.layouts import flatten_spans
from pagewise.sources.listing import list_directory, scan_pdf_files, stale_documents
from pagewise.sources.tables import read_table
from pagewise.sources.written_files import read_span_files

KEY = "doc_stem"
SPAN_COLUMNS = [KEY, "span_idx", "text", "font_size", "bold", "italic", "x0", "y0", "x1", "y1", "page"]


# DataFrame-level plans --------------------------------------------------------------


def conversion_rows(stale: DataFrame, layouts: DataFrame) -> DataFrame:
    """Span rows of the stale documents that decoded without error."""
    docs = layouts.where(F.col("error").isNull()).join(
        stale.select("file_path", F.col(KEY).alias("_stem")), on="file_path", how="inner"
    )
    docs = docs.select(F.col("_stem").alias(KEY), "pages")
    return spans.conversion_spans(flatten_spans(docs)).select(*SPAN_COLUMNS)


def conversion_failures(stale: DataFrame, layouts: DataFrame) -> DataFrame:
    """Stale documents that cannot be converted: ``doc_stem, file_path, error``."""
    joined = stale.select(KEY, "file_path").join(
        layouts.select("file_path", F.col("error").alias("_error"), F.col("pages").isNull().alias("_no_pages")),
        on="file_path",
        how="left",
    )
    error = (
        F.when(F.col("_no_pages").isNull(), F.lit("no decoded layout"))
        .when(F.col("_error").isNotNull(), F.col("_error"))
        .when(F.col("_no_pages"), F.lit("no pages"))
    )
    return joined.select(KEY, "file_path", error.alias("error")).where(F.col("error").isNotNull())


def report_failures(failures: DataFrame) -> DataFrame:
    """List every failed document with its error in a table, and print their number."""
    return report("documents that failed to convert", failures)


def written_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Span files already present in ``folder`` as ``doc_stem, modified_at``."""
    try:
        listing = list_directory(spark, folder)
    except Exception as exc:  # a folder that does not exist yet holds no output
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], f"{KEY} string, modified_at timestamp")
        raise
    name = F.col("file_name")
    return listing.where(name.endswith(SPAN_FILE_SUFFIX) & ~name.startswith(".")).select(
        F.expr(f"substring(file_name, 1, char_length(file_name) - {len(SPAN_FILE_SUFFIX)})").alias(KEY),
        "modified_at",
    )


def convert(
    candidates: DataFrame,
    outputs: DataFrame,
    layouts: DataFrame,
    folder: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Convert stale candidates into span files under ``folder``.

    Returns the converted rows (read from a written table, so the plan is
    not recomputed), the written files and the failed documents.
    """
    stale = stale_documents(candidates, outputs).select(KEY, "file_path")
    rows = materialize(conversion_rows(stale, layouts))
    written = materialize(write_span_files(rows.withColumnRenamed("span_idx", "_order"), folder, "_order"))
    failed = report_failures(conversion_failures(stale, layouts))
    return rows, written, failed


# Table-level queries -----------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    candidates = scan_pdf_files(read_table(spark, data_dir, "source_files"))
    outputs = read_table(spark, data_dir, "span_outputs").select(KEY, "modified_at")
    return candidates, outputs, read_table(spark, data_dir, "layouts")


def span_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    return work_dir(spark, "span_files", purpose, fingerprint(data_dir))


def scan_pdf_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document files directly in the incoming folder, keyed by stem."""
    return scan_pdf_files(read_table(spark, data_dir, "source_files"))


def stale_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming documents whose span file is missing or outdated, with the reason."""
    candidates, outputs, _ = _inputs(spark, data_dir)
    return stale_documents(candidates, outputs).select("file_path", KEY, "reason")


def convert_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every stale incoming document and return its span rows."""
    candidates, outputs, layouts = _inputs(spark, data_dir)
    rows, _, _ = convert(candidates, outputs, layouts, span_folder(spark, data_dir, "converted"))
    return rows


def resume_conversion(
    candidates: DataFrame, outputs: DataFrame, layouts: DataFrame, folder: str
) -> DataFrame:
    """Run or resume a conversion into ``folder``; returns the final span rows.

    Span files found in ``folder`` count as outputs too, so a document
    finished by an interrupted run (its file is newer than its source) is
    not converted again.  The returned rows are read back from the span files of
    every document that was stale at the start, so a file that is missing or
    incomplete shows.  Span files hold no span numbers; those come from the layouts.
    """
    spark = candidates.sparkSession
    stale_at_start = stale_documents(candidates, outputs).select(KEY, "file_path")
    done = written_outputs(spark, folder)
    convert(candidates, outputs.unionByName(done), layouts, folder)
    numbers = materialize(conversion_rows(stale_at_start, layouts).select(KEY, "span_idx"))
    if numbers.isEmpty():
        return conversion_rows(stale_at_start, layouts)
    places = group_ordinal(numbers, [KEY], position_band("span_idx"), ["span_idx"], name="_n")
    places = places.select(KEY, "span_idx", (F.col("_n") - 1).alias("row_no"))
    return places.join(read_span_files(spark, folder), on=[KEY, "row_no"], how="inner").select(*SPAN_COLUMNS)


def resume_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, or finish an interrupted conversion, without redoing finished documents."""
    candidates, outputs, layouts = _inputs(spark, data_dir)
    return resume_conversion(candidates, outputs, layouts, span_folder(spark, data_dir, "resumed"))


def write_span_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training spans as one span file per document and read them back."""
    rows = read_table(spark, data_dir, "span_rows").dropDuplicates()
    folder = span_folder(spark, data_dir, "stored")
    materialize(write_span_files(rows, folder, "row_no"))
    return read_span_files(spark, folder)
