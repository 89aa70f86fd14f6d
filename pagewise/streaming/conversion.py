"""Conversion of incoming documents as their listing entries arrive.

Listing rows stream in; each micro-batch keeps the document files of the
incoming folder, judges them stale or fresh against the span outputs as they
stand, converts the stale ones whose layout decoded, and writes their span
files.  The converted rows of each batch are kept in a results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagewise.plans.conversion import SPAN_COLUMNS, conversion_failures, conversion_rows, report_failures
from pagewise.session import fingerprint, work_dir
from pagewise.sinks.files import write_span_files
from pagewise.sources.listing import INCOMING_DIR, scan_pdf_files, stale_documents
from pagewise.sources.tables import read_table, table_path
from pagewise.streaming.common import parquet_stream, read_results, start_batches

SPAN_ROWS = (
    "doc_stem string, span_idx int, text string, font_size double, bold int, italic int, "
    "x0 double, y0 double, x1 double, y1 double, page int"
)


def convert_batch(stale: DataFrame, layouts: DataFrame, folder: str) -> DataFrame:
    """Write the span files of the ``stale`` documents, report those that fail, and return the span rows."""
    stale = stale.select("doc_stem", "file_path").persist()
    rows = conversion_rows(stale, layouts).persist()
    write_span_files(rows.withColumnRenamed("span_idx", "_order"), f"{folder}/files", "_order").count()
    report_failures(conversion_failures(stale, layouts))
    stale.unpersist()
    return rows


def start_conversion_stream(
    spark: SparkSession,
    listing_path: str,
    incoming_dir: str,
    outputs: DataFrame,
    layouts: DataFrame,
    folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream listing rows from ``listing_path`` and convert stale documents into ``folder``."""

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        candidates = scan_pdf_files(batch, incoming_dir)
        return convert_batch(stale_documents(candidates, outputs), layouts, folder)

    return start_batches(
        parquet_stream(spark, listing_path),
        handle,
        f"{folder}/results",
        f"{folder}/checkpoint",
        "conversion",
        available_now,
    )


def convert_streaming_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion stream over the listing until it is drained; return all converted rows."""
    folder = work_dir(spark, "streams", "conversion", fingerprint(data_dir))
    query = start_conversion_stream(
        spark,
        table_path(data_dir, "source_files"),
        INCOMING_DIR,
        read_table(spark, data_dir, "span_outputs").select("doc_stem", "modified_at"),
        read_table(spark, data_dir, "layouts"),
        folder,
    )
    query.awaitTermination()
    return read_results(spark, f"{folder}/results", SPAN_ROWS).select(
        *[F.col(c) for c in SPAN_COLUMNS]
    )
