"""Outlines extracted continuously as decoded documents arrive.

Each document's title and outline depend only on its own layout row, so a
micro-batch of layout rows is classified and assembled on its own, with no
state carried between batches.  Every finished document is written as its
outline file and its row is kept in a results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagewise.operators import spans
from pagewise.plans.inference import outlines_from_inference
from pagewise.session import fingerprint, work_dir
from pagewise.sinks.files import write_outline_files
from pagewise.sources.layouts import flatten_spans
from pagewise.sources.listing import scan_pdf_files
from pagewise.sources.tables import read_table, table_path
from pagewise.streaming.common import parquet_stream, read_results, start_batches

OUTLINE_ROWS = "doc_stem string, title string, outline array<struct<level:string,text:string,page:int>>"


def start_outline_stream(
    spark: SparkSession,
    layouts_path: str,
    listing: DataFrame,
    folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream layout rows from ``layouts_path``; write outlines and their files under ``folder``.

    Only documents of the incoming folder (per ``listing``) are handled.
    """
    documents = scan_pdf_files(listing).select("file_path")

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        layouts = batch.join(documents, on="file_path", how="left_semi")
        outlines = outlines_from_inference(spans.inference_spans(flatten_spans(layouts))).persist()
        write_outline_files(outlines, f"{folder}/files").count()
        return outlines

    return start_batches(
        parquet_stream(spark, layouts_path),
        handle,
        f"{folder}/results",
        f"{folder}/checkpoint",
        "outlines",
        available_now,
    )


def outlines_streaming_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outline stream over the layouts table until it is drained; return all outlines."""
    folder = work_dir(spark, "streams", "outlines", fingerprint(data_dir))
    query = start_outline_stream(
        spark, table_path(data_dir, "layouts"), read_table(spark, data_dir, "source_files"), folder
    )
    query.awaitTermination()
    return read_results(spark, f"{folder}/results", OUTLINE_ROWS)
