"""Conversion of incoming documents whose listing entries and layouts arrive apart.

Both are read as streams.  Whatever comes first of a document waits in keyed
state for the other, and leaves it when both are there; then the document is
judged stale or fresh and converted like in a batch.  State holds only names and
times: a layout waits as the name of the file that it came in, whose pages are
read when they are needed, so such files must stay until then.

State is saved with the stream's progress, so documents go on waiting after a
restart.  A listing entry or layout that comes again counts as a new one, and
waits for its counterpart; of several that wait for one document, the last counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from pagewise.plans.conversion import SPAN_COLUMNS
from pagewise.session import fingerprint, materialize, report, work_dir
from pagewise.sources.listing import INCOMING_DIR, scan_pdf_files, stale_documents
from pagewise.sources.tables import read_table, table_path
from pagewise.streaming.common import parquet_stream, read_results, start_batches
from pagewise.streaming.conversion import SPAN_ROWS, convert_batch

COMPLETE = "file_path string, doc_stem string, modified_at timestamp, layout_file string"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Counterparts(StatefulProcessor):
    """Per file path, keeps a listing entry or a layout until the other arrives, and then returns both as one row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._entry = handle.getValueState("entry", "doc_stem string, modified_at timestamp")
        self._layout = handle.getValueState("layout", "layout_file string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        entry = layout = None
        for row in rows:
            if row.layout_file is not None:
                layout = (row.layout_file,)
            elif entry is None or row.modified_at >= entry[1]:
                entry = (row.doc_stem, row.modified_at)
        entry = entry or self._entry.get()
        layout = layout or self._layout.get()
        if entry and layout:
            self._entry.clear()
            self._layout.clear()
            yield Row(file_path=key[0], doc_stem=entry[0], modified_at=entry[1], layout_file=layout[0])
        elif entry:
            self._entry.update(entry)
        else:
            self._layout.update(layout)

    def close(self) -> None:
        pass


def complete_documents(entries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Stream of the documents of which both the listing entry and the layout have arrived."""
    listed = entries.select("file_path", "doc_stem", "modified_at", F.lit(None).cast("string").alias("layout_file"))
    decoded = layouts.select(
        "file_path",
        F.lit(None).cast("string").alias("doc_stem"),
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.col("_metadata.file_path").alias("layout_file"),
    )
    return listed.unionByName(decoded).groupBy("file_path").transformWithState(
        statefulProcessor=Counterparts(), outputStructType=COMPLETE, outputMode="Append", timeMode="None"
    )


def start_arrival_stream(
    spark: SparkSession,
    listing_path: str,
    layouts_path: str,
    incoming_dir: str,
    outputs: DataFrame,
    folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream listing entries and layouts, and convert each stale document into ``folder`` once both are there."""
    layout_schema = spark.read.parquet(layouts_path).schema

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        complete = materialize(batch)
        files = [unquote(r.layout_file) for r in complete.select("layout_file").distinct().collect()]
        layouts = spark.read.schema(layout_schema).parquet(*files) if files else spark.createDataFrame([], layout_schema)
        return convert_batch(stale_documents(complete, outputs), layouts, folder)

    entries = scan_pdf_files(parquet_stream(spark, listing_path), incoming_dir)
    stream = complete_documents(entries, parquet_stream(spark, layouts_path))
    # Only this store keeps several named states for a key; a stream takes its settings along when it starts.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return start_batches(stream, handle, f"{folder}/results", f"{folder}/checkpoint", "arrivals", available_now)
    finally:
        spark.conf.set(_STATE_STORE, before)


def waiting_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, doc_stem, modified_at`` of the documents that wait for their layout, from the saved state."""
    state = spark.read.format("statestore").option("stateVarName", "entry").load(f"{folder}/checkpoint")
    return state.select("key.file_path", "value.doc_stem", "value.modified_at")


def convert_as_layouts_arrive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert documents as their listing entries and layouts arrive, until both streams are drained.

    Returns all converted rows; failed documents and those that still wait for a layout are listed in tables.
    """
    folder = work_dir(spark, "streams", "arrivals", fingerprint(data_dir))
    query = start_arrival_stream(
        spark,
        table_path(data_dir, "source_files"),
        table_path(data_dir, "layouts"),
        INCOMING_DIR,
        read_table(spark, data_dir, "span_outputs").select("doc_stem", "modified_at"),
        folder,
    )
    query.awaitTermination()
    report("documents that wait for their layout", waiting_documents(spark, folder))
    return read_results(spark, f"{folder}/results", SPAN_ROWS).select(*SPAN_COLUMNS)
