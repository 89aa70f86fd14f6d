"""Shared plumbing of the streaming jobs.

Both streams read a folder of Parquet files as they arrive and handle each
micro-batch with ``foreachBatch``.  A batch's rows are written to their own
sub-folder of a results table, named by the batch id and replaced on rerun,
so a batch that is replayed after a restart (Spark replays the last batch
whose commit was not recorded) overwrites its own rows instead of adding
copies.  Progress lives in a checkpoint folder, so a restarted stream neither
loses nor repeats input files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagewise.session import temporary_tables

BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 1000


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def parquet_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of the table at ``path``, up to ``files_per_batch`` files per batch.

    A table is either a folder of part files, whose new files are picked up
    as they land, or a single file, streamed from its folder by name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], DataFrame],
    results: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch and store its rows under ``results``.

    With ``available_now`` the stream processes what is there and stops;
    otherwise it keeps running and picks up new files as they land.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        # A stream may run for months, so each batch cleans up after itself.
        with temporary_tables(batch.sparkSession):
            out = handle(batch, batch_id)
            out.write.mode("overwrite").parquet(f"{results}/{BATCH_COLUMN}={batch_id}")
            out.unpersist()

    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_results(spark: SparkSession, results: str, schema) -> DataFrame:
    """All rows written so far by :func:`start_batches`, without the batch column."""
    try:
        return spark.read.parquet(results).drop(BATCH_COLUMN)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
