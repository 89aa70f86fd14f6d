"""Counting the tokens of each document in flat token files.

Such files hold nothing but token ids of a fixed width, with an end-of-document
id after each document, and no index.  Files are cut into blocks, so that a huge
file keeps many tasks busy.  In each block one vectorised comparison finds the
separators.  A prefix scan over the blocks then tells how many documents end
before each block and where the one that runs into it began.

Empty files hold no document.  Tokens after the last separator are a document
without an end.  Bytes beyond the last whole token are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.session import materialize

BLOCK_BYTES = 16_000_000
_SCAN_BLOCKS = 1_000


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and path of a folder given by path or URI."""
    filesystem, path = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
    return filesystem, path.rstrip("/")


def _before(blocks: DataFrame, group: list[str], order: str) -> DataFrame:
    """``documents_before`` and ``start``: documents that ended before a row, and where the last of them did."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumns(
        {
            "documents_before": F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)),
            "start": F.coalesce(F.max("last_end").over(earlier), F.lit(0)),
        }
    )


def _scan(blocks: DataFrame) -> DataFrame:
    """:func:`_before` for the blocks of each file, in two steps: over runs of blocks, then within each run."""
    blocks = blocks.withColumn("run", F.floor(F.col("block") / _SCAN_BLOCKS))
    runs = blocks.groupBy("file", "run").agg(F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end"))
    runs = _before(runs, ["file"], "run").select(
        "file", "run", F.col("documents_before").alias("run_documents"), F.col("start").alias("run_start")
    )
    return _before(blocks, ["file", "run"], "block").join(runs, ["file", "run"]).select(
        "file",
        "block",
        (F.col("documents_before") + F.col("run_documents")).alias("documents_before"),
        F.greatest("start", "run_start").alias("start"),
    )


def count_document_tokens(
    spark: SparkSession, folder: str, end_id: int, pattern: str = "*", token_type: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``file, document, start, n_tokens`` of each document in the files of ``folder`` that match ``pattern``.

    ``document`` counts from 0 in each file, ``start`` is the position of its
    first token there, and ``n_tokens`` leaves out the separator.
    """
    width = np.dtype(token_type).itemsize
    block_tokens = max(block_bytes // width, 1)
    files = spark.read.format("binaryFile").load(f"{folder}/{pattern}").select(
        F.col("_metadata.file_name").alias("file"), F.floor(F.col("length") / width).alias("tokens")
    )
    last = F.ceil(F.col("tokens") / block_tokens) - 1
    blocks = files.where("tokens > 0").select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block_tokens
                with filesystem.open_input_file(f"{root}/{row['file']}") as source:
                    found = source.read_at(min(block_tokens, row["tokens"] - first) * width, first * width)
                ends = np.flatnonzero(np.frombuffer(found, dtype=token_type) == end_id) + first + 1
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema=arrow)

    arrow = pa.schema([("file", pa.string()), ("tokens", pa.int64()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))])
    searched = materialize(
        blocks.repartition("file", "block")
        .mapInArrow(search, "file string, tokens long, block long, ends array<long>")
        .withColumns({"n_ends": F.size("ends").cast("long"), "last_end": F.element_at("ends", F.when(F.size("ends") > 0, -1))})
    )
    before = _scan(searched.select("file", "block", "n_ends", "last_end"))
    ended = searched.join(before, ["file", "block"]).select(
        "file",
        F.inline(
            F.transform(
                "ends",
                lambda end, i: F.struct(
                    (F.col("documents_before") + i).alias("document"),
                    F.when(i == 0, F.col("start")).otherwise(F.get("ends", i - 1)).alias("start"),
                    end.alias("end"),
                ),
            )
        ),
    )
    rest = (
        searched.groupBy("file")
        .agg(F.sum("n_ends").alias("document"), F.coalesce(F.max("last_end"), F.lit(0)).alias("start"), F.max("tokens").alias("tokens"))
        .where("start < tokens")
        .select("file", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"))
    )
    return ended.select("file", "document", "start", (F.col("end") - F.col("start") - 1).alias("n_tokens")).unionByName(rest)
