"""Reading back the span and outline files that the sinks wrote, one per document.

Spark takes files whose names start with ``_`` or ``.`` for hidden ones, but a document
may be called so.  So the folder is listed through Arrow, and tasks open the files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pagewise.sinks.files import OUTLINE_FILE_SUFFIX, SPAN_FILE_COLUMNS, SPAN_FILE_SUFFIX, open_folder
from pagewise.sources.training_files import ARROW_SPAN_ROW, OUTLINE_ITEMS, parse_outline_file, span_file_rows

_ROWS_AT_ONCE = 10_000
_ROW_TYPES = "text string, font_size double, bold int, italic int, x0 double, y0 double, x1 double, y1 double, page int"


def _documents(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``doc_stem`` of every file in ``folder`` with the suffix."""
    filesystem, root = open_folder(folder)
    names = [info.base_name for info in filesystem.get_file_info(fs.FileSelector(root)) if info.is_file]
    return spark.createDataFrame([(n.removesuffix(suffix),) for n in names if n.endswith(suffix)], "doc_stem string")


def read_span_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all span files: ``doc_stem`` from the file name, ``row_no`` from 0 in file order.

    A file is read a few thousand rows at a time.  An empty field without
    quotes is null, and one with quotes an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        for batch in batches:
            for stem in batch.column("doc_stem").to_pylist():
                with filesystem.open_input_stream(f"{root}/{stem}{SPAN_FILE_SUFFIX}") as data:
                    rows = enumerate(span_file_rows(io.TextIOWrapper(data, "utf-8", newline=""), csv.QUOTE_NOTNULL))
                    for part in batched(rows, _ROWS_AT_ONCE):
                        values = pa.array([row for _, row in part], ARROW_SPAN_ROW).flatten()
                        columns = [pa.array([stem] * len(part)), pa.array([at for at, _ in part], pa.int64()), *values]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_stem", "row_no", *SPAN_FILE_COLUMNS])

    return _documents(spark, folder, SPAN_FILE_SUFFIX).mapInArrow(run, f"doc_stem string, row_no long, {_ROW_TYPES}")


def read_outline_files(spark: SparkSession, folder: str) -> DataFrame:
    """Title and outline of all outline files: ``doc_stem, title, outline``."""
    schema = f"doc_stem string, title string, outline {OUTLINE_ITEMS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        for batch in batches:
            for stem in batch.column("doc_stem").to_pylist():
                with filesystem.open_input_stream(f"{root}/{stem}{OUTLINE_FILE_SUFFIX}") as data:
                    found = parse_outline_file(data.read())
                yield pa.RecordBatch.from_pylist([{"doc_stem": stem, **found}], schema=_OUTLINES)

    return _documents(spark, folder, OUTLINE_FILE_SUFFIX).mapInArrow(run, schema)


_ITEM = pa.struct([("level", pa.string()), ("text", pa.string()), ("page", pa.int32())])
_OUTLINES = pa.schema([("doc_stem", pa.string()), ("title", pa.string()), ("outline", pa.list_(_ITEM))])
