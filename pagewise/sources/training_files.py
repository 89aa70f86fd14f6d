"""Training documents as raw files: span files (CSV) and outline files (JSON).

Files are tables of ``doc_stem, file_path, content``.  Parsing yields one row per
file, with an ``error`` instead of values if the file cannot be read whole.
"""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Callable, Iterator
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame

from pagewise.sinks.files import SPAN_FILE_COLUMNS
from pagewise.sources.contents import converted, fitted, strict_json

SPAN_FILE_ROWS = (
    "array<struct<text:string,font_size:double,bold:int,italic:int,x0:double,y0:double,x1:double,y1:double,page:int>>"
)
OUTLINE_ITEMS = "array<struct<level:string,text:string,page:int>>"
_WHOLE = {"bold", "italic", "page"}
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_LONGEST_FIELD = 1 << 30

ARROW_SPAN_ROW = pa.struct(
    [(c, pa.string() if c == "text" else pa.int32() if c in _WHOLE else pa.float64()) for c in SPAN_FILE_COLUMNS]
)
_ARROW_OUTLINE = pa.struct(
    [("title", pa.string()), ("outline", pa.list_(pa.struct([("level", pa.string()), ("text", pa.string()), ("page", pa.int32())])))]
)


def _value(name: str, field: str | None):
    if name == "text":
        return field
    if name == "font_size" and not field:
        return None
    if not field or not _NUMBER.fullmatch(field.strip()):
        raise ValueError(f"{name} is not a number: {field}")
    number = int(field) if name in _WHOLE else float(field)
    if not math.isfinite(number):
        raise ValueError(f"{name} is out of range: {field}")
    return number


def span_file_rows(lines: TextIO, quoting: int = csv.QUOTE_MINIMAL) -> Iterator[dict]:
    """Rows of a span file, whose header may name the columns in any order."""
    csv.field_size_limit(_LONGEST_FIELD)
    found = csv.reader(lines, strict=True, quoting=quoting)
    header = next(found, [])
    if sorted(header) != sorted(SPAN_FILE_COLUMNS):
        raise ValueError("the header does not name the columns of a span file")
    for at, fields in enumerate(found):
        if len(fields) != len(header):
            raise ValueError(f"row {at} has {len(fields)} fields")
        yield {name: _value(name, field) for name, field in zip(header, fields)}


def parse_span_file(content: bytes) -> dict:
    """All rows of a span file."""
    return {"rows": list(span_file_rows(io.StringIO(content.decode("utf-8"), newline="")))}


def parse_outline_file(content: bytes) -> dict:
    """Title and outline of a file that holds exactly one JSON object; missing parts are null."""
    found = strict_json(content)
    if not isinstance(found, dict):
        raise ValueError("not a JSON object")
    outline = fitted(found, _ARROW_OUTLINE)
    return outline | {"outline": outline["outline"] or []}


def parse_files(files: DataFrame, parse: Callable[[bytes], dict], schema: str, kind: pa.StructType) -> DataFrame:
    """``doc_stem``, ``error`` and the columns of ``schema`` that ``parse`` makes of each file's content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [converted(content.as_py(), parse, kind) for content in batch.column("content")]
            values = pa.concat_arrays([value for value, _ in parsed]) if parsed else pa.array([], kind)
            columns = [batch.column("doc_stem"), pa.array([error for _, error in parsed], pa.string()), *values.flatten()]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_stem", "error", *[f.name for f in kind]])

    return files.select("doc_stem", "content").mapInArrow(run, f"doc_stem string, error string, {schema}")


def read_span_file_table(files: DataFrame) -> DataFrame:
    return parse_files(files, parse_span_file, f"rows {SPAN_FILE_ROWS}", pa.struct([("rows", pa.list_(ARROW_SPAN_ROW))]))


def read_outline_file_table(files: DataFrame) -> DataFrame:
    return parse_files(files, parse_outline_file, f"title string, outline {OUTLINE_ITEMS}", _ARROW_OUTLINE)
