"""Named per-document files: one span file or one outline file per document.

Spark's own writers name files after tasks, not documents, so these sinks
write from inside the tasks with Arrow's filesystem layer (local, HDFS or
object stores, whatever the folder URI names).  Each file is first written
under a hidden temporary name and then moved over its final name, so a
document's file is either whole or absent, and a rerun replaces it.  A
retried task rewrites the same names, which makes the writes idempotent.

Rows reach the writers sorted by document, so span files are streamed batch
by batch: no task holds a whole document in memory, however long it is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Header and column order of a span file.
SPAN_FILE_COLUMNS = ["text", "font_size", "bold", "italic", "x0", "y0", "x1", "y1", "page"]
SPAN_FILE_SUFFIX = ".csv"
OUTLINE_FILE_SUFFIX = ".json"

WRITTEN_SPANS_SCHEMA = T.StructType(
    [
        T.StructField("doc_stem", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
WRITTEN_OUTLINES_SCHEMA = T.StructType(
    [
        T.StructField("doc_stem", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("n_items", T.IntegerType()),
    ]
)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and path of a folder given by path or URI; the folder is made if absent."""
    filesystem, root = fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder)
    filesystem.create_dir(root, recursive=True)
    return filesystem, root.rstrip("/")


def _replace(filesystem, root: str, name: str, data: bytes) -> None:
    tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, f"{root}/{name}")


def _csv_field(v) -> str:
    """One CSV field: text always quoted (so ``""`` is empty and nothing is null), numbers bare."""
    if v is None or (isinstance(v, float) and v != v):
        return ""
    if isinstance(v, str):
        return '"' + v.replace('"', '""') + '"'
    if isinstance(v, float):
        return repr(float(v))
    return str(int(v))


class _SpanFileWriter:
    """Streams the rows of one document into a temporary file, then publishes it."""

    def __init__(self, filesystem, root: str, stem: str):
        self.filesystem, self.root, self.stem = filesystem, root, stem
        self.tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
        self.out = filesystem.open_output_stream(self.tmp)
        self.rows = 0
        self.out.write((",".join(SPAN_FILE_COLUMNS) + "\n").encode("utf-8"))

    def add(self, frame: pd.DataFrame) -> None:
        values = frame[SPAN_FILE_COLUMNS].astype(object).itertuples(index=False, name=None)
        lines = "".join(",".join(_csv_field(v) for v in row) + "\n" for row in values)
        self.out.write(lines.encode("utf-8"))
        self.rows += len(frame)

    def close(self) -> tuple[str, str, int]:
        self.out.close()
        name = self.stem + SPAN_FILE_SUFFIX
        self.filesystem.move(self.tmp, f"{self.root}/{name}")
        return self.stem, name, self.rows


def write_span_files(spans: DataFrame, folder: str, order_col: str = "row_no", key: str = "doc_stem") -> DataFrame:
    """Write ``<doc_stem>.csv`` per document into ``folder``; returns what was written.

    ``spans`` needs ``key``, ``order_col`` and the span file columns.  The
    result (``doc_stem, file_name, n_rows``) is lazy: the files are written
    when it is evaluated.  Documents without rows get no file.
    """
    cols = [key, order_col, *SPAN_FILE_COLUMNS]
    ordered = (
        spans.select(*cols)
        .repartition(key)
        .sortWithinPartitions(key, order_col)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_folder(folder)
        current: _SpanFileWriter | None = None
        done: list[tuple[str, str, int]] = []
        for batch in batches:
            if batch.empty:
                continue
            stems = batch[key]
            starts = (stems != stems.shift()).to_numpy().nonzero()[0].tolist() + [len(batch)]
            for a, b in zip(starts[:-1], starts[1:]):
                stem = stems.iloc[a]
                if current is None or current.stem != stem:
                    if current is not None:
                        done.append(current.close())
                    current = _SpanFileWriter(filesystem, root, stem)
                current.add(batch.iloc[a:b])
            if done:
                yield pd.DataFrame(done, columns=["doc_stem", "file_name", "n_rows"])
                done = []
        if current is not None:
            yield pd.DataFrame([current.close()], columns=["doc_stem", "file_name", "n_rows"])

    return ordered.mapInPandas(run, WRITTEN_SPANS_SCHEMA)


def outline_json(title: str, outline) -> str:
    """The outline file body: ``{"title", "outline": [{level, text, page}]}``, indent 4, Unicode kept."""
    items = [
        {"level": i["level"], "text": i["text"], "page": None if i["page"] is None else int(i["page"])}
        for i in (outline if outline is not None else [])
    ]
    return json.dumps({"title": title, "outline": items}, indent=4, ensure_ascii=False)


def write_outline_files(outlines: DataFrame, folder: str, key: str = "doc_stem") -> DataFrame:
    """Write ``<doc_stem>.json`` per outline row into ``folder``; returns what was written.

    The result (``doc_stem, file_name, title, n_items``) is lazy: files are
    written when it is evaluated.  A rerun replaces each file.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_folder(folder)
        for batch in batches:
            rows = []
            for stem, title, outline in zip(batch[key], batch["title"], batch["outline"]):
                items = list(outline) if outline is not None else []
                name = stem + OUTLINE_FILE_SUFFIX
                _replace(filesystem, root, name, outline_json(title, items).encode("utf-8"))
                rows.append((stem, name, title, len(items)))
            yield pd.DataFrame(rows, columns=["doc_stem", "file_name", "title", "n_items"])

    return outlines.select(key, "title", "outline").mapInPandas(run, WRITTEN_OUTLINES_SCHEMA)
