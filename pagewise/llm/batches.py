"""Running vectorised text functions over a table, a bounded slice at a time.

Python tasks get Arrow batches whose size in bytes nothing bounds: one batch
may hold thousands of very long texts.  :func:`map_texts` cuts each batch into
slices of limited text size, so a task's memory does not grow with the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagewise.sources.tables import read_table

SLICE_BYTES = 2_000_000
_KNOWN_WORDS = 500_000
_TEXT = "__text"


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that the values of ``column`` take about ``limit`` bytes per part (one row at least)."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], dict[str, object]]],
    schema: str,
    keep: list[str],
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Columns computed from each whole text, beside the columns ``keep``.

    ``make`` builds, once per task, the function that takes a list of texts
    (null: empty) and returns one array of values per column of ``schema``.
    Other columns of ``docs`` are neither read nor returned.
    """
    made = StructType.fromDDL(schema)
    names = made.fieldNames()
    narrow = docs.select(*keep, F.col(text_col).alias(_TEXT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, _TEXT, slice_bytes):
                texts = [t or "" for t in part.column(_TEXT).to_pylist()]
                values = compute(texts)
                arrays = [part.column(c) for c in keep] + [v if isinstance(v := values[n], pa.Array) else pa.array(v) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *names])

    return narrow.mapInArrow(run, StructType([*narrow.schema[:-1], *made]))


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def fold(key: Column, folds: int = 4) -> Column:
    """Fold of a row by the CRC-32 of its key as text; null keys have none."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows`` (all, if there are fewer), chosen by a hash of ``key``.

    The same rows are chosen under any partitioning, without a shuffle.
    """
    n = rows.count()
    if n <= max_rows:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(steps)) < int(steps * max_rows / n))


def documents(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
