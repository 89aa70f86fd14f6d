"""Decoded layout trees: flattening them into spans, and decoding raw bytes.

A layout row holds one document: pages of blocks of lines of spans.  Only text
blocks (type 0) carry spans.  Flattening is one projection with higher-order
functions followed by one ``posexplode``: the position is the span's place in
page, block, line, span order, counted before any later filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.sources.contents import converted, fitted, strict_json

SPAN_STRUCT = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("font", T.StringType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
    ]
)
PAGE_STRUCT = T.StructType(
    [
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField(
            "blocks",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.IntegerType()),
                        T.StructField(
                            "lines",
                            T.ArrayType(
                                T.StructType(
                                    [T.StructField("spans", T.ArrayType(SPAN_STRUCT))]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)
PAGES_TYPE = T.ArrayType(PAGE_STRUCT)

# All text-block spans of a document in order, each tagged with its page.
_FLAT_SPANS = """
flatten(transform(pages, (p, pi) ->
  flatten(transform(
    filter(coalesce(p.blocks, array()), b -> b.type = 0),
    (b, bi) -> flatten(transform(
      coalesce(b.lines, array()),
      (l, li) -> transform(coalesce(l.spans, array()), s -> named_struct(
        'page', pi, 'block', bi, 'line', li, 'page_width', p.width, 'page_height', p.height,
        'text', s.text, 'size', s.size, 'font', s.font, 'bbox', s.bbox))))))))
"""


def flatten_spans(layouts: DataFrame, key: str = "doc_stem", places: bool = False) -> DataFrame:
    """One row per text span: ``key, span_idx, page, page_width, page_height, text, size, font, bbox``.

    With ``places``, also ``block``, counted within the page, and ``line``, counted within the block.
    Rows with null ``pages`` (failed decodes) produce nothing.  No span is
    dropped or altered here.
    """
    flat = layouts.where(F.col("pages").isNotNull()).select(
        key, F.expr(_FLAT_SPANS).alias("_spans")
    )
    return flat.select(key, F.posexplode("_spans").alias("span_idx", "_s")).select(
        key,
        F.col("span_idx").cast("int").alias("span_idx"),
        F.col("_s.page").cast("int").alias("page"),
        F.col("_s.page_width").alias("page_width"),
        F.col("_s.page_height").alias("page_height"),
        F.col("_s.text").alias("text"),
        F.col("_s.size").alias("size"),
        F.col("_s.font").alias("font"),
        F.col("_s.bbox").alias("bbox"),
        *([F.col("_s.block").alias("block"), F.col("_s.line").alias("line")] if places else []),
    )


_ARROW_SPAN = pa.struct([("text", pa.string()), ("size", pa.float64()), ("font", pa.string()), ("bbox", pa.list_(pa.float64()))])
_ARROW_BLOCK = pa.struct([("type", pa.int32()), ("lines", pa.list_(pa.struct([("spans", pa.list_(_ARROW_SPAN))])))])
_ARROW_PAGE = pa.struct([("width", pa.float64()), ("height", pa.float64()), ("blocks", pa.list_(_ARROW_BLOCK))])
ARROW_PAGES = pa.list_(_ARROW_PAGE)


def decode_layout_json(data: bytes) -> list[dict]:
    """Decode one UTF-8 JSON object whose ``pages`` hold blocks, lines and spans; other keys are ignored."""
    doc = strict_json(data)
    if not isinstance(doc, dict) or not isinstance(doc.get("pages"), list):
        raise ValueError("layout has no page list")
    return fitted(doc["pages"], ARROW_PAGES)


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("doc_stem", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("pages", PAGES_TYPE),
    ]
)


def decode_layouts(
    files: DataFrame,
    decoder: Callable[[bytes], list[dict]] = decode_layout_json,
) -> DataFrame:
    """Decode ``(doc_stem, file_path, content)`` rows into layout rows.

    Runs the decoder on the executors, one document at a time, through Arrow
    batches.  A file that fails to decode, or whose values do not fit the columns,
    yields a row with its error message and null ``pages``; it does not stop the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, pages = [], []
            for content in batch.column("content"):
                value, error = converted(content.as_py(), decoder, ARROW_PAGES)
                errors.append(error)
                pages.append(value)
            columns = [batch.column("doc_stem"), batch.column("file_path"), pa.array(errors, pa.string())]
            found = pa.concat_arrays(pages) if pages else pa.array([], ARROW_PAGES)
            yield pa.RecordBatch.from_arrays([*columns, found], names=DECODED_SCHEMA.names)

    return files.select("doc_stem", "file_path", "content").mapInArrow(run, DECODED_SCHEMA)
