"""Directory listings: which incoming files are documents, and which need converting.

A listing is a DataFrame of ``file_path, file_name, size_bytes, modified_at``;
Spark's ``binaryFile`` source produces one from a real directory
(:func:`list_directory`) without reading file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Where new documents arrive.
INCOMING_DIR = "/corpus/incoming"


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def list_directory(spark: SparkSession, directory: str, recursive: bool = False) -> DataFrame:
    """List files under ``directory`` as a listing DataFrame; file contents are not read."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(directory)
        .select("path", "modificationTime", "length")
    )
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    return df.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def scan_pdf_files(listing: DataFrame, incoming_dir: str = INCOMING_DIR) -> DataFrame:
    """Document files directly in ``incoming_dir``, keyed by stem.

    A document's name ends in ``.pdf`` in any letter case, does not start
    with ``_`` or ``.``, and is non-empty.  Files in subfolders are skipped.
    """
    inside = listing.where(parent_folder(F.col("file_path")) == incoming_dir.rstrip("/"))
    name = F.col("file_name")
    return inside.where(
        F.lower(name).endswith(".pdf")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.col("size_bytes") > 0)
    ).select(
        "file_path",
        F.expr("substring(file_name, 1, char_length(file_name) - 4)").alias("doc_stem"),
        "size_bytes",
        "modified_at",
    )


def stale_documents(candidates: DataFrame, outputs: DataFrame) -> DataFrame:
    """Candidates whose span output is missing or not strictly newer than the source.

    ``outputs`` has ``doc_stem, modified_at``.  Stems compare exactly.  Adds
    ``reason`` = ``missing`` or ``outdated``.
    """
    latest = outputs.groupBy("doc_stem").agg(F.max("modified_at").alias("_out_at"))
    joined = candidates.join(latest, on="doc_stem", how="left")
    return joined.where(
        F.col("_out_at").isNull() | (F.col("_out_at") <= F.col("modified_at"))
    ).select(
        *candidates.columns,
        F.when(F.col("_out_at").isNull(), "missing").otherwise("outdated").alias("reason"),
    )
