"""Reading the corpus tables.

Tables are Parquet, one per name, under a data directory given by the caller.
Only the columns a plan uses are read: Catalyst prunes the scan to them and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("span_rows", "annotations", "layouts", "source_files", "span_outputs")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
