"""The shared working folder.

Jobs that write (span files, outline files, model bundles, stream progress)
put their output under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  Where that setting is absent (a local run),
a fresh folder is created once per session and registered as the checkpoint
directory, so ``DataFrame.checkpoint`` and the writers agree on one place.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT_KEY = "spark.pagewise.localRoot"
# Paths of the tables written in the innermost ``temporary_tables`` block, if any.
_TABLES: ContextVar[list[str] | None] = ContextVar("tables", default=None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name shared
    storage.  Only a local-mode session without it gets a folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if local:
        return local
    local = tempfile.mkdtemp(prefix="pagewise-")
    spark.conf.set(_LOCAL_ROOT_KEY, local)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of :func:`work_root`; the same parts give the same folder."""
    return "/".join([work_root(spark), "pagewise", *parts])


def fingerprint(*values: object) -> str:
    """Short stable digest of the given values, for naming outputs by their inputs."""
    h = hashlib.sha1()
    for v in values:
        h.update(repr(v).encode("utf-8"))
        h.update(b"\x00")
    return h.hexdigest()[:16]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish(spark: SparkSession, unfinished: str, path: str) -> None:
    """Move a folder that this run has written to ``path``, unless another run has put one there meanwhile."""
    fs, source = _hadoop_fs(spark, unfinished)
    target = _hadoop_fs(spark, path)[1]
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        fs.rename(source, target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever filesystem its URI names."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def file_stamp(spark: SparkSession, path: str) -> tuple:
    """``(path, length, modification time)`` of a file or folder, for naming outputs by their inputs."""
    fs, hpath = _hadoop_fs(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (str(fs.makeQualified(hpath).toString()), int(summary.getLength()), int(status.getModificationTime()))


def report(name: str, rows: DataFrame) -> DataFrame:
    """Keep ``rows`` as a table of the shared folder, and print how many there are and where."""
    path = work_dir(rows.sparkSession, "reports", name.replace(" ", "_"), uuid.uuid4().hex)
    rows.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    print(f"{name}: {stored.count()}, listed in {path}")
    return stored


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes in this block when it ends.

    Results that read them must be written or collected inside the block.
    """
    tables: list[str] = []
    outer = _TABLES.set(tables)
    try:
        yield
    finally:
        _TABLES.reset(outer)
        for path in tables:
            fs, hpath = _hadoop_fs(spark, path)
            fs.delete(hpath, True)


def materialize(df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where a plan would otherwise recompute (and re-plan) an expensive
    input many times; the written copy survives the loss of executors.  It
    stays, as lazy results may read it, unless :func:`temporary_tables` is used.

    Where each row holds megabytes, ``rows_at_once`` bounds how many of them a
    task keeps in memory to write or read them.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables", uuid.uuid4().hex)
    tables = _TABLES.get()
    if tables is not None:
        tables.append(path)
    limits = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**limits).parquet(path)
    return spark.read.parquet(path)
