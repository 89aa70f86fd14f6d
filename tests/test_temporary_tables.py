"""Intermediate tables go when the block that needed them ends, and no others."""

import pytest

from pagewise.plans import inference
from pagewise.session import materialize, path_exists, temporary_tables, work_dir


def _tables(spark):
    folder = work_dir(spark, "tables")
    if not path_exists(spark, folder):
        return set()
    return set(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).toPandas()["path"])


def test_only_tables_of_the_block_are_removed(spark, data_root, tmp_path):
    kept = materialize(spark.range(3))
    before = _tables(spark)
    with temporary_tables(spark):
        outlines = inference.extract_outlines_query(spark, str(data_root / "sf0.001"))
        count = outlines.count()
        outlines.write.parquet(str(tmp_path / "outlines"))
        assert _tables(spark) > before
    assert _tables(spark) == before
    assert kept.count() == 3
    assert spark.read.parquet(str(tmp_path / "outlines")).count() == count > 0


def test_tables_go_after_a_failure_too(spark):
    before = _tables(spark)
    with pytest.raises(ValueError), temporary_tables(spark):
        materialize(spark.range(3))
        raise ValueError
    assert _tables(spark) == before
