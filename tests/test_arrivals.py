"""Documents whose listing entries and layouts arrive apart are converted once both are there."""

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from pagewise.plans import conversion
from pagewise.sources.listing import INCOMING_DIR
from pagewise.sources.tables import read_table
from pagewise.streaming import arrivals
from pagewise.streaming.common import read_results
from pagewise.streaming.conversion import SPAN_ROWS


def _rows(df):
    return normalise(df.select(*conversion.SPAN_COLUMNS).collect())


def test_both_tables_as_streams_equal_a_batch(spark, data_root):
    data_dir = str(data_root / "odd")
    batch = _rows(conversion.convert_corpus_query(spark, data_dir))
    assert _rows(arrivals.convert_as_layouts_arrive_query(spark, data_dir)) == batch
    assert _rows(arrivals.convert_as_layouts_arrive_query(spark, data_dir)) == batch


@pytest.mark.parametrize("first", ["listing", "layouts"])
def test_documents_wait_across_restarts(spark, data_root, tmp_path, first):
    data_dir = str(data_root / "sf0.001")
    tables = {"listing": read_table(spark, data_dir, "source_files"), "layouts": read_table(spark, data_dir, "layouts")}
    outputs = read_table(spark, data_dir, "span_outputs").select("doc_stem", "modified_at")
    paths = {name: str(tmp_path / f"{name} of +today") for name in tables}
    candidates = {r.file_path for r in conversion.scan_pdf_files_query(spark, data_dir).collect()}

    def convert():
        """Rows converted so far, having checked that exactly the documents without a layout wait."""
        query = arrivals.start_arrival_stream(spark, paths["listing"], paths["layouts"], INCOMING_DIR, outputs, str(tmp_path))
        query.awaitTermination()
        arrived = {name: {r.file_path for r in spark.read.parquet(path).collect()} for name, path in paths.items()}
        waiting = [r.file_path for r in arrivals.waiting_documents(spark, str(tmp_path)).collect()]
        assert sorted(waiting) == sorted(arrived["listing"] & candidates - arrived["layouts"])
        return _rows(read_results(spark, str(tmp_path / "results"), SPAN_ROWS))

    second = "layouts" if first == "listing" else "listing"
    tables[first].write.parquet(paths[first])
    tables[second].limit(0).write.parquet(paths[second])
    assert convert() == []
    expected = _rows(conversion.convert_corpus_query(spark, data_dir))
    half = F.abs(F.hash("file_path")) % 2
    tables[second].where(half == 0).write.mode("append").parquet(paths[second])
    assert 0 < len(convert()) < len(expected)
    tables[second].where(half == 1).write.mode("append").parquet(paths[second])
    assert convert() == expected
