"""Whole jobs: streams equal batch runs and survive restarts, plans stay JVM-side, documents stay independent."""

import os

from pyspark.sql import functions as F

from oracle import normalise
from pagewise.operators import spans as span_ops
from pagewise.plans import conversion, inference
from pagewise.sources.layouts import decode_layouts, flatten_spans
from pagewise.sources.tables import read_table
from pagewise.streaming import conversion as stream_conversion
from pagewise.streaming import outlines as stream_outlines


def _rows(df):
    return normalise(df.collect())


def test_outline_stream_equals_batch_and_restarts(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    first = _rows(stream_outlines.outlines_streaming_query(spark, data_dir))
    again = _rows(stream_outlines.outlines_streaming_query(spark, data_dir))
    batch = _rows(inference.extract_outlines_frame(spark, data_dir))
    assert first == batch
    assert again == batch
    assert len({r[0] for r in first}) == len(first)


def test_conversion_stream_equals_batch(spark, data_root):
    data_dir = str(data_root / "odd")
    streamed = _rows(stream_conversion.convert_streaming_query(spark, data_dir))
    restarted = _rows(stream_conversion.convert_streaming_query(spark, data_dir))
    batch = _rows(conversion.convert_corpus_query(spark, data_dir))
    assert streamed == batch == restarted


def test_resume_skips_finished_documents(spark, data_root):
    data_dir = str(data_root / "odd")
    first = _rows(conversion.resume_conversion_query(spark, data_dir))
    second = _rows(conversion.resume_conversion_query(spark, data_dir))
    assert first == second
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_an_interrupted_conversion_is_finished(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    candidates, outputs, layouts = conversion._inputs(spark, data_dir)
    whole = _rows(conversion.resume_conversion(candidates, outputs, layouts, str(tmp_path / "whole")))
    assert whole == _rows(conversion.convert_corpus_query(spark, data_dir))
    files = sorted((tmp_path / "whole").glob("*.csv"))
    # What a stopped run may leave: one finished file, one that is older than its source, one unfinished.
    stopped = tmp_path / "stopped"
    stopped.mkdir()
    finished, outdated = stopped / files[0].name, stopped / files[1].name
    finished.write_bytes(files[0].read_bytes())
    outdated.write_bytes(files[2].read_bytes())
    os.utime(outdated, (0, 0))
    (stopped / ".half.tmp").write_bytes(files[2].read_bytes()[:40])
    before = finished.stat().st_mtime_ns
    assert _rows(conversion.resume_conversion(candidates, outputs, layouts, str(stopped))) == whole
    assert finished.stat().st_mtime_ns == before
    assert outdated.read_bytes() == files[1].read_bytes()


def test_decoder_reports_bad_files(spark):
    # Made-up file contents: one layout serialised as JSON and one broken file.
    good = b'{"pages": [{"width": 600.0, "height": 800.0, "blocks": [{"type": 0, "lines": [{"spans": [{"text": "Hello", "size": 12.0, "font": "Arial-Bold", "bbox": [10.0, 20.0, 50.0, 32.0]}]}]}]}]}'
    files = spark.createDataFrame(
        [("good", "/in/good.pdf", bytearray(good)), ("bad", "/in/bad.pdf", bytearray(b"%PDF-1.7 garbage"))],
        "doc_stem string, file_path string, content binary",
    )
    decoded = {r.doc_stem: r for r in decode_layouts(files).collect()}
    assert decoded["bad"].pages is None and decoded["bad"].error
    assert decoded["good"].error is None
    flat = flatten_spans(decode_layouts(files)).collect()
    assert [(r.doc_stem, r.span_idx, r.text, r.page) for r in flat] == [("good", 0, "Hello", 0)]


def test_heuristic_path_has_no_python_or_product(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    plan = inference.extract_outlines_frame(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_documents_do_not_affect_each_other(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    layouts = read_table(spark, data_dir, "layouts")
    stems = sorted(r.doc_stem for r in layouts.where(F.col("pages").isNotNull()).select("doc_stem").collect())
    alone = inference.outlines_from_inference(
        span_ops.inference_spans(flatten_spans(layouts.where(F.col("doc_stem") == stems[0])))
    )
    together = inference.outlines_from_inference(span_ops.inference_spans(flatten_spans(layouts))).where(
        F.col("doc_stem") == stems[0]
    )
    assert _rows(alone) == _rows(together)


def test_results_survive_repartitioning(spark, data_root):
    data_dir = str(data_root / "odd")
    inf = inference.load_inference_spans(spark, data_dir)
    a = inference.classify_heuristic_spans(inf)
    b = inference.classify_heuristic_spans(inf.repartition(7, "span_idx"))
    cols = ["doc_stem", "span_idx", "label"]
    assert _rows(a.select(*cols)) == _rows(b.select(*cols))
