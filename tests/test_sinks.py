"""Per-document files round-trip exactly and are replaced on rerun."""

import json
import os
import tempfile

from pagewise.sinks import files
from pagewise.sources import written_files

# Made-up span texts chosen to stress CSV quoting.
AWKWARD_TEXTS = ['He said "hi", then left', "None", "", "line one\nline two", "Ωμέγα, 中文", "  padded  ", None]


def _rows(spark):
    rows = [
        ("doc one", i * 3, t, 11.5 if i % 2 else None, i % 2, 0, 1.0, 2.0, 3.0, 4.0, i // 3)
        for i, t in enumerate(AWKWARD_TEXTS)
    ] + [(stem, 0, "Title", 20.0, 1, 0, 0.0, 0.0, 1.0, 1.0, 0) for stem in ("plus+stem", "_x", ".y", "50% % é")]
    return spark.createDataFrame(
        rows,
        "doc_stem string, row_no bigint, text string, font_size double, bold int, italic int, "
        "x0 double, y0 double, x1 double, y1 double, page int",
    )


def test_span_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="spans-")
    df = _rows(spark)
    written = files.write_span_files(df, folder).collect()
    assert sorted(r.file_name for r in written) == [".y.csv", "50% % é.csv", "_x.csv", "doc one.csv", "plus+stem.csv"]
    back = written_files.read_span_files(spark, folder).orderBy("doc_stem", "row_no").collect()
    want = sorted(df.collect(), key=lambda r: (r.doc_stem, r.row_no))
    assert [(r.doc_stem, r.text, r.font_size, r.page) for r in back] == [
        (r.doc_stem, r.text, r.font_size, r.page) for r in want
    ]
    assert [r.row_no for r in back if r.doc_stem == "doc one"] == list(range(len(AWKWARD_TEXTS)))
    with open(os.path.join(folder, "doc one.csv"), encoding="utf-8") as fh:
        assert fh.readline() == "text,font_size,bold,italic,x0,y0,x1,y1,page\n"
    # A rerun with fewer rows replaces the file rather than appending.
    files.write_span_files(df.where("row_no = 0"), folder).collect()
    assert written_files.read_span_files(spark, folder).where("doc_stem = 'doc one'").count() == 1
    assert not [n for n in os.listdir(folder) if n.endswith(".tmp")]


def test_outline_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="outlines-")
    outlines = spark.createDataFrame(
        [("rapport", "Rapport annuel – 2024", [("H1", "Résumé", 1), ("H2", "Détails", 2)]), ("empty", "", [])],
        "doc_stem string, title string, outline array<struct<level:string,text:string,page:int>>",
    )
    written = {r.doc_stem: r for r in files.write_outline_files(outlines, folder).collect()}
    assert written["rapport"].n_items == 2 and written["empty"].n_items == 0
    with open(os.path.join(folder, "rapport.json"), encoding="utf-8") as fh:
        body = fh.read()
    assert "Résumé" in body and '\n    "title"' in body
    assert json.loads(body) == {
        "title": "Rapport annuel – 2024",
        "outline": [{"level": "H1", "text": "Résumé", "page": 1}, {"level": "H2", "text": "Détails", "page": 2}],
    }
    back = {r.doc_stem: r for r in written_files.read_outline_files(spark, folder).collect()}
    assert back["rapport"].title == "Rapport annuel – 2024"
    assert [tuple(i) for i in back["rapport"].outline] == [("H1", "Résumé", 1), ("H2", "Détails", 2)]
    assert back["empty"].outline == []
