"""Raw files as training documents and as input.  All file contents are made up, some deliberately damaged."""

import json

import pytest

from pagewise.operators.model import BoostingParams
from pagewise.plans import from_files
from pagewise.sources.layouts import decode_layouts
from pagewise.sources.training_files import parse_outline_file, parse_span_file, read_outline_file_table, read_span_file_table

HEADER = "text,font_size,bold,italic,x0,y0,x1,y1,page"


def test_span_file_in_another_column_order():
    data = 'page,text,font_size,bold,italic,x0,y0,x1,y1\n0,"a, ""b""\nc",,1,0,1,2,3.5,4\n'.encode()
    (row,) = parse_span_file(data)["rows"]
    assert row == {"page": 0, "text": 'a, "b"\nc', "font_size": None, "bold": 1, "italic": 0, "x0": 1, "y0": 2, "x1": 3.5, "y1": 4}


@pytest.mark.parametrize(
    "body", ["a,1,0,0,1,2,3,4", "a,1,0,0,1,2,3,4,x", "a,1,,0,1,2,3,4,0", '"a,1,0,0,1,2,3,4,0', "a,1,0,0,nan,2,3,4,0", "a,1_0,0,0,1,2,3,4,0", "a,1,0,0,1,2,1e999,4,0"]
)
def test_damaged_span_files(body):
    with pytest.raises(Exception):
        parse_span_file(f"{HEADER}\n{body}".encode())


@pytest.mark.parametrize("data", [b"[]", b'{"title": "x"} {', b'{"title": ', b"\xff", b'{"outline": [{"page": 1e999}]}', b'{"outline": [{"page": "3"}]}', b'{"title": 3}'])
def test_damaged_outline_files(data):
    with pytest.raises(ValueError):
        parse_outline_file(data)


def test_documents_with_two_readable_files_are_labelled(spark, capsys):
    spans = f"{HEADER}\r\nBig Title,20,1,0,1,2,3,4,0\r\nx,9,0,0,1,2,3,4,0\r\nFirst Part,14,1,0,1,2,3,4,1\r\nplain words,9,0,0,1,2,3,4,1\r\n"
    outline = json.dumps({"title": "Big Title", "outline": [{"level": "H1", "text": "First Part", "page": 1}]})
    good = (bytearray(spans.encode()), bytearray(outline.encode()))
    files = {"a": good, "cut": (bytearray(spans[:-9].encode()), good[1]), "lone": (good[0], None), "A": (None, good[1])}
    schema = "doc_stem string, content binary"
    tables = [spark.createDataFrame([(k, v[i]) for k, v in files.items() if v[i]], schema) for i in (0, 1)]
    _, labelled = from_files.labelled_files(*tables)
    rows = sorted((r.doc_stem, r.row_no, r.text, r.label) for r in labelled.collect())
    assert rows == [("a", 0, "Big Title", "TITLE"), ("a", 2, "First Part", "H1"), ("a", 3, "plain words", "normal")]
    printed = capsys.readouterr().out
    assert "training documents skipped: 3" in printed and "training documents read: 1, with 4 rows" in printed


SPAN = '{"text": "Title", "size": %s, "font": null, "bbox": [1, 2, 3, 4.5]}'
LAYOUT = '{"pages": [{"width": 600, "height": 800, "blocks": [{"type": %s, "lines": [{"spans": [%s]}]}, {"type": 1}]}], "more": 1}'


def test_each_damaged_layout_gets_an_error_row_beside_a_good_one(spark):
    good = LAYOUT % (0, SPAN % 12)
    damaged = [
        LAYOUT % (0, SPAN % '"12"'), LAYOUT % (2**40, SPAN % 12), LAYOUT % (0, SPAN.replace("Title", "\\ud800") % 12),
        LAYOUT % (0, SPAN % "NaN"), good + "{}", good[:-5], '{"pages": null}', "[]", "",
    ]
    rows = [("good", bytearray(good.encode())), ("null", None)] + [(f"bad {i}", bytearray(d.encode())) for i, d in enumerate(damaged)]
    files = spark.createDataFrame([(stem, stem + ".pdf", data) for stem, data in rows], "doc_stem string, file_path string, content binary")
    found = {r.doc_stem: r for r in decode_layouts(files.coalesce(1)).collect()}
    assert len(found) == len(rows) and all(r.error and r.pages is None for stem, r in found.items() if stem != "good")
    page = found["good"].pages[0].asDict(recursive=True)
    span = {"text": "Title", "size": 12.0, "font": None, "bbox": [1.0, 2.0, 3.0, 4.5]}
    assert page == {"width": 600.0, "height": 800.0, "blocks": [{"type": 0, "lines": [{"spans": [span]}]}, {"type": 1, "lines": None}]}


def test_values_out_of_range_cost_only_their_file(spark):
    lines = {"good": "a,1,0,0,1,2,3,4,0", "far": f"a,1,0,0,1,2,3,4,{2**33}"}
    spans = spark.createDataFrame([(k, bytearray(f"{HEADER}\n{v}".encode())) for k, v in lines.items()], "doc_stem string, content binary")
    assert {r.doc_stem: r.error is None for r in read_span_file_table(spans.coalesce(1)).collect()} == {"good": True, "far": False}
    bodies = {"good": '{"title": "x"}', "far": '{"outline": [{"page": %d}]}' % 2**33, "half": '{"title": "\\ud800"}'}
    outlines = spark.createDataFrame([(k, bytearray(v.encode())) for k, v in bodies.items()], "doc_stem string, content binary")
    found = {r.doc_stem: r.error is None for r in read_outline_file_table(outlines.coalesce(1)).collect()}
    assert found == {"good": True, "far": False, "half": False}


def test_from_files_to_outlines(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    decoded = from_files.decode_layouts_query(spark, data_dir).collect()
    assert all((r.error is None) != (r.pages is None) for r in decoded) and any(r.error for r in decoded)
    found = from_files.outlines_from_files_query(spark, data_dir, BoostingParams(rounds=2, depth=3)).collect()
    assert found and {r.doc_stem for r in found} <= {r.doc_stem for r in decoded if r.error is None}
    assert {r.method for r in found} <= {"model", "heuristic"}
