"""Runs of spans, and outlines made of them.  All layouts are made up for the test."""

import re

import pytest

from pagewise.operators import runs
from pagewise.plans import inference
from pagewise.sources.layouts import PAGES_TYPE, flatten_spans
from pagewise.sources.tables import read_table


def span(text, size=10.0, font="Sans", box=(0, 0, 50, 10)):
    return {"text": text, "size": float(size), "font": font, "bbox": list(map(float, box)) if box else None}


def layouts(spark, documents):
    """``{stem: pages}``, a page being a list of blocks, a block of lines, a line of spans."""
    pages = {
        stem: [{"width": 600.0, "height": 800.0, "blocks": [{"type": 0, "lines": [{"spans": line} for line in b]} for b in page]} for page in found]
        for stem, found in documents.items()
    }
    return spark.createDataFrame(list(pages.items()), "doc_stem string, pages " + PAGES_TYPE.simpleString())


def joined(spark, blocks):
    rows = runs.joined_spans(flatten_spans(layouts(spark, {"a": [blocks]}), places=True)).collect()
    return [(r.span_idx, r.text, r.n_spans) for r in sorted(rows, key=lambda r: r.span_idx)]


def test_pieces_of_a_heading_become_one(spark):
    number, title = span("1.", 14, "Bold", (0, 100, 12, 114)), span(" Overview of the", 14, "Bold", (20, 100, 90, 114))
    wrapped = span("whole  system", 14, "Bold", (0, 118, 60, 132))
    body = span("Text", 10, "Sans", (0, 134, 60, 144))
    assert joined(spark, [[[number, title], [wrapped], [body]]]) == [(0, "1. Overview of the whole system", 3), (3, "Text", 1)]
    # Not across blocks, nor far below.
    assert len(joined(spark, [[[number, title]], [[wrapped]]])) == 2
    assert len(joined(spark, [[[number, title], [span("far", 14, "Bold", (0, 140, 60, 154))]]])) == 2
    # Letters that touch form one word; without coordinates they do not.
    assert joined(spark, [[[span("Ov", box=(0, 0, 10, 9)), span("er", box=(10.5, 0, 20, 9)), span("x", box=None)]]]) == [(0, "Over x", 3)]


def plain_runs(spans):
    """Texts and numbers of the runs, span by span."""
    found, last = [], None
    for s in (s for s in spans if s.text and s.text.strip()):
        size, (x0, y0, x1, y1) = s.size or 0.0, s.bbox or [None] * 4
        style = ["bold" in (s.font or "").lower(), any(k in (s.font or "").lower() for k in ("italic", "oblique"))]
        near = False
        if last and last["at"] == (s.page, s.block) and last["style"] == style and abs(last["size"] - size) <= 0.01 * max(size, last["size"]):
            below = None not in (y0, last["y0"], last["y1"]) and last["y0"] < y0 <= last["y1"] + size / 2
            near = last["line"] == s.line or below
        if near:
            touch = last["line"] == s.line and None not in (x0, last["x1"]) and abs(x0 - last["x1"]) < size / 10
            found[-1][1] += ("" if touch else " ") + s.text
            found[-1][2] += 1
        else:
            found.append([s.span_idx, s.text, 1])
        last = {"at": (s.page, s.block), "style": style, "size": size, "line": s.line, "x1": x1, "y0": y0, "y1": y1}
    return [(i, re.sub(r"\s+", " ", text).strip(), n) for i, text, n in found]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_runs_equal_a_walk_over_the_spans(spark, data_root, folder):
    flat = flatten_spans(read_table(spark, str(data_root / folder), "layouts"), places=True).collect()
    by_document = {}
    for s in sorted(flat, key=lambda s: s.span_idx):
        by_document.setdefault(s.doc_stem, []).append(s)
    found = {}
    for r in inference.joined_spans_query(spark, str(data_root / folder)).collect():
        found.setdefault(r.doc_stem, []).append((r.span_idx, r.text, r.n_spans))
    expected = {stem: walked for stem, spans in by_document.items() if (walked := plain_runs(spans))}
    assert {stem: sorted(rows) for stem, rows in found.items()} == expected


def test_outlines_of_unsplit_documents_stay_the_same(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    whole = {r.doc_stem: r for r in inference.whole_heading_outlines_query(spark, data_dir).collect()}
    assert "documents processed" in capsys.readouterr().out
    plain = {r.doc_stem: r for r in inference.extract_outlines_query(spark, data_dir).collect()}
    texts, split = {}, set()
    for r in inference.joined_spans_query(spark, data_dir).collect():
        texts.setdefault(r.doc_stem, set()).add(r.text)
        if r.n_spans > 1 or len(r.text) > 50:
            split.add(r.doc_stem)
    assert whole and all({r.title, *(i.text for i in r.outline)} <= texts[stem] for stem, r in whole.items())
    for stem in set(plain) - split:
        assert whole[stem] == plain[stem]
