"""Sections of documents, by hand and against a plain loop over the labelled spans."""

import pytest

from pagewise.operators import sections
from pagewise.plans import inference

SPANS = "doc_stem string, span_idx int, text string, page int, label string"


def plain_sections(texts, labels):
    """Sections by one pass over the ``(doc, position, text, page)`` rows in order."""
    found, headings = {}, {}
    for doc, at, text, page in sorted(texts, key=lambda r: r[:2]):
        text, label = text.strip(), labels.get((doc, at))
        if not text or label == "TITLE":
            continue
        earlier = headings.setdefault(doc, [])
        if label in ("H1", "H2", "H3"):
            path, level = [text], label
            for other_level, other_text in reversed(earlier):
                if other_level < level:
                    path.insert(0, other_text)
                    level = other_level
            earlier.append((label, text))
            found[doc, len(earlier)] = [label, text, path, page + 1, page + 1, []]
        else:
            section = found.setdefault((doc, len(earlier)), [None, None, [], page + 1, page + 1, []])
            section[4] = page + 1
            section[5].append(text)
    return {k: (*v[:5], " ".join(v[5])) for k, v in found.items()}


def as_dict(df):
    rows = df.collect()
    found = {(r.doc_stem, r.section_no): (r.level, r.heading, list(r.path), r.first_page, r.last_page, r.body) for r in rows}
    assert len(found) == len(rows)
    return found


def test_nesting_and_left_out_texts(spark):
    rows = [
        ("a", 0, "Report", 0, "TITLE"), ("a", 1, " by us ", 0, "normal"), ("a", 2, "Deep", 0, "H3"), ("a", 3, "Part", 1, "H1"),
        ("a", 4, "x", 1, None), ("a", 5, "  ", 1, None), ("a", 6, None, 1, None), ("a", 7, "y", 2, None),
        ("a", 5000, "Deeper", 3, "H3"), ("a", 5001, "Mid", 3, "H2"), ("a", 9000, "Deepest", 4, "H3"), ("a", 9001, "Next", 4, "H1"),
        ("a", 20000, "Last", 5, "H3"), ("a", 30000, "z", 6, "normal"), ("only title", 0, "Title", 0, "TITLE"),
    ]
    df = spark.createDataFrame(rows, SPANS)
    assert as_dict(sections.document_sections(df, df)) == {
        ("a", 0): (None, None, [], 1, 1, "by us"),
        ("a", 1): ("H3", "Deep", ["Deep"], 1, 1, ""),
        ("a", 2): ("H1", "Part", ["Part"], 2, 3, "x y"),
        ("a", 3): ("H3", "Deeper", ["Part", "Deeper"], 4, 4, ""),
        ("a", 4): ("H2", "Mid", ["Part", "Mid"], 4, 4, ""),
        ("a", 5): ("H3", "Deepest", ["Part", "Mid", "Deepest"], 5, 5, ""),
        ("a", 6): ("H1", "Next", ["Next"], 5, 5, ""),
        ("a", 7): ("H3", "Last", ["Next", "Last"], 6, 7, "z"),
    }
    assert sections.document_sections(df.limit(0), df).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sections_of_the_corpus(spark, data_root, folder):
    data_dir = str(data_root / folder)
    texts = [tuple(r) for r in inference.drop_margin_boilerplate_query(spark, data_dir).collect()]
    labels = {(r.doc_stem, r.span_idx): r.label for r in inference.classify_heuristic_query(spark, data_dir).collect()}
    expected = plain_sections(texts, labels)
    assert expected
    assert as_dict(inference.document_sections_query(spark, data_dir)) == expected
