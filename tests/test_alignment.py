"""Aligning outlines with documents.  The documents are made up for the test."""

import random
import time
from itertools import combinations

from pagewise.operators.alignment import align_labels, heaviest_chain
from pagewise.plans import training


def plain_chain(pairs):
    """The best of all chains, tried one by one."""
    best = (0, [])
    for n in range(1, len(pairs) + 1):
        for chosen in combinations(sorted(pairs), n):
            if all(a[0] < b[0] and a[1] < b[1] for a, b in zip(chosen, chosen[1:])):
                best = min(best, (-sum(w for *_, w in chosen), [(item, row) for row, item, _ in chosen]))
    return best[1]


def test_chain_equals_trying_all_chains():
    rng = random.Random(1)
    for _ in range(300):
        places = rng.sample([(row, item) for row in range(5) for item in range(4)], rng.randrange(1, 10))
        pairs = [(row, item, rng.choice([700, 700, 1000, 1400])) for row, item in places]
        assert heaviest_chain(pairs) == plain_chain(pairs), pairs
    assert heaviest_chain([]) == []


def test_long_documents_with_many_alike_headings_take_seconds():
    """Every row fits more items than the last, so each new chain is better than all before."""
    rows = 20_000
    started = time.process_time()
    found = heaviest_chain([(row, row, 1000) for row in range(rows)])
    assert found == [(row, row) for row in range(rows)]
    assert time.process_time() - started < 5


def test_wrong_pages_and_repeated_headings_do_not_spoil_labels(spark):
    texts = ["Manual", "Summary", "words", "Setup", "more words", "Summary", "Usage"]
    spans = [("d", i, t, 10.0, 0, 0, 0.0, 0.0, 1.0, 1.0, i // 2) for i, t in enumerate(texts)] + [("alone", 0, "Summary", 10.0, 0, 0, 0.0, 0.0, 1.0, 1.0, 0)]
    rows = spark.createDataFrame(
        spans, "doc_stem string, row_no long, text string, font_size double, bold int, italic int, x0 double, y0 double, x1 double, y1 double, page int"
    )
    outline = [("H1", "Setup", 41), ("H2", "summary", None), ("H1", None, 3), ("H1", "Usage", 3)]
    annotations = spark.createDataFrame([("d", "Manual", outline)], "doc_stem string, title string, outline array<struct<level:string,text:string,page:int>>")
    found = {r.row_no: (r.label, r.item_idx, r.first_match_label) for r in align_labels(rows, annotations).collect()}
    assert found == {
        0: ("TITLE", None, "TITLE"), 1: ("normal", None, "normal"), 2: ("normal", None, "normal"), 3: ("H1", 0, "normal"),
        4: ("normal", None, "normal"), 5: ("H2", 1, "normal"), 6: ("H1", 3, "H1"),
    }


def test_query_keeps_all_rows_and_each_item_once(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    found = training.align_training_labels_query(spark, data_dir).collect()
    assert "differs from the first match" in capsys.readouterr().out
    labels = {(r.doc_stem, r.row_no): r.label for r in training.label_training_corpus_query(spark, data_dir).collect()}
    assert {(r.doc_stem, r.row_no): r.first_match_label for r in found} == labels and len(found) == len(labels)
    items = [(r.doc_stem, r.item_idx) for r in found if r.item_idx is not None]
    assert items and len(items) == len(set(items))
