"""Fuzzy matching: the Spark pair scoring equals a brute-force difflib check."""

import random
import re
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from pagewise.functions import similarity
from pagewise.functions.similarity import ratio
from pagewise.functions.text import match_key
from pagewise.operators import labelling


def _key(s):
    return re.sub(r"[^\w]+", "", s.lower())


def _ratio(a, b):
    if not a and not b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


SPANS = [
    ("d1", 0, "Annual Report 2024", 0),
    ("d1", 1, "1. Overview", 0),
    ("d1", 2, "Overview of use", 1),
    ("d1", 3, "overview", 1),
    ("d1", 4, "Scope", 1),
    ("d1", 5, "Résumé des travaux", 2),
    ("d1", 6, "Appendix A: Tables", 2),
    ("d1", 7, "!!", 2),
    ("d2", 0, "Minutes of the Board", 0),
    ("d2", 1, "Attendees", 0),
    ("D2", 0, "Minutes of the Board", 0),
]
ANNOTATIONS = [
    ("d1", "Annual report 2024", [("H1", "Overview", 1), ("H2", "overview of use", 1), ("H1", "résumé des travaux", 2),
                                  ("H3", None, 2), ("H2", "Appendix A - tables", None), ("H1", "??", 2)]),
    ("d2", None, [("H1", "Attendees", 0)]),
    ("d3", "Orphan", []),
]
SCHEMA = "doc_stem string, title string, outline array<struct<level:string,text:string,page:int>>"


def _frames(spark):
    spans = spark.createDataFrame(SPANS, "doc_stem string, row_no bigint, text string, page int")
    ann = spark.createDataFrame(ANNOTATIONS, SCHEMA)
    return spans, ann


def test_ratio_matches_difflib():
    pairs = [("overview", "overviewofuse"), ("", ""), ("abc", ""), ("abcabc", "cab"), ("aaaa", "aa")]
    for a, b in pairs:
        assert ratio(a, b) == _ratio(a, b)


def test_span_similarity_equals_brute_force(spark):
    spans, ann = _frames(spark)
    got = {
        (r.doc_stem, r.row_no, r.item_idx): r.ratio
        for r in labelling.span_similarity(spans, ann).collect()
    }
    want = {}
    for stem, title, items in ANNOTATIONS:
        for idx, (level, text, page) in enumerate(items):
            if text is None or page is None:
                continue
            for s_stem, row, s_text, s_page in SPANS:
                if s_stem == stem and s_page == page:
                    r = _ratio(_key(s_text), _key(text))
                    if r >= 0.7:
                        want[(stem, row, idx)] = r
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_labels_title_first_match_and_levels(spark):
    spans, ann = _frames(spark)
    labels = {(r.doc_stem, r.row_no): r.label for r in labelling.label_spans(spans, ann).collect()}
    assert labels[("d1", 0)] == "TITLE"
    # Same page as the item (page numbers compared as given); the first
    # matching item wins, not the best one.
    assert labels[("d1", 1)] == "normal"
    assert labels[("d1", 2)] == "H1"
    assert labels[("d1", 3)] == "H1"
    assert labels[("d1", 5)] == "H1"
    # Items with a null page never match; "!!" and "??" have empty keys and score 1.
    assert labels[("d1", 6)] == "normal"
    assert labels[("d1", 7)] == "H1"
    assert labels[("d2", 1)] == "H1"
    # Stems compare case-sensitively: D2 has no annotation of its own.
    assert labels[("D2", 0)] == "normal"


def test_shifted_pages(spark):
    spans, ann = _frames(spark)
    labels = {(r.doc_stem, r.row_no): r.label for r in labelling.label_spans(spans, ann, page_shift=1).collect()}
    assert labels[("d1", 1)] == "H1"
    assert labels[("d1", 2)] == "normal"


def test_match_key_keeps_unicode_letters(spark):
    df = spark.createDataFrame([("Ελληνικά – Тест_1 中文!",)], "t string")
    assert df.select(match_key(F.col("t"))).first()[0] == "ελληνικάтест_1中文"


def test_thresholded_ratios_equal_difflib():
    import random

    import pandas as pd

    from pagewise.functions.similarity import ratios_at_least

    rnd = random.Random(3)
    alphabet = "abcde1é"
    a = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    b = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    b[::7] = ["abcab"] * len(b[::7])
    a[5], b[5] = None, "x"
    got = ratios_at_least(pd.Series(a, dtype=object), pd.Series(b, dtype=object), 0.7)
    for i, (x, y) in enumerate(zip(a, b)):
        want = None if x is None else _ratio(x, y)
        if want is None or want < 0.7:
            assert got[i] != got[i]
        else:
            assert got[i] == want


def test_outline_agreement_equals_brute_force(spark):
    outlines = spark.createDataFrame(
        [
            ("d1", "Annual report", [("H1", "Overview", 1), ("H2", "Overview of use", 1), ("H1", "Tables", 3)]),
            ("d2", "Minutes", []),
            ("d4", "No annotation", [("H1", "Scope", 1)]),
        ],
        SCHEMA,
    )
    ann = spark.createDataFrame(
        [
            ("d1", "Annual report", [("H1", "overview", 1), ("h2", "Overview of use", 1), ("H2", "tables", 3),
                                     ("H1", None, 1), ("H1", "Tables", None), ("H1", "Missing", 2)]),
            ("d2", None, None),
            ("d3", "Orphan", [("H1", "Scope", 1)]),
        ],
        SCHEMA,
    )
    bases = spark.createDataFrame([("d1", 1), ("d2", None)], "doc_stem string, page_base int")
    got = {r.doc_stem: r for r in labelling.outline_agreement(outlines, ann, bases).collect()}
    assert set(got) == {"d1", "d2"}
    want = {}
    for stem, _, items in [(r.doc_stem, r.title, r.outline) for r in ann.collect()]:
        rule = {r.doc_stem: r.outline for r in outlines.collect()}.get(stem)
        if rule is None:
            continue
        found = agree = 0
        for it in items or []:
            if it.text is None or it.page is None:
                continue
            hits = [x for x in rule if x.page == it.page and _ratio(_key(x.text), _key(it.text)) >= 0.7]
            if hits:
                found += 1
                agree += hits[0].level.upper() == it.level.upper()
        n = len(items or [])
        want[stem] = (n, len(rule), found, agree, found / n if n else None)
    for stem, (n, rule_n, found, agree, recall) in want.items():
        r = got[stem]
        assert (r.n_items, r.rule_items, r.recovered_items, r.level_matches) == (n, rule_n, found, agree)
        assert r.recall == recall


def test_similar_pairs_equal_scoring_all_pairs():
    import random

    from pagewise.functions.similarity import similar_pairs

    rnd = random.Random(5)
    words = ["over", "view", "part", "é", "12", "x" * 70, "ß_", "\U0001f600", "ab" * 150]
    a, b = (["".join(rnd.choices(words, range(9, 0, -1), k=rnd.randint(0, 7))) for _ in range(n)] for n in (150, 90))
    for threshold in (0.5, 0.7, 1.0):
        want = {(i, j): r for i, x in enumerate(a) for j, y in enumerate(b) if (r := _ratio(x, y)) >= threshold}
        assert {(i, j): r for i, j, r in zip(*similar_pairs(a, b, threshold))} == want
    assert [len(x) for x in similar_pairs([], b, 0.7)] == [0, 0, 0]


def test_few_dissimilar_pairs_are_scored_in_full(monkeypatch):
    """Made-up headings of the same letters in another order."""
    import random

    from pagewise.functions import similarity

    scored = []

    class Counted(SequenceMatcher):
        def ratio(self):
            scored.append(1)
            return super().ratio()

    monkeypatch.setattr(similarity, "SequenceMatcher", Counted)
    rnd = random.Random(2)
    keys = ["".join(rnd.sample("abcdefghijklmnopqrstuvwxyz", 26)) for _ in range(200)]
    i, j, _ = similarity.similar_pairs(keys, keys, 0.7)
    assert sorted(zip(i, j)) == [(n, n) for n in range(200)] and len(scored) < 40


def test_match_keys_are_made_once_per_text_not_per_pair(spark):
    spans = spark.createDataFrame([("a", 0, 0, "Scope"), ("a", 1, 0, "Body")], "doc_stem string, row_no long, page int, text string")
    outline = "array<struct<level:string,text:string,page:int>>"
    annotations = spark.createDataFrame([("a", "Scope", [("H1", "scope", 0)])], f"doc_stem string, title string, outline {outline}")
    for found in (labelling.match_outline(spans, annotations), labelling.match_title(spans, annotations)):
        assert [r.row_no for r in found.collect()] == [0]
        assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 2


def test_long_keys_are_scored_together(monkeypatch):
    """No pair needs a matcher of its own.  The keys are made up: variations of one text, so that every pair needs its exact ratio."""
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefghijklmnop", k=76))
    keys = ["".join(rng.choice("abcdefghijklmnop") if rng.random() < 0.15 else c for c in text)[: rng.randrange(60, 77)] for _ in range(60)]
    with monkeypatch.context() as patch:
        patch.setattr(similarity, "SequenceMatcher", None)
        patch.setattr(similarity, "ratio", None)
        i, j, ratios = similarity.similar_pairs(keys[:30], keys[30:], 0.7)
    expected = {(a, b): _ratio(keys[a], keys[30 + b]) for a in range(30) for b in range(30)}
    found = dict(zip(zip(i.tolist(), j.tolist()), ratios.tolist()))
    assert found == {pair: value for pair, value in expected.items() if value >= 0.7}
    assert 0 < len(found) < len(expected)


def test_labelling_does_not_deal_spans_by_document(spark, data_root, capsys):
    """Else all spans of a long document would meet in one task."""
    read = lambda name: spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelling.label_training_corpus(read("span_rows"), read("annotations")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "SortMergeJoin [doc_stem#" in plan
    assert not re.search(r"SortMergeJoin \[doc_stem#\d+\]", plan)
