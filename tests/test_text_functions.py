"""Span text expressions agree with Python's own string semantics."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagewise.functions import text as tx

# Characters where Java's and Python's notions of space, case and word differ.
AWKWARD = list("aZé É ǅ_1٣²½ -.:!?#\t\n") + [" ", " ", "\u001c", "İ", "ß", "Ω", "ж", "中", "’", "©", "ﬁ"]
texts = st.lists(st.text(alphabet=st.sampled_from(AWKWARD), max_size=12), min_size=1, max_size=40)


def _starts_with_number(t: str) -> int:
    parts = t.split()
    if not parts:
        return 0
    token = parts[0].replace(".", "")
    return int(bool(token) and token.isdigit())


def _python_features(t: str) -> dict:
    return {
        "stripped": t.strip(),
        "key": re.sub(r"[^\w]+", "", t.lower()),
        "text_length": len(t),
        "word_count": len(t.split()),
        "is_uppercase": int(t.isupper()),
        "is_titlecase": int(t.istitle()),
        "is_lower": t.islower(),
        "ends_with_punctuation": int(t.rstrip()[-1:] in (".", "!", "?", ":") and t.rstrip() != ""),
        "starts_with_number": _starts_with_number(t),
        "has_colon": int(":" in t),
        "has_digits": int(any(c.isdecimal() for c in t)),
        "has_special_chars": int(bool(re.search(r"[^\w\s]", t))),
        "starts_with_capital": int(bool(re.match(r"^[A-Z]", t))),
    }


def _spark_features(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    c = F.col("t")
    out = df.select(
        "i",
        tx.strip_text(c).alias("stripped"),
        tx.match_key(c).alias("key"),
        tx.is_all_lower(c).alias("is_lower"),
        *[fn(c).alias(name) for name, fn in tx.TEXT_FEATURES],
    )
    return {r["i"]: r.asDict() for r in out.collect()}


@settings(max_examples=5, deadline=None)
@given(values=texts)
def test_text_features_match_python(spark, values):
    got = _spark_features(spark, values)
    for i, v in enumerate(values):
        want = _python_features(v)
        row = got[i]
        for name, expected in want.items():
            assert row[name] == expected, (repr(v), name, row[name], expected)


def test_hand_picked_features(spark):
    cases = ["Don't", "2.1 Scope", "3.", "1st", "1)", "...", "Annex IV", "  É tude ", "HELLO 2", "ǅemal"]
    got = _spark_features(spark, cases)
    for i, v in enumerate(cases):
        for name, expected in _python_features(v).items():
            assert got[i][name] == expected, (v, name)


def test_numbering_template(spark):
    cases = {
        "Part 12": "Part #NUM#",
        "Annex IV": "Annex #ROM#",
        "civil law": "#ROM# law",
        "3D": "#NUM##ROM#",
        "Chapter 2.1": "Chapter #NUM#.#NUM#",
        "did it": "#ROM# it",
        "Max": "Max",
        "Mix": "#ROM#",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["m"] for r in df.select("t", tx.numbering_template(F.col("t")).alias("m")).collect()}
    assert got == cases


def test_boilerplate_rules(spark):
    cases = {
        "12": True,
        " 3 of 7 ": True,
        "3/7": True,
        "12/31/2024": True,
        "2024-01-31": True,
        "Page 4": True,
        "Version 2.0": True,
        "rev3": True,
        "Document #12": True,
        "doc#1": True,
        "Copyright 2024 Acme": True,
        "© Acme": True,
        "CONFIDENTIAL": True,
        "Proprietary notice": True,
        "Drafting rules": True,
        "www.example.org": True,
        "https://x.y": True,
        "Continued on next page": True,
        "cont. from p. 2": True,
        ".com": True,
        "example.com": False,
        "Chapter 1": False,
        "Introduction": False,
        "1.": False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", tx.is_boilerplate(F.col("t")).alias("b")).collect()}
    assert got == cases


def test_font_flags(spark):
    df = spark.createDataFrame(
        [("QXKRTB+Arial-BoldItalic",), ("Helvetica-Oblique",), ("times",), (None,)], "font string"
    )
    rows = df.select(tx.font_bold(F.col("font")).alias("b"), tx.font_italic(F.col("font")).alias("i"),
                     tx.font_italic(F.col("font"), oblique=False).alias("io")).collect()
    assert [(r.b, r.i, r.io) for r in rows] == [(1, 1, 1), (0, 1, 0), (0, 0, 0), (0, 0, 0)]
