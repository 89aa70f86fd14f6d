"""All names, addresses and numbers in these texts are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pagewise.llm import personal_data
from pagewise.llm.personal_data import KINDS


def plain_spans(text):
    """The patterns as written down, tried one by one."""

    def luhn(digits):
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v if v < 10 else v - 9 for v in values) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, ok) in enumerate(checks) for m in re.finditer(pattern, text) if ok(m)]


@settings(max_examples=400, deadline=None)
@given(st.one_of(*[st.text(alphabet=a, max_size=60) for a in ("a1@.-+ _", "1.25 ", "0123 -+()", "ab@.c_ é")]))
def test_patterns_equal_plain_regular_expressions(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "@" * 300_000, "a@b" * 200_000, "+1" * 250_000):
        assert all(end <= len(run) for _, _, end in personal_data.pattern_spans(run))


def trained(spark):
    texts = [f"call +1 (843) 555-{1000 + i} today, +1 (843) 555-{1000 + i} again, part {i}" for i in range(60)]
    return personal_data.fit_field(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_a_repeat_that_no_pattern_finds_gets_the_label_of_the_distant_one(spark):
    model = trained(spark)
    text = "ring +1 (843) 555-7672 " + "and so on " * 200 + "or 555-7672. But 555-9999 is alone"
    known = personal_data.pattern_spans(text)
    (added,) = personal_data.added_spans([text], [known], model)
    assert [(KINDS[k], text[a:b]) for k, a, b in added] == [("phone", "555-7672")]
    assert personal_data.added_spans(["only 555-7672 here, 555-7672"], [[]], model) == [[]]


def test_numbers_written_differently_the_second_time(spark):
    model = trained(spark)
    cases = [
        ("+1-843-555-7672", "843-555-7672", "phone"),
        ("+49 30 12 34 56", "030 12 34 56", "phone"),
        ("+49 30 12 34 56", "0049/30/123456", "phone"),
        ("+1 843 555 7672", "(843) 555-7672", "phone"),
        ("4111 1111 1111 1111", "4111 1111 1111 1111", "card"),
    ]
    for first, second, kind in cases:
        for text in (f"ring {first} or, in 2021 {second} 22 times", f"in 2021 {second} 22 times, or ring {first}"):
            known = personal_data.pattern_spans(text)
            (added,) = personal_data.added_spans([text], [known], model)
            assert [(KINDS[k], text[a:b]) for k, a, b in known + added] == [(kind, first), (kind, second)]
    docs = spark.createDataFrame([(f"{a} and {b}",) for a, b, _ in cases[:2]], "text string")
    assert [r.text for r in personal_data.mask_texts(docs, model).collect()] == ["[phone] and [phone]"] * 2


def test_numbers_that_only_look_alike_stay(spark):
    text = "ring +1 800 000 0000 or +1 843 555 7672, not 10 000 000, 843-555-7673, 55-7672 or 7672"
    known = personal_data.pattern_spans(text)
    assert len(known) == 2 and personal_data.similar_numbers(text, known) == []


def test_similar_numbers_take_linear_time():
    for run in ("5557672 " * 60_000, "1 " * 250_000, "1" * 500_000, "+1 843 555 7672, " * 30_000):
        text = f"+1 843 555 7672, {run}"
        personal_data.similar_numbers(text, personal_data.pattern_spans(text))


def test_odd_rows_and_masking(spark):
    model = trained(spark)
    rows = [(1, None, "a"), (2, "", "a"), (3, "x a.b@c.de 10.0.0.1", "a"), (3, "x a.b@c.de 10.0.0.1", "a"), (None, "no " * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs, model, ["doc_id"]).collect()
    spans = sorted((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in found)
    both = [("email", 2, 10), ("ip", 11, 19)]
    assert spans == [(0, []), (1, []), (2, []), (3, both), (3, both)]
    masked = personal_data.mask_texts(docs, model)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[1] is None and texts[2] == "" and texts[3] == "x [email] [ip]" and len(texts[None]) == 900_000
    assert personal_data.find_personal_data(docs.limit(0), model, ["doc_id"]).collect() == []


def test_long_words_with_one_beginning_have_shapes_of_their_own():
    shapes = personal_data.words_of(f"{'ab-' * 20}1x {'ab-' * 20}22 {'cd-' * 20}3y", []).shapes
    assert shapes[0] == shapes[2] != shapes[1]
