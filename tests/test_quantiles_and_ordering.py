"""Quantiles, ordinals and page features against numpy, pandas and plain windows."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagewise.plans import modeling
from pagewise.operators import features, heuristic
from pagewise.operators.ordering import group_ordinal, position_band, reading_order, running_totals
from pagewise.operators.quantiles import approx_quantiles, exact_quantiles


def _spans(spark, rows):
    return spark.createDataFrame(
        rows,
        "doc_stem string, span_idx int, text string, font_size double, bold int, page int, y0 double, "
        "is_near_top int, is_near_bottom int",
    )


def test_document_quantiles_example(spark):
    rows = [("a", i, "Some text", s, 0, 0, 10.0 * i, 0, 0) for i, s in enumerate([10.0, 10.0, 12.0, 18.0])]
    q = heuristic.font_quantiles(_spans(spark, rows)).first()
    assert abs(q.q70 - 12.6) < 1e-9 and abs(q.q80 - 14.4) < 1e-9 and abs(q.q90 - 16.2) < 1e-9
    assert abs(q.first_page_q80 - 14.4) < 1e-9


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        for _ in range(rnd.randint(1, 40)):
            rows.append((f"g{g}", rnd.choice([None, 8.0, 9.5, 10.0, 12.0, 14.0, 18.0, rnd.random() * 30])))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q25": 0.25, "q50": 0.5, "q90": 0.9}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        for name, p in probs.items():
            assert abs(getattr(got[g], name) - np.quantile(part["v"].to_numpy(), p)) < 1e-9


def test_approx_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = approx_quantiles(df, ["g"], "v", {"q": 0.8}, rank_error=0.01).first()
    assert r.q in values
    assert abs(values.index(r.q) - 0.8 * len(values)) <= 0.01 * len(values)


def test_group_ordinal_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.randint(0, 20000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, pos int").dropDuplicates()
    got = group_ordinal(df, ["g"], position_band("pos", 1000), ["pos"], name="n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("pos")))
    assert sorted(got.collect()) == sorted(want.select("g", "pos", "n").collect())


def test_reading_order_puts_topmost_first(spark):
    rows = [
        ("a", 0, "Body", 11.0, 0, 0, 300.0, 0, 0),
        ("a", 1, "More", 11.0, 0, 0, 400.0, 0, 0),
        ("a", 2, "Heading", 16.0, 1, 0, 50.0, 1, 0),
        ("a", 3, "Next page", 11.0, 0, 1, 10.0, 1, 0),
    ]
    got = {r.span_idx: r.position for r in reading_order(_spans(spark, rows)).collect()}
    assert got == {2: 1, 0: 2, 1: 3, 3: 4}


def test_page_features_match_pandas(spark):
    rnd = random.Random(11)
    rows = []
    for d in ("a", "b"):
        for i in range(60):
            rows.append((d, i, "t", rnd.choice([None, 9.0, 10.0, 12.0, 12.0, 18.0]), rnd.randint(0, 2),
                         rnd.random() * 500, rnd.random() * 700))
    df = spark.createDataFrame(rows, "doc_stem string, row_no int, text string, font_size double, page int, x0 double, y0 double")
    got = features.page_features_by_document(df.fillna({"font_size": 0.0}), "doc_stem").toPandas()
    pdf = pd.DataFrame(rows, columns=["doc_stem", "row_no", "text", "font_size", "page", "x0", "y0"]).fillna({"font_size": 0.0})
    g = pdf.groupby(["doc_stem", "page"])
    pdf["relative_x"] = (pdf.x0 - g.x0.transform("min")) / (g.x0.transform("max") - g.x0.transform("min") + 1e-6)
    pdf["font_size_rank"] = g.font_size.rank(method="dense", ascending=False)
    pdf["font_size_percentile"] = g.font_size.rank(pct=True)
    m = pdf.merge(got, on=["doc_stem", "row_no"], suffixes=("", "_s"))
    assert len(m) == len(pdf)
    for c in ("relative_x", "font_size_rank", "font_size_percentile"):
        assert np.allclose(m[c], m[c + "_s"])


def test_corpus_scope_pools_pages(spark):
    rows = [("a", 0, "t", 10.0, 0, 0.0, 0.0), ("b", 0, "t", 20.0, 0, 100.0, 50.0), ("a", 1, "t", 20.0, 0, 50.0, 25.0)]
    df = spark.createDataFrame(rows, "doc_stem string, row_no int, text string, font_size double, page int, x0 double, y0 double")
    got = {(r.doc_stem, r.row_no): r for r in features.span_features(df, scope="corpus").collect()}
    assert got[("a", 0)].font_size_rank == 2.0 and got[("b", 0)].font_size_rank == 1.0
    assert abs(got[("a", 1)].font_size_percentile - 2.5 / 3) < 1e-12
    assert abs(got[("b", 0)].relative_x - 100.0 / (100.0 + 1e-6)) < 1e-12


def test_page_features_sort_the_rows_once(spark):
    df = spark.createDataFrame([("a", 0, 9.0, 0, 1.0, 1.0)], "doc_stem string, row_no int, font_size double, page int, x0 double, y0 double")
    plan = features.page_features_by_document(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort [") == 1


def test_training_features_count_all_spans_but_describe_labelled_ones(spark):
    rows = [("a", 0, "One", 10.0, 0, 0, 0, 0.0, 0.0), ("b", 0, "Two", 20.0, 0, 0, 0, 100.0, 50.0), ("b", 0, "Two", 20.0, 0, 0, 0, 100.0, 50.0)]
    spans = spark.createDataFrame(rows, "doc_stem string, row_no long, text string, font_size double, bold int, italic int, page int, x0 double, y0 double")
    labels = spark.createDataFrame([("b", 0, "H1"), ("b", 0, "H1")], "doc_stem string, row_no long, label string")
    found = modeling.training_features(spans, labels)
    assert [(r.label, r.font_size_rank, r.font_size_percentile, r.word_count) for r in found.collect()] == [("H1", 1.0, 2.5 / 3, 1)] * 2
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_approx_font_quantiles_within_rank_error(spark):
    rnd = random.Random(13)
    rows = [("big", i, "Some text", float(rnd.randint(6, 40)), 0, i % 9, 1.0, 0, 0) for i in range(3000)]
    rows += [("later", i, "Some text", 12.0 + i, 0, 1, 1.0, 0, 0) for i in range(5)]
    got = {r.doc_stem: r for r in heuristic.approx_font_quantiles(_spans(spark, rows), rank_error=0.01).collect()}
    assert got["later"].first_page_q80 is None and got["later"].q80 is not None
    sizes = np.sort([r[3] for r in rows if r[0] == "big"])
    first = np.sort([r[3] for r in rows if r[0] == "big" and r[5] == 0])
    for name, values, p in (("q70", sizes, 0.7), ("q80", sizes, 0.8), ("q90", sizes, 0.9), ("first_page_q80", first, 0.8)):
        v = getattr(got["big"], name)
        lo = np.searchsorted(values, v, side="left")
        hi = np.searchsorted(values, v, side="right")
        target = p * len(values)
        assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, name


def test_running_totals_across_ranges(spark):
    rows = [("big", v, v % 7 + 1) for v in range(3000)] + [("small", 5, 2), ("small", 9, 4)]
    df = spark.createDataFrame(rows, "g string, v long, n long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # so that the large group lies in several ranges
    try:
        found = {(r.g, r.v): (r.n_upto, r.n_all) for r in running_totals(df, ["g"], "v", ["n"]).collect()}
    finally:
        spark.conf.set(merging, before)
    for group in ("big", "small"):
        counts = [n for g, _, n in rows if g == group]
        expected = [(int(x), sum(counts)) for x in np.cumsum(counts)]
        assert [found[g, v] for g, v, _ in rows if g == group] == expected
