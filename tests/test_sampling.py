"""Balancing and splitting give exact counts, are seeded, and do not depend on partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from pagewise.operators import sampling

CLASS_SIZES = {"normal": 1300, "H1": 120, "H2": 500, "TITLE": 7, "H3": 1}


def _labels(spark, partitions: int):
    rows = []
    for k, (label, n) in enumerate(CLASS_SIZES.items()):
        rows += [(f"doc{i % 13}", i * 10 + k, label) for i in range(n)]
    return spark.createDataFrame(rows, "doc_stem string, row_no bigint, label string").repartition(partitions)


def test_undersample_is_exact_and_partition_independent(spark):
    a = sampling.undersample(_labels(spark, 3), n=500).collect()
    b = sampling.undersample(_labels(spark, 11), n=500).collect()
    assert Counter(r.label for r in a) == {"normal": 500}
    assert len({(r.doc_stem, r.row_no) for r in a}) == 500
    assert sorted(a) == sorted(b)


def test_oversample_draws(spark):
    a = sampling.oversample(_labels(spark, 2), n=500).collect()
    b = sampling.oversample(_labels(spark, 7), n=500).collect()
    counts = Counter(r.label for r in a)
    assert counts == {"H1": 500, "TITLE": 500, "H3": 500}
    assert {r.draw for r in a if r.label == "TITLE"} == set(range(1, 501))
    assert sorted(a) == sorted(b)


def test_balance_split_and_folds(spark):
    bal = sampling.balance_classes(_labels(spark, 5), n=500)
    rows = bal.collect()
    assert Counter(r.label for r in rows) == {k: 500 for k in CLASS_SIZES}
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    # A class of exactly n rows keeps each row once.
    h2 = [(r.doc_stem, r.row_no) for r in rows if r.label == "H2"]
    assert len(set(h2)) == 500
    split = sampling.stratified_split(bal).collect()
    val = Counter(r.label for r in split if r.split == "validation")
    assert val == {k: 100 for k in CLASS_SIZES}
    train = sampling.stratified_split(bal).where(F.col("split") == "train")
    folds = Counter((r.label, r.fold) for r in sampling.stratified_folds(train).collect())
    for label in CLASS_SIZES:
        sizes = [folds[(label, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 400


def test_shuffle_is_a_seeded_permutation(spark):
    a = sampling.shuffle_rows(_labels(spark, 3), seed=42).orderBy("position").collect()
    b = sampling.shuffle_rows(_labels(spark, 9), seed=42).orderBy("position").collect()
    c = sampling.shuffle_rows(_labels(spark, 3), seed=7).orderBy("position").collect()
    assert a == b and a != c
    assert [r.position for r in a] == list(range(1, sum(CLASS_SIZES.values()) + 1))


def test_leak_free_split_has_no_overlap(spark):
    rows = sampling.leak_free_split(_labels(spark, 4), n=500).collect()
    sides = {}
    for r in rows:
        sides.setdefault((r.doc_stem, r.row_no), set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    val = [r for r in rows if r.split == "validation"]
    assert all(r.copies == 1 for r in val)
    train = Counter()
    for r in rows:
        if r.split == "train":
            train[r.label] += r.copies
    # Classes below 0.8 * n on the train side are grown to round(0.8 * n).
    assert train["TITLE"] == 400 and train["H1"] == 400 and train["H3"] == 400
    assert train["normal"] == 400 and train["H2"] == 400


def test_undersampling_takes_the_smallest_hashes_of_few_candidates(spark):
    rows = spark.range(60_000).selectExpr("cast(id as string) as doc_stem", "id as row_no", "if(id % 3 = 0, 'few', 'many') as label").repartition(7)
    for n in (1, 500, 25_000):
        hashed = rows.withColumn("h", sampling.seeded_hash(sampling.SEED, ["doc_stem", "row_no"])).collect()
        by_label = {k: sorted((r.h, r.doc_stem) for r in hashed if r.label == k) for k in ("few", "many")}
        expected = {(k, stem) for k, found in by_label.items() if len(found) > n for _, stem in found[:n]}
        assert {(r.label, r.doc_stem) for r in sampling.undersample(rows, n).collect()} == expected
    bucketed = rows.withColumn("_bucket", F.shiftright(sampling.seeded_hash(sampling.SEED, ["doc_stem", "row_no"]), 48))
    reach = bucketed.join(sampling._bucket_bounds(bucketed, 500, "label"), "label").where("_bucket <= _last").groupBy("label").count().collect()
    assert all(500 <= r["count"] <= 510 for r in reach)


def test_rows_are_not_dealt_by_class(spark):
    """Most rows have one class, so a task that gets a whole class gets most of the table."""
    labels = spark.range(3000).selectExpr("'d' AS doc_stem", "id AS row_no", "IF(id % 100 < 95, 'normal', 'H1') AS label")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables too large to be broadcast for their size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for sampled in (sampling.undersample(labels, 100), sampling.oversample(labels, 200), sampling.stratified_split(labels, key_cols=["row_no"])):
            plan = sampled._jdf.queryExecution().executedPlan().toString()
            by_class = [line for line in plan.splitlines() if "Join" in line and "[label#" in line and "_ord" not in line]
            assert by_class and all("BroadcastHashJoin" in line for line in by_class), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_leak_free_split_does_not_deal_rows_by_class(spark):
    labels = spark.range(3000).selectExpr("'d' AS doc_stem", "id AS row_no", "IF(id % 100 < 95, 'normal', 'H1') AS label")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sampling.leak_free_split(labels, 200)._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line and "[label#" in line and "_ord" not in line]
        assert joins and all("BroadcastHashJoin" in line for line in joins), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
