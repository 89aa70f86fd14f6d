"""The texts, their labels and the address in them are made up for the test."""

import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline

WORDS = ["the", "river", "runs", "past", "green", "hills", "and", "towns", "where", "people", "rest"]


@pytest.fixture
def folder(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(WORDS, 60)), "en", 60) for i in range(400)]
    toxic = [(i, i % 10 == 0) for i in range(400)]
    rows = [(i, t.replace("river", "zorgle") + " zorgle" if i % 10 == 0 else t, lang, n) for i, t, lang, n in rows]
    rows += [(1001, rows[1][1], "en", 60), (1002, None, None, None), (1003, "12 34", None, 5), (1004, "ask me@mail.example " + rows[3][1][5:], "en", 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    docs.selectExpr("doc_id", "text", "lang", "'s' as source", "n_chars", "7 as score").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(t)) for i, t in toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {1002, 1003}.isdisjoint(kept["language"]) and len(kept["language"]) == 402
    assert {i for i in kept["language"] if i not in kept["toxicity"]} == set(range(0, 400, 10))
    assert 1 in kept["near_duplicates"] and 1001 not in kept["near_duplicates"]
    assert kept["personal_data"][1004].startswith("ask [email] ")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept["personal_data"])


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_the_predicted_language_decides(spark, folder):
    rng = np.random.default_rng(8)
    texts = {"en": WORDS, "de": ["der", "Fluss", "zieht", "durch", "grüne", "Hügel", "und", "über", "weiße", "Felder"]}
    rows = [(i, " ".join(rng.choice(texts[lang], 20)), lang if i % 5 else None) for i, lang in enumerate(["en", "de"] * 100)]
    docs = spark.createDataFrame([*rows, (900, "42", "en")], "doc_id long, text string, lang string")
    everything = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, folder).collect()}
    assert everything == {i: ["en", "de"][i % 2] for i in range(200)}
    german = corpus_pipeline.identify_language(spark, docs, folder, ("de",))
    assert {r.doc_id for r in german.collect()} == set(range(1, 200, 2)) and german.columns == docs.columns


def test_documents_without_language_labels_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, folder).collect()}
    assert kept == {*range(400), 1001, 1004}


@pytest.mark.parametrize("labels", [[], [(i, None) for i in range(400)], [(5000, 1), (5001, 0)], [(1, 0), (3, 0)], [(i, 1) for i in range(40)]])
def test_documents_stay_without_labels_to_learn_from(spark, folder, tmp_path, labels):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/other/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/other").count() == docs.count()


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    a, b, c, d = ("one river runs past", "two green hills rest", "three towns and people", "four people rest where")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (7, d), (6, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, None), (d, 6)])
