import math
import random
import re
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from pagewise.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    """``{(query, rank): (document, score)}`` by scoring every document for every query."""
    terms = [(i, plain_terms(t)) for i, t in docs if i is not None]
    n, length = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    found = {}
    for query, text in queries:
        scores = []
        for i, words in terms:
            score = 0
            for term in plain_terms(text):
                held = sum(term in other for _, other in terms)
                tf = words.count(term)
                m = 25 + 75 * len(words) * n // length
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1))) * (10**9 * tf // (1000 * tf + 8 * m)) if tf else 0
            if score:
                scores.append((-score, i))
        found |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def searched(spark, docs, queries, k):
    index = lexical.materialize(lexical.index_texts(spark.createDataFrame(docs, "doc_id long, text string").repartition(2)))
    asked = spark.createDataFrame(queries, "item long, text string")
    return {(r.item, r.rank): (r.id, r.score) for r in lexical.best_documents(index, asked, "item", k=k).collect()}


def test_results_equal_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 150)
    rng = random.Random(6)
    words = ["the", "The", "É", "é", "a b", "x_y", "it's", "42", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(1, 40)))) for i in range(200)]
    docs += [(i, docs[5][1]) for i in range(200, 240)] + [(300, None), (301, ""), (302, "?!"), (None, "the w3")]
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(20)] + [(50, None), (51, "--"), (52, "unknown")]
    queries.append((53, docs[5][1]))
    for k in (1, 10):
        assert searched(spark, docs, queries, k) == plain_search(docs, queries, k)


def test_long_text_counts_whole(monkeypatch):
    monkeypatch.setattr(lexical, "_PIECE_BYTES", 7)
    text = "Some words, SOME numbers 123 and ünlaut " * 50
    assert lexical.term_counts(text.encode()) == {t.encode(): 50 * (1 + (t == "some")) for t in plain_terms(text[:40])}


def test_repeated_rows_and_empty_tables(spark):
    docs = [(1, "blue fish"), (1, "blue fish"), (2, "red fish"), (3, "green")]
    found = searched(spark, docs, [(7, "blue")], 5)
    assert {key: i for key, (i, _) in found.items()} == {(7, 1): 1, (7, 2): 1}
    assert searched(spark, [], [(7, "blue")], 5) == {}
    assert searched(spark, docs, [], 5) == {}


def test_tasks_take_few_blocks_of_the_index_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 20)
    spark.range(60).selectExpr("id AS doc_id", "concat('some words about w', id) AS text").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "w7 words")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stored, search = [], lexical.best_documents
    monkeypatch.setattr(lexical, "best_documents", lambda index, *rest: stored.append(index) or search(index, *rest))
    assert lexical.benchmark_documents(spark, str(tmp_path)).where("rank = 1").first().doc_id == 7
    files = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in stored[0].inputFiles()]
    sizes = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(sizes) > 10 * lexical.BLOCKS_AT_ONCE and max(sizes) <= lexical.BLOCKS_AT_ONCE
