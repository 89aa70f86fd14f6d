"""Ranked search for texts by their words, one term at a time with a limited set of accumulators.

Documents are indexed in blocks of bounded size: the terms of a block, and for each
the documents that hold it with their counts.  A query takes its terms in
order, rarest first, and adds each term's share to the scores of the documents
that hold it.  Once all remaining terms together cannot lift a new document to the
k-th best score so far, no new document gets a score; those that have one are still
summed to the end, so the results are exact.  The k-th score of one block is the
start for the next.

A term is a run of letters, digits and characters beyond ASCII; only A to Z are
lower-cased.  Scores are whole numbers.  Null and empty texts have no terms;
documents without an id are left out.  Repeated documents and queries each get
their rows; equal scores go to the smaller id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm.batches import documents, slices
from pagewise.session import materialize
from pagewise.sources.tables import read_table

RESULTS = 10
BLOCK_BYTES = 2_000_000
BLOCKS_AT_ONCE = 4
QUERY_BYTES = 16_000_000
_PIECE_BYTES = 1_000_000
#: Bytes that separate terms become spaces.
_SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_INDEX = "ids array<long>, lengths array<long>, terms array<binary>, ends array<int>, places array<int>, counts array<long>"


# Index --------------------------------------------------------------------------


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text in UTF-8."""
    text = text.lower().translate(_SEPARATED)
    found: Counter = Counter()
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    return found


def _index_block(ids: list[int], texts: list[bytes]) -> tuple:
    numbers: dict[bytes, int] = {}
    kept, lengths, sizes, terms, counts = [], [], [], [], []
    for i, text in zip(ids, texts):
        found = term_counts(text)
        if found:
            kept.append(i)
            lengths.append(found.total())
            sizes.append(len(found))
            terms += [numbers.setdefault(t, len(numbers)) for t in found]
            counts += found.values()
    order = np.argsort(np.array(terms, dtype=np.int32), kind="stable")
    ends = np.cumsum(np.bincount(terms, minlength=len(numbers))) if terms else []
    places = np.repeat(np.arange(len(kept)), sizes)[order] if terms else []
    return kept, lengths, list(numbers), ends, places, np.array(counts, dtype=np.int64)[order]


def index_texts(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per block of about ``BLOCK_BYTES`` of text.

    ``ids`` and ``lengths`` (numbers of terms) are those of its documents; the
    documents of the i-th of ``terms`` and their ``counts`` stand in ``places`` and
    ``counts`` up to the i-th of ``ends``.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64()]
    names = [part.split()[0] for part in _INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            made = _index_block(ids, texts)
            return pa.RecordBatch.from_arrays([pa.array([v], pa.list_(k)) for v, k in zip(made, kinds)], names=names)

        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                ids += part.column("id").to_pylist()
                texts += [t or b"" for t in part.column("text").to_pylist()]
                size += part.column("text").nbytes
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    return rows.mapInArrow(run, _INDEX)


# Ranking ------------------------------------------------------------------------


@dataclass(frozen=True)
class Queries:
    """``terms`` of all queries, rarest first, with their ``weights``; per query its number, its terms and their repeats."""

    terms: pa.Array
    weights: np.ndarray
    asked: list[tuple[int, np.ndarray, np.ndarray]]
    documents: int
    total_length: int


class _Best:
    """The ``k`` best documents of a query so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _term_positions(terms: pa.Array, wanted: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are ``wanted``, and as which of them, in the order of ``wanted``."""
    number = pc.fill_null(pc.index_in(terms, value_set=wanted), -1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(number >= 0)
    at = at[np.argsort(number[at])]
    return at, number[at]


def _rank_block(block: dict[str, pa.Array], queries: Queries, best: list[_Best]) -> None:
    """Let the documents of a block compete for the ``best`` of each query."""
    ids, lengths, ends, places, counts = (block[c].to_numpy() for c in ("ids", "lengths", "ends", "places", "counts"))
    at, number = _term_positions(block["terms"], queries.terms)
    if not len(at):
        return
    length = 25 + 75 * lengths * queries.documents // queries.total_length
    starts = np.concatenate([[0], ends[:-1]])
    held, shares = [], []
    for a, n in zip(at, number):
        where, count = places[starts[a] : ends[a]], counts[starts[a] : ends[a]]
        held.append(where)
        shares.append(queries.weights[n] * (1_000_000_000 * count // (1000 * count + 8 * length[where])))
    most = np.array([s.max() for s in shares])
    local = np.full(len(queries.terms), -1)
    local[number] = np.arange(len(number))
    for (_, terms, times), top in zip(queries.asked, best):
        here = local[terms]
        terms, times = here[here >= 0], times[here >= 0]
        # What each term and all after it can still add to a document.
        remaining = np.cumsum((most[terms] * times)[::-1])[::-1]
        score = np.zeros(len(ids), dtype=np.int64)
        least, open_ = top.least, True
        for t, n, rest in zip(terms, times, remaining):
            where, share = held[t], shares[t]
            if open_ and rest < least:
                open_ = False
            if not open_:
                known = score[where] > 0
                where, share = where[known], share[known]
            score[where] += share * n
            if open_ and len(ids) >= top.k:
                least = max(least, int(np.partition(score, -top.k)[-top.k]))
        chosen = np.flatnonzero(score >= max(least, 1))
        if len(chosen):
            top.add(ids[chosen], score[chosen])


def _document_counts(index: DataFrame, terms: list[bytes]) -> np.ndarray:
    """In how many documents each term occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(pa.array(terms, pa.binary()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                at, number = _term_positions(batch.column("terms")[row].values, wanted.value)
                total[number] += np.diff(batch.column("ends")[row].values.to_numpy(), prepend=0)[at]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(terms), dtype=np.int64)
    total[found["term"]] = found["n"]
    return total


def _prepare(index: DataFrame, texts: list[tuple[int, bytes]], n_documents: int, total_length: int) -> Queries:
    counted = [(number, term_counts(text)) for number, text in texts]
    terms = sorted(set().union(*(found for _, found in counted)))
    n = _document_counts(index, terms)
    order = [i for i in np.lexsort((np.arange(len(terms)), n)) if n[i]]
    rank = {terms[i]: r for r, i in enumerate(order)}
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n[i]) + 1))) for i in order]
    asked = []
    for number, found in counted:
        known = sorted((rank[t], times) for t, times in found.items() if t in rank)
        asked.append((number, np.array([t for t, _ in known], dtype=np.int64), np.array([n for _, n in known], dtype=np.int64)))
    return Queries(pa.array([terms[i] for i in order], pa.binary()), np.array(weights, dtype=np.int64), asked, n_documents, total_length)


def best_documents(index: DataFrame, queries: DataFrame, key: str, text_col: str = "text", k: int = RESULTS) -> DataFrame:
    """``key, rank, id, score``: the ``k`` documents of ``index`` with the highest scores above 0 for each query.

    ``index`` comes from :func:`index_texts`, stored so that ``BLOCKS_AT_ONCE``
    are read at a time.  Queries are taken in
    batches of about ``QUERY_BYTES``, so what each task gets of them is bounded.
    """
    spark = index.sparkSession
    n_documents, total_length = index.agg(
        F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))
    ).first()
    asked = materialize(queries.select(F.col(key).alias("query"), F.col(text_col).cast("binary").alias("text"), F.monotonically_increasing_id().alias("number")))
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)

    def rank(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [_Best(k) for _ in shared.value.asked]
            for batch in batches:
                for row in range(batch.num_rows):
                    _rank_block({c: batch.column(c)[row].values for c in batch.schema.names}, shared.value, best)
            for (number, _, _), top in zip(shared.value.asked, best):
                columns = [np.full(len(top.ids), number), top.ids, top.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "id", "score"])

        return index.mapInArrow(run, "number long, id long, score long")

    found = [spark.createDataFrame([], "number long, id long, score long")]
    for part in range(parts if n_documents else 0):
        chosen = asked.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("number"), F.lit(parts)) == part))
        texts = [(r["number"], bytes(r["text"])) for r in chosen.select("number", "text").toLocalIterator()]
        found.append(rank(spark.sparkContext.broadcast(_prepare(index, texts, n_documents, total_length))))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("number", "query"), "number").select(F.col("query").alias(key), "rank", "id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    index = materialize(index_texts(documents(spark, data_dir)), BLOCKS_AT_ONCE)
    found = best_documents(index, read_table(spark, data_dir, "benchmark"), "item_id")
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
