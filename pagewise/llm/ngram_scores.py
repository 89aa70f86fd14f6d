"""Language-model scores of documents by stupid backoff, from n-gram counts of the whole corpus.

A word scores the share of its n-gram among the occurrences of the words before
it; if no other document has the n-gram, the shorter one counts, times a penalty.
A document's own n-grams are left out, so a text is judged by the others, and
copies of a text speak for each other.

The exploded n-grams of all texts would be many times the corpus.  So texts are
gathered in blocks, and a block states each of its n-grams once.  The n-grams go to
count tables partitioned by their hash, totals are joined back to the blocks that
asked, and each block sums the scores of its documents.  Blocks keep their words as
hashes, so every text is read once, and all numbers travel packed.

Words are runs of letters, digits and underscores in lower case.  Null and empty
texts have no words and no score.  Repeated rows each get a row and count as
documents of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import WordHashes, documents, slices
from pagewise.session import materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 1_000_000
# Of ten million million different n-grams, one in seven thousand then shares its hash with another.
HASH_BITS = 56
# A word that no other document has counts as half an occurrence.
_UNSEEN = 0.5
_WORD = re.compile(r"\w+")
_KNOWN = WordHashes()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    found = [np.fromiter(map(_KNOWN.__getitem__, _WORD.findall(t.lower())), dtype=np.uint64) for t in texts]
    return np.concatenate([*found, np.zeros(0, dtype=np.uint64)]), np.array([len(f) for f in found], dtype=np.int64)


def ngrams(words: np.ndarray, lengths: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per order from 1: hashes of the n-grams within a text, and the position of each one's last word."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes, at = words * _MIX, np.arange(len(words))
    unused = np.uint64(64 - HASH_BITS)
    out = [(hashes >> unused, at)]
    for n in range(2, order + 1):
        inside = place[at] < lengths.repeat(lengths)[at] - 1
        at = at[inside] + 1
        mixed = (hashes[inside] ^ (hashes[inside] >> np.uint64(31))) * _MIX + words[at] + np.uint64(n)
        hashes = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        out.append((hashes >> unused, at))
    return out


def distinct_ngrams(grams: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of all orders, and how often each occurs."""
    return np.unique(np.concatenate([hashes for hashes, _ in grams]), return_counts=True)


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers, compressed by byte position: high bytes of small numbers are all zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), dtype=np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def score_texts(
    words: np.ndarray, lengths: np.ndarray, totals: np.ndarray, corpus_words: int, order: int, backoff: float
) -> np.ndarray:
    """Sum of log10 scores of each text, given the hashes of all words and the number of words of each text.

    ``totals`` are the corpus counts of the texts' sorted distinct n-grams.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    grams = ngrams(words, lengths, order)
    distinct, _ = distinct_ngrams(grams)
    elsewhere = []  # per order and last word: occurrences in other documents; 0 where the text is too short
    for hashes, last in grams:
        # A stable sort brings equal n-grams together, and those of one text side by side.
        by_gram = np.argsort(hashes, kind="stable")
        hashes, last = hashes[by_gram], last[by_gram]
        runs = np.flatnonzero((np.diff(hashes, prepend=hashes[:1]) != 0) | (np.diff(owner[last], prepend=-1) != 0))
        own = np.diff(runs, append=len(hashes))
        count = np.zeros(len(words))
        count[last] = totals[np.searchsorted(distinct, hashes)] - own.repeat(own)
        elsewhere.append(count)
    others = np.maximum(corpus_words - lengths, 1)[owner]
    score = np.log10(np.maximum(elsewhere[0], _UNSEEN) / others)
    for n in range(1, order):
        context = np.concatenate([[0], elsewhere[n - 1][:-1]])
        seen = elsewhere[n] > 0
        longer = np.log10(np.where(seen, elsewhere[n], 1) / np.where(seen, np.maximum(context, 1), 1))
        # The first words of a text have no longer n-gram to back off from.
        has_context = np.zeros(len(words), dtype=bool)
        has_context[grams[n][1]] = True
        score = np.where(seen, longer, score + np.where(has_context, np.log10(backoff), 0))
    return np.bincount(owner, weights=score, minlength=len(lengths))


def backoff_scores(
    docs: DataFrame, key: str = "doc_id", text_col: str = "text", order: int = ORDER, backoff: float = BACKOFF, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (sum of log10 scores) and ``mean_log_score`` per word of each text."""
    texts = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()

    def block_of(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, words, lengths = zip(*parts)
        known, numbers, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which pack well.
        by_frequency = np.argsort(-times, kind="stable")
        known, numbers = known[by_frequency], np.argsort(by_frequency)[numbers]
        keys = pa.concat_arrays(keys)
        columns = {
            "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            "lengths": pa.array([pack(np.concatenate(lengths))], pa.binary()),
            "known": pa.array([pack(known)], pa.binary()),
            "numbers": pa.array([pack(numbers)], pa.binary()),
            "n_words": pa.array([len(numbers)], pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, lengths = word_hashes([t or "" for t in part.column("text").to_pylist()])
                parts.append((part.column("key"), words, lengths))
                size += len(words)
                if size >= block_words:
                    yield block_of(parts)
                    parts, size = [], 0
        if parts:
            yield block_of(parts)

    gathered = texts.mapInArrow(gather, f"keys array<{key_type}>, lengths binary, known binary, numbers binary, n_words long")
    blocks = materialize(gathered.withColumn("block", F.monotonically_increasing_id()))
    corpus_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    tables = max(-(-corpus_words // block_words), 1)
    cuts = np.array([(i << HASH_BITS) // tables for i in range(1, tables)], dtype=np.uint64)

    def words_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        known, numbers, lengths = (unpack(block.column(c)[0].as_py()) for c in ("known", "numbers", "lengths"))
        return known[numbers.astype(np.int64)], lengths.astype(np.int64)

    def ask(block: pa.Table) -> pa.Table:
        grams, counts = distinct_ngrams(ngrams(*words_of(block), order))
        ends = [0, *np.searchsorted(grams, cuts).tolist(), len(grams)]
        rows = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return pa.table(
            {
                "part": pa.array([i for i, _, _ in rows], pa.int32()),
                "block": pa.array([block.column("block")[0].as_py()] * len(rows), pa.int64()),
                # Sorted hashes lie close together, so their differences are smaller numbers.
                "grams": pa.array([pack(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for _, a, b in rows], pa.binary()),
            }
        )

    def total(asked: pd.DataFrame) -> pd.DataFrame:
        grams = [np.cumsum(unpack(g), dtype=np.uint64) for g in asked["grams"]]
        _, number = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(number, weights=np.concatenate([unpack(c) for c in asked["counts"]])).astype(np.uint64)[number]
        ends = np.cumsum([len(g) for g in grams])
        return pd.DataFrame({"part": asked["part"], "block": asked["block"], "totals": [pack(t) for t in np.split(totals, ends[:-1])]})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = words_of(block)
        parts = sorted(zip(answers.column("part").to_pylist(), answers.column("totals").to_pylist()))
        totals = np.concatenate([np.zeros(0), *[unpack(t) for _, t in parts]])
        sums = score_texts(words, lengths, totals, corpus_words, order, backoff)
        return pa.table({"key": block.column("keys").combine_chunks().flatten(), "n_words": lengths, "log_score": pa.array(sums, mask=lengths == 0)})

    asked = blocks.groupBy("block").applyInArrow(ask, "part int, block long, grams binary, counts binary")
    answers = asked.groupBy("part").applyInPandas(total, "part int, block long, totals binary")
    schema = f"key {key_type}, n_words long, log_score double"
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.select(F.col("key").alias(key), "n_words", "log_score", (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against all others."""
    return backoff_scores(documents(spark, data_dir))
