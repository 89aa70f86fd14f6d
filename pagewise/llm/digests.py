"""Fingerprints of texts from their least probable byte windows.

Every window of bytes has an entropy, and the corpus tells how often each entropy
occurs.  In every stretch of neighbouring windows the one with the rarest entropy
is a feature of the text.  Features go into a chain of Bloom filters, a new one
whenever the last is full; that chain is the fingerprint.  Two fingerprints are as
alike as the bits that their best matching filters share, beyond what chance gives.

Equal texts have equal fingerprints.  Null and empty texts have an empty one,
which is like another empty one (1) and unlike all others (0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import documents, slices

WINDOW_BYTES = 16
STRETCH = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
_SHARES = 4  # levels per bit of a window's entropy times its length
_LEAST_ENTROPY = 1.0
# Small enough for the processor's cache.
_BYTES_AT_ONCE = 400_000

_COUNTS = np.arange(1, WINDOW_BYTES + 1)
_WEIGHT = np.concatenate([[0], np.round(_COUNTS * np.log2(_COUNTS) * _SHARES)]).astype(np.int32)
_LEVELS = int(_WEIGHT[-1]) + 1


# Features ---------------------------------------------------------------------


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with zeros after each, where each starts, and at which positions windows start.

    Windows lie within a text; one that is shorter than a window has one that runs on into the zeros.
    """
    gap = bytes(WINDOW_BYTES + STRETCH)
    data = np.frombuffer(gap.join([*texts, b""]), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]])
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + np.maximum(lengths - WINDOW_BYTES + 1, np.minimum(lengths, 1)), -1)
    return data, starts, np.cumsum(edge[:-1]).astype(bool)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of the window that starts at each byte: the higher, the less entropy.

    A window gains or loses a term when a byte enters or leaves it, so running
    sums of whole numbers give all levels at once.
    """
    ahead, behind = np.ones(len(data), dtype=np.uint8), np.ones(len(data), dtype=np.uint8)
    for lag in range(1, WINDOW_BYTES):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    term = np.diff(_WEIGHT, prepend=0)
    change = term[behind]
    change[WINDOW_BYTES:] -= term[ahead[:-WINDOW_BYTES]]
    # The first full window ends WINDOW_BYTES - 1 bytes on; the last ones run out of the data, in a gap.
    level = np.cumsum(change, dtype=np.int64)[WINDOW_BYTES - 1 :]
    return np.concatenate([level, np.zeros(WINDOW_BYTES - 1, dtype=np.int64)])


def _features(texts: list[bytes], rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct features of all texts in order, and the text that each belongs to."""
    data, starts, inside = _joined(texts)
    best = np.where(inside, rank[entropy_levels(data)], len(rank)).astype(np.int64) << 32 | np.arange(len(data))
    reach = 1
    while reach < STRETCH:
        best[:-reach] = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    chosen = best[inside] & 0xFFFFFFFF
    chosen = chosen[np.diff(chosen, prepend=-1) > 0]
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)[chosen].copy().view("<u8")
    hashes = np.zeros(len(chosen), dtype=np.uint64)
    for column in words.T:
        hashes = (hashes ^ column) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    owner = np.searchsorted(starts, chosen, side="right") - 1
    new = ~pd.Series(hashes + owner.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)).duplicated().to_numpy()
    return hashes[new], owner[new]


def fingerprints(texts: list[str], rank: np.ndarray) -> list[np.ndarray]:
    """Filters of each text, a row of 64-bit words per filter."""
    out: list[np.ndarray] = []
    for part in _parts([t.encode("utf-8", "surrogatepass") for t in texts]):
        hashes, owner = _features(part, rank)
        counts = np.bincount(owner, minlength=len(part))
        filters = -(-counts // FILTER_FEATURES)
        first_filter = np.cumsum(filters) - filters
        number = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        row = first_filter[owner] + number // FILTER_FEATURES
        bits = np.zeros((int(filters.sum()), FILTER_BITS), dtype=bool)
        for i in range(BITS_PER_FEATURE):
            bits[row, (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
        packed = np.packbits(bits, axis=1).view("<u8")
        out += [packed[a : a + n] for a, n in zip(first_filter, filters)]
    return out


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= _BYTES_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean, over the filters of the shorter chain, of the best normalised bit overlap with the other chain."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for one in a:
        ones = int(np.bitwise_count(one).sum(dtype=np.int64))
        chance = ones * ones_b / FILTER_BITS
        shared = np.bitwise_count(one & b).sum(axis=1, dtype=np.int64)
        most = np.minimum(ones, ones_b)
        total += max(float(((shared - chance) / (most - chance)).max()), 0.0)
    return min(total / len(a), 1.0)


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


# Tables -----------------------------------------------------------------------


def rank_by_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level by how often it occurs in all texts, rarest first; almost constant windows come last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LEVELS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for texts in _parts([(t or "").encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()]):
                    data, _, inside = _joined(texts)
                    total += np.bincount(entropy_levels(data)[inside], minlength=_LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_LEVELS)), pa.array(total)], names=["level", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "level long, n long")
    found = counts.groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(_LEVELS, dtype=np.int64)
    total[found["level"]] = found["n"]
    rank = np.empty(_LEVELS, dtype=np.int64)
    rank[np.argsort(total, kind="stable")] = np.arange(_LEVELS)
    entropy = np.log2(WINDOW_BYTES) - np.arange(_LEVELS) / _SHARES / WINDOW_BYTES
    return np.where(entropy < _LEAST_ENTROPY, _LEVELS, rank)


def _with_followers(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """``key, text, guest`` in descending order of ``key`` per partition, each followed by the guest that comes next.

    Texts are shuffled once.  The first row of each range of keys is also sent, as
    a guest, to the range before it; that of the first range to the last.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(key, F.col(text_col).alias("text"), F.coalesce(F.col(key), lowest).alias("order"))
    rows = rows.withColumn("place", F.col("order").cast("double"))
    cuts = rows.approxQuantile("place", [i / n for i in range(1, n)], 0.25 / n) if n > 1 else []
    cuts = sorted(set(cuts)) or [0.0]
    ranges = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="place", outputCol="range")
    rows = ranges.transform(rows).withColumn("range", F.col("range").cast("int"))
    firsts = rows.groupBy("range").agg(F.max("order").alias("order")).orderBy(F.desc("range")).collect()
    hosts = [(r["order"], host["range"]) for host, r in zip(firsts, firsts[1:] + firsts[:1])]
    # One row per range of keys, so it may be sent to every task.
    hosts = F.broadcast(spark.createDataFrame(hosts, "order long, host int"))
    seats = F.array_compact(
        F.array(
            F.struct("range", F.lit(False).alias("guest")),
            F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))),
        )
    )
    seated = rows.join(hosts, "order", "left").select(key, "text", "order", F.explode(seats).alias("seat"))
    return (
        seated.select(key, "text", "order", "seat.*")
        .repartitionById(len(cuts) + 1, F.col("range"))
        .sortWithinPartitions("guest", F.desc("order"), "text")
        .select(key, "text", "guest")
    )


def compare_with_edits(docs: DataFrame, rank: np.ndarray, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each text and of an edited copy, and how alike the text is to that copy and to the next text.

    In the copy, the second half is replaced by the beginning of the next text in
    descending order of the numeric ``key``; the first text follows the last.
    Rows with equal keys are ordered by text, rows without a key come last.
    """
    ordered = _with_followers(docs, key, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(rank)
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = f"`{key}` {ordered.schema[0].dataType.simpleString()}, n_chars long, edited_sha256 string, "
    schema += "fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for its follower: key, text, filters
        for batch in batches:
            for part in slices(batch, "text"):
                keys, texts, guests = part.column(key), [t or "" for t in part.column("text").to_pylist()], part.column("guest").to_pylist()
                # Rows with equal keys may all be guests; only the first follows.
                used = min(guests.index(True) + 1 if True in guests else len(texts), len(texts))
                if last is None and guests[0]:
                    continue
                filters = fingerprints(texts[:used], shared.value)
                rows = [*([last] if last else []), *zip(keys.to_pylist(), texts[:used], filters)]
                edits = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for (_, text, _), (_, after, _) in zip(rows, rows[1:])]
                values = [
                    (k, len(text), hashlib.sha256(edit.encode("utf-8", "surrogatepass")).hexdigest(), as_text(own), as_text(other), likeness(own, other), likeness(own, after))
                    for (k, text, own), (_, _, after), edit, other in zip(rows, rows[1:], edits, fingerprints(edits, shared.value))
                ]
                if values:
                    columns = list(zip(*values))
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], keys.type), *map(pa.array, columns[1:])], names=[key, *names])
                last = None if guests[used - 1] else rows[-1]

    return ordered.mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, compared."""
    docs = documents(spark, data_dir)
    return compare_with_edits(docs, rank_by_rarity(docs))
