"""Near-duplicate texts by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has 64 bits: each is set if it is set in more than half of the
hashes of the text's word shingles.  Equal fingerprints are one point.  A tree
of vantage points, fitted on a bounded sample, cuts all points by their Hamming
distance to a vantage point; a point whose distance lies within the search
radius of a cut is also sent across it as a query, so no pair is missed.  Each
leaf is searched in blocks, and links are merged into components.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows each get a row; rows without an id belong to a component but never
name it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import bounded_sample, documents, map_texts
from pagewise.llm.blocks import compare_in_blocks
from pagewise.llm.components import connected_components
from pagewise.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_SAMPLE = 65_536
LEAF_POINTS = 8_000
_MIN_SAMPLE_IN_LEAF = 32

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BITS_AT_ONCE = 1 << 20


# Fingerprints -----------------------------------------------------------------


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` lower-cased words, or of all words if there are fewer; none without words."""
    found = _WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not found:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1)[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), dtype=np.uint64, count=len(ends))


def fingerprint(hashes: np.ndarray) -> int:
    """Bits set in over half of ``hashes``, as a signed 64-bit integer."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BITS_AT_ONCE):
        part = hashes[start : start + _BITS_AT_ONCE]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def with_fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``keep`` with the bigint ``fingerprint`` of each whole text."""

    def make():
        return lambda texts: {"fingerprint": np.array([fingerprint(shingle_hashes(t, words)) for t in texts], dtype=np.int64)}

    return map_texts(docs, make, "fingerprint long", keep, text_col)


# Vantage-point tree -----------------------------------------------------------


@dataclass(frozen=True)
class Node:
    """Points within ``radius`` of ``vantage`` lie in ``near``, the others in ``far``; leaves are numbers."""

    vantage: np.uint64
    radius: int
    near: "Node | int"
    far: "Node | int"


def fit_tree(sample: np.ndarray, leaves: int) -> "Node | int":
    """Tree of about ``leaves`` leaves that cut ``sample`` (distinct, unsigned) evenly."""
    numbers = iter(range(len(sample) + 1))
    least = max(len(sample) / max(leaves, 1), _MIN_SAMPLE_IN_LEAF)

    def grow(points: np.ndarray) -> "Node | int":
        if len(points) < 2 * least:
            return next(numbers)
        # Of a few candidates, the vantage point with the widest spread of distances cuts best.
        distances = np.bitwise_count(points[:: max(len(points) // 8, 1), None] ^ points).astype(np.int64)
        best = int(distances.std(axis=1).argmax())
        distance = distances[best]
        radius = int(np.median(distance))
        if radius >= distance.max():
            radius -= 1
        inside = distance <= radius
        if not inside.any():
            return next(numbers)
        vantage = points[:: max(len(points) // 8, 1)][best]
        return Node(vantage, radius, grow(points[inside]), grow(points[~inside]))

    return grow(sample)


def visits(tree: "Node | int", points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """``(leaf, indices of points, whether they are queries)``.

    Each point is a member of one leaf and a query there.  Of two points that
    a node parts, only the far one crosses to the near side, as a query; from
    there it visits every leaf that the triangle inequality allows.
    """
    stack = [(tree, np.arange(len(points)), np.arange(0))]
    while stack:
        node, members, guests = stack.pop()
        if not len(members) and not len(guests):
            continue
        if not isinstance(node, Node):
            yield node, members, False
            yield node, np.concatenate([members, guests]), True
            continue
        own = np.bitwise_count(points[members] ^ node.vantage).astype(np.int64)
        other = np.bitwise_count(points[guests] ^ node.vantage).astype(np.int64)
        crossing = members[(own > node.radius) & (own - reach <= node.radius)]
        stack.append((node.near, members[own <= node.radius], np.concatenate([guests[other - reach <= node.radius], crossing])))
        stack.append((node.far, members[own > node.radius], guests[other + reach > node.radius]))


def spanning_links(members: np.ndarray, queries: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Links within ``reach`` bits that join the same points as all such links do, without closing circles.

    Arguments are unsigned; the links' ends are signed.
    """
    points, inverse = np.unique(np.concatenate([members, queries]), return_inverse=True)
    base, asked = inverse[: len(members)], inverse[len(members) :]
    root = np.arange(len(points))
    links = []
    for start in range(0, len(asked), 256):
        part = asked[start : start + 256]
        close = np.bitwise_count(points[part][:, None] ^ points[base]) <= reach
        for i in np.flatnonzero(close.sum(axis=1) > 0):
            mine = part[i]
            found = base[close[i]]
            for other in np.unique(root[found]):
                if other != root[mine]:
                    witness = found[root[found] == other][0]
                    links.append((mine, witness))
                    root[root == other] = root[mine]
    signed = points.view(np.int64)
    return [(int(signed[a]), int(signed[b])) for a, b in links]


def link_fingerprints(points: DataFrame, max_distance: int = MAX_DISTANCE, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``fingerprint`` values of ``points`` as all close pairs do.

    The tree is fitted on at most about ``max_sample`` points; beyond the
    leaves that these support, larger leaves are searched in more blocks.
    """
    n = points.count()
    sample = bounded_sample(points, "fingerprint", max_sample).toPandas()["fingerprint"].to_numpy(dtype=np.int64)
    tree = fit_tree(np.sort(sample).view(np.uint64), -(-n // LEAF_POINTS))
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column("fingerprint").to_numpy()
            for leaf, chosen, is_query in visits(shared.value, signed.view(np.uint64), max_distance):
                if len(chosen):
                    columns = [np.full(len(chosen), leaf, dtype=np.int32), signed[chosen], np.full(len(chosen), is_query)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["leaf", "fingerprint", "is_query"])

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        sides = [side["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64) for side in (members, queries)]
        return pd.DataFrame(spanning_links(*sides, max_distance), columns=["a", "b"], dtype="int64")

    placed = points.select("fingerprint").mapInArrow(place, "leaf int, fingerprint long, is_query boolean")
    return compare_in_blocks(placed, "leaf", "fingerprint", compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest key reachable by links."""
    marked = materialize(with_fingerprints(docs, [key], text_col, words))
    points = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = connected_components(link_fingerprints(points, max_distance))
    placed = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select(key, digits.alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir))
