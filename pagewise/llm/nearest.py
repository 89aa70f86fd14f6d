"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt over shards of bounded size.  A task builds one shard's tree:
median splits along the widest dimension, with a tight bounding box per node.
Queries stream past it.  Each visits the node whose box allows the largest score
next, and stops once no box can reach the score of its k-th best vector so far.
That score travels: a query first visits one shard, and takes the k-th score found
there to all the others.

Components are scaled and rounded down to whole numbers, so scores are exact and do
not depend on the order of a sum.  Vectors that are null, or hold a null or a
non-finite number, take no part, nor do rows without an id.  Only vectors of equal
length are compared.  Repeated rows are each asked and each found; rows with the
id of the query are not its results.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.session import materialize
from pagewise.sources.tables import read_table

SCALE = 1024
RESULTS = 10
ASKED_EVERY = 100
LEAF_VECTORS = 256
SHARD_NUMBERS = 4_000_000
LEAST_SHARDS = 32
_NONE = np.iinfo(np.int64).min
_EXACT = float(2**53)


# Tree -------------------------------------------------------------------------


@dataclass
class Tree:
    """``points`` and ``ids`` in the order of the leaves; per node its box, its rows and its children, if any."""

    points: np.ndarray
    ids: np.ndarray
    low: list[np.ndarray] = field(default_factory=list)
    high: list[np.ndarray] = field(default_factory=list)
    rows: list[slice] = field(default_factory=list)
    children: list[tuple[int, ...]] = field(default_factory=list)

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, leaf: int = LEAF_VECTORS) -> "Tree":
        order = np.arange(len(points))
        tree = cls(points, ids)
        waiting = [(slice(0, len(points)), None)]
        while waiting:
            rows, parent = waiting.pop()
            inside = points[order[rows]]
            node = len(tree.rows)
            tree.low.append(inside.min(axis=0))
            tree.high.append(inside.max(axis=0))
            tree.rows.append(rows)
            tree.children.append(())
            if parent is not None:
                tree.children[parent] += (node,)
            if len(inside) > leaf:
                widest = (tree.high[node].astype(float) - tree.low[node]).argmax() if points.shape[1] else 0
                half = len(inside) // 2
                split = np.argpartition(inside[:, widest], half) if points.shape[1] else np.arange(len(inside))
                order[rows] = order[rows][split]
                waiting += [(slice(rows.start, rows.start + half), node), (slice(rows.start + half, rows.stop), node)]
        tree.points, tree.ids = points[order], ids[order]
        return tree


def _best_rows(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best results of each query, ties by smaller id."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    return order[rank < k]


def search(tree: Tree, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of up to ``k`` best points per query; ``floor`` are scores that ``k`` points elsewhere reach."""
    reach = np.abs(queries, dtype=float).max(initial=0) * max(np.abs(b, dtype=float).max(initial=0) for b in (tree.low[0], tree.high[0]))
    exact = reach * queries.shape[1] < _EXACT
    # Products of doubles are fast and, up to this size, exact.  Beyond, whole numbers are, but bounds may overflow.
    kind = np.float64 if exact else np.int64
    asked, points = queries.astype(kind), tree.points.astype(kind)
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    best = np.repeat(floor[:, None], k, axis=1)
    bounds = np.full((len(queries), len(tree.rows)), -np.inf)
    bounds[:, 0] = np.inf
    found = []
    while True:
        node = bounds.argmax(axis=1)
        bound = bounds[np.arange(len(queries)), node]
        going = np.flatnonzero((bound > -np.inf) & (bound >= best.min(axis=1)))
        if not len(going):
            break
        for at in np.unique(node[going]):
            some = going[node[going] == at]
            bounds[some, at] = -np.inf
            for child in tree.children[at]:
                bounds[some, child] = up[some] @ tree.high[child] + down[some] @ tree.low[child] if exact else np.inf
            if not tree.children[at]:
                rows = tree.rows[at]
                score = (asked[some] @ points[rows].T).astype(np.int64)
                score[own[some][:, None] == tree.ids[rows]] = _NONE
                best[some] = np.partition(np.concatenate([best[some], score], axis=1), -k, axis=1)[:, -k:]
                q, p = np.nonzero((score >= best[some].min(axis=1)[:, None]) & (score > _NONE))
                part = (some[q], tree.ids[rows][p], score[q, p])
                keep = _best_rows(part[0], part[2], part[1], k)
                found.append(tuple(column[keep] for column in part))
    query, ids, score = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3))
    keep = _best_rows(query, score, ids, k)
    return query[keep], ids[keep], score[keep]


# Shards -------------------------------------------------------------------------


def scaled_vectors(rows: DataFrame, key: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` of the usable rows, each component as the floor of ``scale`` times its value."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), whole.alias("vector"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_shards(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``number, id, score`` of the best members for each query in each shard that it names."""
    placed = ["length", "shard"]
    both = members.select(*placed, F.lit(False).alias("asks"), F.lit(0).cast("long").alias("number"), "id", "vector", F.lit(_NONE).alias("floor"))
    both = both.unionByName(queries.select(*placed, F.lit(True).alias("asks"), "number", "id", "vector", "floor"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, points, ids, tree = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (*placed, "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, shard, asks = batch.slice(start, end - start), tuple(keys[start, :2]), keys[start, 2]
                vectors, own = _matrix(part.column("vector")), part.column("id").to_numpy()
                if shard != current:
                    current, points, ids, tree = shard, [], [], None
                if not asks:
                    points.append(vectors)
                    ids.append(own)
                elif points:
                    tree = tree or Tree.build(np.concatenate(points), np.concatenate(ids))
                    query, found, score = search(tree, vectors, own, part.column("floor").to_numpy(), k)
                    number = part.column("number").to_numpy()[query]
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (number, found, score)], names=["number", "id", "score"])

    ordered = both.repartition(*placed).sortWithinPartitions(*placed, "asks")
    return ordered.mapInArrow(run, "number long, id long, score long")


def largest_products(members: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` members (all, if fewer) with the largest products for each query.

    Both tables have ``id`` and ``vector``, an array of whole numbers.  The
    number of shards grows with the members, and every query visits each.
    """
    numbers = members.agg(F.sum(F.size("vector"))).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-numbers // SHARD_NUMBERS))
    length = F.size("vector").alias("length")
    dealt = members.select("id", "vector", length, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    # Stored, so that a query keeps its number.
    asked = materialize(queries.select("id", "vector", length, F.monotonically_increasing_id().alias("number")))
    first = F.pmod(F.xxhash64("number"), F.lit(shards)).cast("int")
    near = materialize(_search_shards(dealt, asked.select("*", first.alias("shard"), F.lit(_NONE).alias("floor")), k))
    floors = near.groupBy("number").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != first))
    asking = asked.join(floors, "number", "left").withColumn("floor", F.coalesce("floor", F.lit(_NONE)))
    found = near.unionByName(_search_shards(dealt, asking.select("*", others.alias("shard")), k))
    best = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("number", F.col("id").alias("query_id")), "number").select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors with the largest products for every hundredth embedding."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = largest_products(vectors, vectors.where(F.col("id") % ASKED_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
