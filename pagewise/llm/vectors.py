"""Near-duplicate embeddings by product quantisation.

Unit vectors are indexed in coarse inverted lists; a member is stored with a code
per subspace for its difference from the list's centre, and with the error that
these codes leave.  A query probes every list that can hold a vector close enough:
one on the far side of the plane between two centres is out of reach.  In a list,
distances come from tables of the query's distances to all codes.  Members that
may be close, given their error, are compared by exact cosine.  So the fit, which
uses a bounded sample, affects speed but never the result.

Only vectors with the same label and length are compared.  Vectors that are
null, empty or zero, or hold a null or non-finite number, and those without a
label, link with nothing.  Equal vectors are searched once and counted as often
as they occur.  Repeated rows each get a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import bounded_sample
from pagewise.llm.blocks import compare_in_blocks
from pagewise.llm.components import connected_components
from pagewise.session import materialize
from pagewise.sources.tables import read_table

MIN_COSINE = 0.98
MAX_SAMPLE = 20_000
LIST_VECTORS = 4_000
MAX_LISTS = 256
SUBSPACES = 8
CODES = 256
_SEED = 7
_TOLERANCE = 1e-5
_PAIRS_AT_ONCE = 2_000_000


# Index ------------------------------------------------------------------------


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows of length one; finite and not zero."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def centres_of(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Means of ``k`` clusters, or fewer if there are fewer points."""
    rng = np.random.default_rng(_SEED)
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[found] = np.add.reduceat(points[order], starts, axis=0) / np.diff([*starts, len(points)])[:, None]
    return centres


@dataclass(frozen=True)
class Index:
    """``centres`` of the lists, and per subspace its columns and codebook."""

    centres: np.ndarray
    columns: tuple[np.ndarray, ...]
    codebooks: tuple[np.ndarray, ...]

    @property
    def length(self) -> int:
        return self.centres.shape[1]

    def encode(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each point, and how far it lies from what they stand for."""
        rest = points - self.centres[home]
        codes = np.empty((len(points), len(self.columns)), dtype=np.uint8)
        error = np.zeros(len(points))
        for s, (columns, book) in enumerate(zip(self.columns, self.codebooks)):
            distance = squared_distances(rest[:, columns], book)
            codes[:, s] = distance.argmin(axis=1)
            error += distance.min(axis=1)
        return codes, np.sqrt(error)

    def estimate(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to what each member of list ``number`` is stored as."""
        rest = queries - self.centres[number]
        total = np.zeros((len(queries), len(codes)), dtype=np.float32)
        for s, (columns, book) in enumerate(zip(self.columns, self.codebooks)):
            total += squared_distances(rest[:, columns], book).astype(np.float32)[:, codes[:, s]]
        return np.sqrt(total)

    def probes(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The list of each point, and which lists may hold another point within ``reach``."""
        distance = squared_distances(points, self.centres)
        home = distance.argmin(axis=1)
        between = np.sqrt(squared_distances(self.centres, self.centres))[home]
        to_plane = distance - distance.min(axis=1, keepdims=True)
        return home, to_plane <= 2 * between * reach + _TOLERANCE


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """Index for unit vectors like ``sample``."""
    centres = centres_of(sample, lists)
    rest = sample - centres[squared_distances(sample, centres).argmin(axis=1)]
    columns = tuple(c for c in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(c))
    return Index(centres, columns, tuple(centres_of(rest[:, c], CODES) for c in columns))


# Search -----------------------------------------------------------------------


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of 64-bit floats from their bytes; all of one length."""
    if not len(vectors):
        return np.zeros((0, 1))
    return np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)


def _linked(index: Index, number: int, members: pd.DataFrame, queries: pd.DataFrame, min_cosine: float) -> Iterator[tuple]:
    """``(rows of queries, rows of members)`` with a cosine of at least ``min_cosine``, some queries at a time."""
    base, asked = _matrix(members["vector"]), _matrix(queries["vector"])
    reach = np.sqrt(2 - 2 * min_cosine)
    if number >= 0:
        codes = np.frombuffer(b"".join(members["codes"]), dtype=np.uint8).reshape(len(members), -1)
        limit = (members["error"].to_numpy() + reach + 1e-3).astype(np.float32)
    step = max(_PAIRS_AT_ONCE // max(len(members), 1), 1)
    for start in range(0, len(queries), step):
        part = asked[start : start + step]
        if number >= 0:
            q, m = np.nonzero(index.estimate(part, number, codes) <= limit)
        else:
            q, m = np.nonzero(np.ones((len(part), len(base)), dtype=bool))
        for at in range(0, len(q), _PAIRS_AT_ONCE // 8):
            i, j = q[at : at + _PAIRS_AT_ONCE // 8], m[at : at + _PAIRS_AT_ONCE // 8]
            close = np.einsum("ij,ij->i", part[i], base[j]) >= min_cosine
            yield i[close] + start, j[close]


def _search_block(index: Index, members: pd.DataFrame, queries: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each point ``a`` of a block the copies it links to, and links ``a, b`` that join the same points as all links do."""
    number = int(members["list"].iloc[0])
    at_home = queries["home"].to_numpy() == number
    nodes = np.concatenate([members["node"].to_numpy(), queries["node"].to_numpy()])
    points, place = np.unique(nodes, return_inverse=True)
    base, asked = place[: len(members)], place[len(members) :]
    copies = np.zeros(len(points), dtype=np.int64)
    copies[base] = members["n"]
    copies[asked] = queries["n"]
    found = np.zeros(len(points), dtype=np.int64)
    root = np.arange(len(points))
    links = []
    for q, m in _linked(index, number, members, queries, min_cosine):
        a, b = asked[q], base[m]
        np.add.at(found, a, np.where(a != b, copies[b], 0))
        # Within a list each pair comes up from both sides; across lists only here.
        across = ~at_home[q]
        np.add.at(found, b[across], copies[a[across]])
        while (apart := root[a] != root[b]).any():
            # Hang each larger root on the smallest it meets, then let all points follow.
            a, b = a[apart], b[apart]
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            order = np.lexsort((low, high))
            high, low = high[order], low[order]
            first = np.concatenate([[True], high[1:] != high[:-1]])
            links += zip(high[first].tolist(), low[first].tolist())
            follow = np.arange(len(points))
            follow[high[first]] = low[first]
            while (follow[follow] != follow).any():
                follow = follow[follow]
            root = follow[root]
    some = np.flatnonzero(found)
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame(
        {
            "a": np.concatenate([points[some], points[pairs[:, 0]]]),
            "b": pd.array([None] * len(some) + points[pairs[:, 1]].tolist(), dtype="Int64"),
            "n_links": np.concatenate([found[some], np.zeros(len(pairs), dtype=np.int64)]),
        }
    )


def _usable(vector: Column, label: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """``key``, ``n_links`` to other vectors, ``component_id`` (smallest key reachable by links) and ``kept``.

    ``kept`` marks the vector that names its component.  The index is fitted on
    about ``max_sample`` vectors of the commonest length; vectors of any other
    length form one list per label.
    """
    spark = rows.sparkSession
    # Two hashes of 64 bits stand for a vector and its label.
    marks = [F.xxhash64(F.lit(salt), label_col, vector_col).alias(f"mark{salt}") for salt in (1, 2)]
    usable = _usable(F.col(vector_col), F.col(label_col))
    points = materialize(
        rows.where(usable)
        .select(key, F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), *marks)
        .groupBy("mark1", "mark2")
        .agg(F.min(key).alias("first"), F.count("*").alias("n"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    lengths = points.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    largest = points.groupBy("label").count().agg(F.max("count")).first()[0]
    common = points.where(F.size("vector") == lengths["length"])
    sample = np.stack(bounded_sample(common, "node", max_sample).select("vector").toPandas()["vector"])
    index = fit_index(unit_rows(sample), min(-(-largest // LIST_VECTORS), MAX_LISTS))
    shared = spark.sparkContext.broadcast(index)
    reach = float(np.sqrt(2 - 2 * min_cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for length, part in table.groupby(table["vector"].map(len)):
                unit = unit_rows(np.stack(part["vector"]).astype(np.float64))
                part = part.assign(vector=[v.tobytes() for v in unit], codes=b"", error=0.0, list=-1, home=-1, is_query=False)
                visits = [part, part.assign(is_query=True)]
                if length == shared.value.length:
                    home, near = shared.value.probes(unit, reach)
                    codes, error = shared.value.encode(unit, home)
                    part = part.assign(codes=[c.tobytes() for c in codes], error=error, list=home, home=home)
                    # Of two lists that can see each other, the one with the smaller number asks.
                    near &= np.arange(near.shape[1]) >= home[:, None]
                    who, where = np.nonzero(near)
                    visits = [part, part.iloc[who].assign(list=where, is_query=True, codes=b"")]
                for some in visits:
                    some = some.assign(group=some["label"] + f":{length}:" + some["list"].astype(str))
                    yield pa.RecordBatch.from_pandas(some[columns], schema=arrow, preserve_index=False)

    columns = ["group", "list", "home", "is_query", "node", "n", "vector", "codes", "error"]
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.float64()]
    arrow = pa.schema(list(zip(columns, kinds)))
    schema = "group string, list int, home int, is_query boolean, node long, n long, vector binary, codes binary, error double"
    placed = points.select("node", "n", "label", "vector").mapInArrow(place, schema)
    found = materialize(
        compare_in_blocks(
            placed, "group", "node", lambda m, q: _search_block(shared.value, m, q, min_cosine), "a long, b long, n_links long"
        )
    )
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    named = (
        points.select("node", "mark1", "mark2", "first", "n")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(names, "root").select(
        "mark1", "mark2", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    marked = rows.select(key, *[F.when(usable, m).alias(f"mark{i}") for i, m in enumerate(marks, 1)])
    component = F.coalesce("component_id", key)
    return marked.join(named, ["mark1", "mark2"], "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col(key)).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
