"""Connected components of a table of links, by alternating star contractions.

Each round points every node at the smallest node it knows and keeps only the
links that this leaves, until no link changes.  Links stay in tables on the
shared folder; only two totals per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import materialize


def _point_at_smallest(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One contraction of ``a > b`` links: from all neighbours of a node to those above it, or from those below."""
    if towards_larger:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links
    smallest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = ends.join(smallest, "a")
    if towards_larger:
        found = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        found = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b"))
        )
    return found.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node, for nodes that reach a smaller one.

    ``links`` has two bigint columns ``a`` and ``b`` in any order, with
    repeats; rows with a null, and nodes linked to themselves, say nothing.
    Roots themselves and nodes without links are not returned.
    """
    current = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        # Every link points from a node to a smaller one; once each points at its root, both totals stand still.
        total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state or not total[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = total
        current = materialize(_point_at_smallest(_point_at_smallest(current, True), False))
