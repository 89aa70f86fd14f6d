"""Comparing the members of groups with the queries of the same groups, in blocks of bounded size.

Search indexes put rows into groups of very unequal size.  Members and queries
of a group are cut into chunks, and every pair of chunks becomes a block of its
own, so that no task ever holds more than one chunk of each, and a group that
holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import materialize

CHUNK_ROWS = 16_000
_SALTS = 64


def compare_in_blocks(
    rows: DataFrame,
    group: str,
    key: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """``compare(members, queries)`` of every block.

    ``rows`` holds members (``is_query`` false) and queries (true) of each
    ``group``; ``key`` spreads them over chunks of about ``chunk_rows``.  Each
    member meets each query of its group exactly once.
    """
    rows = materialize(rows)
    queries, members = F.count_if("is_query"), F.count_if(~F.col("is_query"))
    sizes = rows.groupBy(group).agg(
        F.ceil(members / chunk_rows).cast("int").alias("__members"), F.ceil(queries / chunk_rows).cast("int").alias("__queries")
    )
    # Every group meets its sizes in many parts, so that not even this join brings one together.
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("__salt")
    sizes = sizes.where("__members > 0 and __queries > 0").select("*", salts)
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(F.lit("salt"), F.col(key)), F.lit(_SALTS)).cast("int"))
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), F.col(key)), F.when(F.col("is_query"), F.col("__queries")).otherwise(F.col("__members")))
    others = F.sequence(F.lit(0), F.when(F.col("is_query"), F.col("__members")).otherwise(F.col("__queries")) - 1)
    dealt = (
        salted.join(sizes, [group, "__salt"])
        .select(*rows.columns, chunk.cast("int").alias("__own"), F.explode(others).alias("__other"))
        .withColumn("__m", F.when(F.col("is_query"), F.col("__other")).otherwise(F.col("__own")))
        .withColumn("__q", F.when(F.col("is_query"), F.col("__own")).otherwise(F.col("__other")))
        .drop("__own", "__other")
    )

    def run(block: pd.DataFrame) -> pd.DataFrame:
        query = block["is_query"].to_numpy(dtype=bool)
        return compare(block[~query], block[query])

    return dealt.groupBy(group, "__m", "__q").applyInPandas(run, schema)
