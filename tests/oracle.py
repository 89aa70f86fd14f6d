"""Comparing a query's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("span_rows", "annotations", "layouts", "source_files", "span_outputs")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_df, sql: str, data_dir: str, show: int = 5) -> str:
    """Empty when the query's rows equal the SQL's rows as multisets, else a short report."""
    cols, expected = duckdb_rows(sql, data_dir)
    actual = spark_df.select(*cols).collect()
    a, e = normalise(actual), normalise(expected)
    if len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)):
        return ""
    sa, se = set(map(repr, a)), set(map(repr, e))
    only_a = [x for x in a if repr(x) not in se][:show]
    only_e = [x for x in e if repr(x) not in sa][:show]
    return f"rows spark={len(a)} sql={len(e)}\nonly in spark: {only_a}\nonly in sql: {only_e}"
