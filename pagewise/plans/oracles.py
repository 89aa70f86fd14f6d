"""Reference SQL of the queries, for checking them with DuckDB.

Each ``sql/<query>.sql`` file states what one query returns over the corpus
tables, registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_sql()
