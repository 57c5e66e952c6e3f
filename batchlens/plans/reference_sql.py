"""Reference SQL for DuckDB, one ``sql/<query>.sql`` file per query beside the jobs.

Each statement reads the same input tables, registered as views under their table names, and
states independently what the query of that name returns; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every query with a reference statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
