"""Result comparison between a Spark DataFrame and a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["text_lines", "stopword_lines", "wiki_dump_lines", "rank_snapshot_lines",
          "left_matrix_lines", "right_matrix_lines", "person_lines", "measure_lines"]

# Queries whose row order is part of the result.
ORDERED = {"pagerank_driver_job", "rank_viewer_job"}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def spark_rows(df, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False, digits: int = 9) -> str | None:
    """None when equal, else a short description of the first differences."""
    a = spark_rows(spark_df, digits)
    b = duck_rows(con, sql, digits)
    if ordered:
        if a == b:
            return None
        for k, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {k}: spark={x} duckdb={y}"
        return f"lengths differ: spark={len(a)} duckdb={len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return (f"spark={len(a)} rows, duckdb={len(b)} rows; only spark: {only_a}; "
            f"only duckdb: {only_b}")
