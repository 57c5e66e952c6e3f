"""Relational algebra over typed DataFrames: selection, projection, joins and set operations.

Columns may be named or given by 0-based ordinal; an unknown column is a ``ValueError``. Rows
compare as whole tuples of parsed values, NULLs and NaNs follow Spark (NaN equals NaN, NULLs are
equal in set operations). Joins never match NULL or NaN keys.

Set operations are planned by Catalyst as aggregations and semi/anti joins keyed on the whole
row; their partial aggregation keeps a row repeated very often cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def resolve_column(df: DataFrame, column) -> str:
    """Column name for a name or a 0-based ordinal; ``ValueError`` if there is no such column."""
    cols = df.columns
    if isinstance(column, int) or (isinstance(column, str) and column.isdigit()
                                   and column not in cols):
        idx = int(column)
        if not 0 <= idx < len(cols):
            raise ValueError(f"no column at position {idx}; columns are {cols}")
        return cols[idx]
    if column not in cols:
        raise ValueError(f"unknown column {column!r}; columns are {cols}")
    return column


def select_equal(df: DataFrame, column, value, key_columns: tuple = ()) -> DataFrame:
    """Rows whose ``column`` equals ``value`` cast to that column's type (case-sensitive).

    ``key_columns`` (such as ``line_id``) are resolved against the data columns only when they
    are not themselves named by ``column``.
    """
    data = df.drop(*key_columns) if key_columns else df
    name = resolve_column(data, column)
    dtype = df.schema[name].dataType
    literal = F.lit(value).cast(dtype)
    return df.filter(F.col(name) == literal)


def project(df: DataFrame, columns) -> DataFrame:
    """The given columns of every row; duplicates stay."""
    cols = [columns] if isinstance(columns, (str, int)) else list(columns)
    return df.select(*[resolve_column(df, c) for c in cols])


def project_distinct(df: DataFrame, columns) -> DataFrame:
    """Distinct combinations of the given columns."""
    return project(df, columns).distinct()


def project_except(df: DataFrame, column) -> DataFrame:
    """All columns but one, in their original order."""
    return df.drop(resolve_column(df, column))


def _not_nan(c):
    return ~F.isnan(c)


def equi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner many-to-many join on one column of each side.

    Output columns: left non-key columns, the key, right non-key columns; a name present on both
    sides gets ``_left`` / ``_right``. NULL and NaN keys never match. A key value that holds a
    large share of both sides is split by adaptive skew-join handling.
    """
    key = resolve_column(left, on)
    resolve_column(right, key)
    lrest = [c for c in left.columns if c != key]
    rrest = [c for c in right.columns if c != key]
    clash = set(lrest) & set(rrest)
    lname = {c: (f"{c}_left" if c in clash else c) for c in lrest}
    rname = {c: (f"{c}_right" if c in clash else c) for c in rrest}
    l2 = left.select(*[F.col(c).alias(f"__l_{c}") for c in lrest], F.col(key).alias("__key"))
    r2 = right.select(*[F.col(c).alias(f"__r_{c}") for c in rrest], F.col(key).alias("__rkey"))
    if isinstance(left.schema[key].dataType, (DoubleType, FloatType)):
        l2 = l2.filter(_not_nan("__key"))
        r2 = r2.filter(_not_nan("__rkey"))
    joined = l2.join(r2, l2["__key"] == r2["__rkey"], "inner")
    return joined.select(*[F.col(f"__l_{c}").alias(lname[c]) for c in lrest],
                         F.col("__key").alias(key),
                         *[F.col(f"__r_{c}").alias(rname[c]) for c in rrest])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return left.intersect(right)


def rows_occurring(df: DataFrame, times: int = 2) -> DataFrame:
    """Distinct rows that occur exactly ``times`` times in ``df``."""
    cols = df.columns
    return (df.groupBy(*cols).agg(F.count("*").alias("__n"))
            .filter(F.col("__n") == times).select(*cols))


def difference(left: DataFrame, *others: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` found in none of ``others`` (set difference, not ``exceptAll``)."""
    if not others:
        return left.distinct()
    return left.subtract(union_all(*others))
