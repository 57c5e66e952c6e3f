"""Every query with a reference statement returns exactly what DuckDB computes from the same
tables: at the smallest scale and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from batchlens.plans.cli import jobs
from batchlens.plans.reference_sql import reference_sql
from compare import ORDERED, diff, duck

SQL = reference_sql()
JOBS = jobs()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.fixture(scope="module")
def duck_small(small_tables):
    return duck(small_tables)


@pytest.fixture(scope="module")
def duck_odd(odd_tables):
    return duck(odd_tables)


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables(spark, small_tables, duck_small, name):
    result = JOBS[name](spark, small_tables)
    assert diff(result, duck_small, SQL[name], ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables(spark, odd_tables, duck_odd, name):
    result = JOBS[name](spark, odd_tables)
    assert diff(result, duck_odd, SQL[name], ordered=name in ORDERED) is None
