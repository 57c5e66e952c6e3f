"""Sparse integer products against a plain-Python product, including 64-bit results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.operators import svd
from batchlens.operators.column_similarity import column_similarity
from batchlens.operators.matrix import cheapest_order, matrix_product, multiply, multiply_chain

CELLS = "i long, j long, value long"

# Made-up operands: a dense row, zeros and negatives, values whose products exceed 32 bits.
M = [(1, 1, 3), (1, 2, -2), (1, 3, 0), (2, 3, 70000), (3, 1, 5), (3, 2, 5), (3, 3, 5)]
N = [(1, 1, 2), (2, 1, 3), (3, 2, 90000), (2, 2, 0), (1, 2, 4)]


def python_product(m, n):
    out = defaultdict(int)
    for i, j, a in m:
        for jj, k, b in n:
            if j == jj:
                out[(i, k)] += a * b
    return dict(out)


@pytest.fixture(scope="module")
def operands(spark):
    return spark.createDataFrame(M, CELLS), spark.createDataFrame(N, CELLS)


@pytest.mark.parametrize("broadcast_cells", [0, 1000])
def test_product_terms(operands, broadcast_cells):
    m, n = operands
    got = {(r.i, r.j): r.value for r in multiply(m, n, broadcast_cells).collect()}
    assert got == python_product(M, N)


def test_nonzero_and_touched(operands):
    m, n = operands
    want = python_product(M, N)
    nonzero = {(r.i, r.j): r.value for r in matrix_product(m, n, (4, 3), (3, 2), "omit").collect()}
    assert nonzero == {k: v for k, v in want.items() if v != 0}
    touched = {(r.i, r.j): r.value
               for r in matrix_product(m, n, (4, 3), (3, 2), "touched").collect()}
    rows = {i for i, _, _ in M}
    cols = {k for _, k, _ in N}
    expect = {(i, k): want.get((i, k), 0) for i in range(1, 5) for k in range(1, 3)
              if i in rows or k in cols}
    assert touched == expect


def test_rows_without_cells_are_spread_over_tasks(operands):
    m, n = operands
    product = matrix_product(m, n, (400_000, 3), (3, 2), "touched")
    assert product.count() == 800_000
    plan = product._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in plan  # zeros of such rows need not meet the sums
    tasks = product.filter("i > 3").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(t["count"] for t in tasks) < 800_000 * 0.6


def test_shapes_must_agree(operands):
    m, n = operands
    with pytest.raises(ValueError):
        matrix_product(m, n, (4, 3), (4, 2))


def test_terms_beyond_64_bits_that_cancel(spark):
    # Each product term exceeds 64 bits, but the two cancel, leaving only the third term (5).
    big = 4_000_000_000_000
    m = spark.createDataFrame([(1, 1, big), (1, 2, -big), (1, 3, 5)], CELLS)
    n = spark.createDataFrame([(1, 1, big), (2, 1, big), (3, 1, 1)], CELLS)
    assert [tuple(r) for r in multiply(m, n).collect()] == [(1, 1, 5)]


def test_result_beyond_64_bits_is_an_error(spark):
    big = 4_000_000_000_000
    m = spark.createDataFrame([(1, 1, big)], CELLS)
    n = spark.createDataFrame([(1, 1, big)], CELLS)
    with pytest.raises(Exception, match="(?i)overflow|out of range|cannot be represented"):
        multiply(m, n).collect()


def test_order_of_a_chain():
    assert cheapest_order([(10, 1000), (1000, 5), (5, 50)]) == ((0, 1), 2)
    assert cheapest_order([(10, 1000), (1000, 5), (5, 5000), (5000, 2)]) == (0, (1, (2, 3)))


def test_chain_beyond_64_bits(spark):
    big = 2 ** 40
    operands = [[(1, 1, big), (1, 2, 1), (3, 2, -big)], [(1, 1, big), (2, 2, 7), (2, 1, 1)], [(1, 2, big), (2, 1, 3)]]
    expected = python_product(python_list(python_product(*operands[:2])), operands[2])
    assert max(expected.values()) > 2 ** 100
    frames = [spark.createDataFrame(cells, CELLS) for cells in operands]
    found = multiply_chain(frames, [(3, 2), (2, 2), (2, 2)])
    assert found.columns == ["i", "j", "value"]
    assert {(r.i, r.j): int(r.value) for r in found.collect()} == {c: v for c, v in expected.items() if v}
    with pytest.raises(ValueError, match="inner sizes"):
        multiply_chain(frames, [(3, 2), (3, 2), (2, 2)])


def python_list(cells: dict) -> list:
    return [(i, j, v) for (i, j), v in cells.items()]


@pytest.mark.parametrize("block_columns", [2, 256])
def test_column_similarity(spark, block_columns):
    big = 2 ** 63 - 1
    rng = random.Random(3)
    cells = {(i, j): rng.randint(-9, 9) for i in range(1, 30) for j in range(1, 12) if rng.random() < 0.3}
    # Two columns whose products leave 38 digits on the way and come back, and two that cancel out.
    cells |= {(i, j): big for i in (40, 41, 42, 43) for j in (20, 21)} | {(42, 21): -big, (43, 21): -big, (44, 20): 2, (44, 21): 3}
    cells |= {(50, 1): 1, (50, 30): 2, (51, 1): 2, (51, 30): -1}
    rows = defaultdict(dict)
    for (i, j), value in cells.items():
        if value:
            rows[i][j] = value
    dots, squares = defaultdict(int), defaultdict(int)
    for row in rows.values():
        for a, b in combinations(sorted(row), 2):
            dots[a, b] += row[a] * row[b]
        for j, value in row.items():
            squares[j] += value * value
    found = column_similarity(spark.createDataFrame(python_list(cells), CELLS), block_columns).collect()
    assert {(r.column_a, r.column_b): int(r.dot) for r in found} == dots and len(found) == len(dots)
    assert dots[20, 21] == 6
    for r in found:
        assert r.cosine == pytest.approx(dots[r.column_a, r.column_b] / math.sqrt(squares[r.column_a] * squares[r.column_b]))


@pytest.mark.parametrize("height", [5, 90])
def test_strongest_directions(spark, monkeypatch, height):
    monkeypatch.setattr(svd, "TRIANGLES_A_TASK", 2)
    rng = np.random.default_rng(4)
    matrix = rng.integers(-5, 6, (height, 12)) * (rng.random((height, 12)) < 0.4)
    matrix[:, 3] = 0
    matrix[0] *= 10 ** 7
    cells = [(i + 1, j + 1, int(matrix[i, j])) for i, j in np.argwhere(matrix).tolist()]
    found = svd.strongest_directions(spark.createDataFrame(cells, CELLS), matrix.shape, 10).orderBy("position").collect()
    exact = np.linalg.svd(matrix.astype(float), compute_uv=False)[:10]
    directions = np.array([r.direction for r in found])
    assert len(found) == min(10, height) and directions.shape[1] == 12
    assert np.allclose([r.singular_value for r in found], exact, rtol=1e-5, atol=1e-13 * exact[0])
    assert np.allclose(directions @ directions.T, np.eye(len(found)), atol=1e-9)
    assert np.allclose(np.linalg.norm(matrix @ directions.T, axis=0), exact, rtol=1e-5, atol=1e-13 * exact[0])
