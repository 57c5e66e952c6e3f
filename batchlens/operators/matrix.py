"""Exact sparse integer matrix product ``P = M x N``.

``P[i,k] = sum over j of M[i,j] * N[j,k]``; absent cells are 0. Products and sums are exact:
each product and the sum are 38-digit decimals (any product of two 64-bit integers fits), and
the sum is narrowed back to 64 bits at the end with ANSI overflow errors, so the result never
wraps and never fails merely because one term or a partial sum left the 64-bit range.

Plan: one equi-join on the inner index ``j`` and one aggregation on ``(i, k)``. The right operand
is broadcast when its number of cells is below a checked bound; otherwise both sides shuffle on
``j`` and adaptive execution splits a dense inner index.

``zeros="touched"`` also writes cell ``(i, k)`` as 0 when row ``i`` of M or column ``k`` of N has a
cell. Zeros of M's rows are added to the sums as terms, in tasks of about ``TASK_CELLS`` cells; a row
without cells has no terms, so its zeros need no sum. Their number can approach ``R * C``, so
``zeros="omit"`` is the form to use for very large, very sparse operands.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.exact import EXACT, exact_sum
from batchlens.functions.joins import bounded_broadcast
from batchlens.working_tables import WorkingTables

# Right operands with at most this many cells are broadcast to the join.
BROADCAST_CELLS = 4_000_000
# Zeros of the product that one task generates.
TASK_CELLS = 1_000_000


def _terms(m: DataFrame, n: DataFrame, broadcast_cells: int) -> DataFrame:
    """``i, j, product`` for every pair of cells that share the inner index."""
    left = m.select("i", F.col("j").alias("inner"), F.col("value").alias("a"))
    right = n.select(F.col("i").alias("inner"), "j", F.col("value").alias("b"))
    return left.join(bounded_broadcast(right, broadcast_cells), "inner").select(
        "i", "j", (F.col("a").cast(EXACT) * F.col("b").cast(EXACT)).alias("product"))


def multiply(m: DataFrame, n: DataFrame, broadcast_cells: int = BROADCAST_CELLS) -> DataFrame:
    """``i, j, value`` of ``M x N`` for cells with at least one product term."""
    return _cells(_terms(m, n, broadcast_cells))


def _cells(terms: DataFrame) -> DataFrame:
    return (terms.groupBy("i", "j").agg(F.sum("product").alias("s"))
            .select("i", "j", F.col("s").cast("long").alias("value")))


def _numbers(end: int, piece: int = 4096) -> Column:
    """The first number of each piece of ``1..end``."""
    return F.explode(F.sequence(F.lit(1).cast("long"), F.lit(end).cast("long"), F.lit(piece).cast("long")))


def _piece(start: str, end: int, piece: int = 4096) -> Column:
    return F.explode(F.sequence(F.col(start), F.least(F.col(start) + (piece - 1), F.lit(end).cast("long"))))


def row_cells(m: DataFrame, cols: int) -> DataFrame:
    """``i, j`` for every cell of a row in which M holds a cell.

    Indexes are generated in pieces, so no array is as long as the matrix is wide. Few rows already
    make many cells; the pieces are therefore dealt out by the cells that they make.
    """
    pieces = m.select("i").distinct().select("i", _numbers(cols).alias("start"))
    tasks = math.ceil(m.select("i").distinct().count() * cols / TASK_CELLS)
    return pieces.repartition(max(1, tasks), "i", "start").select("i", _piece("start", cols).alias("j"))


def column_cells(m: DataFrame, n: DataFrame, rows: int) -> DataFrame:
    """``i, j`` for every cell in a column of N that has cells and a row of M that has none."""
    idle = m.sparkSession.range(1, rows + 1).select(F.col("id").alias("i")).join(m.select("i").distinct(), "i", "left_anti")
    return idle.crossJoin(n.select("j").distinct())


def matrix_product(m: DataFrame, n: DataFrame, m_shape: tuple[int, int],
                   n_shape: tuple[int, int], zeros: str = "touched") -> DataFrame:
    """``i, j, value`` of ``M x N`` for valid cells ``i, j, value`` of each operand.

    ``zeros`` is ``"touched"`` (write touched zero cells) or ``"omit"`` (non-zero cells only). Both
    operands are read several times, so they should come from a saved table.
    """
    check_chain([m_shape, n_shape])
    if zeros == "omit":
        return multiply(m, n).filter(F.col("value") != 0)
    if zeros != "touched":
        raise ValueError("zeros must be 'touched' or 'omit'")
    terms = _terms(m, n, BROADCAST_CELLS)
    zero_terms = row_cells(m, n_shape[1]).withColumn("product", F.lit(0).cast(terms.schema["product"].dataType))
    return _cells(terms.unionByName(zero_terms)).unionByName(
        column_cells(m, n, m_shape[0]).withColumn("value", F.lit(0).cast("long")))


def check_chain(shapes: list[tuple[int, int]]) -> None:
    """Each matrix must have as many columns as the next has rows."""
    for number, ((_, columns), (rows, _)) in enumerate(pairwise(shapes), 1):
        if columns != rows:
            raise ValueError(f"inner sizes differ: operand {number} has {columns} columns, the next {rows} rows")


def cheapest_order(shapes: list[tuple[int, int]]):
    """How to multiply a chain with the fewest products of cells, as nested pairs of positions.

    The best order of a stretch is the best split into two stretches, each in its own best order;
    stretches are solved from the shortest on.
    """
    best = {(at, at): (0, at) for at in range(len(shapes))}
    for length in range(1, len(shapes)):
        for first in range(len(shapes) - length):
            last = first + length
            best[first, last] = min(
                ((best[first, cut][0] + best[cut + 1, last][0] + shapes[first][0] * shapes[cut][1] * shapes[last][1],
                  (best[first, cut][1], best[cut + 1, last][1])) for cut in range(first, last)),
                key=lambda choice: choice[0])
    return best[0, len(shapes) - 1][1]


def multiply_chain(operands: list[DataFrame], shapes: list[tuple[int, int]]) -> DataFrame:
    """The non-zero cells ``i, j, value`` of the product of all operands, exact to 38 digits.

    The order of multiplication follows from the shapes. Each product is saved before it is an
    operand itself. A cell with more than 38 digits is an error, in a product on the way as well.
    """
    check_chain(shapes)
    tables = WorkingTables(operands[0].sparkSession, "matrix-chain")

    def product(order) -> DataFrame:
        if isinstance(order, int):
            return operands[order]
        left, right = map(product, order)
        cells = (_terms(left, right, BROADCAST_CELLS).groupBy("i", "j")
                 .agg(exact_sum(F.col("product")).alias("value")).filter("value != 0"))
        return tables.save(f"product-{len(tables.saved)}", cells)

    return product(cheapest_order(shapes))
