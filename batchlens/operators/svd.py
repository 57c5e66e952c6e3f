"""The strongest directions of a sparse matrix (truncated singular value decomposition).

The rows of a matrix can be replaced by those of its triangular factor (QR decomposition) without
changing singular values or right singular vectors, and so can any part of the rows. Each task does that
with its share, which leaves at most as many rows as there are columns, and a few such steps leave one
triangle. Unlike the matrix of column products this keeps small singular values exact beside very
large ones.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.working_tables import WorkingTables

MOST_COLUMNS = 4096   # a triangle then takes 128 MB
TRIANGLES_A_TASK = 8
ROWS = "columns array<int>, cells array<double>"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _triangle(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    """The triangular factor of all rows, taken in as many at a time as the matrix has columns."""
    triangle, rows, filled = np.zeros((0, width)), np.zeros((width, width)), 0
    for batch in batches:
        for columns, cells in zip(batch["columns"], batch["cells"]):
            rows[filled, columns.values.to_numpy()] = cells.values.to_numpy(zero_copy_only=False)
            filled += 1
            if filled == width:
                triangle, filled = np.linalg.qr(np.vstack([triangle, rows]), "r"), 0
                rows[:] = 0
    return np.linalg.qr(np.vstack([triangle, rows[:filled]]), "r") if filled else triangle


def _fewer_rows(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _triangle(batches, width):
            used = np.flatnonzero(row)
            if len(used):
                yield pa.RecordBatch.from_arrays([pa.array([used.astype(np.int32)], pa.list_(pa.int32())),
                                                  pa.array([row[used]], pa.list_(pa.float64()))], ["columns", "cells"])
    return run


def _directions(width: int, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = _triangle(batches, width)
        square = np.zeros((width, width))
        square[:len(triangle)] = triangle
        _, values, directions = np.linalg.svd(square)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(1, k + 1, dtype=np.int32)), pa.array(values[:k]),
            pa.array(list(directions[:k]), pa.list_(pa.float64()))], ["position", "singular_value", "direction"])
    return run


def strongest_directions(cells: DataFrame, shape: tuple[int, int], k: int = 10) -> DataFrame:
    """``position, singular_value, direction`` for the ``k`` largest singular values, or all if fewer.

    ``cells`` has ``i, j, value``; absent cells are 0. Every direction has an entry for each column. The
    matrix may have any number of rows, but at most 4096 columns.
    """
    height, width = shape
    if width > MOST_COLUMNS:
        raise ValueError(f"{width} columns; at most {MOST_COLUMNS} can be decomposed")
    tables, step = WorkingTables(cells.sparkSession, "directions"), 0
    cell = F.struct((F.col("j") - 1).cast("int").alias("j"), F.col("value").cast("double").alias("value"))
    rows = tables.save("rows", cells.filter("value != 0").groupBy("i").agg(F.collect_list(cell).alias("row")).select(
        F.col("row.j").alias("columns"), F.col("row.value").alias("cells")))
    parts = -(-rows.count() // (width * TRIANGLES_A_TASK))
    while parts > 1:
        step += 1
        rows = tables.save(f"rows-{step}", rows.repartition(parts).mapInArrow(_fewer_rows(width), ROWS))
        parts = -(-parts // TRIANGLES_A_TASK)
    return rows.coalesce(1).mapInArrow(_directions(width, min(k, height, width)),
                                       "position int, singular_value double, direction array<double>")
