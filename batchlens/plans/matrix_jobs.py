"""Sparse matrix jobs over ``left_matrix_lines`` (M), ``right_matrix_lines`` (N) and ``chain_matrix_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions import formats
from batchlens.operators.column_similarity import column_similarity
from batchlens.operators.matrix import matrix_product, multiply_chain
from batchlens.operators.svd import strongest_directions
from batchlens.sources import matrix as src
from batchlens.sources.sinks import write_rejects, write_result
from batchlens.sources.tables import CHAIN_MATRIX_LINES, LEFT_MATRIX_LINES, RIGHT_MATRIX_LINES, table
from batchlens.working_tables import WorkingTables

CHAIN = [f"{LEFT_MATRIX_LINES}:M", f"{RIGHT_MATRIX_LINES}:N", f"{CHAIN_MATRIX_LINES}:P", f"{CHAIN_MATRIX_LINES}:Q"]


def _lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (table(spark, root, LEFT_MATRIX_LINES).select("line_id", "path", "line"),
            table(spark, root, RIGHT_MATRIX_LINES).select("line_id", "path", "line"))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    m, n = _lines(spark, root)
    return src.parse_cells(m, "M").unionByName(src.parse_cells(n, "N"))


def read_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Valid cells of both operands: ``matrix, i, j, value``."""
    return src.valid_cells(_parsed(spark, root))


def matrix_cell_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rejected matrix lines: ``matrix, line_id, line, reason``."""
    return src.rejected_cells(_parsed(spark, root))


def _product(spark: SparkSession, root: str, parsed: DataFrame, tables: WorkingTables, zeros: str) -> DataFrame:
    cells = tables.save("cells", src.valid_cells(parsed))
    m, n = (cells.filter(F.col("matrix") == name) for name in "MN")
    return matrix_product(m, n, *map(src.matrix_shape, _lines(spark, root)), zeros)


def matrix_multiply_job(spark: SparkSession, root: str, output: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Exact product with every touched cell, zeros included: ``i, j, value``.

    The rejected lines are written as Parquet to ``quarantine``, the product as ``i,j<TAB>value``
    lines to ``output``; each goes to a new folder where none is given. Lines are parsed once.
    """
    tables = WorkingTables(spark, "matrix")
    parsed = tables.save("parsed", _parsed(spark, root))
    write_rejects(parsed, src.rejected_cells(parsed), quarantine)
    result = _product(spark, root, parsed, tables, "touched")
    return write_result(result, formats.matrix_cell("i", "j", "value"), output)


def matrix_multiply_nonzero(spark: SparkSession, root: str) -> DataFrame:
    """Exact product, non-zero cells only: ``i, j, value``."""
    return _product(spark, root, _parsed(spark, root), WorkingTables(spark, "matrix"), "omit")


def matrix_multiply_chain(spark: SparkSession, root: str, operands: list[str] = CHAIN) -> DataFrame:
    """Non-zero cells of the product of three or more matrices, exact to 38 digits: ``i, j, value``.

    An operand reads ``table:name``, where the name is that of its directory, as in ``M_200_1000``. The
    order of multiplication is chosen from the shapes.
    """
    if len(operands) < 3:
        raise ValueError("a chain has three operands or more")
    tables, cells, shapes = WorkingTables(spark, "chain-operands"), [], []
    for number, operand in enumerate(operands):
        source, name = operand.split(":")
        lines = src.lines_of_matrix(table(spark, root, source), name)
        shapes.append(src.matrix_shape(lines))
        cells.append(tables.save(str(number), src.read_matrix(lines, name)))
    return multiply_chain(cells, shapes)


def column_similarity_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact dot product and cosine of M's columns: ``column_a, column_b, dot, cosine``.

    One row for any two columns that have non-zero values in a common row.
    """
    return column_similarity(src.read_matrix(_lines(spark, root)[0], "M"))


def matrix_svd_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """M's ``k`` largest singular values with a direction each: ``position, singular_value, direction``."""
    lines = _lines(spark, root)[0]
    return strongest_directions(src.read_matrix(lines, "M"), src.matrix_shape(lines), k)
