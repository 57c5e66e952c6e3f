"""Sparse integer matrices stored as ``i,j<TAB>value`` lines, 1-based.

The name and shape live in a directory of the path, such as ``M_<rows>_<cols>``. Every
line is classified: a valid cell, ``malformed`` (not three integers in that form, or beyond 64
bits), ``out_of_range`` (an index outside ``1..shape``) or ``duplicate`` (a well-formed, in-range
cell that appears on more than one line of the same matrix; all its lines are rejected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# i,j<TAB>value with optional spaces around each field.
CELL_PATTERN = r"^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\t *([+-]?[0-9]+) *\z"
# A shape directory such as M_200_1000 anywhere in the path.
SHAPE_PATTERN = r"(?:^|/)([A-Za-z]+)_([0-9]+)_([0-9]+)(?:/|$)"


def shape_of(path) -> tuple:
    """Columns (rows, cols) taken from the shape directory of a path (NULL if absent)."""
    col = F.col(path) if isinstance(path, str) else path
    rows = F.regexp_extract(col, SHAPE_PATTERN, 2)
    cols = F.regexp_extract(col, SHAPE_PATTERN, 3)
    return (F.when(rows != "", rows.try_cast("long")), F.when(cols != "", cols.try_cast("long")))


def lines_of_matrix(lines: DataFrame, matrix: str) -> DataFrame:
    """The lines of the files below a shape directory of the matrix ``matrix``."""
    return lines.filter(F.regexp_extract("path", SHAPE_PATTERN, 1) == matrix)


def parse_cells(lines: DataFrame, matrix: str) -> DataFrame:
    """Every line of one matrix, with the ``reason`` for which it is no cell by itself, or NULL."""
    m = F.regexp_extract("line", CELL_PATTERN, 0) != ""
    i = F.regexp_extract("line", CELL_PATTERN, 1).try_cast("long")
    j = F.regexp_extract("line", CELL_PATTERN, 2).try_cast("long")
    v = F.regexp_extract("line", CELL_PATTERN, 3).try_cast("long")
    rows, cols = shape_of("path")
    parsed = lines.select(
        F.lit(matrix).alias("matrix"), "line_id", "line",
        F.when(m, i).alias("i"), F.when(m, j).alias("j"), F.when(m, v).alias("value"),
        rows.alias("rows"), cols.alias("cols"),
    )
    well_formed = (F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("value").isNotNull())
    in_range = (F.col("i").between(1, F.col("rows")) & F.col("j").between(1, F.col("cols")))
    return parsed.withColumn(
        "reason",
        F.when(~well_formed, F.lit("malformed"))
         .when(F.col("rows").isNull() | F.col("cols").isNull() | ~in_range, F.lit("out_of_range")))


def valid_cells(parsed: DataFrame) -> DataFrame:
    """``matrix, i, j, value`` of the parsed cells that are given on one line only."""
    return (parsed.filter(F.col("reason").isNull())
            .groupBy("matrix", "i", "j").agg(F.count("*").alias("lines"), F.min("value").alias("value"))
            .filter("lines = 1").select("matrix", "i", "j", "value"))


def rejected_cells(parsed: DataFrame) -> DataFrame:
    """Rejected lines among the parsed ones: ``matrix, line_id, line, reason``."""
    cells = parsed.filter(F.col("reason").isNull())
    repeated = cells.groupBy("matrix", "i", "j").count().filter("count > 1").select("matrix", "i", "j")
    columns = ["matrix", "line_id", "line", "reason"]
    return parsed.filter(F.col("reason").isNotNull()).select(columns).union(
        cells.join(repeated, ["matrix", "i", "j"], "left_semi").withColumn("reason", F.lit("duplicate")).select(columns))


def read_matrix(lines: DataFrame, matrix: str) -> DataFrame:
    """Valid cells of one matrix: ``matrix, i, j, value``."""
    return valid_cells(parse_cells(lines, matrix))


def matrix_shape(lines: DataFrame) -> tuple[int, int]:
    """The single (rows, cols) shape named by the paths of a matrix's lines.

    Collects the distinct shapes, which are few (one per shape directory); more than one shape,
    or none, is an error.
    """
    rows, cols = shape_of("path")
    shapes = lines.select(rows.alias("r"), cols.alias("c")).distinct().limit(3).collect()
    shapes = [s for s in shapes if s.r is not None and s.c is not None]
    if len(shapes) != 1:
        raise ValueError(f"expected exactly one matrix shape in the paths, found {shapes}")
    return int(shapes[0].r), int(shapes[0].c)
