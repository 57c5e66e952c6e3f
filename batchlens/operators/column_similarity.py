"""Similarity of the columns of a sparse matrix, from the rows that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.exact import EXACT, exact_sum
from batchlens.functions.joins import bounded_broadcast
from batchlens.working_tables import WorkingTables

BLOCK_COLUMNS = 256


def column_similarity(cells: DataFrame, block_columns: int = BLOCK_COLUMNS) -> DataFrame:
    """``column_a, column_b, dot, cosine`` for any two columns with values in a common row.

    ``cells`` has ``i, j, value`` with integer values; zeros count as absent. ``dot`` is exact to 38
    digits and an error beyond.

    A row of n values has n*n/2 pairs, so rows are cut into blocks of columns, and each block meets
    the row's other blocks under a key of its own. A full row of a wide matrix thus spreads over many
    tasks, and no array is longer than a block. Products of a column pair are summed in each task
    before they are shuffled.
    """
    tables = WorkingTables(cells.sparkSession, "columns")
    cells = tables.save("cells", cells.filter("value != 0").select("i", "j", "value"))
    lengths = cells.groupBy("j").agg(F.sqrt(F.sum(F.pow(F.col("value").cast("double"), 2))).alias("length"))
    block = F.floor((F.col("j") - 1) / block_columns)
    blocks = tables.save("blocks", cells.groupBy("i", block.alias("block")).agg(
        F.collect_list(F.struct("j", "value")).alias("cells")))
    present = blocks.groupBy("i").agg(F.collect_list("block").alias("present"))
    right = blocks.join(present, "i").select(
        "i", F.explode(F.filter("present", lambda b: b <= F.col("block"))).alias("block"),
        F.col("cells").alias("others"))
    pairs = F.flatten(F.transform("cells", lambda a: F.transform(
        F.filter("others", lambda b: b["j"] > a["j"]), lambda b: F.struct(
            a["j"].alias("column_a"), b["j"].alias("column_b"), a["value"].alias("x"), b["value"].alias("y")))))
    products = blocks.join(right, ["i", "block"]).select(F.inline(pairs)).select(
        "column_a", "column_b", (F.col("x").cast(EXACT) * F.col("y").cast(EXACT)).alias("product"))
    dots = products.groupBy("column_a", "column_b").agg(exact_sum(F.col("product")).alias("dot"))
    for side in "ab":
        dots = dots.join(bounded_broadcast(lengths.select(
            F.col("j").alias(f"column_{side}"), F.col("length").alias(f"length_{side}"))), f"column_{side}")
    cosine = F.col("dot").cast("double") / F.col("length_a") / F.col("length_b")
    return dots.select("column_a", "column_b", "dot", cosine.alias("cosine"))
