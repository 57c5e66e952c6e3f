"""Corpus summaries with bounded error: distinct counts, heavy hitters and length quantiles.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps a fixed-size
  register array, so no token is shuffled at all.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
* Frequent items use Spark's mergeable top-k sketches (``approx_top_k``): each task keeps a bounded
  number of items, and only these sketches are shuffled, however many distinct items there are.
* Frequent keys of counts that exist anyway (:func:`heavy_hitters`) are picked by their exact
  counts. This suits document frequencies, which need each term's distinct documents first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import ensure_checkpoint_dir

# Relative standard deviation asked of HyperLogLog++ (about 1%, well inside a 3% bound).
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 20_000
# Items that a sketch tracks for each item that can reach the share asked for. Estimates are then
# too high by at most a fiftieth of that share of all items.
TRACKED_PER_ITEM = 175


def approx_distinct(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: ``{alias: estimated distinct values of column}``."""
    return df.agg(*[F.approx_count_distinct(c, DISTINCT_RSD).cast("long").alias(a)
                    for a, c in columns.items()])


def quantiles(values: DataFrame, column: str, qs: list[float]) -> DataFrame:
    """``q, <column>``: approximate quantile of ``column`` for each ``q`` in ``qs``."""
    est = values.agg(F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("v"))
    return (est.select(F.posexplode("v").alias("idx", column))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]),
                                 F.col("idx") + 1).alias("q"),
                    F.col(column).cast("long").alias(column)))


def frequent_items(items: DataFrame, column: str, share: float) -> DataFrame:
    """``<column>, est_count``: values that make up at least ``share`` of all non-null ones, about.

    Counts are never too low, and too high by at most 2 % of the ``share`` of all values; so every
    value that reaches the share is returned, and none below 98 % of it. ``share`` is at least 0.0002.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError(f"share must be from 0.0002 to 1: {share}")
    found = items.filter(F.col(column).isNotNull()).agg(
        F.count("*").alias("total"),
        F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(2 / share)),
                        F.lit(math.ceil(TRACKED_PER_ITEM / share))).alias("top"))
    return (found.select("total", F.inline("top")).filter(F.col("count") >= F.lit(share) * F.col("total"))
            .select(F.col("item").alias(column), F.col("count").cast("long").alias("est_count")))


def heavy_hitters(counts: DataFrame, count_col: str, share: float,
                  total: DataFrame | None = None) -> DataFrame:
    """Rows of ``counts`` whose ``count_col`` is at least ``share`` of the total.

    ``total`` is a one-row, one-column DataFrame with the total to compare against; by default
    the sum of ``count_col``. The default total needs the counts twice, so they are checkpointed
    once to the session's shared folder; only the total (one number) reaches the driver.
    """
    if total is None:
        ensure_checkpoint_dir(counts.sparkSession)
        counts = counts.checkpoint(eager=True)
        total = counts.agg(F.sum(count_col))
    value = total.first()[0] or 0
    return counts.filter(F.col(count_col) >= F.lit(share) * F.lit(value))
