"""Text sinks: one output line per row, written through Spark's commit protocol.

Writes default to ``errorifexists``: a job's output folder must be new, so a rerun can never mix
its files with an earlier run's. A folder is complete when Spark's ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.formats import no_nulls
from batchlens.session import fresh_dir
from batchlens.working_tables import WorkingTables

log = logging.getLogger(__name__)


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists",
                what: str = "record", max_lines_per_file: int = 0) -> None:
    """Write one text line per row; a NULL line fails the job instead of being skipped.

    ``max_lines_per_file > 0`` starts a new part file after that many lines within a task.
    """
    col = F.col(line) if isinstance(line, str) else line
    writer = df.select(no_nulls(col, what).alias("value")).write.mode(mode)
    if max_lines_per_file and max_lines_per_file > 0:
        writer = writer.option("maxRecordsPerFile", int(max_lines_per_file))
    writer.text(path)


def write_result(result: DataFrame, line: Column | str, path: str | None = None,
                 max_lines_per_file: int = 0, order: Sequence[Column] = ()) -> DataFrame:
    """Write a job's result as text lines and return it: computed once, both sorted by ``order``.

    Without ``path`` the lines go to a new folder below the shared one. The result is kept as a Parquet
    table, which takes much less time and space than a checkpoint of its rows.
    """
    spark = result.sparkSession
    kept = WorkingTables(spark, "results").save("result", result)
    if order:
        kept = kept.orderBy(*order)
    path = path or fresh_dir(spark, "result")
    write_lines(kept, line, path, max_lines_per_file=max_lines_per_file)
    log.info("result written to %s", path)
    return kept


def write_rejects(lines: DataFrame, rejects: DataFrame, path: str | None = None) -> None:
    """Write the ``rejects`` among ``lines`` as a Parquet table, and log how many there are.

    Without ``path`` they go to a new folder below the shared one.
    """
    path = path or fresh_dir(lines.sparkSession, "rejects")
    rejects.write.mode("errorifexists").parquet(path)
    rejected = lines.sparkSession.read.schema(rejects.schema).parquet(path).count()
    log.info("%d lines accepted, %d rejected and written to %s", lines.count() - rejected, rejected, path)


def write_chunks(df: DataFrame, text_col: str, path: str, lines_per_file: int) -> None:
    """Write ``text_col`` into files of at most ``lines_per_file`` lines (``<= 0``: no cap)."""
    write_lines(df, text_col, path, max_lines_per_file=lines_per_file, what="line")


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by a text sink, with the base name of the file holding each: ``file, text``."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("text")))
