"""An idempotent, append-only change log for streaming aggregations.

Structured Streaming in ``update`` mode hands each micro-batch the keys whose aggregate changed.
:func:`changelog_writer` stores those rows under ``batch_id=<n>``, overwriting that one
partition, so a replayed batch (after a failure between the sink write and the checkpoint
commit) rewrites the same rows instead of adding them again. :func:`latest` reads the log and
keeps the newest value per key -- a merge-on-read table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.session import path_exists


def changelog_writer(path: str):
    """A ``foreachBatch`` function that writes each batch to ``<path>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}"))
    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row of every key in a change log (empty with ``schema`` if nothing was written)."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
