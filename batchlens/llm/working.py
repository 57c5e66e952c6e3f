"""What every job here needs around its DataFrames: row keys and worker code."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package's code, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="batchlens-code-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Sixteen bytes that name a row by id and text; null only differs from every other value.

    Rows equal in both are interchangeable for the jobs here, so a shared key does no harm.
    """
    parts = [F.col(doc_id).isNull(), F.coalesce(F.col(doc_id).cast("long"), F.lit(0)),
             F.col(text).isNull(), F.coalesce(F.col(text), F.lit(""))]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(7), *parts[::-1]).alias("b"))


def drop_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``documents`` without the rows whose :func:`row_key` is in the column ``key`` of ``keys``."""
    name = unused_name(documents, "row_key")
    return documents.withColumn(name, row_key()).join(
        keys.select(F.col("key").alias(name)).distinct(), name, "left_anti").drop(name)
