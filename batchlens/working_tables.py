"""Intermediate Parquet tables that cut a long job into steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import fresh_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkingTables:
    """Parquet tables that cut a job into steps, in a new folder below ``spark.checkpoint.dir``.

    A saved table survives lost executors, is computed once however often it is read, and lets
    Spark drop the shuffle files of the step that made it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_dir(spark, purpose)
        self.saved: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        before = self.spark.conf.get(CLEANUP, None)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(f"{self.folder}/{name}")
        finally:
            if before is None:
                self.spark.conf.unset(CLEANUP)
            else:
                self.spark.conf.set(CLEANUP, before)
        self.saved.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object saved and that nothing will read again."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self.saved:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.saved.discard(name)
