"""Incremental maintenance of corpus tables: a term-by-document index and a clean lines table.

Term index (``IncrementalTermIndex``): batches of newly delivered lines are merged into a
``term, doc, tf`` table. Layout below ``location``:

* ``counts/<part>``  -- counts by term and document, of one batch or of several merged ones;
* ``applied/<part>`` -- the ``line_id`` values that these counts cover;
* ``_commits/<n>``   -- the parts that make up the table after batch ``n``, written last.

A batch first drops line ids already applied (re-deliveries and replays add nothing), counts the
terms of the rest, and adds them as a new part. Parts are merged when the later ones together have
as many rows as the one before, so each count is rewritten a logarithmic number of times and a
reader sums few parts. Every attempt writes parts with new names: a crash before the commit leaves
the table as it was, and the batch is simply redone. A batch at or below the committed one is
skipped. Parts that were merged stay on disk, for readers that still use them.

Clean lines table (``ingest_lines``): delivered lines, de-duplicated, appended to a Parquet table
partitioned by load date (NULL dates in their own partition). Line ids already in the table are
skipped, so a rerun over the same input inserts nothing.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.text_index import term_frequency
from batchlens.session import fresh_dir, path_exists, read_marker, write_marker
from batchlens.sources.lines import read_lines, stopwords
from batchlens.sources.tables import STOPWORD_LINES, TEXT_LINES, table

INDEX_SCHEMA = "term string, doc string, tf long"
CLEAN_SCHEMA = ("line_id long, path string, doc string, byte_offset long, text string, "
                "loaded_at timestamp, load_date date")

log = logging.getLogger(__name__)


class IncrementalTermIndex:
    """A versioned ``term, doc, tf`` table kept current batch by batch (see module notes)."""

    def __init__(self, spark: SparkSession, location: str, stop: DataFrame):
        self.spark = spark
        self.location = location.rstrip("/")
        self.stop = stop

    def committed(self) -> int:
        """The last committed batch number, or -1 if none."""
        folder = f"{self.location}/_commits"
        if not path_exists(self.spark, folder):
            return -1
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]
        done = [int(n) for n in names if n.isdigit()]
        return max(done) if done else -1

    def parts(self) -> list[dict]:
        """Names and row counts of the parts of the last committed table, oldest first."""
        n = self.committed()
        return json.loads(read_marker(self.spark, f"{self.location}/_commits/{n}")) if n >= 0 else []

    def _read(self, kind: str, schema: str, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.location}/{kind}/{p['name']}" for p in parts])

    def _counts(self, parts: list[dict]) -> DataFrame:
        counts = self._read("counts", INDEX_SCHEMA, parts)
        return counts if len(parts) < 2 else counts.groupBy("term", "doc").agg(F.sum("tf").alias("tf"))

    def current(self) -> DataFrame:
        """The index as of the last committed batch."""
        return self._counts(self.parts())

    def _write(self, counts: DataFrame, line_ids: DataFrame) -> dict:
        name = uuid.uuid4().hex
        counts.write.parquet(f"{self.location}/counts/{name}")
        line_ids.write.parquet(f"{self.location}/applied/{name}")
        return {"name": name, "rows": self._read("counts", INDEX_SCHEMA, [{"name": name}]).count()}

    def apply(self, batch_id: int, raw_lines: DataFrame) -> bool:
        """Merge one batch of delivered lines; False if the batch was already committed."""
        if batch_id <= self.committed():
            return False
        parts = self.parts()
        first, last = raw_lines.agg(F.min("line_id"), F.max("line_id")).first()
        # Ids come in order of arrival, so this range lets the scan skip most files of earlier batches.
        applied = self._read("applied", "line_id long", parts).filter(F.col("line_id").between(first, last))
        fresh = read_lines(raw_lines).join(applied, "line_id", "left_anti")
        parts.append(self._write(term_frequency(fresh, self.stop).select("term", "doc", "tf"),
                                 raw_lines.select("line_id").distinct().join(applied, "line_id", "left_anti")))
        start, rows = len(parts) - 1, parts[-1]["rows"]
        while start and parts[start - 1]["rows"] <= rows:
            start -= 1
            rows += parts[start]["rows"]
        if start < len(parts) - 1:
            merged = parts[start:]
            parts[start:] = [self._write(self._counts(merged), self._read("applied", "line_id long", merged))]
        write_marker(self.spark, f"{self.location}/_commits/{batch_id}", json.dumps(parts))
        return True


def line_id_batches(raw: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the ``line_id`` range (delivery order) into ``batches`` contiguous ranges."""
    lo, hi = raw.agg(F.min("line_id"), F.max("line_id")).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // batches))
    return [(lo + k * width, min(hi + 1, lo + (k + 1) * width)) for k in range(batches)
            if lo + k * width <= hi]


def merge_in_batches(spark: SparkSession, raw: DataFrame, stop: DataFrame, location: str,
                     batches: int = 4) -> DataFrame:
    """Feed ``raw`` to an index at ``location`` in ``batches`` arrival-order batches.

    Restarting with the same ``location`` continues after the last committed batch.
    """
    index = IncrementalTermIndex(spark, location, stop)
    for k, (lo, hi) in enumerate(line_id_batches(raw, batches)):
        if k <= index.committed():
            continue
        index.apply(k, raw.filter((F.col("line_id") >= lo) & (F.col("line_id") < hi)))
    return index.current()


def incremental_index_merge(spark: SparkSession, root: str, batches: int = 4,
                            location: str | None = None) -> DataFrame:
    """The term-by-document table after merging all corpus lines batch by batch."""
    raw = table(spark, root, TEXT_LINES)
    stop = stopwords(table(spark, root, STOPWORD_LINES))
    return merge_in_batches(spark, raw, stop, location or fresh_dir(spark, "term-index"),
                            batches)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Delivered lines once each with ``doc`` and the UTC ``load_date``.

    Copies are identical rows, so a whole-row ``distinct`` (a hash aggregation) removes them.
    """
    once = raw.select("line_id", "path", "byte_offset", "text", "loaded_at").distinct()
    return once.select("line_id", "path", F.substring_index("path", "/", -1).alias("doc"),
                       "byte_offset", "text", "loaded_at",
                       F.to_date("loaded_at").alias("load_date"))


def ingest_lines(spark: SparkSession, raw: DataFrame, target: str) -> dict:
    """Append new lines to the clean table at ``target``; return counts of what happened.

    ``duplicates_dropped`` counts re-delivered copies in this input; ``already_present`` counts
    distinct lines skipped because an earlier run stored them.
    """
    stats = raw.agg(F.count("*").alias("rows"),
                    F.count_distinct("line_id").alias("distinct")).first()
    incoming, before = clean_lines(raw), 0
    if path_exists(spark, target):
        existing = spark.read.schema(CLEAN_SCHEMA).parquet(target).select("line_id")
        before = existing.count()
        incoming = incoming.join(existing, "line_id", "left_anti")
    incoming.hint("rebalance", F.col("load_date")).write.mode("append").partitionBy("load_date").parquet(target)
    inserted = spark.read.schema(CLEAN_SCHEMA).parquet(target).count() - before
    return {"rows": stats["rows"], "duplicates_dropped": stats["rows"] - stats["distinct"],
            "inserted": inserted, "already_present": stats["distinct"] - inserted}


def read_clean_lines(spark: SparkSession, target: str) -> DataFrame:
    """The clean lines table with its typed ``load_date`` partition column."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(target).select(
        "line_id", "path", "doc", "byte_offset", "text", "loaded_at", "load_date")


def ingest_text_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate and de-duplicate delivered lines into a date-partitioned clean table."""
    location = target or fresh_dir(spark, "clean-lines")
    log.info("lines ingested: %s", ingest_lines(spark, table(spark, root, TEXT_LINES), location))
    return read_clean_lines(spark, location)


__all__ = ["IncrementalTermIndex", "merge_in_batches", "incremental_index_merge",
           "ingest_lines", "ingest_text_lines", "clean_lines", "read_clean_lines",
           "line_id_batches"]
