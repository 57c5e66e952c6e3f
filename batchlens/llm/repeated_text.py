"""Substring de-duplication: passages that an earlier document already has.

Each document's factors are passages copied from reference text, the documents with smaller ids, and
only factors of at least ``window`` words count. They come from a join of windows by hash, not from a
greedy search for the longest factor; both cover the same words. The reference is indexed by every window of text that can occur twice, so a factor is followed from one window to
the next for as long as the same place goes on, and the windows across its end are looked up like
all others: a passage put together from two references loses no window.

Most text occurs once. Each window is represented by its smallest run of words (its anchor); only
windows whose anchor stands in two different documents are indexed. Documents with equal words are
one reference.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.words import SPACED, grams, signed, smallest_grams, words_of
from batchlens.llm.working import row_key, ship_package, unused_name
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

WORD = re.compile(rb"[^ \t\n\x0b\x0c\r]+")
HOT = 10_000
ANCHOR_SHARE = 3  # an anchor has a third of a window's words
KEY = "struct<a: bigint, b: bigint>"
SPAN = "struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>"


def _scan(window: int):
    """Per row: its words' fingerprint and its anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for words in words_of(batch.column("text"), SPACED):
                n = words.last - words.first
                hashes, chosen = smallest_grams(words, window, max(1, window // ANCHOR_SHARE))
                kept = np.zeros(len(hashes) + 1, bool)
                kept[chosen[chosen >= 0]] = True
                at = np.flatnonzero(kept)
                content = [hashlib.blake2b(words.hashes[a:b], digest_size=16).digest()
                           for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                part = batch.slice(words.first, n)
                yield pa.record_batch([
                    pa.array(np.arange(row, row + n)), part.column("doc_id"), part.column("key"),
                    pa.array(words.counts()), pa.array(content, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.bounds).astype(np.int32)),
                                             pa.array(signed(hashes[at])))],
                    names=["row", "doc_id", "key", "n_words", "content", "anchors"])
                row += n
    return run


def _windows(window: int):
    """Every window whose anchor is among those listed beside its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), SPACED):
                part = batch.slice(words.first, words.last - words.first)
                hashes, chosen = smallest_grams(words, window, max(1, window // ANCHOR_SHARE))
                wanted = np.unique(part.column("anchors").flatten().to_numpy()).view(np.uint64)
                at = np.flatnonzero(chosen >= 0)
                at = at[np.isin(hashes[chosen[at]], wanted)]
                owner = np.searchsorted(words.bounds, at, "right") - 1
                places = pa.array(owner)
                yield pa.record_batch([
                    pa.array(signed(grams(words.hashes, window)[at])), part.column("row").take(places),
                    part.column("doc_id").take(places), pa.array(at - words.bounds[owner])],
                    names=["window", "row", "doc_id", "at"])
    return run


def repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """For each row of ``documents``, the words that stand in a document with a smaller id.

    Words are separated by ASCII white space. A word counts if some ``window`` consecutive words
    around it also stand in a document with a smaller ``doc_id``. Columns: ``key`` (see
    :func:`row_key`), ``doc_id``, ``n_words`` and ``spans``: factors in ascending order, each with
    its word range (``start``, ``end``), which may overlap the next, and the place that it copies.
    A null or short text has no spans. A row without id has none either, and nothing is copied
    from it; of rows with the same id none is the other's reference. Repeated rows each get a row.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "repeated-text")
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("key"))
    scanned = tables.save("scanned", source.mapInArrow(
        _scan(window), f"row long, doc_id long, key {KEY}, n_words long, content binary, anchors array<long>"))
    contents = tables.save("contents", scanned.filter("doc_id IS NOT NULL").groupBy("content").agg(
        F.min(F.struct("doc_id", "row")).alias("first")))
    references = scanned.join(contents.select("first.row"), "row", "left_semi")
    anchors = references.select("row", "key", "doc_id", F.explode(F.array_distinct("anchors")).alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
        .filter("low < high").select("anchor")
    marked = tables.save("marked", anchors.join(repeated, "anchor").groupBy("row", "key", "doc_id").agg(
        F.collect_list("anchor").alias("anchors")))
    # A row of the table has one key, but rows repeated in full share one and need reading once.
    windows = tables.save("windows", source.select("key", "text").join(marked, "key").mapInArrow(
        _windows(window), "window long, row long, doc_id long, at long"))
    index = tables.save("index", windows.groupBy("window").agg(
        F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"), F.count("*").alias("places"))
        .filter("last > source.doc_id").select("window", "source", "places"))
    # At most HOT windows stand at more than one in HOT places. They are sent to all tasks, so that
    # their places need not meet in one.
    common = F.col("places") * HOT > windows.count()
    hot, others = F.broadcast(index.filter(common)), index.filter(~common)
    copied = windows.join(hot, "window").union(
        windows.join(hot.select("window"), "window", "left_anti").join(others, "window")) \
        .filter("doc_id > source.doc_id").select(
        "row", "at", F.col("source.doc_id").alias("source_id"), F.col("source.at").alias("source_at")).distinct()
    before = Window.partitionBy("row").orderBy("at")
    goes_on = ((F.lag("at").over(before) == F.col("at") - 1)
               & (F.lag("source_id").over(before) == F.col("source_id"))
               & (F.lag("source_at").over(before) == F.col("source_at") - 1))
    factors = (copied.withColumn("new", F.when(goes_on, 0).otherwise(1))
               .withColumn("factor", F.sum("new").over(before))
               .groupBy("row", "factor").agg(
                   F.min("at").alias("start"), (F.max("at") + window).alias("end"),
                   F.min("source_id").alias("source_id"), F.min("source_at").alias("source_start")))
    spans = factors.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "end", "source_id", "source_start"))).alias("spans"))
    by_content = contents.select("content", "first.*").withColumnRenamed("doc_id", "first_id") \
        .join(spans, "row", "left").drop("row")
    zero = F.lit(0).cast("long")
    whole = F.array(F.struct(zero.alias("start"), F.col("n_words").alias("end"),
                             F.col("first_id").alias("source_id"), zero.alias("source_start")))
    none = F.array().cast(f"array<{SPAN}>")
    result = tables.save("spans", scanned.select("key", "doc_id", "n_words", "content")
                         .join(by_content, "content", "left").select(
        "key", "doc_id", "n_words",
        F.when(F.col("doc_id").isNull() | (F.col("n_words") < window), none)
        .when(F.col("doc_id") > F.col("first_id"), whole)
        .otherwise(F.coalesce("spans", none)).alias("spans")))
    tables.drop("scanned", "contents", "marked", "windows", "index")
    return result


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            spans = spans.as_py()
            if spans:
                words, keep, done = text.as_py().encode().split(), [], 0
                for span in spans:
                    keep += words[done:max(done, span["start"])]
                    done = max(done, span["end"])
                texts.append(b" ".join(keep + words[done:]).decode())
            else:
                texts.append(b" ".join((text.as_py() or "").encode().split()).decode())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())) \
            .drop_columns(["spans"])


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of ``documents`` with their ``spans``; rows equal in id and text share them."""
    name = unused_name(documents, "row_key")
    shared = spans.select(F.col("key").alias(name), "n_words", "spans").dropDuplicates([name])
    return documents.withColumn(name, row_key()).join(shared, name).drop(name)


def _cut(text: str, spans: list[dict]) -> str:
    """``text`` without the words in ``spans``; the white space before each gap stays."""
    data = text.encode()
    starts = [m.start() for m in WORD.finditer(data)] + [len(data)]
    out, done = [data[:starts[0]]], 0
    for span in spans:
        if span["start"] > done:
            out.append(data[starts[done]:starts[span["start"]]])
        done = max(done, span["end"])
    return b"".join([*out, data[starts[done]:]]).decode()


def remove_repeated_text(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents``, with all their columns, without the passages that smaller ids have.

    Documents of which nothing is left are dropped; texts that were empty before stay.
    """
    name = unused_name(documents, "spans")
    at = documents.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t.as_py(), s.as_py()) if len(s) else t.as_py()
                     for t, s in zip(batch.column(at), batch.column(len(batch.columns) - 1))]
            left = [bool(t and t.strip()) or not len(s) for t, s in zip(texts, batch.column(len(batch.columns) - 1))]
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:-1]]
            yield pa.record_batch(columns, names=batch.schema.names[:-1]).filter(pa.array(left, pa.bool_()))

    spans = repeated_spans(documents, window).select("key", F.col("spans").alias(name)).dropDuplicates(["key"])
    key = unused_name(documents, "row_key")
    return documents.withColumn(key, row_key()).join(spans.withColumnRenamed("key", key), key) \
        .select(*documents.columns, name).mapInArrow(cut, documents.schema)


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of the text that is left."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = repeated_spans(documents)
    kept = with_spans(documents, spans).mapInArrow(_kept_words, "doc_id long, text string, n_words long")
    left = F.when(F.col("text") == "", 0).otherwise(
        F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1)
    return kept.select("doc_id", "n_words", (F.col("n_words") - left).cast("long").alias("n_removed"),
                       F.sha2("text", 256).alias("kept_sha256"))
