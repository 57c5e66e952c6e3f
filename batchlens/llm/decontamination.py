"""Benchmark decontamination: find the document words that also stand in a benchmark item.

Winnowing: of every ``window`` consecutive words, the smallest hash of ``k`` of them is kept as a
fingerprint, in documents and items alike. Two texts that share a whole window therefore share a
fingerprint at the same place in it. Fingerprints are joined, and each hit is extended word by word
to both sides within the words that were kept around it.

Documents pass once through Python workers. A bitmap of the benchmark's fingerprints, of fixed size
however large the benchmark, drops nearly all others there, so that only likely hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.words import ALPHANUMERIC_LOWER, Words, signed, smallest_grams, words_of
from batchlens.llm.working import drop_rows, row_key, ship_package
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

BITMAP_BITS = 1 << 26
HIT = "gram: bigint, size: int, at: int, around: binary"


def gram_length(size: int) -> int:
    """Words in a fingerprint for windows of ``size`` words."""
    return (size + 1) // 2


def winnow(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the fingerprints of all windows of ``size`` words."""
    hashes, chosen = smallest_grams(words, size, gram_length(size))
    kept = np.zeros(len(hashes), bool)
    kept[chosen[chosen >= 0]] = True
    at = np.flatnonzero(kept)
    return hashes[at], at


def surroundings(words: Words, at: np.ndarray, owner: np.ndarray, size: int, gap: int) -> np.ndarray:
    """Hashes of the words around each fingerprint, a row each; ``gap`` stands beyond the text."""
    k = gram_length(size)
    places = at[:, None] + np.arange(k - size, size)
    outside = (places < words.bounds[owner][:, None]) | (places >= words.bounds[owner + 1][:, None])
    return np.where(outside, np.uint64(gap), words.hashes[np.where(outside, 0, places)])


def fixed_binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _item_fingerprints(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in words_of(batch.column(1), ALPHANUMERIC_LOWER):
                counts = words.counts()
                for size in np.unique(np.minimum(counts[counts > 0], window)):
                    grams_, at = winnow(words, int(size))
                    owner = np.searchsorted(words.bounds, at, "right") - 1
                    mine = np.minimum(counts[owner], window) == size
                    grams_, at, owner = grams_[mine], at[mine], owner[mine]
                    yield pa.record_batch([
                        ids.take(pa.array(owner + words.first)), pa.array(signed(grams_)),
                        pa.array(np.full(len(at), size, np.int32)),
                        fixed_binary(surroundings(words, at, owner, int(size), 1))],
                        names=["item_id", "gram", "size", "around"])
    return run


def _bitmap(prints: DataFrame) -> np.ndarray:
    """One bit for each remainder of a fingerprint; at most BITMAP_BITS / 64 rows are collected."""
    slot = F.col("gram").bitwiseAND(BITMAP_BITS - 1)
    rows = (prints.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def _document_hits(sizes: list[int], bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, bits = TaskContext.get().partitionId() << 33, bitmap.value
        for batch in batches:
            for words in words_of(batch.column("text"), ALPHANUMERIC_LOWER):
                n = words.last - words.first
                found = []
                for size in sizes:
                    grams_, at = winnow(words, size)
                    slot = grams_ & np.uint64(BITMAP_BITS - 1)
                    likely = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    grams_, at = grams_[likely], at[likely]
                    owner = np.searchsorted(words.bounds, at, "right") - 1
                    found.append((owner, pa.table({
                        "gram": signed(grams_), "size": np.full(len(at), size, np.int32),
                        "at": (at - words.bounds[owner]).astype(np.int32),
                        "around": fixed_binary(surroundings(words, at, owner, size, 0))})))
                owner = np.concatenate([o for o, _ in found] or [np.zeros(0, np.int64)])
                order = np.argsort(owner, kind="stable")
                if found:
                    hits = pa.concat_tables(t for _, t in found).take(pa.array(order)).to_struct_array()
                    hits = hits.combine_chunks() if isinstance(hits, pa.ChunkedArray) else hits
                else:
                    hits = pa.array([], pa.struct([("gram", pa.int64()), ("size", pa.int32()),
                                                   ("at", pa.int32()), ("around", pa.binary())]))
                ends = np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)
                part = batch.slice(words.first, n)
                yield pa.record_batch([
                    pa.array(np.arange(row, row + n)), part.column("doc_id"), part.column("key"),
                    pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(ends), hits)],
                    names=["row", "doc_id", "key", "n_words", "hits"])
                row += n
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hits that grow to a whole window, with the document words that they cover."""
    for batch in batches:
        sizes = batch.column("size").to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            k, wide = gram_length(int(size)), int(size) - gram_length(int(size))
            same = np.array([np.frombuffer(a, np.uint64) == np.frombuffer(b, np.uint64) for a, b in zip(
                part.column("around").to_pylist(), part.column("item_around").to_pylist())])
            left = np.cumprod(same[:, :wide][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, wide + k:], axis=1).sum(axis=1)
            whole = same[:, wide:wide + k].all(axis=1) & (left + right + k >= size)
            at = part.column("at").to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.record_batch([part.column("row"), pa.array(at - left), pa.array(at + k + right),
                                   part.column("item_ids")],
                                  names=["row", "start", "end", "item_ids"]).filter(pa.array(whole))


def benchmark_spans(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each row of ``documents``, the words that occur in ``benchmark`` within a whole window.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. A window is
    ``window`` consecutive words of an item, or all words of a shorter item. Columns: ``key`` (see
    :func:`row_key`), ``doc_id``, ``n_words``, ``spans`` (ascending (start, end) word ranges, which
    may overlap) and ``item_ids`` (those with a window in the document). A null or empty text has
    no words and no spans, a null item id counts for spans only, and repeated rows each get a row.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "decontamination")
    prints = tables.save("items", benchmark.select("item_id", "text").mapInArrow(
        _item_fingerprints(window), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
        "gram long, size int, around binary")
        .groupBy("gram", "size", "around").agg(F.collect_set("item_id").alias("item_ids")))
    sizes = sorted(r[0] for r in prints.select("size").distinct().collect())
    bitmap = spark.sparkContext.broadcast(_bitmap(prints))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = tables.save("documents", documents.select("doc_id", "text", row_key().alias("key")).mapInArrow(
        _document_hits(sizes, bitmap),
        f"row long, doc_id {id_type}, key struct<a: bigint, b: bigint>, n_words long, "
        f"hits array<struct<{HIT}>>"))
    likely = scanned.select("row", F.inline("hits"))
    spans = likely.join(prints.withColumnRenamed("around", "item_around"), ["gram", "size"]).mapInArrow(
        _extend, f"row long, start long, end long, item_ids {prints.schema['item_ids'].dataType.simpleString()}")
    found = spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    return (scanned.drop("hits").join(found, "row", "left")
            .select("key", "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"),
                    F.coalesce("item_ids", F.array()).alias("item_ids")))


def covered(spans: str):
    """Number of words in a column of ascending, perhaps overlapping (start, end) ranges."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["to"]))).alias("n"),
            F.greatest(seen["to"], s["end"]).alias("to")),
        lambda seen: seen["n"])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    spans = benchmark_spans(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return spans.select(
        "doc_id", "n_words", covered("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents``, with all their columns, without those that hold a benchmark window."""
    hit = benchmark_spans(documents, benchmark, window).filter(F.size("spans") > 0)
    return drop_rows(documents, hit.select("key"))
