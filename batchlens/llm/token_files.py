"""Token files: all documents' token ids in ascending order of document id, entropy-coded.

A folder holds two Parquet tables. ``frequencies`` has the one frequency table that all blocks
share. ``blocks`` has a sub-folder ``segment=N`` for each range of document ids, ascending, and in
it one row per block of whole documents: their ids, their numbers of tokens, how many tokens all
earlier documents have, and the coded ids. Any block can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.entropy_coding import FrequencyTable, decode, encode, n_parts
from batchlens.llm.tokens import broadcast_tokenizer, encoder
from batchlens.llm.working import ship_package
from batchlens.session import fresh_dir
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables



def _tokenize(tokenizer: Broadcast, end_id: int):
    """Per group of documents: how many tokens the segment had before, and their ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, start, make = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in batches:
            for first, ids, edges in make.encode(batch.column("text"), end_id):
                lengths = np.diff(edges)
                yield pa.record_batch([
                    pa.array([segment]), pa.array([start]), pa.array([len(ids)]),
                    pa.array([batch.column("doc_id").slice(first, len(lengths)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([ids.astype(make.kind).tobytes()], pa.binary()),
                    pa.array([np.dtype(make.kind).itemsize])],
                    names=["segment", "start", "n_tokens", "doc_ids", "lengths", "ids", "width"])
                start += len(ids)
    return run


def _ids(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return np.frombuffer(batch.column("ids")[i].as_buffer(), f"<u{batch.column('width')[i].as_py()}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for i in range(len(batch)):
            more = np.bincount(_ids(batch, i), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
    ids = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(ids), pa.array(counts[ids])], names=["id", "count"])


def _encode(frequencies: Broadcast, before: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = FrequencyTable(*frequencies.value)
        for batch in batches:
            segments, starts = batch.column("segment").to_pylist(), batch.column("start").to_pylist()
            for i, (segment, start) in enumerate(zip(segments, starts)):
                yield pa.record_batch([
                    pa.array([segment]), pa.array([before[segment] + start]), batch.column("doc_ids").slice(i, 1),
                    batch.column("lengths").slice(i, 1), pa.array([encode(_ids(batch, i), shared)], pa.binary())],
                    names=["segment", "start", "doc_ids", "lengths", "block"])
    return run


def _decode(frequencies: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = FrequencyTable(*frequencies.value)
        for batch in batches:
            for i in range(len(batch)):
                block = batch.column("block")[i].as_py()
                parts = [decode(block, shared, part) for part in range(n_parts(block))]
                ids = np.concatenate(parts or [np.zeros(0, np.uint32)]).astype("<u4")
                lengths = batch.column("lengths")[i].values.to_numpy()
                ends = np.cumsum(lengths)
                edges = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.record_batch([
                    batch.column("doc_ids")[i].values,
                    pa.array(batch.column("start")[i].as_py() + ends - lengths), pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return run


def write_token_files(documents: DataFrame, tokenizer: Broadcast, end_id: int, folder: str) -> None:
    """Write the tokens of every whole text, each followed by ``end_id``, to a new ``folder``.

    A null text counts as empty: its only token is ``end_id``. Documents without an id come first;
    rows with the same id stand together in the order of a hash of their texts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "tokens")
    order = ["doc_id", F.xxhash64("text")]
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    tokens = tables.save("tokens", ordered.mapInArrow(
        _tokenize(tokenizer, end_id), "segment long, start long, n_tokens long, doc_ids array<long>, "
                                      "lengths array<long>, ids binary, width long"))
    counts = tokens.select("ids", "width").mapInArrow(_count, "id long, count long").groupBy("id") \
        .agg(F.sum("count").alias("count")).orderBy("id").toPandas()  # at most the vocabulary
    ids, scaled = counts["id"].to_numpy(np.int64), FrequencyTable.scale(counts["count"].to_numpy(np.int64))
    before, total = {}, 0
    for segment, n in tokens.groupBy("segment").agg(F.sum("n_tokens")).orderBy("segment").collect():
        before[segment], total = total, total + n
    spark.createDataFrame(list(zip(ids.tolist(), scaled.tolist())), "id long, frequency long") \
        .coalesce(1).write.parquet(f"{folder}/frequencies")
    tokens.drop("n_tokens").mapInArrow(
        _encode(spark.sparkContext.broadcast((ids, scaled)), before),
        "segment long, start long, doc_ids array<long>, lengths array<long>, block binary") \
        .sortWithinPartitions("segment", "start").write.partitionBy("segment").parquet(f"{folder}/blocks")
    tables.drop("tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, and ``ids`` as binary.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), rows["frequency"].to_numpy(np.int64)))
    blocks = spark.read.schema("start long, doc_ids array<long>, lengths array<long>, block binary, segment long") \
        .parquet(f"{folder}/blocks").drop("segment")
    return blocks.mapInArrow(_decode(shared), "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and tell from these where each document's tokens lie."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), broadcast_tokenizer(spark, "word_bpe_49k.json"), 2, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
