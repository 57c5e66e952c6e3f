"""Packing: documents' tokens in training sequences of one length, with little padding.

First-fit decreasing: a document is cut into full sequences and a rest, and rests go, longest first,
into the first sequence with room for them. A tournament tree over the sequences' free room finds it
in logarithmic time. Documents are dealt at random to groups that are packed independently, so the
work spreads over all tasks and no group outgrows a worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.tokens import broadcast_tokenizer, encoder
from batchlens.llm.working import ship_package
from batchlens.sources.tables import table

GROUP = 8192  # pieces packed together
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """For each size in turn, the first bin with room for it, and what that bin held before.

    ``tree[1]`` is the most room that any bin has, and ``tree[i]`` the larger of its two children's.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree, out = [room] * (2 * leaves), []
    for size in sizes:
        at = 1
        while at < leaves:
            at *= 2
            if tree[at] < size:
                at += 1
        out.append((at - leaves, room - tree[at]))
        tree[at] -= size
        while at > 1:
            at //= 2
            most = max(tree[2 * at], tree[2 * at + 1])
            if tree[at] == most:
                break
            tree[at] = most
    return out


def _cut(tokenizer: Broadcast, end_id: int, length: int):
    """Pieces of at most ``length`` tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = encoder(tokenizer)
        for batch in batches:
            for first, ids, edges in make.encode(batch.column("text"), end_id):
                sizes = np.diff(edges)
                pieces = -(-sizes // length)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                cuts = np.append(edges[owner] + start, len(ids))
                offsets = (cuts * make.kind().itemsize).astype(np.int32)
                yield pa.record_batch([
                    batch.column("doc_id").take(pa.array(owner + first)), pa.array(start), pa.array(np.diff(cuts)),
                    pa.array(sizes[owner]), pa.Array.from_buffers(pa.binary(), len(owner), [
                        None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(make.kind))])],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])
    return run


def _pack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, rows = TaskContext.get().partitionId() << 40, [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            group = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            sizes = group.column("length").to_numpy()
            order = np.argsort(-sizes, kind="stable")
            places = np.array(first_fit(sizes[order].tolist(), length), np.int64)
            group = group.take(pa.array(order))
            width = len(group.column("ids")[0].as_buffer()) // int(sizes[order[0]])
            wide = [np.frombuffer(i.as_buffer(), f"<u{width}").astype("<u4").tobytes() for i in group.column("ids")]
            out = group.set_column(4, "ids", pa.array(wide, pa.binary())) \
                .append_column("sequence_id", pa.array(places[:, 0] + sequence)) \
                .append_column("offset", pa.array(places[:, 1]))
            sequence += int(places[:, 0].max()) + 1
            return out

        for batch in batches:
            while len(batch):
                held.append(batch.slice(0, GROUP - rows))
                rows += len(held[-1])
                batch = batch.slice(len(held[-1]))
                if rows == GROUP:
                    yield packed()
                    held, rows = [], 0
        if rows:
            yield packed()
    return run


def pack(documents: DataFrame, tokenizer: Broadcast, end_id: int, length: int = 1024) -> DataFrame:
    """Training sequences of at most ``length`` tokens, one row per piece of a document.

    Each text's tokens are followed by ``end_id``; a null text counts as empty and has that token
    alone. Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (the piece's place in its sequence, without gaps from 0). Repeated rows are packed each.
    """
    ship_package(documents.sparkSession)
    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, end_id, length), PIECE)
    draw = F.xxhash64("doc_id", "start", "ids")
    return pieces.repartition(draw).sortWithinPartitions(draw, "doc_id", "start").mapInArrow(
        _pack(length), f"{PIECE}, sequence_id long, offset long")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024 tokens."""
    packed = pack(table(spark, tables_dir, "documents"), broadcast_tokenizer(spark, "byte_bpe_50k.json"), 0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
