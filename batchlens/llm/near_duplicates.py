"""N-gram Jaccard join: groups of documents whose sets of word shingles are nearly equal.

Two sets this similar differ in few shingles, so they share one among the first few of each (the
prefix) in any common order. Shingles are ordered by class, rare before frequent, then by hash.
Rare ones are indexed singly. A document without enough rare ones extends its prefix by frequent
ones, of which two must be shared, and these are indexed in pairs. Long texts would have too many
pairs; they index frequent shingles singly as well.

Documents with equal sets are one node. Most near copies also agree in the smallest shingles of some part of
their sets, of which there are few. In each list of nodes that agree so, all are first compared with a few of
them, and each is linked to the closest. This joins a group of near copies without comparing all its pairs.
When few nodes can have missed their group, the index is searched for pairs that are still in different
groups. Entries with the same nodes, as a passage has that two texts share, count as one list there.

A comparison starts with sketches of 512 bits, in which every shingle of a set flips one bit. Two
sets differ in at least as many shingles as their sketches do in bits, so most pairs end there, and
nearly all others at wider sketches that grow with the text. The sets themselves are made anew from
the text, for the documents of the pairs that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.operators.components import components
from batchlens.llm.words import BASE, SPACED_LOWER, grams, mix, signed, words_of
from batchlens.llm.working import row_key, ship_package, unused_name
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

FREQUENT = 128           # sets from which a shingle counts as frequent
PORTION = 1 << 22        # shingles that a task counts at a time
PAIRED_SIZE = 600        # largest set whose frequent shingles are indexed in pairs
FREQUENT_LIMIT = 1 << 21  # most shingles in that class: 16 MB are sent to each worker
BANDS = 4                # places where near copies are looked for at first
PIVOTS = 32              # nodes of a list with which the others are compared at first
FEW_PAIRS = 100          # such rounds go on while more pairs than that are left for each node, by a rough estimate
PAIRS_HELD = 1 << 20     # pairs that a task gathers before it passes them on
SKETCH_WORDS = 8
KEY = "struct<a: bigint, b: bigint>"


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``n``-word shingles as ascending hashes; of a shorter text all words."""
    for words in words_of(column, SPACED_LOWER):
        hashes = grams(words.hashes, n)
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            if last - first >= n:
                yield np.unique(hashes[first:last - n + 1])
            elif last > first:
                yield grams(words.hashes[first:last], int(last - first)) ^ np.uint64(BASE)
            else:
                yield np.zeros(0, np.uint64)


def prefix_length(size: int, percent: int) -> int:
    """One more than the shingles in which a set may differ from a similar one."""
    return size - (size * percent + 99) // 100 + 1


def shared_values(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur ``least`` times or more, and how often; ``values`` is sorted in place to save memory."""
    values.sort()
    last = len(values) - least + 1
    if last <= 0:
        return values[:0].copy(), np.zeros(0, np.int64)
    often = values[:last] == values[least - 1:]
    often[1:] &= values[1:last] != values[:last - 1]
    found = values[often.nonzero()[0]]
    return found, np.searchsorted(values, found, "right") - np.searchsorted(values, found)


def _shared_shingles(n: int, least: int):
    """How many sets of a portion have each shingle, for those that at least ``least`` have."""
    def counted(held: np.ndarray) -> pa.RecordBatch:
        shingles, counts = shared_values(held, least)
        return pa.record_batch([pa.array(signed(shingles)), pa.array(counts)], names=["shingle", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(PORTION, np.uint64), 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                for shingles in shingle_sets(batch.column(0).slice(start, 1000), n):
                    if size + len(shingles) > len(held):
                        yield counted(held[:size])
                        held, size = held if len(shingles) <= len(held) else np.empty(len(shingles), np.uint64), 0
                    held[size:size + len(shingles)] = shingles
                    size += len(shingles)
        yield counted(held[:size])
    return run


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int, paired_size: int = PAIRED_SIZE) -> np.ndarray:
    """Index entries of a set; any two sets of the given similarity have one in common.

    Frequent shingles are indexed in pairs up to ``paired_size``, and singly in sets that may be similar to
    a larger one.
    """
    if len(shingles) < 2:
        return shingles[:0]
    length = prefix_length(len(shingles), percent)
    place = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    common = frequent[place] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    found = [shingles[~common][:length]]
    often = shingles[common][:length - len(found[0]) + 1]
    if len(found[0]) < length:
        if len(shingles) <= paired_size:
            one, other = np.triu_indices(len(often), 1)
            found.append(mix(often[one] * np.uint64(BASE) + often[other]))
        if len(shingles) * 100 >= paired_size * percent:
            found.append(often[:length - len(found[0])])
    return np.concatenate(found)


def bands(shingles: np.ndarray) -> np.ndarray:
    """Hashes of a set's smallest shingles in two of eight classes each; near copies mostly share one."""
    classes, first = np.unique(shingles & np.uint64(2 * BANDS - 1), return_index=True)
    least = np.zeros(2 * BANDS, np.uint64)
    least[classes.astype(np.int64)] = shingles[first]
    one, other = least[::2], least[1::2]
    return mix(one * np.uint64(BASE) + other)[(one | other) != 0]


def sketch(shingles: np.ndarray) -> bytes:
    """Bits that tell which of 512 classes hold an odd number of a set's shingles."""
    bits = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def wide_sketch(shingles: np.ndarray) -> bytes:
    """The same with at least as many bits as shingles, and so as telling for long texts."""
    size = max(64, 1 << max(0, len(shingles) - 1).bit_length())
    bits = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """In how many shingles two sets differ at least, by their wide sketches."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(a) != len(b):  # a sketch's halves add up to the sketch of half the size
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.unpackbits(a ^ b).sum())


def _runs(values: np.ndarray) -> np.ndarray:
    """For each value, where its run of equal values starts."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return np.repeat(first, np.diff([*first, len(values)]))


def _alike(percent: int, pivots: int | None):
    """Pairs of nodes that share a list and may be similar by their sizes and sketches.

    Rows come list by list. With ``pivots``, each node is compared with the first so many of its list, and
    only its closest pair is returned. Otherwise a list's rows come group by group, and all pairs of
    different groups are compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            size = batch.column("size").to_numpy()
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
            rows = [batch.column(name).to_numpy() for name in ("entry", "node", "root")] + [size, sketches]
            old = 0
            if held is not None and held[0][0] == rows[0][0]:  # the last batch ended within this list
                old, rows = len(held[0]), [np.concatenate(both) for both in zip(held, rows)]
            entry, node, root, size, sketches = rows
            start = _runs(entry)
            if pivots:
                before = np.minimum(np.arange(len(entry)) - start, pivots)
            else:
                before = np.maximum(_runs(root), start) - start
            before[:old] = 0
            order = np.argsort(-before, kind="stable")
            counts = len(before) - np.searchsorted(np.sort(before), np.arange(before.max()), "right")
            closest, partner = np.full(len(entry), np.inf), np.full(len(entry), -1)
            found, n_found = [], 0
            for place, count in enumerate(counts):
                one = order[:count]
                other = start[one] + place
                near = (np.minimum(size[one], size[other]) * 100 >= np.maximum(size[one], size[other]) * percent) \
                    & (root[one] != root[other])
                one, other = one[near], other[near]
                bits = np.bitwise_count(sketches[one] ^ sketches[other]).sum(axis=1, dtype=np.int64)
                sizes = size[one] + size[other]
                near = bits * (100 + percent) <= sizes * (100 - percent)
                if pivots:
                    share = bits / sizes
                    near &= share < closest[one]
                    closest[one[near]], partner[one[near]] = share[near], other[near]
                elif near.any():
                    found.append((one[near], other[near]))
                    n_found += len(found[-1][0])
                    if n_found >= PAIRS_HELD:
                        yield named(node, found)
                        found, n_found = [], 0
            if pivots:
                one = np.flatnonzero(partner >= 0)
                found = [(one, partner[one])]
            if found:
                yield named(node, found)
            held = [column[start[-1]:][:pivots] for column in rows]

    def named(node: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        one, other = (node[np.concatenate(side)] for side in zip(*found))
        pairs = np.unique(np.stack([np.maximum(one, other), np.minimum(one, other)], axis=1), axis=0)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return run


def _close(percent: int):
    """Pairs whose wide sketches allow the similarity asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("sizes").to_pylist()
            near = [least_difference(one, other) * (100 + percent) <= size * (100 - percent) for one, other, size in zip(
                batch.column("one").to_pylist(), batch.column("other").to_pylist(), sizes)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def _arrays(hashes: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(np.concatenate(hashes))))


def _index(n: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, common = TaskContext.get().partitionId() << 33, frequent.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sizes, contents, sketches, wide, places, entries = [], [], [], [], [], []
                for shingles in shingle_sets(part.column("text"), n):
                    sizes.append(len(shingles))
                    contents.append(hashlib.blake2b(shingles, digest_size=16).digest())
                    sketches.append(sketch(shingles))
                    wide.append(wide_sketch(shingles))
                    places.append(bands(shingles))
                    entries.append(signatures(shingles, common, percent))
                yield pa.record_batch([
                    pa.array(np.arange(row, row + len(part))), part.column("doc_id"), part.column("key"),
                    pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                    pa.array(sketches, pa.binary()), pa.array(wide, pa.binary()), _arrays(places), _arrays(entries)],
                    names=["row", "doc_id", "key", "n_shingles", "content", "sketch", "wide", "bands", "entries"])
                row += len(part)
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield pa.record_batch([part.column("node"), _arrays(list(shingle_sets(part.column("text"), n)))],
                                      names=["node", "shingles"])
    return run


def shared_entries(entries: DataFrame) -> DataFrame:
    """Those rows (entry, node) whose entry occurs in others too. Rows are shuffled once."""
    return entries.withColumn("n", F.count("*").over(Window.partitionBy("entry"))).filter("n > 1").drop("n")


def different_lists(entries: DataFrame) -> DataFrame:
    """For each node its ``lists``: the shared entries, of which those with the same nodes count as one."""
    members = F.bit_xor(F.xxhash64("node")).over(Window.partitionBy("entry"))
    return shared_entries(entries).select("node", members.alias("list")) \
        .groupBy("node").agg(F.collect_set("list").alias("lists"))


def near_duplicate_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``documents``, its group of near copies.

    Words are separated by ASCII white space; A-Z count as a-z. A document's set holds its distinct
    ``n``-word shingles, or all its words as one shingle if they are fewer. Documents are linked if
    their sets' intersection has at least ``percent`` hundredths of their union. Columns: ``key``
    (see :func:`row_key`), ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links lead to, and ``group``, the same for all of a group. Null and empty texts have no
    shingles and no links. A null id is never the smallest, unless a group has no other. Repeated rows
    each get a row.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50: two shared shingles are needed to index pairs")
    spark = documents.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "near-duplicates")
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("key"))
    often = source.select("text").mapInArrow(
        _shared_shingles(n, max(2, FREQUENT // 32)), "shingle long, count long").groupBy("shingle") \
        .agg(F.sum("count").alias("count")).filter(F.col("count") >= FREQUENT) \
        .orderBy(F.desc("count"), "shingle").limit(FREQUENT_LIMIT).select("shingle").toPandas()
    frequent = spark.sparkContext.broadcast(np.sort(often["shingle"].to_numpy(np.int64).view(np.uint64)))
    scanned = tables.save("scanned", source.mapInArrow(
        _index(n, percent, frequent),
        f"row long, doc_id long, key {KEY}, n_shingles long, content binary, sketch binary, "
        "wide binary, bands array<long>, entries array<long>"))
    nodes = tables.save("nodes", scanned.filter("n_shingles > 0").groupBy("content").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id")))
    distinct = scanned.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), F.col("n_shingles").alias("size"), "sketch", "bands", "entries")

    def lists_of(column: str) -> DataFrame:
        """Nodes with the lists that they share by their hashes in ``column``."""
        return tables.save(f"lists-{column}", different_lists(distinct.select(F.explode(column).alias("entry"), "node"))
                           .join(distinct.select("node", "size", "sketch"), "node"))

    lists, n_nodes = lists_of("bands"), nodes.count()
    keys = scanned.select(F.col("row").alias("node"), "key")

    def linked(pairs: DataFrame, step: int) -> DataFrame:
        """Pairs (a, b) that wider sketches leave, and whether their sets are similar enough."""
        first, second = (scanned.select(F.col("row").alias(node), F.col("wide").alias(name), F.col("n_shingles").alias(size))
                         for node, name, size in (("a", "one", "n"), ("b", "other", "m")))
        pairs = tables.save(f"pairs-{step}", pairs.distinct().join(first, "a").join(second, "b").select(
            "a", "b", "one", "other", (F.col("n") + F.col("m")).alias("sizes")).mapInArrow(
            _close(percent), "a long, b long"))
        wanted = tables.save(f"wanted-{step}", keys.join(
            pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi"))
        sets = tables.save(f"sets-{step}", source.select("key", "text").join(wanted, "key").select("node", "text")
                           .mapInArrow(_sets(n), "node long, shingles array<long>").dropDuplicates(["node"]))
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a") \
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
        common = F.size(F.array_intersect("one", "other")).cast("long")
        union = F.size("one") + F.size("other") - common
        judged = tables.save(f"judged-{step}", both.select("a", "b", (common * 100 >= union * percent).alias("similar")))
        tables.drop(f"pairs-{step}", f"wanted-{step}", f"sets-{step}")
        return judged

    groups, step, last = spark.createDataFrame([], "node long, root long"), 0, False
    while True:
        labelled = lists.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")) if step \
            else lists.withColumn("root", F.col("node"))
        # Pivots are drawn anew for each list, so that a node meets others in each of its lists.
        rows = labelled.select("node", "root", "size", "sketch", F.explode("lists").alias("entry")).repartition("entry") \
            .sortWithinPartitions("entry", "root" if last else F.xxhash64("node", "entry", F.lit(step)))
        judged = linked(rows.mapInArrow(_alike(percent, None if last else PIVOTS), "a long, b long"), step)
        n_found, n_wrong = judged.agg(F.count_if("similar"), F.count_if(~F.col("similar"))).first()
        if n_found:
            # Earlier links are in the groups already, each node one step from its root.
            found = judged.filter("similar").select("a", "b")
            groups = components(found.union(groups) if step else found, tables, f"groups-{step}")
        tables.drop(f"judged-{step}")
        if last:
            break
        # Nodes whose closest pivot was a wrong one may each be compared with a whole group.
        largest = groups.groupBy("root").count().agg(F.max("count")).first()[0] or 0
        last, step = min(n_found, n_wrong) * largest <= n_nodes * FEW_PAIRS, step + 1
        if last:
            lists = lists_of("entries")
    tables.drop("lists-bands", "lists-entries")
    members = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_content = members.join(least, "root").select("content", "root", "component_id")
    return tables.save("groups", scanned.select("key", "doc_id", "n_shingles", "content").join(
        by_content, "content", "left").select(
        "key", "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"), F.col("root").alias("group")))


def keep_one_of_each_group(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents``, with all their columns, of each group of near copies only the smallest id.

    Texts without words belong to no group and stay. Rows equal in id and text stay once.
    """
    groups = near_duplicate_groups(documents, n, percent)
    first = groups.filter(F.col("group").isNotNull()).groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key")
    name = unused_name(documents, "row_key")
    kept = first.union(groups.filter(F.col("group").isNull()).select("key")).withColumnRenamed("key", name)
    return documents.withColumn(name, row_key()).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), 3, 90).select(
        "doc_id", "n_shingles", "component_id")
