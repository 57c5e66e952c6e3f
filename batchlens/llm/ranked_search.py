"""Ranked lexical search: the best documents for each of many texts, by a tree of the documents' terms.

Each document is kept as the vector of those of its terms that some query has, in order of their frequency.
Sorted, these vectors form a trie (an FP-tree), in which documents that share frequent terms share a path.
No document below a node can score more than the node's largest count of each term and its smallest
length allow. A search goes down the tree and leaves out every part whose bound is below the ten
best scores found so far, for all queries at once. Documents are spread over tasks, each with trees of its
own, and the best of all tasks are ranked.

Queries are taken in blocks of a bounded size, each with one pass over the documents.

A document's score sums ``w * (10**9 * tf div (1000 * tf + 8 * m))`` over a query's terms with repeats, where
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 25 + (75 * n * N) div L``, for N documents with terms
and L terms in all, df documents with the term, and tf of the document's n terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.words import ALPHANUMERIC_LOWER, words_of
from batchlens.llm.working import ship_package
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

BLOCK_CELLS = 1 << 22   # queries times distinct terms of a block: 32 MB
BLOCK_QUERIES = 1024
TREE_ENTRIES = 1 << 20  # terms of the documents of one tree
LEAF = 32               # documents that are scored without a further look at bounds
DEPTH = 12              # terms by which documents are sorted
EXACT = 1 << 53         # whole numbers below this are exact in a double
VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


@dataclass
class Queries:
    """A block of queries: ``counts[q, t]`` is how often query q has the term with hash ``terms[t]``."""

    rows: list[int]
    terms: np.ndarray
    counts: np.ndarray


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries ``row, text`` in blocks; only one block is on the driver at a time."""
    rows, hashes, distinct = [], [], 0

    def block() -> Queries:
        terms = np.unique(np.concatenate(hashes))
        counts = np.zeros((len(rows), len(terms)))
        for query, found in enumerate(hashes):
            np.add.at(counts[query], np.searchsorted(terms, found), 1)
        return Queries(rows, terms, counts)

    for item in items.toLocalIterator():
        found = np.concatenate([np.zeros(0, np.uint64)] + [
            w.hashes for w in words_of(pa.array([item["text"]], pa.string()), ALPHANUMERIC_LOWER)])
        more = len(np.unique(found))
        if rows and (len(rows) == BLOCK_QUERIES or (len(rows) + 1) * (distinct + more) > BLOCK_CELLS):
            yield block()
            rows, hashes, distinct = [], [], 0
        rows.append(item["row"])
        hashes.append(found)
        distinct += more
    if rows:
        yield block()


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.astype(np.int32)))


def _restrict(vocabulary: Broadcast):
    """Each document's number of terms, and the counts of those in the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for words in words_of(batch.column("text"), ALPHANUMERIC_LOWER):
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                of = np.repeat(np.arange(words.last - words.first), words.counts())
                hit = known[place] == words.hashes
                entries, counts = np.unique(of[hit] * len(known) + place[hit], return_counts=True)
                edges = np.searchsorted(entries, np.arange(words.last - words.first + 1) * len(known))
                yield pa.record_batch([
                    batch.column("doc_id").slice(words.first, words.last - words.first), pa.array(words.counts()),
                    _lists(entries % len(known), edges), _lists(counts, edges)], ["doc_id", "n", "terms", "counts"])
    return run


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(found))
        more[:len(found)] += found
        found = more
    yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], ["term", "df"])


class Search:
    """The best ``k`` documents of each query so far."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, k: int):
        largest = (counts @ weights).max(initial=0) * 10 ** 6
        self.worth = (counts * weights).astype(np.float64 if largest < EXACT else np.int64)
        self.scores = np.zeros((len(counts), k), np.int64)
        self.ids = np.full((len(counts), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, m: np.ndarray, terms: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> None:
        """Search one tree. Terms are numbered by frequency, and ascend within each document."""
        lengths = np.diff(edges)
        path = np.full((len(ids), DEPTH), -1)
        for depth in range(DEPTH):
            has = lengths > depth
            path[has, depth] = terms[edges[:-1][has] + depth]
        order = np.lexsort(path.T[::-1])
        self.ids_of, self.m, path = ids[order], m[order], path[order]
        self.edges = np.concatenate([[0], np.cumsum(lengths[order])])
        moved = np.repeat(edges[:-1][order] - self.edges[:-1], lengths[order]) + np.arange(len(terms))
        self.terms, self.counts = terms[moved], counts[moved]
        nodes = [(0, len(ids), 0, np.arange(len(self.scores)))]
        while nodes:
            first, last, depth, queries = nodes.pop()
            queries = self._promising(first, last, queries)
            if not len(queries):
                continue
            if last - first <= LEAF:
                self._score(first, last, queries)
                continue
            cuts = np.zeros(0, np.int64)
            while depth < DEPTH and not len(cuts):  # a path without branches is one node
                cuts = np.flatnonzero(np.diff(path[first:last, depth])) + first + 1
                depth += 1
            if not len(cuts):
                cuts = np.arange(first + LEAF, last, LEAF)
            nodes += [(a, b, depth, queries) for a, b in zip([first, *cuts], [*cuts, last])]

    def _promising(self, first: int, last: int, queries: np.ndarray) -> np.ndarray:
        """The queries for which a document from ``first`` to ``last`` could be among the best."""
        part = slice(self.edges[first], self.edges[last])
        most = np.zeros(self.worth.shape[1], np.int64)
        np.maximum.at(most, self.terms[part], self.counts[part])
        present = np.flatnonzero(most)
        most = most[present]
        bound = self.worth[np.ix_(queries, present)] @ (10 ** 9 * most // (1000 * most + 8 * self.m[first:last].min()))
        return queries[(bound > 0) & (bound >= self.scores[queries, -1])]

    def _score(self, first: int, last: int, queries: np.ndarray) -> None:
        part = slice(self.edges[first], self.edges[last])
        document = np.repeat(np.arange(last - first), np.diff(self.edges[first:last + 1]))
        present, term = np.unique(self.terms[part], return_inverse=True)
        tf, gains = self.counts[part].astype(np.int64), np.zeros((len(present), last - first), self.worth.dtype)
        gains[term, document] = 10 ** 9 * tf // (1000 * tf + 8 * self.m[first:last][document])
        scores = (self.worth[np.ix_(queries, present)] @ gains).astype(np.int64)
        better = ((scores > 0) & (scores >= self.scores[queries, -1:])).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(self.ids_of[first:last], (len(queries), last - first))])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        self.ids[queries] = np.take_along_axis(ids, best, 1)


def _search(block: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights, renumbered, n_docs, n_terms = block.value
        search, waiting, size = Search(counts, weights, k), [], 0

        def plant() -> None:
            docs = pa.Table.from_batches(waiting).combine_chunks()
            columns = [docs.column(c).combine_chunks() for c in ("terms", "counts")]
            edges = columns[0].offsets.to_numpy().astype(np.int64) - columns[0].offsets[0].as_py()
            terms, found = renumbered[columns[0].flatten().to_numpy()], columns[1].flatten().to_numpy()
            order = np.argsort(np.repeat(np.arange(len(docs)), np.diff(edges)) * len(renumbered) + terms)
            n = docs.column("n").to_numpy()
            m = np.array([25 + 75 * int(x) * n_docs // n_terms for x in n], np.int64)
            search.add(docs.column("doc_id").to_numpy(), m, terms[order], found[order], edges)

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size > TREE_ENTRIES:
                plant()
                waiting, size = [], 0
        if size:
            plant()
        query, at = np.nonzero(search.scores)
        yield pa.record_batch([pa.array(query), pa.array(search.ids[query, at]), pa.array(search.scores[query, at])],
                              ["query", "doc_id", "score"])
    return run


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of ASCII
    letters, digits and all other non-ASCII characters, with A-Z in lower case. Equal scores rank by
    ``doc_id``. Null and empty texts have no terms: such documents aren't found, and such items find nothing.
    Rows of ``items`` with the same id are ranked apart. Repeated documents rank side by side, and one
    without id can't be named and is left out, though it counts in the statistics.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "search")
    items = tables.save("items", items.select("item_id", "text").withColumn("row", F.monotonically_increasing_id()))
    found = spark.createDataFrame([], "row long, doc_id long, score long")
    for number, block in enumerate(_blocks(items)):
        if not len(block.terms):
            continue
        vectors = tables.save(f"vectors-{number}", documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _restrict(spark.sparkContext.broadcast(block.terms)), VECTORS).filter("n > 0"))
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        df = np.zeros(len(block.terms), np.int64)
        for term, docs in vectors.select("terms").mapInArrow(_document_frequency, "term long, df long").groupBy(
                "term").agg(F.sum("df")).collect():  # at most the terms of the block
            df[term] = docs
        order = np.argsort(-df, kind="stable")
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df[order].tolist()])
        shared = spark.sparkContext.broadcast(
            (block.counts[:, order], weights, np.argsort(order), n_docs, n_terms))
        rows = spark.createDataFrame(list(enumerate(block.rows)), "query long, row long")
        best = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
            _search(shared, k), "query long, doc_id long, score long")
        found = found.union(best.join(F.broadcast(rows), "query").select("row", "doc_id", "score"))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(items.drop("text"), "row").select(
        "item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
