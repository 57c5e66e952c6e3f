"""Masked pseudo-likelihood: how well each word of a text fits the words on both sides of it.

A small network sees the two words before and the two after a place and predicts the class of the
word there, one of 4096 by hash, in two steps of 64. How likely the word is within its class follows
from counts of all words in the corpus. The sum of all words' conditional log-probabilities scores a
document.

Training covers the whole corpus and runs where the data is. A start on a bounded sample is sent to
all tasks, each goes over all its documents, and the tasks' parameters are averaged by their numbers
of words. Never more than one model reaches the driver. Word counts stay a table, which grows with the
corpus: every task gets those of frequent words, and rare words are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.words import SPACED_LOWER, Words, signed, words_of
from batchlens.llm.working import ship_package
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

HALF = 64                  # a class is two digits below this
CLASSES = HALF * HALF
SIDES = (-2, -1, 1, 2)     # where the context stands
WIDTH = 16
BATCH = 4096
START_ROWS = 2000          # documents for the start
START_CHARS = 8192         # characters of each that the start reads
FREQUENT = 1 << 16         # one in so many words makes a word frequent, so there are no more such words
UNSEEN = 0.5               # occurrences that all unseen words of a class count as

Model = dict[str, np.ndarray]


@dataclass
class Trained:
    """What a corpus taught: the model of classes, and how often each word occurs."""

    model: Model
    counts: DataFrame          # word (its hash) and n, for every word
    class_counts: np.ndarray   # words of each class
    frequent: np.ndarray       # hashes of the frequent words, ascending
    frequent_counts: np.ndarray


def new_model(seed: int = 0) -> Model:
    """Small random parameters. The last row of ``words`` stands for what is beyond the text."""
    random = np.random.default_rng(seed)
    return {"words": random.normal(0, 0.1, (CLASSES + 1, WIDTH)).astype(np.float32),
            "sides": np.ones((len(SIDES), WIDTH), np.float32) + random.normal(0, 0.1, (len(SIDES), WIDTH)).astype(np.float32),
            "first": np.zeros((WIDTH + 1, HALF), np.float32),
            "second": np.zeros((WIDTH + 1, HALF), np.float32),
            "pairs": np.zeros((HALF, HALF), np.float32)}


def in_context(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's class, and the classes around it."""
    classes = (words.hashes & np.uint64(CLASSES - 1)).astype(np.int64)
    padded = np.pad(classes, 2, constant_values=CLASSES)
    left, counts = words.left(), words.counts()
    before = np.repeat(counts, counts) - left
    around = np.stack([padded[2 + s:2 + s + len(classes)] for s in SIDES], axis=1)
    for i, s in enumerate(SIDES):
        around[(before + s < 0) | (left - s <= 0), i] = CLASSES
    return classes, around


def examples(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By chunk: each word's class, the classes around it, and the texts' edges."""
    for words in words_of(column, SPACED_LOWER):
        yield *in_context(words), words.bounds


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    x /= x.sum(axis=1, keepdims=True)
    return x


def predict(model: Model, classes: np.ndarray, around: np.ndarray):
    """Probabilities of both digits, and the hidden values that they come from."""
    seen = model["words"][around]
    hidden = np.tanh(np.einsum("nsw,sw->nw", seen, model["sides"]))
    with_one = np.concatenate([hidden, np.ones((len(hidden), 1), np.float32)], axis=1)
    first = _softmax(with_one @ model["first"])
    second = _softmax(with_one @ model["second"] + model["pairs"][classes // HALF])
    return first, second, with_one, seen


def log_probabilities(model: Model, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class, given the words around it."""
    out = np.zeros(len(classes))
    for at in range(0, len(classes), BATCH):
        now = slice(at, at + BATCH)
        first, second, _, _ = predict(model, classes[now], around[now])
        row = np.arange(len(first))
        out[now] = np.log(first[row, classes[now] // HALF] + 1e-30) + np.log(second[row, classes[now] % HALF] + 1e-30)
    return out


def train(model: Model, classes: np.ndarray, around: np.ndarray, rate: float = 0.5) -> None:
    """One pass of gradient descent, in place."""
    for at in range(0, len(classes), BATCH):
        target, context = classes[at:at + BATCH], around[at:at + BATCH]
        first, second, hidden, seen = predict(model, target, context)
        row, step = np.arange(len(target)), np.float32(rate / len(target))
        first[row, target // HALF] -= 1
        second[row, target % HALF] -= 1
        back = (first @ model["first"][:-1].T + second @ model["second"][:-1].T) * (1 - hidden[:, :-1] ** 2)
        model["first"] -= step * (hidden.T @ first)
        model["second"] -= step * (hidden.T @ second)
        one = np.zeros((len(target), HALF), np.float32)
        one[row, target // HALF] = 1
        model["pairs"] -= 8 * step * (one.T @ second)
        to_words = (back[:, None, :] * model["sides"]).reshape(-1, WIDTH)
        model["sides"] -= step * np.einsum("nw,nsw->sw", back, seen)
        which = context.ravel()
        for i in range(WIDTH):
            model["words"][:, i] -= 20 * step * np.bincount(which, to_words[:, i], CLASSES + 1)


def flat(model: Model) -> np.ndarray:
    return np.concatenate([v.ravel() for v in model.values()])


def unflat(values: np.ndarray) -> Model:
    out, at = {}, 0
    for name, like in new_model().items():
        out[name] = values[at:at + like.size].reshape(like.shape).astype(np.float32)
        at += like.size
    return out


def _train_part(start):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = {k: v.copy() for k, v in start.value.items()}, 0
        for batch in batches:
            for classes, around, _ in examples(batch.column(0)):
                train(model, classes, around)
                n += len(classes)
        if n:
            values = flat(model)
            yield pa.record_batch([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values.astype(np.float64) * n),
                                   pa.array(np.full(len(values), n))], names=["place", "total", "n"])
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(0), SPACED_LOWER):
            found, n = np.unique(words.hashes, return_counts=True)
            yield pa.record_batch([pa.array(signed(found)), pa.array(n)], names=["word", "n"])


def _score(shared):
    """Per row: its log-probability but for the counts of rare words, and those words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_counts, frequent, frequent_counts = shared.value
        of_class = np.log(class_counts + UNSEEN)
        padded, of_word = np.append(frequent, 0), np.log(np.append(frequent_counts, 1))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for words in words_of(batch.column("text"), SPACED_LOWER):
                classes, around = in_context(words)
                hashes = signed(words.hashes)
                place = np.searchsorted(frequent, hashes)
                known = (place < len(frequent)) & (padded[place] == hashes)
                each = log_probabilities(model, classes, around) - of_class[classes] + np.where(known, of_word[place], 0)
                total = np.concatenate([[0], np.cumsum(each)])[words.bounds]
                rare, n = np.flatnonzero(~known), words.last - words.first
                yield pa.record_batch([
                    pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(words.first, n),
                    pa.array(words.counts()), pa.array(np.diff(total)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.bounds).astype(np.int32)),
                                             pa.array(hashes[rare]))],
                    names=["row", "doc_id", "n_words", "log_probability", "rare"])
                row += n
    return run


def start_texts(documents: DataFrame) -> pa.Array:
    """The beginnings of a few documents, chosen by a hash so that every source has its share."""
    return documents.select(F.left("text", F.lit(START_CHARS)).alias("text"), F.xxhash64("doc_id", "text").alias("hash")) \
        .orderBy("hash").limit(START_ROWS).select("text").toArrow().column(0).combine_chunks()


def train_model(documents: DataFrame) -> Model:
    """A model of the classes of words in all ``documents``."""
    spark = documents.sparkSession
    model = new_model()
    for classes, around, _ in examples(start_texts(documents)):
        train(model, classes, around)
    parts = documents.select("text").mapInArrow(_train_part(spark.sparkContext.broadcast(model)),
                                                "place int, total double, n long")
    values = parts.groupBy("place").agg((F.sum("total") / F.sum("n")).alias("value")).orderBy("place").toPandas()
    return unflat(values["value"].to_numpy()) if len(values) else model


def train_on(documents: DataFrame) -> Trained:
    """Learn from the words in all ``documents``."""
    ship_package(documents.sparkSession)
    counts = WorkingTables(documents.sparkSession, "word-counts").save(
        "counts", documents.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    by_class = counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(F.sum("n").alias("n")).toPandas()
    class_counts = np.zeros(CLASSES, np.int64)
    class_counts[by_class["class"].to_numpy(np.int64)] = by_class["n"]
    frequent = counts.filter(F.col("n") >= int(class_counts.sum()) / FREQUENT).toPandas().sort_values("word")
    return Trained(train_model(documents), counts, class_counts,
                   frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))


def pseudo_likelihood(documents: DataFrame, trained: Trained | None = None) -> DataFrame:
    """For each row of ``documents``, how likely its words are where they stand.

    Columns: ``doc_id``, ``n_words``, ``log_probability`` (the sum over all words) and ``score``
    (its mean per word; null without words, as in null and empty texts). Unless ``trained`` is
    given, all ``documents`` are learned from. Repeated rows each get a row.
    """
    spark = documents.sparkSession
    ship_package(spark)
    trained = trained or train_on(documents)
    shared = spark.sparkContext.broadcast(
        (trained.model, trained.class_counts, trained.frequent, trained.frequent_counts))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = WorkingTables(spark, "pseudo-likelihood").save("scored", documents.select("doc_id", "text").mapInArrow(
        _score(shared), f"row long, doc_id {id_type}, n_words long, log_probability double, rare array<long>"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(trained.counts, "word", "left") \
        .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(UNSEEN)))).alias("of_rare"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("log_probability") + F.coalesce("of_rare", F.lit(0.0))).alias("log_probability")) \
        .withColumn("score", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))


def pseudo_likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model of the whole corpus."""
    return pseudo_likelihood(table(spark, tables_dir, "documents"))
