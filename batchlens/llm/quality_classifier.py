"""Quality classifier learned from good examples and unlabelled text.

Positive-unlabelled learning: only documents known to be good carry a label. The classifier
minimises the non-negative unbiased risk, which takes the loss on bad text from the unlabelled
documents, less the share of it that good ones among them explain. That share, the class prior, is
estimated first: a classifier tells the trusted documents from unlabelled ones, and among those that
look most trusted, unlabelled documents are as frequent as good ones are among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.words import SPACED_LOWER, words_of
from batchlens.llm.working import drop_rows, row_key, ship_package
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

SAMPLE = 20_000     # most trusted documents that the fit uses
NEWTON_STEPS = 20   # most steps of a fit, each one pass over the features of all documents
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:", b"!?", b"|", b"#*$%&", b"<>{}[]()=/\\_~^@+",
         bytes(range(128, 192))]
N_FEATURES = len(KINDS) + 4
KEY = "struct<a: bigint, b: bigint>"


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """A row of numbers per text, chunk by chunk, from whole texts."""
    for words in words_of(column, SPACED_LOWER):
        n, size = words.counts(), np.diff(words.edges)

        def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

        shares = []
        for kind in KINDS:
            flag = np.zeros(256, bool)
            flag[list(kind)] = True
            shares.append(per_text(flag[words.data], words.edges) / (size + 20))
        owner = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((words.hashes, owner))
        again = np.zeros(len(owner), bool)
        again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        twice = np.zeros(len(owner), bool)
        twice[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        lengths = per_text(words.ends - words.starts, words.bounds)
        yield np.column_stack([
            np.sqrt(np.column_stack(shares)), np.sqrt(per_text(twice, words.bounds) / (n + 5)),
            per_text(again, words.bounds) / (n + 5) / np.log(n + 10), np.log((lengths + 50) / (n + 10)),
            np.log1p(n) / 10]).astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for rows in text_features(batch.column("text")):
            part = batch.slice(done, len(rows))
            done += len(rows)
            edges = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.record_batch([part.column("doc_id"), part.column("key"), pa.ListArray.from_arrays(
                pa.array(edges), pa.array(rows.ravel()))], names=["doc_id", "key", "features"])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(len(batch), N_FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Classifier:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return _sigmoid(_design(rows, self.mean, self.scale) @ self.weights)


def _design(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((rows - mean) / scale, -8, 8)
    return np.column_stack([x, np.maximum(np.abs(x) - 1.5, 0), np.ones(len(x))])


def _totals(features: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of ``measure``, which makes ``size`` numbers of each batch of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(_rows(batch))
        yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], names=["total"])

    found = features.select("features").mapInArrow(run, "total array<double>").select(
        F.posexplode("total").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total")).toPandas()
    total = np.zeros(size)
    total[found["at"]] = found["total"]
    return total


def _moments(x: np.ndarray, sign: int, weights: np.ndarray) -> np.ndarray:
    """Summed logistic loss of calling texts bad (sign 1) or good (-1), with its first and second derivatives."""
    f = sign * (x @ weights)
    p = _sigmoid(f)
    return np.concatenate([[np.logaddexp(0, f).sum()], sign * (x.T @ p), (x.T @ (x * (p * (1 - p))[:, None])).ravel()])


def estimate_prior(trusted: np.ndarray, share_above: Callable[[np.ndarray], np.ndarray]) -> float:
    """Share of good texts among unlabelled ones, from trusted texts' scores.

    ``share_above`` tells which share of unlabelled texts reaches each of some scores. Above any
    score, the ratio of the two kinds' shares is at least the prior, but for chance; the smallest
    ratio is taken. Too low an estimate harms little: trusted texts still hold their side.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.8, 60))
    reached = 1 - np.searchsorted(np.sort(trusted), cuts) / len(trusted)
    return float(np.clip(np.min(share_above(cuts) / reached), 0.05, 0.98))


def fit(trusted: np.ndarray, unlabelled: DataFrame, decay: float = 1e-4) -> Classifier:
    """Learn from the features of some trusted and all unlabelled texts, which Spark sums up for each step."""
    n_unlabelled = unlabelled.count()
    if not len(trusted) or not n_unlabelled:
        weights = np.zeros(2 * N_FEATURES + 1)
        weights[-1] = 2.0  # nothing to learn from: every text passes
        return Classifier(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights, 1.0)
    mean, scale = trusted.mean(axis=0), trusted.std(axis=0) + 0.01
    design = _design(trusted, mean, scale)
    size = design.shape[1]

    def minimise(good: np.ndarray, gain: float, explained: float) -> np.ndarray:
        """Newton's method on ``gain`` x the loss on good texts + the loss on bad ones.

        The latter is that of all unlabelled texts less the share ``explained`` by good ones. Steps that
        take it below zero, where the estimate can't be right, are shortened.
        """
        def risks(tried: list[np.ndarray]) -> list[tuple[float, np.ndarray, np.ndarray]]:
            all_bad = _totals(unlabelled, lambda rows: np.concatenate(
                [_moments(_design(rows, mean, scale), 1, w) for w in tried]), len(tried) * (1 + size + size * size))
            found = []
            for w, sums in zip(tried, np.split(all_bad / n_unlabelled, len(tried))):
                bad = sums - explained * _moments(good, 1, w) / len(good)
                total = bad + gain * _moments(good, -1, w) / len(good)
                value = total[0] + decay * (w @ w) / 2 if bad[0] >= 0 else np.inf
                found.append((value, total[1:size + 1] + decay * w, total[size + 1:].reshape(size, size)))
            return found

        w = np.zeros(size)
        value, slope, bend = risks([w])[0]
        for _ in range(NEWTON_STEPS):
            step = np.linalg.solve(bend + decay * np.eye(size), slope)
            tried = [w - length * step for length in (1, 0.3, 0.1, 0.03)]
            results = risks(tried)
            best = min(range(len(tried)), key=lambda i: results[i][0])
            gained = value - results[best][0]
            if gained <= 0:
                break
            w, (value, slope, bend) = tried[best], results[best]
            if gained < 1e-7:
                break
        return w

    half = len(design) // 2 or 1
    w = minimise(design[:half], 1, 0)

    def share_above(cuts: np.ndarray) -> np.ndarray:
        return _totals(unlabelled, lambda rows: len(rows) - np.searchsorted(
            np.sort(_design(rows, mean, scale) @ w), cuts), len(cuts)) / n_unlabelled

    prior = estimate_prior(design[half:] @ w if len(design) > 1 else design @ w, share_above)
    return Classifier(mean, scale, minimise(design, prior, prior), prior)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), pa.array(
                model.value.score(_rows(batch)))], names=["doc_id", "key", "score"])
    return run


def _sample(features: DataFrame) -> np.ndarray:
    rows = features.orderBy(F.xxhash64("key")).limit(SAMPLE).select("features").toPandas()["features"]
    return np.array([*rows], np.float64).reshape(len(rows), N_FEATURES)


def in_training_part(doc_id: str = "doc_id"):
    """Whether a document's label may be learned from; a fifth is held out by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each row of ``documents``, the probability that it is good text, from the text alone.

    Trusted are documents with ``quality`` 1 in ``labels``, outside the held-out fifth; other labels
    are not read. The fit takes at most ``SAMPLE`` trusted documents, chosen by a hash, and all
    documents as unlabelled ones; every row is scored. Columns: ``key`` (see :func:`row_key`), ``doc_id``, ``score``. Null
    texts count as empty, repeated rows each get a row, and without trusted documents all pass.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = WorkingTables(spark, "quality")
    features = tables.save("features", documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("key")).mapInArrow(
        _features, f"doc_id long, key {KEY}, features array<float>"))
    learned = features.filter(in_training_part())
    good = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    model = fit(_sample(learned.join(good, "doc_id", "left_semi")), features)
    return features.mapInArrow(_score(spark.sparkContext.broadcast(model)), f"doc_id long, key {KEY}, score double")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out."""
    scores = quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scores.select("doc_id", (~in_training_part()).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``documents``, with all their columns, without those that score under ``least``."""
    return drop_rows(documents, quality_scores(documents, labels).filter(F.col("score") < least).select("key"))
