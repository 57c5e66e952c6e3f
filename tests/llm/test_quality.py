"""Quality rules against plain counting, and the classifier on labels that it hasn't seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from batchlens.llm import quality_classifier, quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again), failed)


def test_counts_and_outliers(spark, odd_tables, documents):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text", "lang", "source")
    made = documents([None, "", " \n ", "a b c d e f g h " * 4, "x" * 100_000, "a\n\na\n b \n b \na", "é|é " * 30])
    docs = docs.union(made.select("doc_id", "text", F.lit(None), "source"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = quality_rules.quality_rules(docs).collect()
    got = sorted(((r.doc_id, *[r[n] for n in names]) for r in rows), key=repr)
    assert got == sorted(((r.doc_id, *counts(r.text)) for r in docs.collect()), key=repr)
    assert all(not (r.kept and r.base_failed) for r in rows)
    assert any(not r.kept and not r.base_failed for r in rows)
    assert quality_rules.quality_rules(documents([])).count() == 0


def test_held_out_labels(spark, small_tables, documents):
    tables = small_tables.replace("sf0.001", "sf0.1")
    found = quality_classifier.quality_report(spark, tables).filter("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    good = [r for r in found if r.quality == 1]
    bad = [r for r in found if r.quality == 0]
    assert sum(r.predicted for r in good) >= 0.99 * len(good)
    assert sum(r.predicted for r in bad) <= 0.2 * len(bad)


def test_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_classifier.quality_scores(documents([None, "", "word " * 9]), labels).collect()
    assert len(rows) == 3 and all(0.3 <= r.score <= 1 for r in rows)
    assert quality_classifier.keep_good(documents([]), labels).count() == 0


def test_fit_uses_all_unlabelled_rows(spark):
    """Against the risk's slope in plain numpy, on made-up features: half of 30,000 rows is bad."""
    rng = np.random.default_rng(3)
    n = quality_classifier.N_FEATURES
    trusted = rng.normal(0, 1, (2000, n))
    rows = rng.normal(0, 1, (30_000, n))
    rows[::2, :3] += 1.5
    table = spark.createDataFrame(pd.DataFrame({"features": rows.tolist()}), "features array<double>").repartition(7)
    model = quality_classifier.fit(trusted, table)
    assert 0.4 < model.prior < 0.65

    def design(x):
        x = np.clip((x - trusted.mean(axis=0)) / (trusted.std(axis=0) + 0.01), -8, 8)
        return np.hstack([x, np.maximum(np.abs(x) - 1.5, 0), np.ones((len(x), 1))])

    good = design(trusted)
    called_good = 1 / (1 + np.exp(-design(rows) @ model.weights))
    slope = (design(rows) * called_good[:, None]).mean(axis=0) - model.prior * good.mean(axis=0)
    assert np.abs(slope + 1e-4 * model.weights).max() < 1e-3
    assert called_good[::2].mean() < called_good[1::2].mean() - 0.3


def test_odd_columns_and_long_texts(spark, documents):
    """A million made-up words, a repeated row, and columns named like those used inside."""
    docs = documents([None, "", "a few words", "word and " * 500_000, (2, "a few words")]).withColumns(
        {"key": F.lit("mine"), "features": F.lit(1), "score": F.lit(None), "row_key": F.lit(2)})
    labels = spark.createDataFrame([(2, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality_classifier.quality_scores(docs, labels).count() == 5
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.filter("doc_id = 2").count() == 2


def test_repeated_short_lines_are_enough(documents):
    """Made-up texts of short lines: 30 of the last one's 40 lines are repeats, in changing order."""
    random.seed(9)
    clean = ["\n".join(f"{random.choice('abcdefgh') * 4} {i:02}{k:02}" for k in range(40)) for i in range(60)]
    lines = [f"{c * 4} 99{k:02}" for k, c in enumerate("abcdefghab")]
    junk = "\n".join(x for _ in range(4) for x in random.sample(lines, 10))
    rows = {r.doc_id: r for r in quality_rules.quality_rules(documents([*clean, junk])).collect()}
    assert rows[60].n_dup_lines == 30 and not rows[60].base_failed and not rows[60].kept
    assert all(rows[i].kept for i in range(60))
