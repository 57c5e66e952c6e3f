"""Pseudo-likelihood: gradients, and held-out sentences against the same words in disorder."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm import pseudo_likelihood as p


def sentence():
    """Made-up grammar: each kind of word follows from the kind before."""
    kinds = ["the a one".split(), "small red old".split(), "cat dog bird fish".split(), "sees hears likes".split()]
    return " ".join(random.choice(kinds[i % 4]) for i in range(40))


def test_digits_are_a_distribution():
    (classes, around, _), = p.examples(pa.array(["a b c d", "e"]))
    assert (around[0][:2] == p.CLASSES).all() and (around[4] == p.CLASSES).all()
    assert around[1].tolist() == [p.CLASSES, classes[0], classes[2], classes[3]]
    model = p.new_model()
    p.train(model, classes, around)
    every = np.arange(p.CLASSES)
    total = np.exp(p.log_probabilities(model, every, np.repeat(around[1:2], p.CLASSES, axis=0))).sum()
    assert abs(total - 1) < 1e-3


def test_order_matters_on_held_out_text(spark, documents):
    random.seed(6)
    model = p.train_on(documents([sentence() for _ in range(12000)]).repartition(3))
    fresh = [sentence() for _ in range(100)]
    mixed = [" ".join(random.sample(s.split(), 40)) for s in fresh]
    rows = {r.doc_id: r.score for r in p.pseudo_likelihood(documents(fresh + mixed), model).collect()}
    better = sum(rows[i] > rows[i + 100] for i in range(100))
    assert better >= 95


def test_odd_rows(spark, documents):
    rows = [None, "", "one", "word " * 300000, "one"]
    got = p.pseudo_likelihood(documents(rows).selectExpr("*", "1 AS n_words", "1 AS score")).orderBy("doc_id").collect()
    assert [r.n_words for r in got] == [0, 0, 1, 300000, 1]
    assert got[0].score is None and got[2].score == got[4].score and np.isfinite(got[3].score)
    assert p.pseudo_likelihood(documents([])).count() == 0


@pytest.mark.parametrize("frequent", [p.FREQUENT, 3])
def test_words_of_a_class_differ_by_their_counts(spark, documents, monkeypatch, frequent):
    monkeypatch.setattr(p, "FREQUENT", frequent)  # with 3, the words compared here are rare
    made_up = pa.array([f"w{i}" for i in range(40000)])
    classes = np.concatenate([c for c, _, _ in p.examples(made_up)])
    common, rare, unseen = (made_up[int(i)].as_py() for i in np.flatnonzero(classes == classes[0])[:3])
    trained = p.train_on(documents([f"a {common} b"] * 50 + [f"a {rare} b"] * 2))
    assert trained.counts.count() == 4
    got = {r.doc_id: r.log_probability for r in p.pseudo_likelihood(
        documents([f"a {w} b" for w in (common, rare, unseen)]), trained).collect()}
    assert np.isclose(got[0] - got[1], np.log(50 / 2)) and np.isclose(got[1] - got[2], np.log(2 / 0.5))


def test_start_is_spread_and_bounded(spark, documents):
    rows = documents(["first " * 5000] * 3000 + ["second"] * 3000).coalesce(1)
    texts = p.start_texts(rows).to_pylist()
    assert len(texts) == p.START_ROWS and max(map(len, texts)) <= p.START_CHARS
    assert 800 < texts.count("second") < 1200
