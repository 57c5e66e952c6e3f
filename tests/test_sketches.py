"""Bounded-error summaries checked against exact answers computed from the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.operators.sketches import frequent_items
from batchlens.plans import cooccurrence_jobs, sketch_jobs, text_jobs


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_distinct_counts_within_three_percent(spark, root):
    est = sketch_jobs.approx_distinct_terms(spark, root).first()
    words = text_jobs.whitespace_tokens(spark, root).select("word").distinct().count()
    terms = text_jobs.normalized_terms(spark, root).select("term").distinct().count()
    assert abs(est.distinct_words - words) <= 0.03 * words
    assert abs(est.distinct_terms - terms) <= 0.03 * terms


def _heavy_check(est: dict, exact: dict, total: int, hi: float, lo: float, err: float):
    for key, n in exact.items():
        if n >= hi * total:
            assert key in est, key
        if n < lo * total:
            assert key not in est, key
    for key, e in est.items():
        assert abs(e - exact[key]) <= err * total


def test_top_words(spark, root):
    exact = {r.word: r["count"] for r in text_jobs.word_count(spark, root).collect()}
    est = {r.word: r.est_count for r in sketch_jobs.approx_top_words(spark, root).collect()}
    _heavy_check(est, exact, sum(exact.values()), 0.005, 0.004, 0.0005)


def test_pair_counts(spark, root):
    exact = {(r.word_a, r.word_b): r["count"]
             for r in cooccurrence_jobs.cooccurrence_job(spark, root).collect()}
    est = {(r.word_a, r.word_b): r.est_count
           for r in sketch_jobs.approx_pair_counts(spark, root).collect()}
    _heavy_check(est, exact, sum(exact.values()), 0.002, 0.0015, 0.0002)


def test_document_frequency(spark, root):
    exact = {r.term: r.docs for r in text_jobs.document_frequency(spark, root).collect()}
    docs = text_jobs.read_lines(spark, root).select("doc").distinct().count()
    est = {r.term: r.est_docs
           for r in sketch_jobs.approx_document_frequency(spark, root).collect()}
    for term, n in exact.items():
        if n >= 0.01 * docs:
            assert term in est
        if n < 0.005 * docs:
            assert term not in est
    for term, e in est.items():
        assert abs(e - exact[term]) <= 0.02 * exact[term]


def test_line_length_quantiles(spark, root):
    lengths = sorted(r[0] for r in text_jobs.read_lines(spark, root)
                     .select(F.octet_length("text")).collect())
    n = len(lengths)
    rows = sketch_jobs.approx_line_length_quantiles(spark, root).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        below = sum(1 for x in lengths if x < r.length) / n
        at_most = sum(1 for x in lengths if x <= r.length) / n
        assert below <= r.q + 0.005
        assert at_most >= r.q - 0.005


def test_frequent_items_among_more_values_than_are_tracked(spark):
    # Made-up values: 60,000 that occur once, and a few of known shares, one of them just too rare.
    counts = {"a": 9000, "b": 5200, "c": 4000, "": 6000}
    values = [(v,) for v, n in counts.items() for _ in range(n)] + [(f"once-{i}",) for i in range(60_000)] + [(None,)] * 50_000
    total = len(values) - 50_000
    items = spark.createDataFrame(values, "v string").repartition(5)
    found = {r.v: r.est_count for r in frequent_items(items, "v", 0.06).collect()}
    assert set(found) == {"a", "b", ""}
    assert all(0 <= n - counts[v] <= 0.02 * 0.06 * total for v, n in found.items())
    assert frequent_items(items.limit(0), "v", 0.06).collect() == []
    with pytest.raises(ValueError):
        frequent_items(items, "v", 0.0)
