"""Repeated passages, against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from batchlens.llm import repeated_text as r


def by_windows(rows, window):
    """For each (id, text): its number of words and those left, by looking up every window."""
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in texts:
        for a in range(len(w) - window + 1 if i is not None else 0):
            first[tuple(w[a:a + window])] = min(i, first.get(tuple(w[a:a + window]), i))
    out = []
    for i, w in texts:
        gone = set()
        for a in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[a:a + window])] < i:
                gone |= set(range(a, a + window))
        out.append((i, len(w), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=repr)


def by_operator(table, window):
    spans = r.repeated_spans(table, window)
    kept = r.with_spans(table.select("doc_id", "text"), spans).mapInArrow(
        r._kept_words, "doc_id long, text string, n_words long")
    return sorted(((x.doc_id, x.n_words, x.text) for x in kept.collect()), key=repr)


@pytest.mark.parametrize("window", [3, 6])
def test_made_up_passages(documents, window):
    random.seed(5)
    word = lambda: random.choice("abcdefgh")
    passages = [" ".join(word() for _ in range(random.randint(2, 14))) for _ in range(12)]
    rows = [(i, random.choice([" ", "\n", "  "]).join(random.choice(passages) for _ in range(random.randint(0, 4))))
            for i in random.sample(range(100), 60)]
    rows += [(7, "a b c d e f g h"), (7, "a b c d e f g h"), (7, "a  b c d e f g h"), (None, passages[0]),
             (None, None), (200, None), (201, ""), (202, "é " * 5000), (203, "x " + "é " * 900 + "é")]
    table = documents(rows).selectExpr("*", "0 AS row", "0 AS key", "0 AS anchors")
    assert by_operator(table, window) == by_windows(rows, window)


def test_passage_joined_from_two_references(documents):
    rows = [(1, "q a b c d"), (2, "c d e f g z"), (3, "b c d e")]
    assert by_operator(documents(rows), 3) == by_windows(rows, 3)
    spans = {x.doc_id: x.spans for x in r.repeated_spans(documents(rows), 3).collect()}
    assert [(s.start, s.end, s.source_id, s.source_start) for s in spans[3]] == [(0, 3, 1, 2), (1, 4, 2, 0)]


def test_whole_table(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    rows = [(x.doc_id, x.text) for x in docs.collect()]
    expected = by_windows(rows, 50)
    assert by_operator(docs, 50) == expected
    assert sum(n - len(t.split()) for _, n, t in expected) > 1000


def test_empty_table(documents):
    assert by_operator(documents([]), 50) == []
