"""Shared windows of documents and benchmark items, against a comparison of all windows."""

from __future__ import annotations

import re

import pytest

from batchlens.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_windows(documents, items, window=10):
    """For each document (id, number of words, words hit, items found), by trying every place."""
    index = {}
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            index.setdefault(tuple(w[i:i + n]), set()).add(item)
    sizes = {len(k) for k in index}
    out = []
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in index:
                    hit |= set(range(i, i + n))
                    found |= index[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def by_operator(documents, benchmark, window=10):
    rows = d.benchmark_spans(documents, benchmark, window).withColumn("n", d.covered("spans")).collect()
    return sorted(((r.doc_id, r.n_words, r.n, tuple(sorted(r.item_ids))) for r in rows), key=repr)


ITEM = "The quick brown fox, jumps over the lazy dog while Zoë 42 watches them all day"


def test_made_up_rows(spark, documents):
    texts = ["before " + ITEM.upper().replace("Ë", "ë") + " after", ITEM[4:60], "x " + ITEM[10:] + " y " + ITEM,
             None, "", "fox", "a b c " * 3000 + ITEM, " ".join(ITEM.split()[:9]), "say hello world now",
             "hello", ITEM, "w w w w w w w w w w w w w w"]
    rows = [*enumerate(texts), (10, ITEM), (None, ITEM)]
    items = [(1, ITEM), (2, ITEM + " and more"), (3, "Hello, world!"), (4, None), (5, "?!"), (6, "w " * 11)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS gram")
    table = documents(rows).selectExpr("*", "'z' AS row", "'z' AS key")
    assert by_operator(table, benchmark) == by_windows(rows, items)
    kept = d.remove_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, n, _ in by_windows(rows, items) if not n}


@pytest.mark.parametrize("window", [1, 4, 10])
def test_whole_table(spark, odd_tables, window):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    items = spark.read.parquet(f"{odd_tables}/benchmark.parquet")
    got = by_operator(docs, items, window)
    assert got == by_windows([(r.doc_id, r.text) for r in docs.collect()],
                             [(r.item_id, r.text) for r in items.collect()], window)
    assert any(n for _, _, n, _ in got)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert by_operator(documents(["a b"]), none) == [(0, 2, 0, ())]
    assert by_operator(documents([]), none) == []
