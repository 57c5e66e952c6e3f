"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from batchlens.llm import ranked_search
from batchlens.llm.ranked_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def plain(docs: list, items: list, k: int) -> list:
    vectors = [(i, terms(t)) for i, t in docs if terms(t)]
    total, df = sum(v.total() for _, v in vectors), Counter(t for _, v in vectors for t in v)
    out = []
    for item, text in items:
        scores = []
        for doc, v in vectors:
            m = 25 + 75 * v.total() * len(vectors) // total
            score = sum(math.floor(1000 * math.log((2 * len(vectors) + 2) / (2 * df[t] + 1))) * n * (
                10 ** 9 * v[t] // (1000 * v[t] + 8 * m)) for t, n in terms(text).items() if v[t])
            scores += [(-score, doc)] * (score > 0 and doc is not None)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tree_entries, block_queries", [(1 << 20, 1024), (300, 7)])
def test_like_a_full_scan(spark, documents, monkeypatch, tree_entries, block_queries):
    monkeypatch.setattr(ranked_search, "TREE_ENTRIES", tree_entries)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block_queries)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "x" * 100, "漢字"]

    def text(n: int) -> str:
        return " ".join(words[min(int(rng.paretovariate(0.6)) - 1, len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(600)] + [(1000 + i, "w1 w2-W3, copy") for i in range(90)]
    docs += [(2000, None), (2001, ""), (2002, " .,"), (None, "w1 w5"), (2003, text(30_000)), docs[0], docs[0]]
    items = [(i, text(rng.randint(1, 30))) for i in range(20)] + [(50, "copy w1 w1"), (51, None), (52, "nowhere"), (53, "")]
    found = best_documents(documents(docs).selectExpr("*", "1 AS terms", "2 AS n"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 10)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents([]), items).count() == 0
    assert best_documents(documents(["a"]), items.limit(0)).count() == 0
