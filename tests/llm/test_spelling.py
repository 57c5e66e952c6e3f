"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from batchlens.llm.spelling import count_words, group_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words: dict) -> dict:
    out = {}
    for word, n in words.items():
        others = sorted((-words[o], o) for o in words if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        out[word] = (form, n, len(others), form and words[form])
    return {word: (form, root(out, word), *rest) for word, (form, *rest) in out.items()}


def root(found: dict, word: str) -> str:
    while found[word][0]:
        word = found[word][0]
    return word


def compare(spark, words: dict) -> None:
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert {r.word: tuple(r)[1:] for r in rows} == plain(words) and len(rows) == len(words)


def test_like_all_pairs(spark):
    rng = random.Random(2)
    compare(spark, {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.randint(1, 40) for _ in range(300)})


def test_chains_ties_and_long_words(spark):
    chain = {"a" * i: 3 ** (12 - i) for i in range(1, 12)}
    ties = {"house": 9, "mouse": 9, "louse": 9, "blouse": 2, "housed": 4, "x" * 300: 5, "x" * 299: 10, "𝄞b": 1, "b": 2}
    compare(spark, chain | ties)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_count_words(documents):
    rows = [(1, "The the THE ÉTÉ été x×y"), (1, "the"), (2, None), (3, ""), (None, "naïve1naïve_the")]
    found = {r.word: r.n for r in count_words(documents(rows).selectExpr("*", "1 AS word")).collect()}
    assert found == Counter({"the": 5, "ÉtÉ": 1, "été": 1, "x×y": 1, "naïve": 2})
