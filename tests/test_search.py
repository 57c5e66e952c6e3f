"""Ranked and phrase search against plain-Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from batchlens.operators import search
from batchlens.operators.search import phrase_search, query_terms, ranked_search
from batchlens.operators.text_index import term_frequency
from batchlens.plans import text_jobs

LINES = [  # made up for the tests: two files of one name, a line break inside a phrase, a copied line
    (1, "/a/x.txt", 0, "Red apples, green apples"), (2, "/a/x.txt", 25, "and 3 pears."),
    (3, "/a/y.txt", 0, "the red, red car"), (4, "/b/x.txt", 0, ""), (5, "/b/x.txt", 1, "Pears and pears and"),
    (6, "/b/x.txt", 21, "PEARS"), (3, "/a/y.txt", 0, "the red, red car"), (7, "/c/z.txt", 0, "grün 42 %"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(LINES, "line_id long, path string, byte_offset long, text string")


def plain_ranking(tf: dict, queries: dict, k: int) -> list[tuple]:
    lengths, holders = Counter(), Counter()
    for (term, doc), n in tf.items():
        lengths[doc] += n
        holders[term] += 1
    mean = sum(lengths.values()) / len(lengths)
    out = []
    for query, terms in queries.items():
        scores = defaultdict(float)
        for (term, doc), n in tf.items():
            if term in terms:
                rarity = math.log(1 + (len(lengths) - holders[term] + 0.5) / (holders[term] + 0.5))
                scores[doc] += rarity * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * lengths[doc] / mean))
        best = sorted((-round(s, 6), d) for d, s in scores.items())[:k]
        out += [(query, at, doc, -score) for at, (score, doc) in enumerate(best, 1)]
    return out


def close(found: list, expected: list) -> bool:
    return [r[:3] for r in found] == [r[:3] for r in expected] and all(
        abs(a[3] - b[3]) < 2e-6 for a, b in zip(found, expected))


def test_ranked_search_by_hand(spark, corpus):
    lines = text_jobs.lines_of(corpus)
    stop = spark.createDataFrame([("and",), ("the",)], "term string")
    queries = spark.createDataFrame([(7, "THE apples Red red"), (2, "pears"), (3, "and"), (4, None), (5, "plums")],
                                    "query int, text string")
    tf = term_frequency(lines, stop)
    found = ranked_search(tf, query_terms(queries, stop), k=2)
    assert found.columns == ["query", "position", "doc", "score"]
    counts = {(r.term, r.doc): r.tf for r in tf.collect()}
    assert counts["pears", "x.txt"] == 4  # files of one name are one document here
    expected = plain_ranking(counts, {2: {"pears"}, 7: {"apples", "red"}}, 2)
    assert close(sorted(map(tuple, found.collect())), expected)


def test_ranked_search_on_tables(spark, small_tables):
    tf = {(r.term, r.doc): r.tf for r in text_jobs.term_frequency(spark, small_tables).collect()}
    totals = Counter()
    for (term, _), n in tf.items():
        totals[term] += n
    common = [t for t, _ in totals.most_common(60)]
    queries = {q: " ".join(common[q::20]) for q in range(20)}
    found = text_jobs.ranked_search_job(spark, small_tables, queries)
    assert close(sorted(map(tuple, found.collect())), plain_ranking(tf, {q: set(t.split()) for q, t in queries.items()}, 10))


def test_queries_are_computed_once(spark, corpus):
    stop = spark.createDataFrame([("and",), ("the",)], "term string")
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    # Made up for the test: a repeated number, a query without number, one without text and an empty one.
    rows = [(1, "red apples"), (1, "pears red"), (None, "green"), (2, None), (3, ""), (4, "car")]
    queries = spark.createDataFrame(rows, "query int, text string").mapInArrow(counted, "query int, text string")
    tf = term_frequency(text_jobs.lines_of(corpus), stop)
    found = sorted(map(tuple, ranked_search(tf, query_terms(queries, stop)).collect()), key=lambda r: (r[0] or 0, r[1]))
    assert made.value == len(rows)
    counts = {(r.term, r.doc): r.tf for r in tf.collect()}
    assert close(found, plain_ranking(counts, {None: {"green"}, 1: {"red", "apples", "pears"}, 4: {"car"}}, 10))


def plain_phrases(lines: list, phrases: dict) -> set:
    files = defaultdict(list)
    for path, offset, line, text in sorted({(p, o, i, t) for i, p, o, t in lines}):
        files[path] += [(term, line, at, path, offset) for at, term in enumerate(re.findall("[a-z]+", text.lower()))]
    found = set()
    for query, phrase in phrases.items():
        terms = re.findall("[a-z]+", phrase.lower())
        for places in files.values():
            for at in range(len(places) - len(terms) + 1):
                if terms and [p[0] for p in places[at:at + len(terms)]] == terms:
                    found.add((query, *places[at][1:]))
    return found


def test_phrases(spark, corpus):
    phrases = {1: "apples AND pears", 2: "pears and pears", 3: "red", 4: "42", 5: "red apples pears",
               6: "Red apples green apples and pears", 7: "red red car the", 8: "gr n"}
    table = spark.createDataFrame(list(phrases.items()), "query int, text string")
    found = [tuple(r) for r in phrase_search(corpus, table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_phrases(LINES, phrases)
    assert (2, 5, 0, "/b/x.txt", 1) in found and (2, 5, 2, "/b/x.txt", 1) in found  # they overlap


def test_phrases_on_tables(spark, small_tables):
    lines = [(r.line_id, r.path, r.offset, r.text) for r in text_jobs.read_lines(spark, small_tables).collect()]
    texts = [t for *_, t in lines if len(re.findall("[a-z]+", t.lower())) > 4][:40]
    phrases = {q: " ".join(re.findall("[a-z]+", t.lower())[q % 3:q % 3 + 1 + q % 4]) for q, t in enumerate(texts)}
    found = text_jobs.phrase_search_job(spark, small_tables, phrases).collect()
    assert {tuple(r) for r in found} == plain_phrases(lines, phrases)


def test_no_phrases_and_no_lines(spark, corpus):
    none = spark.createDataFrame([], "query int, text string")
    assert phrase_search(corpus, none).count() == 0
    assert phrase_search(corpus.limit(0), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0


def test_more_phrases_than_tasks_are_sent(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "KNOWN_PHRASES", 0)
    phrases = {1: "apples AND", 2: "pears and pears", 3: "red"}
    table = spark.createDataFrame(list(phrases.items()), "query int, text string")
    assert {tuple(r) for r in phrase_search(corpus, table).collect()} == plain_phrases(LINES, phrases)
