"""Groups of near copies, against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm import near_duplicates as nd


def by_pairs(rows, n, percent):
    sets = []
    for _, text in rows:
        w = [x.decode() for x in "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()]
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(sets[i]), least.get(find(i))) for i, (doc, _) in enumerate(rows)), key=repr)


def by_operator(table, n, percent):
    return sorted(((r.doc_id, r.n_shingles, r.component_id)
                   for r in nd.near_duplicate_groups(table, n, percent).collect()), key=repr)


@pytest.mark.parametrize("n, percent, frequent", [(3, 90, 256), (5, 80, 256), (1, 80, 3), (2, 60, 2)])
def test_made_up_copies(documents, monkeypatch, n, percent, frequent):
    monkeypatch.setattr(nd, "FREQUENT", frequent)
    random.seed(n)
    rows = []
    for _ in range(25):
        words = [random.choice("abcdefghijklmnop") for _ in range(random.choice([2, 6, 20, 60]))]
        for _ in range(random.choice([1, 3, 8])):
            copy = [random.choice("xyz") if random.random() < 0.02 else w for w in words]
            rows.append((random.randrange(10**6), " ".join(copy).title()))
    rows += [(5, "a b"), (3, "A\tB"), (4, "a"), (6, None), (7, ""), (None, "a b"), (None, None), rows[0], rows[0],
             (8, "long " * 5000), (9, "long " * 9000), (None, "alone here")]
    table = documents(rows).selectExpr("*", "0 AS row", "0 AS node", "0 AS entry")
    assert by_operator(table, n, percent) == by_pairs(rows, n, percent)


@pytest.mark.parametrize("percent", [55, 80, 90])
def test_similar_sets_share_an_entry(percent):
    random.seed(percent)
    tokens = np.sort(np.array(random.sample(range(10**9), 60), np.uint64))
    frequent = np.sort(np.array(random.sample(list(tokens), 45), np.uint64))
    for _ in range(3000):
        size = random.randint(2, 40)
        one = set(random.sample(list(tokens), size))
        other = {t for t in one if random.random() < 0.93} | set(random.sample(list(tokens), random.randint(0, 3)))
        if other and 100 * len(one & other) >= percent * len(one | other) and one != other:
            for paired_size in (10, 20, 600):
                a, b = (nd.signatures(np.sort(np.array(list(s), np.uint64)), frequent, percent, paired_size)
                        for s in (one, other))
                assert set(a.tolist()) & set(b.tolist())


def test_long_text_of_frequent_shingles():
    shingles = np.arange(100_000, dtype=np.uint64)
    assert len(nd.signatures(shingles, shingles, 80)) == nd.prefix_length(len(shingles), 80)


def test_whole_table(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    expected = by_pairs([(r.doc_id, r.text) for r in docs.collect()], 3, 90)
    assert by_operator(docs, 3, 90) == expected
    assert len({c for _, _, c in expected}) < len(expected) - 50


@pytest.mark.parametrize("pivots", [None, 3, 100])
def test_pairs_of_lists_cut_by_batches(pivots):
    random.seed(6)
    sets = [np.array(sorted(random.sample(range(40), 30)), np.uint64) for _ in range(25)]
    rows = sorted((entry, node // 3 if pivots is None else node, node) for entry in range(9)
                  for node in random.sample(range(25), random.choice([1, 2, 20])))
    table = pa.table({
        "entry": [e for e, _, _ in rows], "node": [x for _, _, x in rows], "root": [r for _, r, _ in rows],
        "size": [len(sets[x]) for _, _, x in rows], "sketch": [nd.sketch(sets[x]) for _, _, x in rows]})
    found = {(a, b) for batch in nd._alike(60, pivots)(iter(table.to_batches(max_chunksize=7)))
             for a, b in zip(*(column.to_pylist() for column in batch.columns))}
    similar = {(a, b) for e, r, a in rows for f, q, b in rows if e == f and r != q and a > b
               and 100 * len(set(sets[a]) & set(sets[b])) >= 60 * len(set(sets[a]) | set(sets[b]))}
    assert similar
    if pivots is None:
        assert found == similar
    else:
        assert found <= similar
        first = {e: [x for f, _, x in rows if f == e][:pivots] for e, _, _ in rows}
        for e, _, a in rows:
            if any((a, b) in similar for b in first[e] if b < a):
                assert any(x == a for x, _ in found)


def test_large_group_takes_two_comparisons(documents, monkeypatch):
    saved, save = [], nd.WorkingTables.save
    monkeypatch.setattr(nd.WorkingTables, "save", lambda self, name, df: saved.append(name) or save(self, name, df))
    random.seed(7)
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(words[:k] + [f"x{i}"] + words[k + 1:]))
            for i, k in enumerate(random.choices(range(120), k=150))]
    assert by_operator(documents(rows), 3, 90) == by_pairs(rows, 3, 90)
    assert [name for name in saved if name.startswith("pairs-")] == ["pairs-0", "pairs-1"]


def test_entries_are_shuffled_once(spark):
    entries = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 7), (3, 5), (3, 6)], "entry long, node long")
    shared = nd.shared_entries(entries)
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, shared.collect())) == [(1, 5), (1, 6), (3, 5), (3, 6), (3, 7)]


def test_a_shared_passage_is_one_list(spark):
    passage = [(entry, node) for entry in range(100) for node in (5, 6)]
    entries = spark.createDataFrame([*passage, (200, 5), (200, 6), (200, 7), (300, 7)], "entry long, node long")
    lists = {r.node: set(r.lists) for r in nd.different_lists(entries).collect()}
    assert {node: len(found) for node, found in lists.items()} == {5: 2, 6: 2, 7: 1}
    assert lists[5] == lists[6] > lists[7]


def test_near_copies_share_a_band():
    draw = np.random.default_rng(8)
    missed = 0
    for size in (1, 2, 9, 100, 2000) * 100:
        drawn = draw.integers(0, 1 << 63, size + size // 20, np.uint64)
        one, other = np.unique(drawn[:size]), np.unique(drawn[size // 20:])
        assert 1 <= len(nd.bands(one)) <= nd.BANDS
        missed += not set(nd.bands(one).tolist()) & set(nd.bands(other).tolist())
    assert missed <= 5


def test_empty_table(documents):
    assert by_operator(documents([]), 3, 90) == []


def test_values_are_counted_in_place():
    values = np.random.default_rng(5).integers(0, 60_000, 200_000).astype(np.uint64)
    found, counts = np.unique(values, return_counts=True)
    expected = found[counts >= 5], counts[counts >= 5]
    tracemalloc.start()
    got = nd.shared_values(values, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(*pair) for pair in zip(got, expected))
    assert most < values.nbytes
    assert len(nd.shared_values(values[:3], 5)[0]) == 0
